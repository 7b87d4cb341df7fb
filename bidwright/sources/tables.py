"""Table storage: a directory of Parquet or CSV files, committed by writing a manifest last.

The manifest records the format and schema, so CSV is read back with its exact types and without
schema inference. A directory without a manifest is uncommitted.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidwright.errors import MissingInputError
from bidwright.sources import files

MANIFEST_FILE = "_table.json"
# Distinguishes our part files from those of external tools, which never have a manifest.
_PART_FILE_PREFIX = "part-bidwright"

# UTF-8 with a header row and RFC 4180 quoting. Spark's defaults would trim whitespace, escape with
# backslashes and truncate timestamps to milliseconds.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Fields may contain line breaks, so CSV files are not splittable and their size must be bounded.
_MIN_CSV_ROWS, _MAX_CSV_ROWS = 20_000, 500_000
# Entries left by a complete or partial write: markers, part files, checksums and partitions.
_TABLE_ENTRY_PATTERN = re.compile(r"_.*|part-.*|\..*\.crc|\w+=.*")


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    read_as: StructType | None = None,
    n_rows: int | None = None,
    describe: Callable[[], dict[str, Any]] = dict,
) -> None:
    """Write `rows` to `path`, overwriting an existing table but not unrelated files.

    `read_as` overrides the read schema and must have the same physical layout. If `n_rows` is
    given, CSV output is split into enough files for all cores to read in parallel. `describe` is
    called after the data is written and returns additional manifest entries.
    """
    _require_replaceable(rows.sparkSession, path)
    writer = rows.write.format(file_format).mode("overwrite")
    writer = writer.option("mapreduce.output.basename", _PART_FILE_PREFIX)
    if file_format == "csv":
        writer = writer.options(
            **_CSV_DIALECT, maxRecordsPerFile=_csv_rows_per_file(rows, n_rows)
        )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**(options or {})).save(path)
    manifest = {"format": file_format, "schema": (read_as or rows.schema).jsonValue()}
    files.write_json(
        rows.sparkSession, f"{path}/{MANIFEST_FILE}", manifest | describe()
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` as UTF-8 CSV with a header. Sort order is preserved in file name order."""
    write_table(rows, path, "csv")


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the manifest of the table at `path`, or None if there is no committed table."""
    return files.read_json(spark, f"{path}/{MANIFEST_FILE}")


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a committed table exists at `path`."""
    return read_manifest(spark, path) is not None


def is_external_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the completed output of an external tool."""
    if not files.exists(spark, path) or is_committed(spark, path):
        return False
    data_file = files.find_data_file(spark, path)
    is_internal = data_file is None or data_file.rpartition("/")[2].startswith(
        _PART_FILE_PREFIX
    )
    return files.is_file(spark, path) or not (
        is_internal or files.exists(spark, f"{path}/_temporary")
    )


def read_table(
    spark: SparkSession, path: str, description: str = "a stored table"
) -> DataFrame:
    """Read a table written by `write_table`, raising if it is missing or uncommitted."""
    manifest = read_manifest(spark, path)
    if manifest is None:
        files.require_input(spark, path, description)
        raise MissingInputError(
            f"Cannot use {description} at {path}: its write did not finish"
        )
    return read_tables(spark, [path], manifest)


def read_tables(
    spark: SparkSession, paths: Sequence[str], manifest: Mapping[str, Any]
) -> DataFrame:
    """Read committed tables with the same format and schema in a single scan."""
    reader = spark.read.format(manifest["format"]).schema(
        StructType.fromJson(manifest["schema"])
    )
    if manifest["format"] == "csv":
        # Use a null sentinel that never occurs, so only unquoted empty fields are null, not "".
        reader = reader.options(
            **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
        )
        reader = reader.options(
            mode="FAILFAST", maxColumns=len(manifest["schema"]["fields"]) + 1
        )
    return reader.load(list(paths))


def _csv_rows_per_file(rows: DataFrame, n_rows: int | None) -> int:
    if n_rows is None:
        return _MAX_CSV_ROWS
    rows_per_core = n_rows // rows.sparkSession.sparkContext.defaultParallelism
    return min(max(rows_per_core, _MIN_CSV_ROWS), _MAX_CSV_ROWS)


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` holds non-table data, so overwriting a mistyped path cannot delete it."""
    if not files.exists(spark, path) or is_committed(spark, path):
        return
    entries = files.child_names(spark, path)
    if files.is_file(spark, path) or not all(
        map(_TABLE_ENTRY_PATTERN.fullmatch, entries)
    ):
        raise ValueError(
            f"Cannot store a table at {path}: something else is there already"
        )
