"""Load CSV exports into typed tables, and read stage inputs in any supported format."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.functions.marketing import DERIVED_FEATURES
from bidwright.operators import exports
from bidwright.operators.cleaning import is_complete, replace_nans_with_nulls
from bidwright.operators.restatements import VERSION_COLUMNS
from bidwright.operators.row_ids import require_unique_ids
from bidwright.plans.upkeep import get_snapshot_table
from bidwright.session import run_concurrently
from bidwright.sources import files
from bidwright.sources.export_files import read_export_lines
from bidwright.sources.outside_csv import read_external_csv
from bidwright.sources.scratch import materialize, scratch_scope
from bidwright.sources.tables import is_external_table, read_table, write_table
from bidwright.sources.versioned import AppendOnlyTable

RECORDS, QUARANTINE = "records", "quarantine"


def load_exports(lines_df: DataFrame, output_folder: str) -> None:
    """Write accepted records to a typed table and quarantine rejected lines with their raw text."""
    spark = lines_df.sparkSession
    with scratch_scope(spark):
        parsed_df = exports.parse_typed_lines(lines_df)
        run_concurrently(
            spark,
            [
                lambda: write_table(
                    exports.get_accepted_records(parsed_df),
                    f"{output_folder}/{RECORDS}",
                ),
                lambda: write_table(
                    exports.get_rejected_lines(parsed_df),
                    f"{output_folder}/{QUARANTINE}",
                ),
            ],
        )


def adapt_exports(lines_df: DataFrame, aliases_df: DataFrame, output_path: str) -> None:
    """Normalize ad platform exports to the standard snapshot schema and write the result."""
    with scratch_scope(lines_df.sparkSession):
        write_table(exports.adapt_platform_records(lines_df, aliases_df), output_path)


def read_raw(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read raw snapshots, detecting the storage format.

    `path` may hold CSV exports, a Parquet table, records written by `load_exports` or streaming
    ingestion, or a table into which restatements were merged.
    """
    files.require_input(spark, path, "the raw snapshots")
    if not files.is_parquet(spark, path):
        if quarantine_path:
            files.require_disjoint_paths(spark, path, quarantine_path)
        return parse_export_snapshots(read_export_lines(spark, path), quarantine_path)

    snapshot_table = get_snapshot_table(spark, path)
    append_table = AppendOnlyTable(spark, path)
    if snapshot_table.latest_version() is not None:
        return snapshot_table.read().drop("action", *VERSION_COLUMNS)
    df = (
        spark.read.parquet(path)
        if append_table.latest_version() is None
        else append_table.read()
    )
    return (
        _with_extra_columns(df) if ("extras", "map<string,string>") in df.dtypes else df
    )


def parse_export_snapshots(
    lines_df: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Parse exports into raw snapshots with any extra columns, optionally quarantining bad lines."""
    parsed_df = materialize(exports.parse_typed_lines(lines_df))
    if quarantine_path:
        write_table(exports.get_rejected_lines(parsed_df), quarantine_path)
    return _with_extra_columns(exports.get_accepted_records(parsed_df))


def read_stage_input(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read an upstream stage's output, or external files in Parquet or CSV (with a header).

    If external data has a `row_id` column, its values are preserved and must be non-null and unique.
    """
    if not is_external_table(spark, path):
        return read_table(spark, path, description)
    if files.is_parquet(spark, path):
        df = replace_nans_with_nulls(spark.read.parquet(path))
    else:
        df = read_external_csv(spark, path, description)
    if "row_id" in df.columns:
        require_unique_ids(df, f"{description} at {path}")
    return df


def _with_extra_columns(records_df: DataFrame) -> DataFrame:
    return exports.promote_extra_columns(
        records_df, records_df.filter(is_complete()), ignore=DERIVED_FEATURES
    )
