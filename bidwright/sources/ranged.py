"""A versioned, range-partitioned table with one row per id, for unbounded datasets."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.sources.tables import is_committed, read_tables, write_table
from bidwright.sources.versioned import VersionDirectories

_RANGE_COLUMN = "id_range"


class _DataFile(NamedTuple):
    first_id: int
    n_rows: int
    path: str


class RangePartitionedTable(VersionDirectories):
    """A table range-partitioned by an integer key into files of at most `file_rows` rows.

    A batch reads and rewrites only the files whose key ranges it affects, so its cost is
    independent of table size and history. Each version's manifest lists all of its files, existing
    and new, so choose `file_rows` to keep the file count below a few hundred thousand.
    """

    _prefix = "version-"

    def __init__(
        self, spark: SparkSession, path: str, key: str, file_rows: int = 100_000
    ):
        super().__init__(spark, path)
        self.key, self.file_rows = key, file_rows

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or as of version `as_of`."""
        latest = next(self._newest_first(as_of), None)
        if latest is None:
            raise self._not_found()
        files = [_DataFile(*entry) for entry in latest.manifest["files"]]
        return self._read_files(files, latest.manifest)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the new version number."""
        return self._write(df, [], {0: df.count()}, self._number_or_next(None))

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame | None], DataFrame],
        version: int | None = None,
    ) -> int:
        """Rewrite the key ranges affected by `batch_df` with the result of `merge_fn`.

        `merge_fn` receives the rows in those ranges prior to `version`, or None for a new table.
        It may only insert ids from the batch. It is called even if the version is already committed.
        """
        version = self._number_or_next(version)
        previous = next(self._newest_first(version - 1), None)
        files = (
            [_DataFile(*entry) for entry in previous.manifest["files"]]
            if previous
            else []
        )
        batch_counts = dict(batch_df.groupBy(self._range_of(files)).count().collect())
        affected_files = [file for idx, file in enumerate(files) if idx in batch_counts]
        merged_df = merge_fn(
            self._read_files(affected_files, previous.manifest) if previous else None
        )
        return self._write(merged_df, files, batch_counts, version)

    def _read_files(self, files: list[_DataFile], manifest: dict) -> DataFrame:
        return read_tables(
            self.spark, [f"{self.path}/{file.path}" for file in files], manifest
        )

    def _range_of(self, files: list[_DataFile]) -> Column:
        """Binary search for the index of the last file whose `first_id` is at most the row's key."""
        if len(files) < 2:
            return F.lit(0).alias(_RANGE_COLUMN)
        min_ids = F.from_json(
            F.lit(str([file.first_id for file in files])), "array<bigint>"
        )
        steps = F.lit(
            [1 << power for power in reversed(range(len(files).bit_length()))]
        )

        def advance(idx: Column, step: Column) -> Column:
            return F.when(
                F.get(min_ids, idx + step) <= F.col(self.key), idx + step
            ).otherwise(idx)

        return F.aggregate(steps, F.lit(0), advance).alias(_RANGE_COLUMN)

    def _write(
        self,
        df: DataFrame,
        files: list[_DataFile],
        batch_counts: dict[int, int],
        version: int,
    ) -> int:
        version_dir = self._folder(version)
        if is_committed(self.spark, version_dir):
            return version
        range_sizes = {
            idx: n + (files[idx].n_rows if files else 0)
            for idx, n in batch_counts.items()
        }
        oversized_ranges = [
            idx for idx, size in range_sizes.items() if size > self.file_rows
        ]
        partitioned_df = df.select("*", self._range_of(files))
        # Split only ranges that may exceed `file_rows`, targeting half-full files. Splitting the
        # others would fragment the table into ever smaller files.
        split_key = F.when(F.col(_RANGE_COLUMN).isin(oversized_ranges), F.col(self.key))
        n_partitions = max(1, math.ceil(2 * sum(range_sizes.values()) / self.file_rows))
        if oversized_ranges:
            partitioned_df = partitioned_df.repartitionByRange(
                n_partitions, _RANGE_COLUMN, split_key
            )
        else:
            partitioned_df = partitioned_df.repartition(n_partitions, _RANGE_COLUMN)

        def build_file_manifest() -> dict:
            written_df = self.spark.read.schema(partitioned_df.schema).parquet(
                version_dir
            )
            by_file = written_df.groupBy(_RANGE_COLUMN, "_metadata.file_name")
            stats = by_file.agg(F.min(self.key), F.count("*")).collect()
            dir_name = version_dir.rpartition("/")[2]
            added = [
                (min_id, n, f"{dir_name}/{_RANGE_COLUMN}={idx}/{file}")
                for idx, file, min_id, n in stats
            ]
            unchanged = [
                file for idx, file in enumerate(files) if idx not in batch_counts
            ]
            return {"files": sorted([*unchanged, *added])}

        sorted_df = partitioned_df.sortWithinPartitions(_RANGE_COLUMN, self.key)
        write_table(
            sorted_df,
            version_dir,
            partition_by=[_RANGE_COLUMN],
            read_as=df.schema,
            describe=build_file_manifest,
        )
        return version


def upsert_rows(
    existing_df: DataFrame | None, keys_df: DataFrame, updates_df: DataFrame, key: str
) -> DataFrame:
    """Return `updates_df` plus the existing rows whose key is not in `keys_df`."""
    if existing_df is None:
        return updates_df
    return existing_df.join(keys_df.select(key), key, "left_anti").unionByName(
        updates_df
    )
