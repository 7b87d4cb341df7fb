"""Versioned tables stored as immutable, numbered directories.

A version is visible only once committed, so an interrupted write leaves the table unchanged.
Rewriting the latest committed version is a no-op, which makes micro-batch replays idempotent.
Concurrent writers to the same table are not supported.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.errors import MissingInputError
from bidwright.sources import files
from bidwright.sources.tables import (
    is_committed,
    read_tables,
    read_manifest,
    write_table,
)

_VERSION_DIGITS = 8
_VERSION_COLUMN = "_version"
_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class _Version:
    number: int
    manifest: dict[str, Any]

    @property
    def holds_changes(self) -> bool:
        return any(
            field["name"] == _TOMBSTONE_COLUMN
            for field in self.manifest["schema"]["fields"]
        )


class VersionDirectories:
    """Consecutively numbered versions, so adjacent ones are found without a directory listing."""

    _prefix: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest_version(self, as_of: int | None = None) -> int | None:
        """Return the latest committed version number (up to `as_of`), or None if there is none."""
        return next((version.number for version in self._newest_first(as_of)), None)

    def _numbers(self, as_of: int | None) -> list[int]:
        dir_names = files.child_names(
            self.spark, self.path, self._prefix + "[0-9]" * _VERSION_DIGITS
        )
        versions = [int(name.removeprefix(self._prefix)) for name in dir_names]
        return [version for version in versions if as_of is None or version <= as_of]

    def _newest_first(self, as_of: int | None) -> Iterator[_Version]:
        if (
            as_of is None
            or as_of >= 0
            and not files.exists(self.spark, self._folder(as_of))
        ):
            as_of = max(self._numbers(as_of), default=-1)
        for version in range(as_of, -1, -1):
            manifest = read_manifest(self.spark, self._folder(version))
            if manifest is not None:
                yield _Version(version, manifest)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self._prefix}{version:0{_VERSION_DIGITS}d}"

    def _number_or_next(self, version: int | None) -> int:
        if version is None:
            latest = self.latest_version()
            return 0 if latest is None else latest + 1
        # Spark replays only the last batch, so an earlier version means the checkpoint was lost.
        if is_committed(self.spark, self._folder(version + 1)):
            latest = self.latest_version()
            raise ValueError(
                f"Cannot write version {version} of {self.path} after version {latest}"
            )
        return version

    def _store(self, df: DataFrame, version: int) -> int:
        if not is_committed(self.spark, self._folder(version)):
            write_table(df, self._folder(version))
        return version

    def _scan(self, versions: Iterable[int], manifest: dict[str, Any]) -> DataFrame:
        return read_tables(
            self.spark, [self._folder(version) for version in versions], manifest
        )

    def _not_found(self) -> MissingInputError:
        return MissingInputError(
            f"Cannot find a finished version of the table at {self.path}"
        )


class AppendOnlyTable(VersionDirectories):
    """A table with one directory per appended batch. Only the latest batch can be uncommitted."""

    _prefix = "batch-"

    def append(self, df: DataFrame, version: int | None = None) -> int:
        """Append `df` as a batch and return its version number."""
        return self._store(df, self._number_or_next(version))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read all committed batches, or only those up to `as_of`."""
        latest = next(self._newest_first(as_of), None)
        if latest is None:
            raise self._not_found()
        return self._scan(self._numbers(latest.number), latest.manifest)


class VersionedTable(VersionDirectories):
    """A merge-on-read table that supports upserts by key and time travel.

    An upsert writes a delta of the changed keys, so its cost scales with batch size rather than
    table size. Reads merge the deltas into the last full version. After `max_pending_changes`
    upserts, the next one compacts them into a full version to keep reads fast. Keys must not be
    null; rows that share a key are replaced together. This suits aggregates; for one row per
    snapshot, use `RangePartitionedTable`, which avoids full rewrites.
    """

    _prefix = "version-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_pending_changes: int = 32,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_pending_changes = max_pending_changes

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Overwrite the table with `df` and return the new version number."""
        return self._store(df, self._number_or_next(version))

    def upsert(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> int:
        """Delete the existing rows for every key in `df` or `cleared`, then insert `df`."""
        version = self._number_or_next(version)
        prior_versions = self._since_last_full(version - 1)
        if not prior_versions:
            return self._store(df, version)

        changes_df = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if cleared is not None:
            tombstones_df = cleared.select(
                *self.key, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if len(prior_versions) > self.max_pending_changes:
            return self._store(
                self._overlay(self.read(version - 1), changes_df, changes_df), version
            )
        return self._store(
            changes_df.withColumn(_VERSION_COLUMN, F.lit(version).cast("bigint")),
            version,
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or as of version `as_of`."""
        versions = self._since_last_full(as_of)
        if not versions:
            raise self._not_found()
        *deltas, base_version = versions
        base_df = self._scan([base_version.number], base_version.manifest)
        if not deltas:
            return base_df
        changes_df = self._scan(
            [version.number for version in deltas], deltas[0].manifest
        )
        latest_changes_df = changes_df
        if len(deltas) > 1:
            max_versions_df = changes_df.groupBy(*self.key).agg(
                F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
            )
            latest_changes_df = changes_df.join(
                max_versions_df, [*self.key, _VERSION_COLUMN], "left_semi"
            )
        return self._overlay(base_df, changes_df, latest_changes_df)

    def _since_last_full(self, as_of: int | None) -> list[_Version]:
        versions = []
        for version in self._newest_first(as_of):
            versions.append(version)
            if not version.holds_changes:
                break
        return versions

    def _overlay(
        self, base_df: DataFrame, changes_df: DataFrame, latest_changes_df: DataFrame
    ) -> DataFrame:
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        upserts_df = latest_changes_df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(
            _TOMBSTONE_COLUMN, _VERSION_COLUMN
        )
        return unchanged_df.unionByName(upserts_df).select(*base_df.columns)
