"""Skew-aware joins against lookup tables with one row per key.

Lookup tables (of campaigns, files or IDs) grow with the data, so the join strategy is chosen from
each table's measured size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from bidwright.functions.columns import column
from bidwright.functions.numeric import total
from bidwright.session import get_broadcast_threshold, get_shuffle_partitions
from bidwright.sources.scratch import materialize_with_metrics

_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH = (StringType, ArrayType, MapType, StructType)
# Size each salt bucket at a quarter of an average partition, so that a few buckets hashing to
# the same task do not overload it.
_SALT_BUCKETS_PER_TASK = 4


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size. File sizes understate this because of compression."""
    size = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH):
            size += F.coalesce(
                F.octet_length(column(field.name).cast("string")), F.lit(0)
            )
    return size


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one row per key, and its estimated size in bytes.

    `worth_broadcasting` raises the session's broadcast threshold for this table, unless
    broadcasting is disabled.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int
    worth_broadcasting: int = 0

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize `table` and estimate its size in the same pass."""
        materialized, metrics = materialize_with_metrics(
            table, n_bytes=total(estimate_row_bytes(table))
        )
        return cls(materialized, keys, metrics["n_bytes"])

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint, or a sort-merge hint if it exceeds the threshold.

        Joining to the result directly is sufficient when the other side has no skewed keys.
        """
        return F.broadcast(self.table) if self._is_small() else self.table.hint("merge")

    def _is_small(self) -> bool:
        threshold = get_broadcast_threshold(self.table.sparkSession)
        return threshold >= 0 and self.n_bytes <= max(
            threshold, self.worth_broadcasting
        )

    def join(
        self, df: DataFrame, how: str = "left", key_source: DataFrame | None = None
    ) -> DataFrame:
        """Join `df`, as the left side, to this table using null-safe key equality.

        A table within the broadcast threshold is broadcast, so `df` is not shuffled. A larger one
        uses a sort-merge join, with skewed keys salted across tasks. Detecting skewed keys takes
        an extra scan; pass `key_source` to scan a cheaper equivalent of `df`.
        """
        key_aliases = {
            key: f"_key_{position}" for position, key in enumerate(self.keys)
        }
        table = self.hinted().withColumnsRenamed(key_aliases)
        conditions = [
            column(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        if self._is_small():
            return df.join(table, conditions, how).drop(*key_aliases.values())

        skewed_keys = _find_skewed_keys(
            df if key_source is None else key_source, self.keys
        )
        # Salt by partition ID. Unlike a random salt, it is stable across task retries, and unlike
        # a content hash, it spreads identical rows from different partitions across buckets.
        salted = _with_salt(
            df, self.keys, skewed_keys, F.spark_partition_id() % F.col("_pieces")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        replicated = _with_salt(
            table, list(key_aliases.values()), skewed_keys, all_salts
        )
        replicated = replicated.withColumnRenamed("_salt", "_copy").hint("merge")
        joined = salted.join(
            replicated, [*conditions, F.col("_salt") == F.col("_copy")], how
        )
        return joined.drop("_salt", "_copy", *key_aliases.values())


@dataclass(frozen=True)
class IdFilter:
    """Filters a large table to the IDs in a batch. Assumes each ID matches few rows.

    The batch's ID range enables file skipping, and a small batch is broadcast to avoid shuffling
    the table.
    """

    ids: Lookup
    in_range: Column

    @classmethod
    def of(cls, batch: DataFrame, id_col: str) -> "IdFilter":
        """Build a filter from the distinct values of `id_col` in the batch."""
        ids = batch.select(id_col).distinct()
        ids, metrics = materialize_with_metrics(
            ids,
            n_bytes=total(estimate_row_bytes(ids)),
            lowest=F.min(id_col),
            highest=F.max(id_col),
        )
        in_range = F.col(id_col).between(metrics["lowest"], metrics["highest"])
        return cls(Lookup(ids, [id_col], metrics["n_bytes"]), in_range)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose ID appears in the batch."""
        return df.filter(self.in_range).join(
            self.ids.hinted(), self.ids.keys, "left_semi"
        )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of salt buckets needed for each of the most frequent keys.

    The whole input fills `n_buckets` buckets, so fewer than `n_buckets` keys can need more than one.
    """
    n_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    # The rollup adds the grand total, which sorts first.
    counts = df.select(_key_hash(keys).alias("_busy_key")).rollup("_busy_key").count()
    top_keys, metrics = materialize_with_metrics(
        counts.orderBy(F.desc("count")).limit(n_buckets + 1), n_rows=F.max("count")
    )
    buckets_per_key = F.ceil(
        F.col("count") / (metrics["n_rows"] or 1) * n_buckets
    ).cast("int")
    return top_keys.select("_busy_key", buckets_per_key.alias("_pieces"))


def _with_salt(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame, salt: Column
) -> DataFrame:
    joined = df.join(
        F.broadcast(skewed_keys), _key_hash(keys) == F.col("_busy_key"), "left"
    )
    joined = joined.withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))
    return joined.withColumn("_salt", salt).drop("_busy_key", "_pieces")


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*[column(key).cast("string") for key in keys])
