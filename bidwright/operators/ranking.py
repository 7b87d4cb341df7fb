"""Row numbers, cumulative sums and top-N queries that avoid sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwright.session import get_max_group_rows, get_shuffle_partitions
from bidwright.sources.scratch import materialize, materialize_with_metrics

Ordering = Sequence[Column | str]

# `monotonically_increasing_id` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def get_top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Ordering,
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only a few
    rows per task (for limits up to `spark.sql.optimizer.windowGroupLimitThreshold`).
    """
    if not by:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def get_first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group."""
    return get_top_n_per_group(df, by, order_by, 1, "_place").drop("_place")


def with_global_row_number(
    df: DataFrame, order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based global row number with a single shuffle. `order_by` must have no ties.

    The data is range-partitioned and sorted. A row's number is its position in its partition plus
    the row counts of all preceding partitions.
    """
    partitioned_df = materialize(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(
            "_position", F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )
    return (
        _with_partition_offsets(partitioned_df, [], F.lit(1))
        .withColumn(output_col, F.col("_carry") + F.col("_position") + 1)
        .drop("_range", "_position", "_carry")
    )


def with_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Ordering,
    output_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. See `with_cumulative_sum` for the arguments."""
    return with_cumulative_sum(df, by, order_by, F.lit(1), output_col, max_group_size)


def rank_totals(
    totals_df: DataFrame, by: Sequence[str], order_by: Ordering, output_col: str
) -> DataFrame:
    """Add an `int` rank to a per-segment report of any size, using `with_group_row_number`."""
    return with_group_row_number(totals_df, by, order_by, output_col).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def with_cumulative_sum(
    df: DataFrame,
    by: Sequence[str],
    order_by: Ordering,
    value: Column,
    output_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of `value` per group. `order_by` must have no ties.

    Uses a plain window if every group fits in one task. Otherwise the data is range-partitioned
    regardless of group boundaries, and each sum is offset by its total in preceding partitions.
    `max_group_size` is an upper bound on the rows per group; it is computed if omitted.
    """
    row_limit = get_max_group_rows(df.sparkSession)
    if max_group_size is None:
        df, metrics = materialize_with_metrics(df, n_rows=F.count(F.lit(1)))
        max_group_size = metrics["n_rows"]
        if by and max_group_size > row_limit:
            max_group_size = df.groupBy(*by).count().agg(F.max("count")).first()[0]

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    if max_group_size <= row_limit:
        return df.withColumn(output_col, cumulative_sum(*by))
    partitioned_df = materialize(_range_partition(df, [*by, *order_by]))
    return (
        _with_partition_offsets(partitioned_df, by, value)
        # Use one task per range. Hash partitioning would send several ranges to the same task.
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumn(output_col, F.col("_carry") + cumulative_sum("_range", *by))
        .drop("_range", "_carry")
    )


def _range_partition(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Range-partition `df`. Boundaries are sampled, so materialize the result before reusing it."""
    return df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())


def _with_partition_offsets(
    partitioned_df: DataFrame, by: Sequence[str], value: Column
) -> DataFrame:
    """Add `_carry`, the sum of `value` for the row's group in preceding partitions.

    Only a partition's first group can start in an earlier partition, so the broadcast table has at
    most one row per partition.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = F.struct("_range", *by)
    offsets_df = (
        partitioned_df.groupBy("_range", *by)
        .agg(F.sum(value).alias("_weight"))
        .select(
            join_key.alias("_piece"),
            F.sum("_weight").over(preceding_window).alias("_carry"),
        )
        .filter(F.col("_carry").isNotNull())
    )
    joined_df = partitioned_df.join(
        F.broadcast(offsets_df), join_key == F.col("_piece"), "left"
    )
    return joined_df.withColumn("_carry", F.coalesce("_carry", F.lit(0))).drop("_piece")
