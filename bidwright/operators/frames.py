"""Helpers for creating, collecting and repartitioning small DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from bidwright.errors import TooManyValuesError
from bidwright.functions.columns import explode_records


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals in the JVM, so no Python worker is needed."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising an error instead of truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyValuesError(f"There are more than {limit} {description}")
    return rows


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, to parallelize costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
