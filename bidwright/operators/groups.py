"""Isolate skewed groups that are too large for a single task.

Most groups are small, and a single shuffle on the grouping key is the cheapest way to process
them. Only the few large groups need to be distributed across multiple tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.functions.numeric import total
from bidwright.operators.lookup import Lookup, estimate_row_bytes
from bidwright.sources.scratch import materialize_with_metrics


class GroupsBySize(NamedTuple):
    """Rows split into small and large groups, with an upper bound on group size."""

    small: DataFrame
    large: DataFrame | None
    largest: int


def split_by_group_size(df: DataFrame, by: Sequence[str], limit: int) -> GroupsBySize:
    """Separate groups with more than `limit` rows from the rest. Null keys form one group."""
    group_sizes = df.groupBy(*by).count().filter(F.col("count") > limit)
    group_sizes, metrics = materialize_with_metrics(
        group_sizes,
        n_bytes=total(estimate_row_bytes(group_sizes)),
        largest=F.max("count"),
    )
    if metrics["largest"] is None:
        return GroupsBySize(df, None, limit)
    large_keys = Lookup(group_sizes.select(*by), by, metrics["n_bytes"])
    return GroupsBySize(
        large_keys.join(df, "left_anti"),
        large_keys.join(df, "left_semi"),
        metrics["largest"],
    )
