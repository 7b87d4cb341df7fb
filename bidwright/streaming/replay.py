"""Backfill a streaming job from stored tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidwright.streaming.feeds import read_feed

DEFAULT_N_DELIVERIES = 3


def arrival_order(table: str) -> Column:
    """Return an integer sort key that simulates a plausible arrival order for the table's rows."""
    if table == "export_lines":
        return F.xxhash64("file_name")
    id_cols = {
        "snapshot_updates": "update_id",
        "vpc_estimates": "estimate_id",
        "bid_plans": "plan_id",
    }
    return F.col(id_cols[table])


def split_into_deliveries(
    df: DataFrame, sort_key: Column, n_deliveries: int = DEFAULT_N_DELIVERIES
) -> list[DataFrame]:
    """Split `df` into contiguous ranges of `sort_key`, which must be a non-null integer."""
    min_key, max_key = (
        bound or 0 for bound in df.agg(F.min(sort_key), F.max(sort_key)).first()
    )
    span = max_key - min_key + 1
    bounds = [min_key + span * idx // n_deliveries for idx in range(n_deliveries + 1)]
    return [
        df.filter(sort_key.between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
    ]


def replay(
    tables: Mapping[str, DataFrame],
    start_job: Callable[..., StreamingQuery],
    landing_dir: str,
    n_deliveries: int = DEFAULT_N_DELIVERIES,
) -> None:
    """Write the tables to `landing_dir` in chunks, resuming the job from its checkpoint after each.

    `start_job` receives one stream per table and must terminate once it has caught up.
    """
    chunks = {
        name: split_into_deliveries(df, arrival_order(name), n_deliveries)
        for name, df in tables.items()
    }
    for idx in range(n_deliveries):
        streams = []
        for name, df in tables.items():
            chunks[name][idx].write.mode("append").parquet(f"{landing_dir}/{name}")
            streams.append(read_feed(df.sparkSession, f"{landing_dir}/{name}", name))
        start_job(*streams).awaitTermination()
