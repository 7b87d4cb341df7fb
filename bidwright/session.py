"""Spark session creation and configuration helpers."""

import contextvars
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_GROUP_ROWS_SETTING = "spark.bidwright.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Static settings that Spark reads only at startup.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates a few hundred classes, and streaming jobs need the same ones in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
# The JVM does not JIT-compile methods above this size, which wide tables can generate.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_LIMIT = str(2**31 - 1)
# Cluster and spark-submit settings take precedence over these defaults.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when partitions fit within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **_CODEGEN_SETTINGS,
}
# Streaming state grows with the number of snapshots, so keep it on disk instead of the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for these jobs, although they can run in any session.

    `settings` override all defaults. If `master` is omitted, the spark-submit value is used.
    """
    builder = SparkSession.builder.appName("bidwright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, _SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys that are not already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure_codegen_limit(spark: SparkSession) -> None:
    """Set a default codegen method size limit so the JVM can JIT-compile code for wide rows."""
    set_defaults(spark, _CODEGEN_SETTINGS)


@contextmanager
def batches_by_row_count(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, unless a byte limit is configured.

    Spark otherwise recomputes the batch size after every row, which is unnecessary for small rows.
    """
    is_limit_unset = spark.conf.get(_ARROW_BATCH_BYTES, None) is None
    if is_limit_unset:
        spark.conf.set(_ARROW_BATCH_BYTES, _NO_LIMIT)
    try:
        yield
    finally:
        if is_limit_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_num = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_num or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Small writes and tree fits spend most of their time waiting between short stages, so running
    them sequentially leaves the cluster idle. The actions inherit the caller's job group and tags.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
