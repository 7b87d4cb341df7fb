"""Working space in the cluster's shared folder, `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive any executor,
and later steps read only the columns they need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bidwright.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and default MLlib's checkpoints to it."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="bidwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{get_shared_dir(spark)}/bidwright/{name}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory, deleted on `scratch_scope` exit or, if unscoped, on application exit."""
    path = new_shared_path(spark, "scratch")
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch directory once and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = create_scratch_dir(spark)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    if not metrics:
        return materialize(rows), {}
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`. Unlike `materialize`, this preserves partitioning and ordering."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scoped_dirs:
            file_system, hadoop_path = files.resolve_path(spark, path)
            file_system.delete(hadoop_path, True)
