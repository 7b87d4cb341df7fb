"""Shared Spark helpers for the operators: Arrow UDFs, scratch storage and input cleaning."""

import ctypes
import platform
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidwright.functions.columns import make_unique_column_names
from bidwright.llm.arrays import byte_view, iter_bounded_slices
from bidwright.schema import require_columns
from bidwright.sources.package import ship_package
from bidwright.sources.scratch import (
    materialize_with_metrics,
    create_scratch_dir,
    scratch_scope,
)

MEGABYTE = 1 << 20

Columns = Sequence[Sequence]

_MAX_BROADCAST_ROWS = 1_000_000
_WORKSPACE_SETTINGS = {
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Joins on hot keys rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join instead of a sort-merge join when partitions are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope a multi-step job, cleaning up its intermediate tables and shuffle files afterwards.

    Yields a function that writes a result to Parquet so it stays readable after the context exits.
    """
    results_dir = create_scratch_dir(spark)

    def save_result(df: DataFrame) -> DataFrame:
        path = f"{results_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    original_conf = {key: spark.conf.get(key) for key in _WORKSPACE_SETTINGS}
    try:
        for key, value in _WORKSPACE_SETTINGS.items():
            spark.conf.set(key, value)
        with scratch_scope(spark):
            yield save_result
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize_for_join(ids: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a narrow table of integers and return it with a join hint and its row count.

    Small tables are broadcast to avoid shuffling the texts. Larger ones use a sort-merge join.
    """
    ids, metrics = materialize_with_metrics(ids, n_rows=F.count("*"))
    n_rows = metrics["n_rows"]
    return (
        F.broadcast(ids) if n_rows <= _MAX_BROADCAST_ROWS else ids.hint("merge")
    ), n_rows


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name based on `base_name` that does not collide with any column of `df`."""
    return make_unique_column_names([base_name], df.columns)[base_name]


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `order_cols` for each id.

    Ids are nearly always unique, so check for duplicates first to avoid shuffling full rows.
    """
    require_columns(df, [id_col, *order_cols], "the input")
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().agg(F.max("count")).first()[0] in (None, 1):
        return df
    rank_col = unique_column_name(df, "place")
    window = Window.partitionBy(id_col).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text`, deduplicated by id."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields lists of columns instead of record batches."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_freed_memory()

    return df.mapInArrow(map_partition, schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run cogrouped `applyInArrow` on keys present on both sides. Group sizes must be bounded."""
    ship_package(left.session)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def map_cogroup(left_table, right_table):
        batches = (
            [_to_record_batch(func(left_table, right_table), arrow_schema)]
            if len(left_table) and len(right_table)
            else []
        )
        return pa.Table.from_batches(batches, arrow_schema)

    return left.cogroup(right).applyInArrow(map_cogroup, schema)


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the columns that `func` computes from `text`, processing `slice_bytes` at a time.

    All rows are preserved. The new columns replace existing columns with the same name.
    """
    require_columns(docs, ["text"], "the documents")
    ship_package(docs.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            _to_record_batch(func(texts[row_slice]), arrow_schema).to_struct_array()
            for texts in batches
            for row_slice in iter_bounded_slices(byte_view(texts)[1], slice_bytes)
        )
        _release_freed_memory()

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for each filter on its result.
    udf_result = F.arrow_udf(compute_columns, schema).asNondeterministic()(
        sanitized_text()
    )
    struct_col = unique_column_name(docs, "derived")
    fields = {field: F.col(struct_col)[field] for field in arrow_schema.names}
    return docs.withColumn(struct_col, udf_result).withColumns(fields).drop(struct_col)


def _release_freed_memory() -> None:
    """Return freed memory to the OS.

    Python workers are reused across tasks, and Arrow and glibc would each retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
