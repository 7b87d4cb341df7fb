"""Schemas and a reader for the text tables, stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.sources import files
from bidwright.sources.datasets import dataset_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its schema from `TABLE_SCHEMAS`."""
    path = dataset_path(data_dir, name)
    files.require_input(spark, path, f"the table {name}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
