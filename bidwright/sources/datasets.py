"""Readers for the standard input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.schema import TABLE_SCHEMAS, require_columns
from bidwright.sources import files


def dataset_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` using the schema declared in `TABLE_SCHEMAS`."""
    path = dataset_path(data_dir, table_name)
    files.require_input(spark, path, f"the table {table_name}")
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table from any path, raising on missing columns instead of reading them as nulls."""
    files.require_input(spark, path, f"the table {table_name}")
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, path)
    return df
