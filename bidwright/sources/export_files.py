"""Read CSV export files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidwright.errors import MissingInputError
from bidwright.operators.lookup import Lookup
from bidwright.sources import files
from bidwright.sources.scratch import materialize


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or all files under a directory, as (file_name, line_no, line_text)."""
    files.require_input(spark, path, "the CSV exports")
    if files.find_data_file(spark, path) is None:
        raise MissingInputError(f"Cannot find any CSV export in {path}")
    return add_line_numbers(
        add_file_metadata(spark.read.text(path, recursiveFileLookup=True), path)
    )


def add_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    """Add the source file name and block offset to each row of a batch or streaming text scan.

    File names are relative to `path`, so files in different subdirectories do not collide.
    """
    root = (
        files.resolve_path(text_df.sparkSession, path)[1].toUri().getPath().rstrip("/")
        + "/"
    )
    encoded_path = F.parse_url(F.col("_metadata.file_path"), F.lit("PATH"))
    full_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.nullif(F.substr(full_path, F.lit(len(root) + 1)), F.lit(""))
    return text_df.select(
        F.coalesce(relative_path, F.substring_index(full_path, "/", -1)).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file, even when a file is split across tasks.

    Each task reads a block's lines in order and assigns them consecutive IDs. The line number is
    the position within the block plus the number of lines in the file's preceding blocks.
    """
    lines_df = materialize(df.withColumn("id", F.monotonically_increasing_id()))
    block_keys = ["file_name", "block_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("n_lines"), F.max("id").alias("last_id"))
        .select(*block_keys, (cumulative_lines - F.col("last_id")).alias("shift"))
    )
    return (
        Lookup.of(offsets_df, block_keys)
        .join(lines_df)
        .select(
            "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line_text"
        )
    )
