"""Stage two: from the cleaned table to stored features and labels for train, valid and test.

The six sets lie at `<folder>/{features,labels}/split={train,valid,test}`, so reading one split
touches only its own files.
"""

import logging
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from bidwright.errors import MissingInputError
from bidwright.functions.marketing import RATIO_FEATURES
from bidwright.model.roles import ALWAYS_CATEGORICAL
from bidwright.plans.working import CleanedTable, opened
from bidwright.schema import LABEL_COLUMNS, NUMERIC_COLUMNS, SPLITS
from bidwright.sources import files
from bidwright.sources.tables import is_committed, read_table, write_table

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (
    "row_id",
    "date",
    *ALWAYS_CATEGORICAL,
    *NUMERIC_COLUMNS,
    *RATIO_FEATURES,
    "dow",
    "is_weekend",
    "month",
)
FEATURES, LABELS = "features", "labels"
# Commit marker, written last. Without it, features and labels could come from different runs.
_SIZES_FILE = "sizes.json"


def split_stage(
    spark: SparkSession,
    cleaned: str | CleanedTable,
    output_folder: str,
    parquet_options: Mapping[str, str] | None = None,
    on_stored: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Split the cleaned table 70/15/15 in time order, store it and return each split's size.

    If the Parquet write fails, all sets are stored as CSV, which `read_splits` loads just the
    same. `on_stored` is told the path of each table as soon as it is stored.
    """
    with opened(spark, cleaned) as cleaned:
        cleaned.require(*REQUIRED_COLUMNS)
        for name in (FEATURES, LABELS):
            files.require_disjoint_paths(spark, cleaned.path, f"{output_folder}/{name}")
        files.write_json(spark, f"{output_folder}/{_SIZES_FILE}", None)
        splits_df = cleaned.periods.assign(cleaned.rows)
        tables = {
            FEATURES: splits_df.drop("date", *LABEL_COLUMNS),
            LABELS: splits_df.select("row_id", *LABEL_COLUMNS, "split"),
        }

        def write_splits(file_format: str, options: Mapping[str, str] | None) -> None:
            for name, df in tables.items():
                path = f"{output_folder}/{name}"
                write_table(
                    df, path, file_format, partition_by=["split"], options=options
                )
                if on_stored:
                    on_stored(path)

        try:
            write_splits("parquet", parquet_options)
        except (Py4JJavaError, PySparkException) as exc:
            log.warning("The Parquet write failed, storing the splits as CSV: %s", exc)
            write_splits("csv", None)
        row_counts = dict(tables[LABELS].groupBy("split").count().collect())

    sizes = {name: row_counts.get(name, 0) for name in SPLITS}
    files.write_json(spark, f"{output_folder}/{_SIZES_FILE}", sizes)
    log.info("Split sizes: %s", sizes)
    return sizes


def splits_are_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a single `split_stage` run committed all six datasets to `folder`."""
    table_paths = (f"{folder}/{name}" for name in (FEATURES, LABELS))
    sizes = files.read_json(spark, f"{folder}/{_SIZES_FILE}")
    return sizes is not None and all(is_committed(spark, path) for path in table_paths)


def read_features_and_labels(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the feature and label tables (Parquet or CSV), each with `row_id` and `split`."""
    if not splits_are_complete(spark, folder):
        raise MissingInputError(f"Cannot find finished splits at {folder}")
    return read_table(spark, f"{folder}/{FEATURES}"), read_table(
        spark, f"{folder}/{LABELS}"
    )


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read and join features and labels. Filtering on `split` prunes partitions on both sides."""
    features_df, labels_df = read_features_and_labels(spark, folder)
    return features_df.join(labels_df, ["row_id", "split"])
