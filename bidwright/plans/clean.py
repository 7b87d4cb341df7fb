"""Stage one: from raw snapshots to the stored cleaned table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.errors import MissingInputError
from bidwright.functions import fields
from bidwright.operators.audit import compute_cleaning_counts
from bidwright.operators.cleaning import (
    CLEANING_INPUTS,
    clean,
    is_complete,
    clean_snapshots,
)
from bidwright.operators.clipping import ClipBounds, fit_bounds
from bidwright.operators.exports import with_row_ids
from bidwright.operators.row_ids import find_id_violation, mark_synthetic_id
from bidwright.plans.load import read_raw
from bidwright.schema import require_columns
from bidwright.session import run_concurrently
from bidwright.sources import files
from bidwright.sources.scratch import scratch_scope
from bidwright.sources.tables import write_table

log = logging.getLogger(__name__)


class CleaningReport(NamedTuple):
    """Cleaning statistics. `n_repaired` counts loaded rows with more clicks than impressions."""

    n_loaded: int
    n_repaired: int
    n_kept: int
    bounds: ClipBounds


def clean_stage(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    file_format: str = "csv",
) -> CleaningReport:
    """Clean the raw snapshots at `raw_path` (see `read_raw`) and store the result.

    Rejected CSV lines go to `quarantine_path`, by default `<output_path>_quarantine`. With
    "parquet" as `file_format`, later stages read only the columns and dates that they need.
    """
    files.require_disjoint_paths(spark, raw_path, output_path)
    with scratch_scope(spark):
        raw_df = read_raw(
            spark, raw_path, quarantine_path or f"{output_path.rstrip('/')}_quarantine"
        )
        return clean_and_write(raw_df, output_path, file_format)


def clean_and_write(
    raw_df: DataFrame, output_path: str, file_format: str = "csv"
) -> CleaningReport:
    """Clean and write `raw_df`. Later stages require a `row_id`, so one is generated if missing."""
    require_columns(raw_df, CLEANING_INPUTS, "the raw snapshots")
    raw_df = raw_df.withColumn("date", F.col("date").try_cast("date"))
    counts, bounds = run_concurrently(
        raw_df.sparkSession,
        [
            compute_cleaning_counts(raw_df).first,
            lambda: fit_bounds(clean_snapshots(raw_df)),
        ],
    )
    write_table(
        clean(_ensure_row_ids(raw_df), bounds),
        output_path,
        file_format,
        n_rows=counts.n_kept,
    )
    report = CleaningReport(
        counts.n_loaded, counts.n_clicks_over, counts.n_kept, bounds
    )
    log.info("Loaded %d rows, repaired %d, kept %d", *report[:3])
    return report


def write_bounds(spark: SparkSession, path: str, bounds: ClipBounds) -> None:
    """Write clipping bounds as JSON, so that new data can be preprocessed like the training data."""
    files.write_json(spark, path, dict(bounds))


def read_bounds(spark: SparkSession, path: str) -> ClipBounds:
    """Read the clipping bounds written by `write_bounds`."""
    bounds = files.read_json(spark, path)
    if bounds is None:
        raise MissingInputError(f"Cannot find the clipping bounds at {path}")
    return bounds


def _ensure_row_ids(raw_df: DataFrame) -> DataFrame:
    """Add `row_id` if missing, using `source_row_id` if every complete row has a unique integer.

    Otherwise IDs are generated in input order and become stable once the result is written.
    """
    if "row_id" in raw_df.columns:
        return raw_df
    if "source_row_id" in raw_df.columns:
        id_string = F.col("source_row_id").cast("string")
        source_id = F.when(
            fields.is_integer(id_string), id_string.try_cast("bigint")
        ).alias("row_id")
        if (
            violation := find_id_violation(raw_df.filter(is_complete()), source_id)
        ) is None:
            return raw_df.select(source_id, "*").drop("source_row_id")
        log.warning("Numbering the rows anew, since %s", violation)
    if {"file_name", "line_no"} <= set(raw_df.columns):
        return with_row_ids(raw_df)
    return raw_df.select(mark_synthetic_id(F.monotonically_increasing_id()), "*")
