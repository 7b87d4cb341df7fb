"""Audits of the raw snapshots and of the outside predictions."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.model.evaluation import write_metrics
from bidwright.operators import audit, estimates
from bidwright.operators.splitting import filter_by_split, split_by_row
from bidwright.queries.inputs import (
    load_snapshots_with_estimates,
    read_raw_snapshots,
    load_usable_snapshots,
)
from bidwright.sources.datasets import read_dataset
from bidwright.sources.scratch import materialize, new_shared_path


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing values and summary statistics of every raw column."""
    return audit.profile_columns(read_raw_snapshots(spark, data_dir).drop("row_id"))


def approx_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for each raw column."""
    return audit.profile_columns_approx(
        read_raw_snapshots(spark, data_dir).drop("row_id")
    )


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, dropped and retained raw rows, and the resulting size of each split."""
    return audit.compute_cleaning_counts(read_raw_snapshots(spark, data_dir))


def repeated_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate snapshots for the same placement and date, which would double-count spend.

    `figures_differ` distinguishes corrections from exact duplicates; `surplus_cost` is the
    overcounted spend.
    """
    return audit.summarize_duplicate_snapshots(read_raw_snapshots(spark, data_dir))


def estimate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched snapshots and predictions, with the reason for each.

    An inner join would silently drop these rows.
    """
    estimates_df = read_dataset(spark, data_dir, "vpc_estimates")
    return estimates.find_coverage_issues(
        read_raw_snapshots(spark, data_dir), estimates_df
    )


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and R-squared of external predictions by split and write the validation metrics."""
    periods = split_by_row(load_usable_snapshots(spark, data_dir))
    scored_df = periods.assign(load_snapshots_with_estimates(spark, data_dir))
    metrics_df = materialize(estimates.compute_accuracy_by_split(scored_df))
    validation_metrics = filter_by_split(metrics_df, "valid").first()
    write_metrics(
        spark,
        f"{new_shared_path(spark, 'estimates')}/metrics.json",
        validation_metrics.mae,
        validation_metrics.r2,
    )
    return metrics_df


def estimate_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and bias of the external predictions by market, channel, device and campaign."""
    return estimates.compute_error_by_segment(
        load_snapshots_with_estimates(spark, data_dir)
    )


def estimate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual value per click for each decile of the external predictions."""
    return estimates.compute_calibration(load_snapshots_with_estimates(spark, data_dir))
