"""Shared input loaders for queries over a data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bidwright.operators.bids import recommend_bids
from bidwright.operators.cleaning import clean, clean_snapshots, with_value_per_click
from bidwright.operators.clipping import ClipBounds, fit_bounds
from bidwright.operators.estimates import with_latest_estimate
from bidwright.operators.impact import filter_to_planned_period
from bidwright.operators.splitting import SplitConditions, split_by_row
from bidwright.operators.whatif import project_plans
from bidwright.session import run_concurrently
from bidwright.sources.datasets import read_dataset


class PreparedRows(NamedTuple):
    """Cleaned and split data, evaluated lazily from the raw rows rather than materialized."""

    cleaned: DataFrame
    periods: SplitConditions
    bounds: ClipBounds

    @classmethod
    def of(cls, raw_df: DataFrame) -> "PreparedRows":
        """Fit the clipping bounds, compute the split boundaries and clean the raw rows."""
        usable_df = clean_snapshots(raw_df)
        bounds, split_conditions = run_concurrently(
            raw_df.sparkSession,
            [lambda: fit_bounds(usable_df), lambda: split_by_row(usable_df)],
        )
        return cls(clean(raw_df, bounds), split_conditions, bounds)

    def splits(self, *names: str) -> DataFrame:
        """Return the cleaned rows in the named splits."""
        return self.periods.select(self.cleaned, *names)


def read_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ad snapshots without cleaning them."""
    return read_dataset(spark, data_dir, "ad_snapshots")


def load_usable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned snapshots, dropping incomplete rows but leaving outliers unclipped."""
    return clean_snapshots(read_raw_snapshots(spark, data_dir))


def load_prepared_snapshots(spark: SparkSession, data_dir: str) -> PreparedRows:
    """Load, clean and split the snapshots for training."""
    return PreparedRows.of(read_raw_snapshots(spark, data_dir))


def load_snapshots_with_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usable snapshots with their actual value per click and latest external estimate."""
    estimates_df = read_dataset(spark, data_dir, "vpc_estimates")
    return with_latest_estimate(
        with_value_per_click(load_usable_snapshots(spark, data_dir)), estimates_df
    )


def load_recommendation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all usable snapshots and apply the bid policy."""
    return recommend_bids(load_snapshots_with_estimates(spark, data_dir))


def load_projected_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual bid plans and project them under the optimistic scenario."""
    return project_plans(read_dataset(spark, data_dir, "bid_plans"))


def load_planned_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usable snapshots for the date range covered by the bid plans."""
    plans_df = read_dataset(spark, data_dir, "bid_plans")
    return filter_to_planned_period(load_usable_snapshots(spark, data_dir), plans_df)
