"""Historical campaign performance queries."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.operators import performance
from bidwright.queries.inputs import load_usable_snapshots
from bidwright.sources.scratch import new_shared_path
from bidwright.sources.tables import read_table, write_csv


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals and marketing ratios and write them as CSV, sorted by date."""
    path = new_shared_path(spark, "daily_aggregates")
    write_csv(
        performance.daily_aggregates(load_usable_snapshots(spark, data_dir)).orderBy(
            "date"
        ),
        path,
    )
    return read_table(spark, path)


def performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and ratios by market, channel and device, including all subtotals."""
    return performance.build_performance_cube(load_usable_snapshots(spark, data_dir))


def seasonal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance by channel, shopping season and weekend flag.

    Seasons are derived from the calendar month. A `revenue_index` of 1 equals the channel's
    average daily revenue.
    """
    return performance.compute_seasonal_performance(
        load_usable_snapshots(spark, data_dir)
    )


def campaign_rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals, rolling averages and cumulative revenue per campaign."""
    return performance.compute_campaign_trends(load_usable_snapshots(spark, data_dir))


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's monthly performance with its CPA and ROAS targets."""
    return performance.compute_target_attainment(load_usable_snapshots(spark, data_dir))


def experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare value per click between treatment and control, by market and channel.

    A difference within about two standard errors may be due to chance.
    """
    return performance.compare_experiment_groups(load_usable_snapshots(spark, data_dir))


def observed_click_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate click elasticity from historical bids to validate the scenario assumptions.

    Only within-placement variation is used, so differences in placement size do not confound the
    bid effect.
    """
    return performance.estimate_click_elasticity(load_usable_snapshots(spark, data_dir))
