"""Queries that apply snapshot restatements and reissued predictions to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.operators.bids import diff_bid_versions
from bidwright.operators.cleaning import with_value_per_click
from bidwright.operators.estimates import with_first_estimate, with_latest_estimate
from bidwright.plans import upkeep
from bidwright.queries.inputs import read_raw_snapshots, load_usable_snapshots
from bidwright.schema import SNAPSHOT_COLUMNS
from bidwright.sources.datasets import read_dataset
from bidwright.sources.scratch import new_shared_path
from bidwright.streaming.replay import arrival_order, split_into_deliveries


def merge_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the raw snapshot table in batches and return the result.

    The most recently reported version replaces the whole row, even if it sets a column to null.
    """
    table = upkeep.get_snapshot_table(spark, new_shared_path(spark, "snapshots"))
    upkeep.initialize_snapshots(table, read_raw_snapshots(spark, data_dir))
    updates_df = read_dataset(spark, data_dir, "snapshot_updates")
    for batch_df in split_into_deliveries(
        updates_df, arrival_order("snapshot_updates")
    ):
        upkeep.upsert_snapshots(table, batch_df)
    return table.read().select("row_id", "action", "update_id", *SNAPSHOT_COLUMNS)


def refresh_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per market after recomputing the dates affected by updates.

    If a restatement changes a row's date, both the old and the new date are recomputed.
    """
    table = upkeep.get_daily_totals_table(spark, new_shared_path(spark, "daily_totals"))
    snapshots_df = read_raw_snapshots(spark, data_dir)
    upkeep.initialize_daily_totals(table, snapshots_df)
    upkeep.refresh_daily_totals(
        table, snapshots_df, read_dataset(spark, data_dir, "snapshot_updates")
    )
    return table.read()


def recommendation_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write table versions from the first and latest predictions and return the changed bids."""
    table = upkeep.get_recommendation_table(
        spark, new_shared_path(spark, "recommendations")
    )
    snapshots_df = with_value_per_click(load_usable_snapshots(spark, data_dir))
    estimates_df = read_dataset(spark, data_dir, "vpc_estimates")
    old_version = upkeep.write_recommendation_version(
        table, with_first_estimate(snapshots_df, estimates_df)
    )
    new_version = upkeep.write_recommendation_version(
        table, with_latest_estimate(snapshots_df, estimates_df)
    )
    return diff_bid_versions(table.read(old_version), table.read(new_version))
