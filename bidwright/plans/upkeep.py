"""Incremental table maintenance for restated snapshots and reissued predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.operators import restatements
from bidwright.operators.bids import recommend_bids
from bidwright.operators.lookup import IdFilter
from bidwright.sources.ranged import RangePartitionedTable, upsert_rows
from bidwright.sources.scratch import materialize, scratch_scope
from bidwright.sources.versioned import VersionedTable


def get_snapshot_table(spark: SparkSession, path: str) -> RangePartitionedTable:
    """Return the raw snapshot table: one row per `row_id`, with its last applied update version."""
    return RangePartitionedTable(spark, path, "row_id")


def get_daily_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of totals by date and market. Upserts replace all rows for a date."""
    return VersionedTable(spark, path, ["date"])


def get_recommendation_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the recommendation table, which has one version per run."""
    return VersionedTable(spark, path, ["row_id"])


def initialize_snapshots(table: RangePartitionedTable, snapshots_df: DataFrame) -> None:
    """Initialize the raw snapshot table from a full load."""
    table.replace(restatements.with_initial_version(snapshots_df))


def upsert_snapshots(table: RangePartitionedTable, updates_df: DataFrame) -> None:
    """Upsert a batch of updates, rewriting only the affected ID ranges.

    An older version never overwrites a newer one, so out-of-order and replayed batches are safe.
    """

    def merge_updates(existing_df: DataFrame | None) -> DataFrame:
        existing_df = existing_df or restatements.with_initial_version(
            updates_df
        ).limit(0)
        newer_df = materialize(
            restatements.filter_newer_versions(updates_df, existing_df)
        )
        return upsert_rows(existing_df, newer_df, newer_df, "row_id")

    with scratch_scope(table.spark):
        table.merge(updates_df, merge_updates)


def initialize_daily_totals(table: VersionedTable, snapshots_df: DataFrame) -> None:
    """Initialize the daily totals table from a full load."""
    totals_df = restatements.aggregate_daily_market_totals(snapshots_df)
    table.replace(totals_df.withColumn("refreshed", F.lit(False)))


def refresh_daily_totals(
    table: VersionedTable, snapshots_df: DataFrame, updates_df: DataFrame
) -> None:
    """Recompute totals for both the original and current dates of updated rows.

    `updates_df` must contain all updates since the full load. Recomputing instead of applying
    deltas keeps the refresh idempotent and avoids accumulating rounding errors. Other dates are
    left unchanged.
    """
    input_cols = restatements.DAILY_TOTAL_INPUTS
    with scratch_scope(table.spark):
        versions_df = updates_df.select(*input_cols, *restatements.VERSION_COLUMNS)
        current_df = materialize(
            restatements.current_versions(versions_df).select(*input_cols)
        )
        replaced_df = IdFilter.of(current_df, "row_id").apply(snapshots_df)
        affected_dates_df = materialize(
            restatements.get_affected_dates(replaced_df, current_df)
        )
        # Inline the dates as literals so predicate pushdown can skip the rest of the history.
        date_rows = affected_dates_df.select(F.col("date").cast("string")).collect()
        date_literals = ", ".join(f"date'{day}'" for (day,) in date_rows) or "null"
        affected_snapshots_df = snapshots_df.filter(
            f"date in ({date_literals})"
        ).select(*input_cols)
        merged_df = affected_snapshots_df.join(
            current_df, "row_id", "left_anti"
        ).unionByName(current_df)
        totals_df = restatements.aggregate_daily_market_totals(merged_df).withColumn(
            "refreshed", F.lit(True)
        )
        table.upsert(totals_df, cleared=affected_dates_df)


def write_recommendation_version(table: VersionedTable, scored_df: DataFrame) -> int:
    """Write bid recommendations for `scored_df` as a new version and return the version number.

    Each version stores only the bid decision and its campaign. The remaining snapshot columns do
    not change between runs and can be joined back on `row_id`.
    """
    decision_cols = (
        "value_per_click_pred",
        "bid_old",
        "ratio_capped",
        "bid_new",
        "change_pct",
    )
    return table.replace(
        recommend_bids(scored_df).select("row_id", "campaign", *decision_cols)
    )
