"""Streaming jobs that incrementally maintain aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidwright.functions.numeric import floored_ratio
from bidwright.operators import restatements
from bidwright.operators.impact import aggregate_plan_totals
from bidwright.operators.whatif import OPTIMISTIC, Scenario, project_plans
from bidwright.sources.ranged import RangePartitionedTable, upsert_rows
from bidwright.sources.scratch import materialize
from bidwright.sources.versioned import VersionedTable
from bidwright.streaming.feeds import start_job, start_stateful_job


class DailyTotals:
    """Maintains `totals` per date and market over the latest version of each snapshot.

    A restatement can move a row to another date or market, or make it incomplete. The job stores
    the current `versions` so it can retract a superseded row from the totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.versions = RangePartitionedTable(spark, f"{folder}/versions", "row_id")
        self.totals = VersionedTable(spark, f"{folder}/totals", ["date", "market"])

    def start(
        self, updates_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of snapshot updates."""
        input_df = updates_df.select(
            *restatements.DAILY_TOTAL_INPUTS, *restatements.VERSION_COLUMNS
        )
        return start_job(input_df, self.handle_batch, self.folder, interval)

    def handle_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert updates newer than the stored versions and apply the delta to the totals."""

        def apply_updates(existing_df: DataFrame | None) -> DataFrame:
            totals_df = None if existing_df is None else self.totals.read(batch_id - 1)
            existing_df = existing_df or restatements.with_initial_version(
                updates_df
            ).limit(0)
            newer_df = materialize(
                restatements.filter_newer_versions(updates_df, existing_df)
            )
            retracted_df = existing_df.join(newer_df, "row_id", "left_semi")
            self.totals.replace(
                restatements.update_totals_incrementally(
                    totals_df, retracted_df, newer_df
                ),
                batch_id,
            )
            return upsert_rows(existing_df, newer_df, newer_df, "row_id")

        self.versions.merge(updates_df, apply_updates, batch_id)

    def report(self) -> DataFrame:
        """Return the current totals with return on ad spend (ROAS)."""
        aliased_cols = (
            F.col("revenue").alias("rev"),
            F.col("conversions").alias("conv"),
        )
        totals_df = self.totals.read().select(
            "date", "market", "n_rows", "cost", *aliased_cols
        )
        return totals_df.withColumn("roas", floored_ratio("rev", "cost"))


class PlanLift:
    """Tracks projected spend and revenue lift per market and channel in `totals` as plans arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, scenario: Scenario = OPTIMISTIC
    ):
        self.folder = folder
        self.scenario = scenario
        self.totals = VersionedTable(spark, f"{folder}/totals", ["market", "channel"])

    def start(self, plans_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a duplicate-free stream of plans. State holds one row per group."""
        totals_df = aggregate_plan_totals(
            project_plans(plans_df, self.scenario), self.totals.key
        ).drop("lift_abs")
        return start_stateful_job(totals_df, self.handle_batch, self.folder, interval)

    def handle_batch(self, changed_totals_df: DataFrame, batch_id: int) -> None:
        """Upsert the totals that changed in this batch."""
        self.totals.upsert(changed_totals_df, version=batch_id)
