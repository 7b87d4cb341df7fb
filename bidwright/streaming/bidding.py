"""Streaming jobs that recommend bids for incoming snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidwright.functions.marketing import rounded_value_per_click
from bidwright.model.boosting import ValueModel
from bidwright.operators.bids import apply_policy
from bidwright.operators.cleaning import clean, is_complete, clean_snapshots
from bidwright.operators.restatements import VERSION_COLUMNS
from bidwright.plans.clean import read_bounds
from bidwright.schema import BID_COLUMNS, REQUIRED_COLUMNS
from bidwright.sources.ranged import RangePartitionedTable, upsert_rows
from bidwright.sources.versioned import AppendOnlyTable
from bidwright.streaming.feeds import MessageDeduplicator, start_job, start_stateful_job


class EstimateBidder:
    """Joins snapshots with external predictions and maintains one current bid per snapshot.

    A stream-stream join would emit every combination of version and estimate. Instead, the streams
    are unioned into one aggregation whose state holds only the latest of each per `row_id`. This
    tolerates any arrival order and duplicates, and pre-aggregates restatements before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.recommendations = RangePartitionedTable(
            spark, f"{folder}/recommendations", "row_id"
        )

    def start(
        self,
        updates_df: DataFrame,
        estimates_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on the snapshot update and estimate streams."""
        snapshot = F.struct(
            *VERSION_COLUMNS, *REQUIRED_COLUMNS, "revenue", *BID_COLUMNS
        )
        estimate = F.struct("estimate_id", "value_per_click_pred")
        messages_df = updates_df.select(
            "row_id", snapshot.alias("snapshot")
        ).unionByName(
            estimates_df.select("row_id", estimate.alias("estimate")),
            allowMissingColumns=True,
        )
        matched_df = (
            messages_df.groupBy("row_id")
            .agg(
                F.max("snapshot").alias("snapshot"), F.max("estimate").alias("estimate")
            )
            .filter(F.col("snapshot").isNotNull() & F.col("estimate").isNotNull())
            .select("row_id", "snapshot.*", "estimate.*")
        )
        return start_stateful_job(matched_df, self.handle_batch, self.folder, interval)

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert bids for the changed rows and delete bids whose snapshot is now incomplete."""
        prepared_df = clean_snapshots(batch_df).withColumn(
            "value_per_click_current", rounded_value_per_click()
        )
        output_cols = (
            "update_id",
            "estimate_id",
            "bid_old",
            "ratio_capped",
            "bid_new",
            "change_pct",
        )
        bids_df = apply_policy(prepared_df).select("row_id", *output_cols)
        self.recommendations.merge(
            batch_df, lambda df: upsert_rows(df, batch_df, bids_df, "row_id"), batch_id
        )


class ModelBidder:
    """Scores each complete message once with a saved model and writes its capped bid."""

    def __init__(
        self, spark: SparkSession, folder: str, model_dir: str, bounds_path: str
    ):
        self.folder = folder
        self.model = ValueModel.load(spark, model_dir)
        self.bounds = read_bounds(spark, bounds_path)
        self.seen = MessageDeduplicator(spark, folder)
        self.recommendations = AppendOnlyTable(spark, f"{folder}/recommendations")

    def start(
        self, updates_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of snapshot updates."""
        return start_job(
            updates_df.filter(is_complete()), self.handle_batch, self.folder, interval
        )

    def handle_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply the training preprocessing to new messages, score them and append their bids."""
        deduped_df = self.seen.first_deliveries(updates_df, batch_id)
        scored_df = self.model.predict(clean(deduped_df, self.bounds)).select(
            "update_id",
            "row_id",
            F.col("value_per_click").alias("value_per_click_current"),
            "value_per_click_pred",
            *BID_COLUMNS,
        )
        self.recommendations.append(apply_policy(scored_df), batch_id)
