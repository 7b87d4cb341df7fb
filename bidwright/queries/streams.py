"""Queries that backfill the streaming jobs from a data directory.

Each query replays its input tables in several batches, restarts the job between batches, and
returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from bidwright.model.boosting import TrainingSet
from bidwright.operators.clipping import fit_bounds
from bidwright.plans.clean import write_bounds
from bidwright.queries.inputs import load_prepared_snapshots, load_usable_snapshots
from bidwright.sources.datasets import read_dataset
from bidwright.sources.scratch import new_shared_path, create_scratch_dir, scratch_scope
from bidwright.streaming.bidding import EstimateBidder, ModelBidder
from bidwright.streaming.intake import ExportIngestor, QualityMonitor, UpdateCleaner
from bidwright.streaming.replay import replay
from bidwright.streaming.totals import DailyTotals, PlanLift


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export files as a stream and return the per-file ingestion ledger."""
    job = ExportIngestor(spark, new_shared_path(spark, "export_intake"))
    _backfill(job, spark, data_dir, "export_lines")
    return job.ledger.read()


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each complete update message and clip it to bounds fitted on historical data.

    Redelivered messages are deduplicated, but every version of a snapshot is kept.
    """
    bounds = fit_bounds(load_usable_snapshots(spark, data_dir))
    job = UpdateCleaner(spark, new_shared_path(spark, "update_cleaner"), bounds)
    _backfill(job, spark, data_dir, "snapshot_updates")
    return job.cleaned.read().drop("reported_at")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest version of each updated snapshot by date and market."""
    job = DailyTotals(spark, new_shared_path(spark, "daily_totals"))
    _backfill(job, spark, data_dir, "snapshot_updates")
    return job.report()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid click counts, incomplete rows and late arrivals per report day."""
    job = QualityMonitor(spark, new_shared_path(spark, "quality_monitor"))
    _backfill(job, spark, data_dir, "snapshot_updates")
    return job.counts.read()


def stream_bid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bid for each updated snapshot that has a prediction.

    A newer message on either stream updates the bid; `update_id` and `estimate_id` track lineage.
    """
    job = EstimateBidder(spark, new_shared_path(spark, "estimate_bidder"))
    _backfill(job, spark, data_dir, "snapshot_updates", "vpc_estimates")
    return job.recommendations.read()


def stream_plan_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected spend and revenue lift by market and channel across all bid plans."""
    job = PlanLift(spark, new_shared_path(spark, "plan_lift"))
    _backfill(job, spark, data_dir, "bid_plans")
    return job.totals.read()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical data and return a capped bid for each complete update message."""
    job_dir = new_shared_path(spark, "model_bidder")
    model_dir = f"{job_dir}/model"
    bounds_path = f"{job_dir}/clip_bounds.json"
    snapshots = load_prepared_snapshots(spark, data_dir)
    TrainingSet.of(snapshots.splits("train")).fit().save(model_dir)
    write_bounds(spark, bounds_path, snapshots.bounds)

    job = ModelBidder(spark, job_dir, model_dir, bounds_path)
    _backfill(job, spark, data_dir, "snapshot_updates")
    return job.recommendations.read().drop("change_pct")


def _backfill(job, spark: SparkSession, data_dir: str, *table_names: str) -> None:
    tables = {name: read_dataset(spark, data_dir, name) for name in table_names}
    with scratch_scope(spark):
        replay(tables, job.start, create_scratch_dir(spark))
