"""Tests that streaming jobs converge to the batch result despite out-of-order data and crashes."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bidwright.operators.clipping import fit_bounds
from bidwright.plans.load import read_raw
from bidwright.queries import streams_sql
from bidwright.queries.inputs import load_usable_snapshots
from bidwright.sources import files
from bidwright.sources.datasets import read_dataset
from bidwright.streaming.bidding import EstimateBidder
from bidwright.streaming.feeds import read_export_feed, read_feed
from bidwright.streaming.intake import ExportIngestor, QualityMonitor, UpdateCleaner
from bidwright.streaming.totals import DailyTotals, PlanLift
from tests.support import assert_matches_sql, day, hour, table, values, write_lines


@pytest.fixture
def survive(spark, awkward_data, tmp_path, monkeypatch) -> Callable:
    """Run a job on the edge-case data in two random halves, injecting two crashes in the second.

    The first crash leaves the job's last table incomplete. The second occurs after all writes
    finish but before Spark commits the micro-batch, so the batch is replayed.
    """
    original_write_json = files.write_json

    def run_with_crashes(job, last_table, *datasets: str) -> None:
        def append_input(half: int) -> None:
            for name in datasets:
                df = read_dataset(spark, awkward_data, name)
                df = df.filter(F.floor(F.rand(seed=4) * 2) == half)
                df.write.mode("append").parquet(f"{tmp_path}/{name}")

        def run_job() -> None:
            job.start(
                *[read_feed(spark, f"{tmp_path}/{n}", n) for n in datasets]
            ).awaitTermination()

        def inject_crash(commit_table: bool) -> None:
            def write_or_fail(session, path, document):
                if commit_table or not path.startswith(last_table.path):
                    original_write_json(session, path, document)
                if path.startswith(last_table.path):
                    raise OSError("made-up outage")

            with monkeypatch.context() as patch:
                patch.setattr(files, "write_json", write_or_fail)
                with pytest.raises(StreamingQueryException, match="made-up outage"):
                    run_job()

        append_input(0)
        run_job()
        n_rows_before = last_table.read().count()
        append_input(1)
        inject_crash(commit_table=False)
        assert last_table.read().count() == n_rows_before
        inject_crash(commit_table=True)
        run_job()

    return run_with_crashes


def test_update_cleaner(spark, awkward_data, tmp_path, survive):
    job = UpdateCleaner(
        spark, f"{tmp_path}/job", fit_bounds(load_usable_snapshots(spark, awkward_data))
    )
    survive(job, job.cleaned, "snapshot_updates")
    cleaned_df = job.cleaned.read().drop("reported_at")
    assert_matches_sql(cleaned_df.toArrow(), streams_sql.CLEANED_MESSAGES, awkward_data)
    processed_ids = values(cleaned_df, "update_id") + values(
        job.quarantine.read(), "update_id"
    )
    delivered_ids = values(
        read_dataset(spark, awkward_data, "snapshot_updates"), "update_id"
    )
    assert sorted(processed_ids) == sorted(set(delivered_ids))


def test_quality_monitor(spark, awkward_data, tmp_path, survive):
    job = QualityMonitor(spark, f"{tmp_path}/job")
    survive(job, job.counts, "snapshot_updates")
    assert_matches_sql(
        job.counts.read().toArrow(), streams_sql.FEED_QUALITY, awkward_data
    )


def test_daily_totals(spark, awkward_data, tmp_path, survive):
    job = DailyTotals(spark, f"{tmp_path}/job")
    survive(job, job.totals, "snapshot_updates")
    assert_matches_sql(
        job.report().toArrow(), streams_sql.CURRENT_DAILY_TOTALS, awkward_data
    )


def test_plan_lift(spark, awkward_data, tmp_path, survive):
    job = PlanLift(spark, f"{tmp_path}/job")
    survive(job, job.totals, "bid_plans")
    assert_matches_sql(
        job.totals.read().toArrow(), streams_sql.PLAN_LIFTS, awkward_data
    )


def test_estimate_bidder(spark, awkward_data, tmp_path, survive):
    job = EstimateBidder(spark, f"{tmp_path}/job")
    survive(job, job.recommendations, "snapshot_updates", "vpc_estimates")
    assert_matches_sql(
        job.recommendations.read().toArrow(), streams_sql.CURRENT_BIDS, awkward_data
    )


def test_update_retracts_row_from_previous_total(spark, tmp_path):
    job = DailyTotals(spark, str(tmp_path))
    steps = [
        ({"reported_at": hour(1), "date": day(1)}, [(day(1), 50)]),
        ({"reported_at": hour(3), "date": day(2), "cost": 7.0}, [(day(2), 7)]),
        ({"reported_at": hour(2), "date": day(3)}, [(day(2), 7)]),
        ({"reported_at": hour(4), "date": day(2), "device": None}, []),
    ]
    for batch_id, (update, expected_totals) in enumerate(steps):
        job.handle_batch(table(spark, "snapshot_updates", [update]), batch_id)
        assert values(job.report(), "date", "cost") == expected_totals


@pytest.mark.parametrize("typo", [1e27, -1.7e308])
def test_correcting_extreme_value_restores_exact_total(spark, tmp_path, typo):
    job = DailyTotals(spark, str(tmp_path))
    job.handle_batch(
        table(spark, "snapshot_updates", [{"cost": typo}, {"cost": 0.25}]), 0
    )
    assert values(job.report(), "cost") == pytest.approx([typo], 1e-12)
    job.handle_batch(
        table(spark, "snapshot_updates", [{"update_id": 3, "cost": 0.5}]), 1
    )
    assert values(job.report(), "n_rows", "cost") == [(2, 0.75)]


def test_micro_batch_does_not_list_previous_batch_dirs(spark, tmp_path, monkeypatch):
    job = QualityMonitor(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(files, "child_names", None)
        for batch_id in range(3):
            job.handle_batch(
                table(spark, "snapshot_updates", [{}] * (batch_id + 1)), batch_id
            )
    assert values(job.counts.read(), "n_deliveries", "n_messages") == [(6, 3)]


def test_uses_rocksdb_state_store_in_new_session(spark, small_data, tmp_path):
    session = spark.newSession()
    read_dataset(session, small_data, "bid_plans").write.parquet(f"{tmp_path}/plans")
    job = PlanLift(session, f"{tmp_path}/job")
    query = job.start(read_feed(session, f"{tmp_path}/plans", "bid_plans"))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = ExportIngestor(spark, f"{tmp_path}/job")
    header = "market,channel,device,impressions,clicks,cost"

    def run_job() -> None:
        job.start(read_export_feed(spark, str(landing_dir))).awaitTermination()

    # The unclosed quote is a synthetic fault.
    write_lines(
        landing_dir / "a.csv", header, "UK,s,m,9,1,2.5", "UK,s,,9,1,4", '"UK,s,m,9,1,8'
    )
    run_job()
    write_lines(landing_dir / "later" / "a.csv", "", header, "DE,s,m,9,1,16")
    write_lines(landing_dir / "b.csv", header)
    run_job()
    run_job()
    assert values(
        job.ledger.read(), "file_name", "n_records", "n_rejected", "n_kept", "cost"
    ) == [
        ("a.csv", 3, 1, 1, 2.5),
        ("b.csv", 0, 0, 0, 0),
        ("later/a.csv", 1, 0, 1, 16),
    ]
    assert values(job.quarantine.read(), "file_name", "line_no") == [("a.csv", 4)]
    assert values(read_raw(spark, job.records.path), "market", by="file_name") == [
        "UK",
        "DE",
    ]
