"""Tests for batch stage outputs, error handling and resuming a run."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from bidwright.errors import MissingColumnsError, MissingInputError
from bidwright.model.boosting import BoostingSettings
from bidwright.operators.clipping import CLIPPED_COLUMNS
from bidwright.plans import compare, upkeep
from bidwright.plans.clean import clean_stage, read_bounds
from bidwright.plans.load import read_raw
from bidwright.plans.recommend import estimates_stage, train_stage
from bidwright.plans.run import RunPaths, run_stages
from bidwright.plans.split import read_splits, split_stage
from bidwright.schema import SPLITS
from bidwright.sources.datasets import dataset_path
from bidwright.sources.tables import MANIFEST_FILE, read_table, write_csv
from tests.support import (
    write_data_dir,
    day,
    hour,
    make_standard_table,
    table,
    values,
    write_lines,
)

FAST_SETTINGS = BoostingSettings(n_rounds=1, max_depth=3)


@pytest.fixture(scope="module")
def finished_run(spark, small_data, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("run")
    run_stages(
        spark,
        dataset_path(small_data, "ad_snapshots"),
        str(folder),
        settings=FAST_SETTINGS,
    )
    return folder


@pytest.fixture
def run_folder(finished_run, tmp_path) -> str:
    """Return a copy of the finished run directory that a test can safely modify."""
    return str(shutil.copytree(finished_run, tmp_path / "run"))


@pytest.fixture
def paths(run_folder) -> RunPaths:
    return RunPaths.under(run_folder)


def write_raw_table(folder: Path, overrides) -> str:
    data_dir = write_data_dir(
        folder, {"raw": make_standard_table("ad_snapshots", overrides)}
    )
    return dataset_path(data_dir, "raw")


def test_clean_stage_reports_counts_and_overwrites_output(spark, tmp_path):
    output_path = str(tmp_path / "cleaned")
    clean_stage(
        spark, write_raw_table(tmp_path, [{}] * 9), output_path, file_format="parquet"
    )
    raw_path = write_raw_table(tmp_path, [{}, {"clicks": 1001}, {"device": None}])
    report = clean_stage(spark, raw_path, output_path)
    assert (report.n_loaded, report.n_repaired, report.n_kept) == (3, 1, 2)
    assert values(read_table(spark, output_path), "row_id") == [1, 2]
    assert not list(Path(output_path).glob("*.parquet"))


def test_clean_stage_generates_missing_ids_and_parses_string_dates(spark, tmp_path):
    raw_df = table(spark, "ad_snapshots", [{"date": day(1)}] * 5).drop("row_id")
    raw_df.withColumn("date", raw_df.date.cast("string")).write.parquet(
        f"{tmp_path}/raw"
    )
    clean_stage(spark, f"{tmp_path}/raw", f"{tmp_path}/cleaned")
    dates_by_id = dict(
        values(read_table(spark, f"{tmp_path}/cleaned"), "row_id", "date")
    )
    assert list(dates_by_id.values()) == [day(1)] * 5


def test_stages_report_missing_input(spark, paths, tmp_path):
    missing_path = str(tmp_path / "absent")
    output_path = str(tmp_path / "output")
    for stage, args, description in [
        (clean_stage, [missing_path], "raw snapshots"),
        (split_stage, [missing_path], "cleaned table"),
        (train_stage, [missing_path, paths.cleaned, output_path], "splits"),
        (estimates_stage, [paths.cleaned, missing_path], "predictions"),
        (compare.compare_stage, [missing_path, paths.recommendations], "cleaned table"),
        (compare.compare_stage, [paths.cleaned, missing_path], "recommendations"),
    ]:
        with pytest.raises(MissingInputError, match=f"{description} at {missing_path}"):
            stage(spark, *args, output_path)
    assert not Path(output_path).exists()


def test_stages_reject_output_path_overlapping_input(spark, paths):
    files_before = sorted(Path(paths.cleaned).iterdir())
    for stage, args in [
        (clean_stage, [paths.cleaned]),
        (split_stage, [paths.cleaned]),
        (train_stage, [paths.splits, paths.cleaned, paths.model]),
        (compare.compare_stage, [paths.cleaned, paths.recommendations]),
    ]:
        with pytest.raises(ValueError, match="overlaps the input"):
            stage(spark, *args, paths.cleaned)
    assert sorted(Path(paths.cleaned).iterdir()) == files_before


def test_split_stage_reports_all_missing_columns(spark, paths, tmp_path):
    write_csv(
        read_table(spark, paths.cleaned).drop("device", "dow"), f"{tmp_path}/thin"
    )
    with pytest.raises(MissingColumnsError, match="device, dow"):
        split_stage(spark, f"{tmp_path}/thin", f"{tmp_path}/splits")


def test_split_stage_falls_back_to_csv_when_parquet_write_fails(spark, paths, caplog):
    expected = read_splits(spark, paths.splits).orderBy("row_id").toArrow()
    sizes = split_stage(
        spark, paths.cleaned, paths.splits, {"compression": "unavailable"}
    )
    assert "Parquet write failed" in caplog.text
    assert not list(Path(paths.splits).rglob("*.parquet"))
    assert read_splits(spark, paths.splits).orderBy("row_id").toArrow() == expected
    assert sizes == {name: expected["split"].to_pylist().count(name) for name in SPLITS}


def test_run_writes_bounds_metrics_ranked_bids_and_all_reports(spark, paths):
    assert set(read_bounds(spark, paths.clip_bounds)) == set(CLIPPED_COLUMNS)
    metrics = json.loads(Path(paths.model, "metrics.json").read_text())
    assert metrics == {name: round(metrics[name], 4) for name in ("mae", "r2")}

    changes = []
    for part_path in sorted(Path(paths.recommendations).glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as file:
            changes += [
                float(row["change_pct"] or "-inf") for row in csv.DictReader(file)
            ]
    assert changes and changes == sorted(changes, reverse=True)
    for report in compare.REPORTS:
        assert read_table(
            spark, compare.get_report_path(paths.reports, "optimistic", report)
        ).count()


def test_resume_runs_only_incomplete_or_stale_stages(
    spark, small_data, run_folder, paths
):
    def resume(scenario="optimistic", **kwargs):
        raw_path = dataset_path(small_data, "ad_snapshots")
        return run_stages(
            spark,
            raw_path,
            run_folder,
            scenario,
            settings=FAST_SETTINGS,
            resume=True,
            **kwargs,
        )

    assert resume() == []
    assert resume("conservative") == ["compare"]
    assert {entry.name for entry in Path(paths.reports).iterdir()} == {
        "optimistic",
        "conservative",
    }
    estimates_path = dataset_path(small_data, "vpc_estimates")
    assert resume(estimates_path=estimates_path) == ["recommend", "compare"]
    Path(paths.splits, "labels", MANIFEST_FILE).unlink()
    assert resume(estimates_path=estimates_path) == ["split", "recommend", "compare"]


def test_compare_stage_accepts_single_external_csv_files(spark, tmp_path):
    header = "date,market,channel,device,cost,conversions,revenue"
    row = "2025-01-01,UK,a,b,5,1,10"
    cleaned = write_lines(tmp_path / "cleaned.csv", header, row, row)
    header += ",clicks,value_per_click_pred,bid_old,bid_new"
    bids = write_lines(tmp_path / "bids.csv", header, f"{row},8,2,1,4")
    summary = compare.compare_stage(
        spark, cleaned, bids, f"{tmp_path}/reports", "conservative"
    )
    assert (summary.cost, summary.cost_pred, summary.rev, summary.rev_pred) == (
        10,
        20,
        20,
        32,
    )


def test_upserts_are_order_independent_and_readable_as_raw_input(any_spark, tmp_path):
    def make_updates(*messages):
        columns = ("update_id", "row_id", "reported_at", "cost")
        return table(
            any_spark, "snapshot_updates", [dict(zip(columns, m)) for m in messages]
        )

    newer_df = make_updates(
        (5, 1, hour(9), None), (6, 3, hour(9), 6.0), (7, 3, hour(9), 7.0)
    )
    older_df = make_updates((8, 1, hour(1), 8.0), (9, 3, hour(1), 9.0))
    target_table = upkeep.get_snapshot_table(any_spark, str(tmp_path))
    upkeep.initialize_snapshots(
        target_table, table(any_spark, "ad_snapshots", [{}, {}])
    )
    for batch_df in (newer_df, older_df, newer_df):
        upkeep.upsert_snapshots(target_table, batch_df)
        assert values(target_table.read(), "row_id", "action", "update_id") == [
            (1, "updated", 5),
            (2, "kept", None),
            (3, "inserted", 7),
        ]
    assert values(read_raw(any_spark, str(tmp_path)), "cost", by="row_id") == [
        None,
        50,
        7,
    ]
