"""End-to-end CLI tests covering CSV ingestion, reports and streaming jobs."""

import shutil

import duckdb
import pytest

from bidwright.cli import main
from bidwright.sources.datasets import dataset_path
from bidwright.sources.ranged import RangePartitionedTable
from bidwright.sources.tables import read_manifest, read_table
from bidwright.sources.versioned import AppendOnlyTable
from tests.support import values, write_lines

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def make_landing_dir(tmp_path, data_dir: str, name: str):
    (tmp_path / name).mkdir()
    shutil.copyfile(dataset_path(data_dir, name), tmp_path / name / "first.parquet")
    return tmp_path / name


def test_runs_individual_stages_from_csv_export(spark, small_data, tmp_path, capsys):
    raw, cleaned, splits, model, bids, reports, scored = (
        tmp_path / name
        for name in "raw.csv cleaned splits model bids reports scored".split()
    )
    source = dataset_path(small_data, "ad_snapshots")
    duckdb.sql(f"SELECT * EXCLUDE (row_id) FROM '{source}'").write_csv(str(raw))

    run("preview", raw)
    run("audit", raw)
    stdout = capsys.readouterr().out
    assert all(
        header in stdout
        for header in ("column_names", "is_valid", "n_missing", "n_kept")
    )

    run("clean", raw, cleaned)
    run("split", cleaned, splits)
    run("train", splits, cleaned, model, bids, "--rounds", 1, "--without-outcomes")
    run("compare", cleaned, bids, reports, "--scenario", "conservative")
    run("score", model, cleaned, scored)
    assert "revenue" not in values(
        read_table(spark, f"{model}/feature_importance"), "feature"
    )
    stdout = capsys.readouterr().out
    assert all(
        header in stdout for header in ("importance", "ROAS", "lift_rank", "rev_lift")
    )
    assert (
        read_table(spark, str(scored)).count()
        == read_table(spark, str(cleaned)).count()
    )


def test_run_on_merged_snapshots_produces_artifacts_for_stream_scoring(
    spark, small_data, tmp_path
):
    updates_dir = make_landing_dir(tmp_path, small_data, "snapshot_updates")
    raw_dir = tmp_path / "raw"
    run_dir = tmp_path / "run"
    stream_dir = tmp_path / "live"
    run(
        "merge",
        updates_dir,
        raw_dir,
        "--start-from",
        dataset_path(small_data, "ad_snapshots"),
    )
    run("run", raw_dir, run_dir, "--rounds", 1, "--format", "parquet")
    run(
        "stream",
        "score",
        updates_dir,
        run_dir / "model",
        run_dir / "clip_bounds.json",
        stream_dir,
    )
    assert read_manifest(spark, f"{run_dir}/cleaned")["format"] == "parquet"
    assert AppendOnlyTable(spark, f"{stream_dir}/recommendations").read().count() > 0


def test_nightly_run_writes_model_and_bids(spark, small_data, tmp_path):
    input_paths = (
        dataset_path(small_data, name) for name in ("ad_snapshots", "snapshot_updates")
    )
    run("nightly", *input_paths, tmp_path, "--rounds", 1)
    assert (tmp_path / "model" / "model.json").exists()
    assert read_manifest(spark, f"{tmp_path}/bids")["format"] == "csv"


def test_bids_stream_reads_two_sources(spark, small_data, tmp_path):
    source_dirs = [
        make_landing_dir(tmp_path, small_data, n)
        for n in ("snapshot_updates", "vpc_estimates")
    ]
    run("stream", "bids", *source_dirs, tmp_path / "live", "--files-per-batch", 1)
    assert (
        RangePartitionedTable(spark, f"{tmp_path}/live/recommendations", "row_id")
        .read()
        .count()
        > 0
    )


def test_loaded_exports_can_be_cleaned(spark, tmp_path):
    write_lines(
        tmp_path / "in/a.csv",
        "market,channel,device,impressions,clicks,x",
        "a,b,c,1,2,3",
    )
    run("load", tmp_path / "in", tmp_path / "loaded")
    run("clean", tmp_path / "loaded" / "records", tmp_path / "cleaned")
    assert values(read_table(spark, f"{tmp_path}/cleaned"), "clicks", "x") == [(1, 3)]


def test_adapt_maps_platform_export_to_standard_schema(spark, awkward_data, tmp_path):
    export_path = write_lines(
        tmp_path / "platform.csv", 'Region,"Spend, cents"', "UK,250"
    )
    run(
        "adapt",
        export_path,
        dataset_path(awkward_data, "header_aliases"),
        tmp_path / "adapted",
    )
    assert values(read_table(spark, f"{tmp_path}/adapted"), "market", "cost") == [
        ("UK", 2.5)
    ]


def test_merge_rejects_table_missing_required_columns(small_data, tmp_path, capsys):
    assert main(["merge", dataset_path(small_data, "ad_snapshots"), str(tmp_path)]) == 1
    assert "update_id, reported_at" in capsys.readouterr().err


def test_query_prints_or_writes_results(spark, small_data, tmp_path, capsys):
    run("query", "lift_by_bid_bucket", small_data)
    run("query", "lift_by_bid_bucket", small_data, "--output", tmp_path)
    assert "50%+" in capsys.readouterr().out
    assert read_table(spark, str(tmp_path)).count() == 6


@pytest.mark.parametrize(
    ("job", "missing"),
    [(["clean"], "raw snapshots"), (["stream", "totals"], "landing folder")],
)
def test_reports_missing_input_without_traceback(tmp_path, capsys, job, missing):
    assert main([*job, f"{tmp_path}/absent", f"{tmp_path}/output"]) == 1
    assert capsys.readouterr().err.startswith(f"bidwright: Cannot find the {missing}")


@pytest.mark.parametrize("command", [[], ["query"], ["stream"], ["stream", "plans"]])
def test_help(command, capsys):
    with pytest.raises(SystemExit):
        main([*command, "--help"])
    assert "usage: bidwright" in capsys.readouterr().out
