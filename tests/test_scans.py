"""Query plan tests for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from bidwright.model.boosting import BoostingSettings
from bidwright.plans import upkeep
from bidwright.plans.run import run_stages
from bidwright.queries import (
    bidding,
    history,
    inputs,
    preparation,
    projections,
    quality,
    revisions,
)
from bidwright.sources.datasets import dataset_path
from bidwright.sources.outside_csv import read_external_csv
from tests import support
from tests.support import get_query_plan, values, write_lines, written_plans


def get_scan_node(df, table: str) -> str:
    return next(
        node for node in get_query_plan(df).split("\n\n") if f"{table}.parquet" in node
    )


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", scan)[1]))


def test_report_prunes_unused_columns(spark, small_data):
    scan = get_scan_node(projections.lift_by_bid_bucket(spark, small_data), "bid_plans")
    assert get_scanned_columns(scan) == {
        "clicks",
        "revenue",
        "value_per_click_pred",
        "bid_old",
        "bid_new",
    }


def test_baseline_scan_pushes_down_plan_date_range(spark, small_data):
    scan = get_scan_node(
        projections.daily_comparison(spark, small_data), "ad_snapshots"
    )
    assert "GreaterThanOrEqual(date," in scan and "LessThanOrEqual(date," in scan
    assert "campaign" not in get_scanned_columns(scan)


def test_single_split_read_pushes_down_date_range_without_shuffle(spark, small_data):
    validation_df = inputs.load_prepared_snapshots(spark, small_data).splits("valid")
    scan = get_scan_node(validation_df, "ad_snapshots")
    assert "GreaterThan(date," in scan and "LessThanOrEqual(date," in scan
    assert "Exchange" not in get_query_plan(validation_df)


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (projections.whatif_projection, 0),
        (bidding.plan_guardrail_check, 0),
        (preparation.leak_free_split, 0),
        (history.target_attainment, 1),
        (history.campaign_rolling_trends, 2),
        (bidding.bid_limit_report, 3),
    ],
)
def test_shuffle_count_without_broadcast(crowded_spark, small_data, query, n_shuffles):
    assert (
        get_query_plan(query(crowded_spark, small_data), "simple").count("Exchange")
        == n_shuffles
    )


def test_duplicate_audit_reshuffles_only_duplicate_groups(spark, small_data):
    plan = get_query_plan(quality.repeated_snapshot_audit(spark, small_data), "simple")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_refresh_scans_only_affected_dates(spark, small_data):
    with written_plans() as plans:
        revisions.refresh_daily_aggregates(spark, small_data)
    scan = next(
        node for node in plans[-1].split("\n\n") if "ad_snapshots.parquet" in node
    )
    assert "In(date, [" in scan


def test_run_parses_cleaned_csv_once_and_prunes_later_scans(
    spark, small_data, tmp_path
):
    raw_path = dataset_path(small_data, "ad_snapshots")
    settings = BoostingSettings(n_rounds=1, max_depth=1)
    with written_plans() as plans:
        run_stages(spark, raw_path, str(tmp_path), settings=settings)
    scans = [
        node for plan in plans for node in plan.split("\n\n") if "/cleaned]" in node
    ]
    assert sum("Scan csv" in scan for scan in scans) == 1
    test_period_scan, baseline_scan = scans[-2:]
    assert (
        "GreaterThan(date," in test_period_scan
        and "GreaterThanOrEqual(date," in baseline_scan
    )
    assert "campaign" not in get_scanned_columns(baseline_scan)
    assert not any("/splits/" in plan for plan in plans)


def test_upsert_does_not_broadcast_target_table(spark, tmp_path):
    target_table = upkeep.get_snapshot_table(spark, str(tmp_path))
    upkeep.initialize_snapshots(
        target_table, support.table(spark, "ad_snapshots", [{"row_id": 1}])
    )
    updates_df = support.table(
        spark, "snapshot_updates", [{"row_id": 1}, {"row_id": 2}]
    )
    with written_plans("simple") as plans:
        upkeep.upsert_snapshots(target_table, updates_df)
    assert re.findall(r"(\w+Join) .*LeftOuter", "\n".join(plans)) == ["SortMergeJoin"]
    assert values(target_table.read(), "row_id", "action") == [
        (1, "updated"),
        (2, "inserted"),
    ]


def test_external_csv_standard_columns_are_not_reparsed_downstream(spark, tmp_path):
    path = write_lines(tmp_path / "rows.csv", "row_id,cost,note", "1, 2.5 ,x", "2,1d,7")
    df = read_external_csv(spark, path, "the rows")
    assert (
        "ReadSchema: struct<row_id:bigint,cost:double,note:string>"
        in get_query_plan(df)
    )
    assert values(df, "row_id", "cost", "note") == [(1, 2.5, "x"), (2, None, "7")]
