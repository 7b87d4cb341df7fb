"""Tests for bid plan projections and impact reports against hand-computed values."""

import pytest

from bidwright.operators import bid_effects, impact, trends
from bidwright.operators.whatif import (
    CONSERVATIVE,
    OPTIMISTIC,
    Scenario,
    project_plans,
    resolve_scenario,
)
from bidwright.sources.tables import write_csv
from tests.support import day, make_df, table, values

# With zero elasticity, clicks do not depend on the bid, so a default plan projects revenue of 200.
FLAT_SCENARIO = Scenario("flat", elasticity=0.0, vpc_bonus=1.0, cvr_bonus=1.0)


def projected(spark, plans, scenario=FLAT_SCENARIO):
    return project_plans(table(spark, "bid_plans", plans), scenario)


@pytest.mark.parametrize(
    ("scenario", "bid", "expected"),
    [
        (OPTIMISTIC, 1.2, (117.831965, 60, 271.013520, 12.961516, 4.516892)),
        (CONSERVATIVE, 1.2, (109.544512, 60, 219.089023, 10.954451, 3.651484)),
        (OPTIMISTIC, 1.0, (100, 50, 230, 11, 4.6)),
        (OPTIMISTIC, None, (0, 0, 0, 0, 0)),
        (OPTIMISTIC, -1.0, (None, -50, None, None, None)),
    ],
)
def test_projection(spark, scenario, bid, expected):
    outcome_columns = ("clicks_pred", "cost_pred", "rev_pred", "conv_pred", "roas_pred")
    (actual,) = values(projected(spark, [{"bid_new": bid}], scenario), *outcome_columns)
    assert actual == pytest.approx(expected)


def test_unknown_scenario_raises_error():
    with pytest.raises(ValueError, match="conservative, optimistic"):
        resolve_scenario("optimist")


def test_kpis_use_shared_dates_but_segments_use_full_period(spark):
    history_df = table(
        spark, "ad_snapshots", [{"date": day(n), "revenue": 150} for n in range(1, 5)]
    )
    plans_df = projected(spark, [{"date": day(2)}, {"date": day(4)}])
    baseline_df = impact.filter_to_planned_period(history_df, plans_df)
    summary_df = impact.kpi_summary(
        impact.compare_daily(baseline_df, plans_df), FLAT_SCENARIO
    )
    assert values(summary_df, "n_days", "rev", "rev_pred") == [(2, 300, 400)]
    assert set(
        values(impact.lift_by_segment(baseline_df, plans_df), "rev", "rev_pred")
    ) == {(450, 400)}


def test_trend_windows_use_rows_not_calendar_days(spark):
    daily_df = make_df(
        spark, "date date, rev double", [(day(10 * n), n) for n in range(1, 9)]
    )
    trends_df = trends.with_running_totals(
        trends.with_rolling_means(daily_df, ["rev"]), ["rev"]
    )
    assert values(trends_df, "rev_roll", by="date") == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]
    assert values(trends_df, "rev_cum", by="date") == [1, 3, 6, 10, 15, 21, 28, 36]


def test_buckets_include_upper_bound_and_end_at_doubled_bid(spark):
    plans_df = projected(
        spark, [{"bid_new": bid} for bid in (0.9, 1, 1.01, 1.2, 1.5, 1.51, 2, 2.01)]
    )
    bucket_stats = values(
        bid_effects.aggregate_lift_by_bucket(plans_df),
        "n_plans",
        "avg_lift",
        by="bucket_no",
    )
    assert bucket_stats == [(1, -1), (0, None), (1, -1), (0, None), (1, -1), (2, -1)]


def test_pivot_ranks_markets_by_sum_of_mean_lifts(spark):
    lifts = [
        ("UK", "search", 2),
        ("UK", "search", 4),
        ("UK", "Search", 1),
        ("DE", "search", 5),
    ]
    plans = [
        {"market": market, "channel": channel, "revenue": 200 - lift, "bid_new": 1.1}
        for market, channel, lift in lifts
    ]
    profile_df = bid_effects.raised_bid_profile(projected(spark, plans))
    pivot_df = bid_effects.pivot_lift_by_channel(profile_df)
    assert pivot_df.columns == ["market", "Search", "search_2"]
    assert pivot_df.collect() == [("DE", 0, 5), ("UK", 1, 3)]


def test_bubble_sizes_are_clamped(spark):
    plans = [
        {"market": f"{n:03d}", "bid_new": 1.1} for n in (3, 50, 500) for _ in range(n)
    ]
    profile_df = bid_effects.raised_bid_profile(projected(spark, plans))
    assert values(profile_df, "bubble_size", by="market") == [30, 100, 400]


def test_no_lift_is_attributed_to_unchanged_bid(spark):
    attribution_df = impact.compute_lift_attribution(
        projected(spark, [{"bid_new": 1.0}], OPTIMISTIC)
    )
    (actual,) = values(
        attribution_df, "lift_abs", "from_prediction", "from_bids", "from_bonus"
    )
    assert actual == pytest.approx((29, -1, 0, 30))


def test_pivot_supports_high_cardinality_channels(spark, tmp_path):
    records = [
        ("DE", "c00000", 1.0),
        *(("UK", f"c{n:05}", float(n)) for n in range(10_001)),
    ]
    profile_df = make_df(
        spark, "market string, channel string, avg_rev_lift double", records
    )
    assert bid_effects.build_lift_grid(profile_df).count() == 2 * 10_001
    write_csv(bid_effects.pivot_lift_by_channel(profile_df), str(tmp_path))
    header, top_row = min(tmp_path.glob("*.csv")).read_text().splitlines()[:2]
    assert header.count(",") == 10_001
    assert top_row.startswith("UK,0.0,1.0,") and top_row.endswith(",10000.0")
