"""Tests for the bid policy and the operators that depend on it."""

import math
import random

import pytest

from bidwright.operators import bids, budget
from bidwright.operators.alternatives import compute_plan_agreement
from bidwright.operators.bid_paths import compound_bids
from bidwright.operators.estimates import with_latest_estimate
from tests.support import day, make_df, table, values

POLICY_INPUTS = (
    "value_per_click_pred double, value_per_click_current double, "
    "bid_old double, bid_cap_min double, bid_cap_max double"
)
# Each case pairs a POLICY_INPUTS row with the expected (ratio_capped, bid_new, change_pct).
POLICY_CASES = {
    "inside all limits": ((2.2, 2, 1, 0.1, 5), (1.1, 1.1, 0.1)),
    "step limit": ((9, 2, 1, 0.1, 5), (1.2, 1.2, 0.2)),
    "negative prediction": ((-1, 2, 1, 0.1, 5), (0.8, 0.8, -0.2)),
    "zero value meets the cap": ((1, 0, 1, 0.1, 1.1), (1.2, 1.1, 0.1)),
    "cap overrides the step limit": ((2, 2, 0.2, 0.5, 5), (1, 0.5, 1.5)),
    "crossed caps": ((2, 2, 1, 3, 2), (1, 2, 1)),
    "missing value": ((2, None, 1, 0.1, 5), (None, None, None)),
    "missing cap": ((2, 2, 1, None, 5), (1, None, None)),
}


@pytest.mark.parametrize(
    ("inputs", "expected"), POLICY_CASES.values(), ids=POLICY_CASES
)
def test_apply_policy(spark, inputs, expected):
    row = bids.apply_policy(make_df(spark, POLICY_INPUTS, [inputs])).first()
    assert (row.ratio_capped, row.bid_new, row.change_pct) == pytest.approx(expected)


def test_selects_latest_estimate_even_if_invalid(spark):
    estimates = [(1, 1, 2.0), (2, 1, math.nan), (3, 2, 5.0), (3, 2, 5.0), (4, 99, 1.0)]
    schema = "estimate_id bigint, row_id bigint, value_per_click_pred double"
    snapshots_df = table(spark, "ad_snapshots", [{}] * 3)
    scored_df = with_latest_estimate(snapshots_df, make_df(spark, schema, estimates))
    assert values(scored_df, "row_id", "value_per_click_pred") == [
        (1, None),
        (2, 5.0),
        (3, None),
    ]


def test_short_ranking_appears_in_both_directions_with_largest_decrease_last(spark):
    plans_df = table(
        spark, "bid_plans", [{"bid_new": bid} for bid in (0.5, None, 1.5, 0.5)]
    )
    changes_df = plans_df.withColumns(
        {"row_id": plans_df.plan_id, "change_pct": bids.relative_bid_change()}
    )
    ranked_ids = values(
        bids.extreme_changes(changes_df), "row_id", by=["direction", "place"]
    )
    assert ranked_ids == [3, 1, 4, 3, 1, 4]


@pytest.mark.parametrize("block_steps", [12, 512])
def test_bid_paths_match_sequential_reference(any_spark, block_steps):
    rng = random.Random(11)
    rows, ratios, expected = [], [], []
    for campaign, n_steps in {
        "long": 700,
        "one block": 12,
        "just over": 13,
        "single": 1,
    }.items():
        bid = 1.0
        for step in range(1, n_steps + 1):
            low, high = rng.choices([(1e-3, 1e3), (0.9, 1.1), (2.0, 0.5)], [96, 3, 1])[
                0
            ]
            ratio = rng.uniform(0.8, 1.2)
            expected.append((step, bid, bid := min(max(bid * ratio, low), high)))
            ratios.append((len(expected), ratio))
            caps = {"bid_cap_min": low, "bid_cap_max": high}
            rows.append(
                {"campaign": campaign, "date": day(step // 3), "bid_old": step, **caps}
            )

    steps_df = table(any_spark, "ad_snapshots", rows).join(
        make_df(any_spark, "row_id bigint, ratio_capped double", ratios), "row_id"
    )
    paths_df = compound_bids(steps_df, block_steps)
    actual = values(paths_df, "step", "bid_before", "bid_after", by="row_id")
    assert actual == [pytest.approx(row, rel=1e-11) for row in expected]


def test_scales_plans_down_to_campaign_spend(spark):
    plans = [
        {"campaign": "affordable", "bid_new": 0.9},
        {"campaign": "doubled", "bid_new": 2.0},
        {"campaign": "floored", "bid_new": 2.0, "bid_cap_min": 1.5},
        {"campaign": "mixed", "bid_new": 3.0},
        {"campaign": "mixed", "bid_new": 3.0, "bid_cap_max": 0.5},
    ]
    scaled_df = budget.scale_to_budget(table(spark, "bid_plans", plans))
    assert values(scaled_df, "factor", "feasible", "bid_scaled", by="plan_id") == [
        (1.0, True, 0.9),
        (0.5, True, 1.0),
        (0.0, False, 1.5),
        (0.5, True, 1.5),
        (0.5, True, 0.5),
    ]


def test_break_even_elasticity_matches_closed_form_for_single_plan(spark):
    # Doubling the bid on clicks worth 200 breaks even when 200 * (2^e - 1) reaches the cost.
    costs = {"a": 50.0, "b": 200.0, "c": 600.0, "d": 601.0}
    plans = [
        {"market": market, "cost": cost, "bid_new": 2.0}
        for market, cost in costs.items()
    ]
    result_df = budget.find_break_even_elasticity(table(spark, "bid_plans", plans))
    assert values(result_df, "elasticity", by="market") == [0.322, 1.0, 2.0, None]


def test_plan_agreement_counts_duplicate_plan_keys_once(spark):
    plans_df = table(spark, "bid_plans", [{"bid_new": bid} for bid in (1.5, 1.5, 0.5)])
    recommended_df = table(spark, "bid_plans", [{"bid_new": 1.25}] * 3)
    row = compute_plan_agreement(
        plans_df, recommended_df.withColumnRenamed("plan_id", "row_id")
    ).first()
    assert tuple(row) == ("UK", "search", 1, 0, 1, -0.5, 0.25)
