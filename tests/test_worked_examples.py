"""One worked example per report, with expected values calculated by hand from its intended logic."""

import math

import pytest

from bidwright.queries import (
    bidding,
    history,
    preparation,
    projections,
    quality,
    revisions,
)
from tests.support import write_data_dir, day, make_standard_table, values


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on default rows with the given overrides and collect the selected columns."""

    def run_query(query, columns: str, condition: str = "true", **tables):
        data_dir = write_data_dir(
            tmp_path, {n: make_standard_table(n, rows) for n, rows in tables.items()}
        )
        result = values(query(spark, data_dir).filter(condition), *columns.split())
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in result
        ]

    return run_query


def predictions(*amounts):
    return [{"value_per_click_pred": amount} for amount in amounts]


def test_daily_ratios_are_ratios_of_sums(ask):
    rows = [{}, {"impressions": 200, "clicks": 900, "cost": None, "conversions": 0.0}]
    actual = ask(
        history.daily_aggregates, "n_rows clicks ctr cpa roas", ad_snapshots=rows
    )
    assert actual == [(2, 300, 0.25, 5.0, 8.04)]


def test_performance_cube_includes_all_subtotals(ask):
    rows = [{}, {"market": "DE", "cost": 10.0}]
    condition = "channel is null and device is null"
    actual = ask(history.performance_cube, "market cost", condition, ad_snapshots=rows)
    assert actual == [(None, 60), ("DE", 10), ("UK", 50)]


def test_seasonal_index_is_relative_to_channel_daily_average(ask):
    # One row for a Saturday in January and two for a Wednesday in April.
    rows = [{"date": day(4), "revenue": 300.0}, {"revenue": 60.0}, {"revenue": 40.0}]
    actual = ask(
        history.seasonal_performance,
        "season is_weekend revenue_index",
        ad_snapshots=rows,
    )
    assert actual == [("ValentineWindow", 1, 1.5), ("none", 0, 0.5)]


def test_campaign_rolling_window_spans_seven_rows_not_days(ask):
    rows = [{"date": day(10 * n), "revenue": float(n)} for n in range(1, 9)] + [
        {"campaign": "x"}
    ]
    actual = ask(
        history.campaign_rolling_trends,
        "rev_roll rev_cum",
        "rev = 8",
        ad_snapshots=rows,
    )
    assert actual == [(5, 36)]


def test_target_attainment_uses_per_row_targets(ask):
    rows = [
        {"revenue": 150.0},
        {"revenue": 150.0, "target_cpa": 30.0, "target_roas": 1.0},
    ]
    actual = ask(history.target_attainment, "cpa_index roas_index", ad_snapshots=rows)
    assert actual == [(0.25, 1.5)]


def test_experiment_comparison_reports_difference_and_standard_error(ask):
    groups = {"control": (0, 6), "treatment": (1, 9), "Control": (99,)}
    rows = [
        {"experiment_group": g, "clicks": 0, "revenue": r}
        for g in groups
        for r in groups[g]
    ]
    assert ask(
        history.experiment_comparison, "vpc_diff std_error", ad_snapshots=rows
    ) == [(2, 5)]


def test_elasticity_is_measured_within_placements(ask):
    rows = [{}, {"bid_old": 4.0, "clicks": 200}, {"ad_group": "unchanged", "clicks": 7}]
    actual = ask(
        history.observed_click_elasticity, "n_placements elasticity", ad_snapshots=rows
    )
    assert actual == [(1, 0.5)]


def test_wider_step_limit_allows_higher_projected_cost(ask):
    tables = {"ad_snapshots": [{}], "vpc_estimates": predictions(2.6)}
    actual = ask(bidding.step_limit_sweep, "step_limit_pct cost_pred", **tables)
    assert actual == [(0, 50), (5, 52.5), (10, 55), (20, 60), (35, 65), (50, 65)]


def test_calibration_bands_are_deciles(ask):
    tables = {"ad_snapshots": [{}] * 20, "vpc_estimates": predictions(*range(20))}
    actual = ask(quality.estimate_calibration, "band mean_pred mean_actual", **tables)
    assert actual == [(band, 2 * band - 1.5, 2) for band in range(1, 11)]


def test_estimate_coverage_classifies_join_problems(ask):
    estimates = [{"row_id": n} for n in (2, 3, 4, 9)] + [
        {"row_id": 2, **predictions(math.nan)[0]}
    ]
    tables = {
        "ad_snapshots": [{}, {}, {"device": None}, {}],
        "vpc_estimates": estimates,
    }
    actual = ask(quality.estimate_coverage, "row_id problem n_estimates", **tables)
    assert actual == [
        (1, "unscored", 0),
        (2, "unusable", 2),
        (3, "dropped", 1),
        (9, "unknown", 1),
    ]


def test_drift_is_measured_in_training_standard_deviations(ask):
    rows = [{"cost": cost} for cost in (8, 8, 8, 10, 12, 12, 12, 13, 2, 6)]
    condition = "column_name = 'cost'"
    actual = ask(
        preparation.feature_drift_by_split, "split drift", condition, ad_snapshots=rows
    )
    assert actual == [("test", -3), ("train", 0), ("valid", 1.5)]


def test_date_change_refreshes_old_and_new_dates(ask):
    rows = [{"date": day(1)}, {"date": day(1)}, {"date": day(2)}]
    tables = {"ad_snapshots": rows, "snapshot_updates": [{"date": day(3), "cost": 7.0}]}
    actual = ask(revisions.refresh_daily_aggregates, "date cost refreshed", **tables)
    assert actual == [(day(1), 50, True), (day(2), 50, False), (day(3), 7, True)]


def test_updated_predictions_change_bids(ask):
    versions = predictions(2.0, 2.0, None, 9.0, 2.2, None, 1.8, 8.0)
    estimates = [
        {"row_id": 1 + n % 4, **estimate} for n, estimate in enumerate(versions)
    ]
    tables = {"ad_snapshots": [{}] * 4, "vpc_estimates": estimates}
    actual = ask(
        revisions.recommendation_version_diff, "row_id change bid_after", **tables
    )
    assert actual == [(1, "raised", 1.1), (2, "withdrawn", None), (3, "added", 0.9)]


def test_surplus_cost_keeps_precision_when_last_cost_is_extreme(ask):
    rows = [{"cost": 12.34}, {"cost": 1e18}]
    actual = ask(
        quality.repeated_snapshot_audit, "n_rows surplus_cost", ad_snapshots=rows
    )
    assert actual == [(2, 12.34)]


def test_attribution_components_sum_to_total_lift(ask):
    plans = [{}, {"bid_new": -1.0}]
    columns = "n_plans lift_abs from_prediction from_bids from_bonus"
    assert ask(projections.lift_attribution, columns, bid_plans=plans) == [
        (2, -172, -2, -200, 30)
    ]
    assert ask(projections.like_for_like_lift, "n_plans lift_abs", bid_plans=plans) == [
        (2, -172)
    ]


def test_spend_allocation_equalizes_marginal_returns(ask):
    # Unconstrained bids are proportional to return**10. The other day's bid floor is over budget.
    rows = [{}, {}, {}, {}, {"date": day(1), "bid_cap_min": 2.0}, {"cost": 0.0}]
    estimates = predictions(9**0.1, 11**0.1, 50.0, 0.01, 1.0, 1.0)
    tables = {"ad_snapshots": rows, "vpc_estimates": estimates}
    actual = ask(bidding.optimal_spend_allocation, "row_id feasible bid_new", **tables)
    assert actual == [
        (1, True, 0.9),
        (2, True, 1.1),
        (3, True, 1.2),
        (4, True, 0.8),
        (5, False, 2),
    ]


def test_backtest_compares_projections_with_next_snapshot(ask):
    later = {"date": day(200), "bid_old": 4.0, "clicks": 150, "revenue": 330.0}
    tables = {
        "ad_snapshots": [
            {},
            {**later, "bid_old": 9.0},
            later,
            {**later, "date": day(201)},
        ],
        "vpc_estimates": predictions(2.0, 2.0, 2.0),
        "bid_scenarios": [
            {"scenario": "s", "elasticity": 0.5, "vpc_bonus": 1, "cvr_bonus": 1}
        ],
    }
    actual = ask(
        projections.projection_backtest,
        "direction clicks clicks_pred rev_mae",
        **tables
    )
    assert actual == [("raise", 150, 200, 70)]
