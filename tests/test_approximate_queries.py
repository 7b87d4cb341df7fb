"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from bidwright.operators.bid_effects import sample_points
from bidwright.operators.clipping import CLIPPED_COLUMNS
from bidwright.operators.whatif import project_plans
from bidwright.queries import inputs_sql, preparation, projections, quality
from bidwright.schema import NUMERIC_COLUMNS, SNAPSHOT_COLUMNS
from tests.support import run_sql, table, values


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate, sample, probability: float, rank_error: float
) -> None:
    sample = np.asarray(sample.dropna(), dtype=float)
    if len(sample) == 0:
        assert estimate is None
        return
    is_match = np.isclose(sample, estimate, rtol=1e-12)
    assert is_match.any()
    assert (
        np.sum((sample < estimate) & ~is_match)
        <= (probability + rank_error) * len(sample) + 1
    )
    assert (
        np.sum((sample < estimate) | is_match)
        >= (probability - rank_error) * len(sample) - 1
    )


def get_projected_points(data_dir: str):
    query = f"WITH {inputs_sql.PROJECTED_CTE} FROM projected WHERE r >= 0 AND market IS NOT NULL"
    return run_sql(query, data_dir).to_pandas()


def test_approx_column_audit_is_within_error_bounds(spark, data_dir):
    raw = run_sql(
        inputs_sql.replace_nans_with_nulls("ad_snapshots"), data_dir
    ).to_pandas()
    audits = quality.approx_column_audit(spark, data_dir).collect()
    assert tuple(audit.column_name for audit in audits) == SNAPSHOT_COLUMNS
    for name, n_values, n_distinct, *quartiles in audits:
        assert n_values == raw[name].count()
        assert n_distinct == pytest.approx(raw[name].nunique(), rel=0.05, abs=2)
        numeric_values = raw[name] if name in NUMERIC_COLUMNS else raw[name].head(0)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(
                estimate, numeric_values, probability, rank_error=0.005
            )


def test_approx_winsorize_clips_to_approximate_quantiles(spark, data_dir):
    usable = run_sql(
        inputs_sql.usable("ad_snapshots") + " ORDER BY row_id", data_dir
    ).to_pandas()
    clipped = (
        preparation.approx_winsorize(spark, data_dir)
        .orderBy("row_id")
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_array_equal(clipped.row_id, usable.row_id)
    np.testing.assert_array_equal(clipped.conversions, usable.conversions)
    for name in CLIPPED_COLUMNS:
        bounds = set(zip(clipped[f"{name}_lo"], clipped[f"{name}_hi"]))
        assert len(bounds) == min(len(usable), 1)
        for low, high in bounds:
            assert_near_quantile(low, usable[name], 0.01, rank_error=0.001)
            assert_near_quantile(high, usable[name], 0.99, rank_error=0.001)
            np.testing.assert_array_equal(clipped[name], usable[name].clip(low, high))


def test_approx_lift_quantiles_are_within_error_bounds(spark, data_dir):
    lifts = dict(
        list(get_projected_points(data_dir).groupby(["market", "channel"]).lift)
    )
    quantile_rows = projections.approx_lift_quantiles(spark, data_dir).collect()
    assert sorted((row.market, row.channel) for row in quantile_rows) == sorted(lifts)
    for market, channel, n_plans, *quantiles in quantile_rows:
        assert n_plans == len(lifts[market, channel])
        for estimate, probability in zip(quantiles, (0.05, 0.5, 0.95), strict=True):
            assert_near_quantile(
                estimate, lifts[market, channel], probability, rank_error=0.005
            )


def test_scatter_sample_weights_sum_to_market_row_counts(spark, data_dir):
    points = get_projected_points(data_dir).set_index("plan_id")
    sample = (
        projections.scatter_sample(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("plan_id")
    )
    market_counts = points.groupby("market").size()
    assert sample.index.is_unique
    assert dict(sample.groupby("market").size()) == dict(market_counts.clip(upper=200))
    assert dict(sample.groupby("market").weight.sum()) == pytest.approx(
        dict(market_counts)
    )
    np.testing.assert_allclose(sample.rev_change_abs, points.lift[sample.index])
    np.testing.assert_allclose(
        sample.bid_change_percent, (points.r[sample.index] - 1) * 100
    )


def test_scatter_sample_is_uniform_and_independent_of_partitioning(spark):
    plans_df = project_plans(table(spark, "bid_plans", [{}] * 3000))
    sampled_ids = values(sample_points(plans_df), "plan_id")
    assert sampled_ids == values(
        sample_points(plans_df.repartition(5, -plans_df.plan_id)), "plan_id"
    )
    assert len(sampled_ids) == 200
    assert np.mean(np.array(sampled_ids) > 1500) == pytest.approx(0.5, abs=0.12)
