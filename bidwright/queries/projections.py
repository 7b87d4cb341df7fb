"""Project the outcomes of manual bid plans and compare them with actuals.

Queries use the optimistic scenario unless they compare scenarios.
"""

from pyspark.sql import DataFrame, SparkSession

from bidwright.operators import backtest, bid_effects, impact
from bidwright.operators.estimates import with_latest_estimate
from bidwright.operators.whatif import OPTIMISTIC, load_scenarios
from bidwright.plans import compare
from bidwright.queries.inputs import (
    load_planned_baseline,
    load_projected_plans,
    load_usable_snapshots,
)
from bidwright.sources.datasets import read_dataset
from bidwright.sources.scratch import materialize, new_shared_path
from bidwright.sources.tables import read_table, write_csv, write_table


def whatif_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each plan's clicks, cost, revenue, conversions, ROAS, and bid and revenue changes.

    Missing numeric values are treated as 0, so a plan without a bid has projections of 0.
    """
    projected_columns = [f"{name}_pred" for name in ("clicks", *impact.ACTUAL_KPIS)]
    return load_projected_plans(spark, data_dir).select(
        "plan_id",
        *projected_columns,
        "bid_change_pct",
        "rev_change_abs",
        "rev_change_pct",
    )


def daily_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and projected cost, revenue, conversions and ROAS by date.

    Only dates with both snapshots and plans are kept, so a missing day is not mistaken for a loss.
    """
    return impact.compare_daily(
        load_planned_baseline(spark, data_dir), load_projected_plans(spark, data_dir)
    )


def rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-row moving averages of actual and projected daily KPIs.

    Each row is one date in the daily comparison, so date gaps extend the window beyond a week.
    """
    trends_df = impact.compute_daily_trends(daily_comparison(spark, data_dir))
    return trends_df.select("date", *[f"{name}_roll" for name in impact.DAILY_KPIS])


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of actual and projected revenue over the dates that have both."""
    trends_df = impact.compute_daily_trends(daily_comparison(spark, data_dir))
    return trends_df.select("date", "rev", "rev_pred", "rev_cum", "rev_pred_cum")


def rerun_with_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both built-in scenarios' KPI tables after a rerun of one overwrites its own output."""
    output_dir = new_shared_path(spark, "reports")
    baseline_df = load_usable_snapshots(spark, data_dir)
    plans_df = read_dataset(spark, data_dir, "bid_plans")
    for scenario in ("optimistic", "conservative", "optimistic"):
        compare.write_kpi_table(baseline_df, plans_df, output_dir, scenario)

    def read_kpi_table(scenario: str) -> DataFrame:
        return read_table(
            spark, compare.get_report_path(output_dir, scenario, compare.KPI_TABLE)
        )

    return read_kpi_table("optimistic").unionByName(read_kpi_table("conservative"))


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's KPIs under every scenario in `bid_scenarios`.

    The spread between scenarios shows how sensitive a market's lift is to the assumptions.
    """
    scenarios = load_scenarios(read_dataset(spark, data_dir, "bid_scenarios"))
    plans_df = read_dataset(spark, data_dir, "bid_plans")
    return impact.sweep_scenarios(
        load_planned_baseline(spark, data_dir), plans_df, scenarios
    )


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each scenario against the outcomes of historical bid increases and decreases.

    Also writes every applied change, with the `row_id` of the snapshots before and after it.
    """
    changes_path = new_shared_path(spark, "applied_changes")
    write_table(
        backtest.applied_changes(load_usable_snapshots(spark, data_dir)), changes_path
    )
    estimates_df = read_dataset(spark, data_dir, "vpc_estimates")
    scenarios = load_scenarios(read_dataset(spark, data_dir, "bid_scenarios"))
    changes_df = with_latest_estimate(read_table(spark, changes_path), estimates_df)
    return backtest.compute_projection_errors(changes_df, scenarios)


def lift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank revenue lift by market, channel and device, and write one report per dimension.

    The baseline includes every snapshot in the plans' date range, so rows without a plan lower the
    lift. The `like_for_like_lift` query excludes them.
    """
    baseline_df = load_planned_baseline(spark, data_dir)
    projected_df = load_projected_plans(spark, data_dir)
    lift_df = impact.lift_by_segment(baseline_df, projected_df)
    compare.write_reports(
        compare.build_segment_reports(lift_df),
        new_shared_path(spark, "reports"),
        OPTIMISTIC,
    )
    return lift_df.drop("n_plans")


def like_for_like_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare projections with actuals for the same rows and rank ad groups within each campaign."""
    return impact.compute_like_for_like_lift(load_projected_plans(spark, data_dir))


def lift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the lift in each market and channel to bid changes versus assumptions."""
    return impact.compute_lift_attribution(load_projected_plans(spark, data_dir))


def lift_by_bid_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue lift by bid increase bucket.

    All six buckets are returned, including empty ones. Increases above 100% are excluded.
    """
    return bid_effects.aggregate_lift_by_bucket(load_projected_plans(spark, data_dir))


def raised_bid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean increase, mean lift and count of raised bids by market and channel."""
    return bid_effects.raised_bid_profile(load_projected_plans(spark, data_dir))


def market_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lift of raised bids for every market and channel and write the pivot table."""
    profile_df = materialize(raised_bid_profile(spark, data_dir))
    write_csv(
        bid_effects.pivot_lift_by_channel(profile_df),
        new_shared_path(spark, "market_channel_lift"),
    )
    return bid_effects.build_lift_grid(profile_df)


def top_gaining_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 market, channel and device combinations by revenue gain from raised bids."""
    return bid_effects.top_gaining_segments(load_projected_plans(spark, data_dir))


def bid_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per plan for the scatter plot of bid change versus revenue change.

    Plans with a negative bid have no projected revenue and are excluded.
    """
    return bid_effects.change_points(load_projected_plans(spark, data_dir), "plan_id")


def bid_revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of bid change versus revenue change, for plotting any number of plans."""
    return bid_effects.compute_change_density(load_projected_plans(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 plans per market for the scatter plot of bid change versus revenue change.

    Sampling is deterministic. `weight` is the number of plans each sampled row represents.
    """
    return bid_effects.sample_points(load_projected_plans(spark, data_dir))


def approx_lift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-plan lift quantiles by market and channel to show spread that averages hide."""
    return bid_effects.compute_lift_percentiles(load_projected_plans(spark, data_dir))
