"""Compare projected outcomes with baseline actuals.

Both sides are aggregated before joining, so no join here operates on row-level data.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import date_literal, explode_records
from bidwright.functions.marketing import lift_percent
from bidwright.functions.numeric import floored_ratio, total, zero_if_missing
from bidwright.operators.cleaning import all_not_null
from bidwright.operators.ranking import rank_totals
from bidwright.operators.trends import with_rolling_means, with_running_totals
from bidwright.operators.whatif import (
    OPTIMISTIC,
    Scenario,
    build_projection_columns,
    with_bid_ratio,
)
from bidwright.schema import SEGMENT_COLUMNS

ACTUAL_KPIS = ("cost", "rev", "conv", "roas")
DAILY_KPIS = (*ACTUAL_KPIS, *(f"{name}_pred" for name in ACTUAL_KPIS))

# Maps each row label in the KPI table to its source column.
_KPI_TITLES = {"Cost": "cost", "Revenue": "rev", "Conversions": "conv", "ROAS": "roas"}


def actual_total_aggs() -> list[Column]:
    """Return aggregate expressions for the actual `cost`, `rev` and `conv` totals."""
    sources = {"cost": "cost", "rev": "revenue", "conv": "conversions"}
    return [
        total(zero_if_missing(source)).alias(name) for name, source in sources.items()
    ]


def projected_total_aggs() -> list[Column]:
    """Return aggregate expressions for the `cost_pred`, `rev_pred` and `conv_pred` totals."""
    return [total(name).alias(name) for name in ("cost_pred", "rev_pred", "conv_pred")]


def filter_to_planned_period(baseline: DataFrame, plans: DataFrame) -> DataFrame:
    """Filter the baseline to the date range covered by the plans, inclusive.

    The bounds are collected and used as literals, so predicate pushdown can skip data outside the
    range when scanning a long history.
    """
    start_date, end_date = plans.agg(F.min("date"), F.max("date")).first()
    return baseline.filter(
        F.col("date").between(date_literal(start_date), date_literal(end_date))
    )


def compare_daily(baseline: DataFrame, projected: DataFrame) -> DataFrame:
    """Compare actual and projected KPIs for each date present in both inputs."""
    actuals = baseline.groupBy("date").agg(*actual_total_aggs())
    projections = projected.groupBy("date").agg(*projected_total_aggs())
    return _with_roas(actuals.join(projections, "date")).select("date", *DAILY_KPIS)


def compute_daily_trends(daily: DataFrame) -> DataFrame:
    """Add rolling KPI means and cumulative revenue to the daily comparison."""
    return with_running_totals(
        with_rolling_means(daily, DAILY_KPIS), ["rev", "rev_pred"]
    )


def kpi_summary(daily: DataFrame, scenario: Scenario) -> DataFrame:
    """Aggregate the daily comparison to one row of actual and projected totals and revenue lift."""
    sum_columns = [
        f"{name}{suffix}"
        for name in ("cost", "rev", "conv")
        for suffix in ("", "_pred")
    ]
    totals = daily.agg(
        F.lit(scenario.name).alias("scenario"),
        F.count("*").alias("n_days"),
        *[total(name).alias(name) for name in sum_columns],
    )
    return _with_roas(totals).withColumns(
        {
            "rev_lift_abs": F.col("rev_pred") - F.col("rev"),
            "rev_lift_pct": lift_percent(),
        }
    )


def kpi_table(summary: DataFrame) -> DataFrame:
    """Unpivot the output of `kpi_summary` to one row per metric, for use in a bar chart."""
    metrics = (
        {"metric": title, "baseline": F.col(name), "recommended": F.col(f"{name}_pred")}
        for title, name in _KPI_TITLES.items()
    )
    return summary.select("scenario", explode_records(metrics))


def lift_by_segment(
    baseline: DataFrame,
    projected: DataFrame,
    dimensions: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Rank the segments of each dimension by revenue lift, in a single pass over each input."""

    def group_by_segment(df: DataFrame, measure: str):
        unpivoted = df.unpivot(measure, list(dimensions), "dimension", "segment")
        return unpivoted.groupBy("dimension", "segment")

    actuals = group_by_segment(baseline, "revenue").agg(
        total(zero_if_missing("revenue")).alias("rev")
    )
    projections = group_by_segment(projected, "rev_pred").agg(
        total("rev_pred").alias("rev_pred"), F.count("*").alias("n_plans")
    )
    lifts = _with_lift(actuals.join(projections, ["dimension", "segment"]))
    return rank_totals(
        lifts, ["dimension"], [F.desc("lift_pct"), "segment"], "lift_rank"
    )


def sweep_scenarios(
    baseline: DataFrame,
    plans: DataFrame,
    scenarios: Sequence[Scenario],
    by: str = "market",
) -> DataFrame:
    """Compute each segment's KPIs under every scenario in a single pass over the plans.

    The bonuses are constant multipliers, so plans are summed once per distinct elasticity and only
    the totals are expanded to scenarios.
    """
    if not scenarios:
        return sweep_scenarios(baseline, plans, [OPTIMISTIC], by).limit(0)

    def build_aggs(scenario: Scenario):
        base_projection = build_projection_columns(
            replace(scenario, vpc_bonus=1.0, cvr_bonus=1.0)
        )
        return {
            "scenario": scenario.name,
            "cost_pred": total(base_projection["cost_pred"]),
            "rev_pred": total(base_projection["rev_pred"]) * scenario.vpc_bonus,
            "conv_pred": total(base_projection["conv_pred"]) * scenario.cvr_bonus,
        }

    actuals = baseline.groupBy(by).agg(*actual_total_aggs())
    projections = (
        with_bid_ratio(plans)
        .groupBy(by)
        .agg(explode_records(map(build_aggs, scenarios)))
    )
    return actuals.join(projections, by).select(
        "scenario",
        *actuals.columns,
        "cost_pred",
        "rev_pred",
        "conv_pred",
        floored_ratio("rev_pred", "cost_pred").alias("roas_pred"),
        lift_percent().alias("lift_pct"),
    )


def aggregate_plan_totals(projected: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate projections and actuals over the same plans per group. Supports streaming input."""
    totals = (
        projected.filter(all_not_null(by))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_plans"),
            F.count_if(F.col("bid_ratio") > 1).alias("n_raised"),
            *actual_total_aggs(),
            *projected_total_aggs(),
        )
    )
    return _with_lift(totals.drop("conv", "conv_pred"))


def compute_like_for_like_lift(projected: DataFrame) -> DataFrame:
    """Compute each ad group's lift net of incremental cost, ranked within its campaign."""
    gains = (
        aggregate_plan_totals(projected, ["campaign", "ad_group"])
        .drop("n_raised")
        .withColumn(
            "net_gain", F.col("lift_abs") - (F.col("cost_pred") - F.col("cost"))
        )
    )
    return rank_totals(
        gains, ["campaign"], [F.desc("net_gain"), "ad_group"], "gain_rank"
    )


def compute_lift_attribution(
    projected: DataFrame, by: Sequence[str] = ("market", "channel")
) -> DataFrame:
    """Decompose each group's revenue lift into three components and report the incremental cost.

    `from_prediction` is the predicted value of the baseline clicks minus their actual revenue, and
    `from_bonus` is the scenario's markup. Neither requires a bid change; only `from_bids`, the
    value of the clicks gained or lost, does. A plan with a negative bid loses all its clicks.
    """
    old_value, new_value = (
        F.col(n) * F.col("value_per_click_pred") for n in ("clicks", "clicks_pred")
    )
    return (
        projected.filter(all_not_null(by))
        .fillna(0.0, ["clicks_pred", "rev_pred"])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_plans"),
            F.sum(F.col("rev_pred") - F.col("revenue")).alias("lift_abs"),
            F.sum(old_value - F.col("revenue")).alias("from_prediction"),
            F.sum(new_value - old_value).alias("from_bids"),
            F.sum(F.col("rev_pred") - new_value).alias("from_bonus"),
            F.sum(F.col("cost_pred") - F.col("cost")).alias("extra_cost"),
        )
    )


def _with_roas(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "roas": floored_ratio("rev", "cost"),
            "roas_pred": floored_ratio("rev_pred", "cost_pred"),
        }
    )


def _with_lift(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {"lift_abs": F.col("rev_pred") - F.col("rev"), "lift_pct": lift_percent()}
    )
