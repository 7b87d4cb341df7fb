"""Budget-constrained bid scaling and break-even analysis for bid increases."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwright.functions.columns import explode_records
from bidwright.functions.numeric import floored_ratio, clamp_non_null
from bidwright.operators.bids import clamp_to_caps
from bidwright.operators.cleaning import all_not_null, replace_nans_with_nulls
from bidwright.operators.lookup import Lookup
from bidwright.schema import BID_COLUMNS
from bidwright.sources.scratch import materialize

SCALING_INPUTS = ("campaign", "cost", *BID_COLUMNS, "bid_new")

# Scale factors run from 0 to 1 in steps of 0.0001; elasticities from 0 to 2 in steps of 0.001.
FACTOR_STEPS = 10_000
ELASTICITY_STEPS_PER_UNIT = 1_000
MAX_ELASTICITY = 2

# Relative tolerance for treating two sums as equal.
_BUDGET_TOLERANCE = 1e-9
_SEARCH_PASSES = 3
_GROUP_KEYS = ("market", "channel")


def scale_to_budget(plans: DataFrame) -> DataFrame:
    """Scale each campaign's planned bids down until projected spend is within actual spend.

    Returns the plans that have a campaign, both caps and a positive cost and bids. Adds the
    campaign's `factor`, the resulting `bid_scaled`, and `feasible`, which is false if spend
    exceeds the budget even at the minimum caps.
    """
    valid_plans = replace_nans_with_nulls(plans).filter(
        all_not_null(["campaign", "bid_cap_min", "bid_cap_max"])
        & _all_positive("cost", "bid_old", "bid_new")
    )
    factors = Lookup.of(_solve_max_budget_factor(valid_plans), ["campaign"])
    scaled_bid = clamp_to_caps(F.col("factor") * F.col("bid_new"))
    return factors.join(valid_plans).withColumn("bid_scaled", scaled_bid)


def summarize_budget(scaled_plans: DataFrame) -> DataFrame:
    """Summarize `scale_to_budget` output per campaign: budget, planned spend and scaled spend."""
    return (
        scaled_plans.groupBy("campaign", "factor", "feasible")
        .agg(
            F.count("*").alias("n_plans"),
            F.sum("cost").alias("budget"),
            F.sum(_spend_at_bid(clamp_to_caps("bid_new"))).alias("spend_planned"),
            F.sum(_spend_at_bid(F.col("bid_scaled"))).alias("spend_scaled"),
        )
        .select(
            "campaign",
            "n_plans",
            "budget",
            "spend_planned",
            "factor",
            "spend_scaled",
            "feasible",
        )
    )


def find_break_even_elasticity(plans: DataFrame) -> DataFrame:
    """Find the lowest click elasticity at which bid increases break even, per market and channel.

    Revenue gain is monotonic in elasticity, so all groups run a coarse-to-fine grid search at once:
    each pass tests a dozen evenly spaced values and narrows to the interval after the last one
    that is below break-even.
    """
    ratio = F.col("ratio")
    # Pre-aggregate by ratio: equal ratios scale alike, and manual plans tend to use round numbers.
    totals_by_ratio = materialize(
        replace_nans_with_nulls(plans)
        .withColumn("ratio", floored_ratio("bid_new", "bid_old"))
        .filter(all_not_null(_GROUP_KEYS) & (ratio > 1))
        .filter(_all_positive("clicks", "cost", "value_per_click_pred", "bid_old"))
        .groupBy(*_GROUP_KEYS, "ratio")
        .agg(
            F.count("*").alias("n_plans"),
            F.sum(F.col("cost") * (ratio - 1)).alias("extra_cost"),
            F.sum(F.col("clicks") * F.col("value_per_click_pred")).alias("value"),
        )
    )

    def compute_gain(step: Column) -> Column:
        return F.sum(
            F.col("value") * (F.pow(ratio, step / ELASTICITY_STEPS_PER_UNIT) - 1)
        )

    last_step = MAX_ELASTICITY * ELASTICITY_STEPS_PER_UNIT
    fan_out = math.ceil((last_step + 2) ** (1 / _SEARCH_PASSES))
    # Invariant: every grid step before `step` is below break-even.
    step = F.col("step")
    required_gain = F.sum("extra_cost") * (1 - _BUDGET_TOLERANCE)
    search_df = totals_by_ratio.withColumn("step", F.lit(0))
    for stride in (fan_out**power for power in reversed(range(_SEARCH_PASSES))):
        n_below = sum(
            (compute_gain(step + i * stride - 1) < required_gain).cast("int")
            for i in range(1, fan_out)
        )
        next_steps = search_df.groupBy(*_GROUP_KEYS, "step").agg(
            (step + n_below * stride).alias("next")
        )
        lower_bounds = next_steps.select(*_GROUP_KEYS, F.col("next").alias("step"))
        search_df = Lookup.of(lower_bounds, _GROUP_KEYS).join(totals_by_ratio)

    breaks_even = step <= last_step
    return (
        search_df.groupBy(*_GROUP_KEYS, "step")
        .agg(
            F.sum("n_plans").alias("n_plans"),
            F.sum("extra_cost").alias("extra_cost"),
            F.when(breaks_even, step / ELASTICITY_STEPS_PER_UNIT).alias("elasticity"),
            F.when(breaks_even, compute_gain(step)).alias("extra_revenue"),
        )
        .drop("step")
    )


def _solve_max_budget_factor(valid_plans: DataFrame) -> DataFrame:
    """Find each campaign's largest scale factor within budget, in one pass over its plans.

    As the factor grows, a plan's spend is constant at the minimum cap, rises linearly, then is
    constant at the maximum cap. A campaign's overspend is therefore piecewise linear:
    `level + slope * step` between breakpoints. A cumulative sum of the deltas at each breakpoint
    gives every linear segment, at most one per grid step.
    """
    min_bid = F.least("bid_cap_min", "bid_cap_max")
    max_bid = F.col("bid_cap_max")
    spend_per_step = _spend_at_bid(F.col("bid_new")) / FACTOR_STEPS

    def get_step_for_bid(bid: Column) -> Column:
        return F.ceil(
            clamp_non_null(bid / F.col("bid_new") * FACTOR_STEPS, 0, FACTOR_STEPS + 1)
        )

    min_bid_step = get_step_for_bid(min_bid)
    max_bid_step = get_step_for_bid(max_bid)
    min_spend = F.when(min_bid_step > 0, _spend_at_bid(min_bid)).otherwise(0.0)
    budget = F.col("cost") * (1 + _BUDGET_TOLERANCE)
    breakpoints = [
        {"step": F.lit(0).cast("bigint"), "level": min_spend - budget, "slope": 0.0},
        {"step": min_bid_step, "level": -min_spend, "slope": spend_per_step},
        {
            "step": max_bid_step,
            "level": _spend_at_bid(max_bid),
            "slope": -spend_per_step,
        },
    ]

    campaign_window = Window.partitionBy("campaign").orderBy("step")
    start, end, intercept, slope = map(F.col, ("step", "last", "level", "slope"))
    zero_crossing = F.floor(clamp_non_null(F.try_divide(-intercept, slope), start, end))
    feasible_step = F.when(intercept + slope * end <= 0, end).when(
        intercept + slope * start <= 0, zero_crossing
    )
    return (
        valid_plans.select("campaign", explode_records(breakpoints))
        .filter(start <= FACTOR_STEPS)
        .groupBy("campaign", "step")
        .agg(F.sum(intercept).alias("level"), F.sum(slope).alias("slope"))
        .select(
            "campaign",
            "step",
            (F.lead(start, 1, FACTOR_STEPS + 1).over(campaign_window) - 1).alias(
                "last"
            ),
            F.sum(intercept).over(campaign_window).alias("level"),
            F.sum(slope).over(campaign_window).alias("slope"),
        )
        .groupBy("campaign")
        .agg(
            F.coalesce(F.max(feasible_step) / FACTOR_STEPS, F.lit(0.0)).alias("factor"),
            F.max(feasible_step).isNotNull().alias("feasible"),
        )
    )


def _spend_at_bid(bid: Column) -> Column:
    return floored_ratio(F.col("cost") * bid, "bid_old")


def _all_positive(*columns: str) -> Column:
    return all_not_null(columns) & (F.least(*columns) > 0)
