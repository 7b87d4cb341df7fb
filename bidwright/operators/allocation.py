"""Reallocate each day's spend across bids to maximise projected revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.numeric import floored_ratio, clamp_non_null
from bidwright.operators.bids import DEFAULT_POLICY, BidPolicy, clamp_to_caps
from bidwright.operators.cleaning import all_not_null
from bidwright.operators.lookup import Lookup, estimate_row_bytes
from bidwright.operators.whatif import OPTIMISTIC, Scenario, build_projection_columns
from bidwright.schema import BID_COLUMNS
from bidwright.sources.scratch import materialize, materialize_with_metrics

_REQUIRED_POSITIVE_COLUMNS = ("clicks", "cost", "value_per_click_pred", *BID_COLUMNS)
_SEARCH_FAN_OUT = 32
# Relative tolerance for comparing sums, and convergence tolerance for the level search.
_SLACK, _FINEST_STEP = 1e-9, 1e-11


def allocate_spend(
    df: DataFrame, scenario: Scenario = OPTIMISTIC, policy: BidPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find the allowed bids that maximise each day's projected revenue within its actual cost.

    Only rows with a date and positive clicks, cost, prediction, bid and caps are eligible. If the
    minimum allowed bids already exceed a day's budget, they are used and `feasible` is false.

    At the optimum, all bids not at a bound have the same marginal return. One value per day,
    `level`, therefore determines every bid, and spend increases with it. The search intervals for
    all days are narrowed together, using only aggregations, until no bid hits a bound within them.
    """
    if not 0 < scenario.elasticity < 1:
        raise ValueError(
            "Allocation needs diminishing returns: an elasticity between 0 and 1"
        )
    old_bid = 1 / floored_ratio(1.0, "bid_old")
    log_return = F.log("clicks") + F.log("value_per_click_pred") - F.log("cost")
    eligible_df = df.filter(
        all_not_null(["date", *_REQUIRED_POSITIVE_COLUMNS])
        & (F.least(*_REQUIRED_POSITIVE_COLUMNS) > 0)
    )
    eligible_df = materialize(
        eligible_df.select(
            "row_id",
            "date",
            *_REQUIRED_POSITIVE_COLUMNS,
            clamp_to_caps(F.col("bid_old") * policy.min_ratio).alias("lowest"),
            clamp_to_caps(F.col("bid_old") * policy.max_ratio).alias("highest"),
            floored_ratio("cost", "bid_old").alias("cost_per_bid"),
            (F.log(old_bid) + log_return / (1 - scenario.elasticity)).alias("merit"),
        )
    )
    level, step = F.col("level"), F.col("step")
    low_bid = _bid_at_level(level)
    high_bid = _bid_at_level(level + step)
    # Within the interval, unclamped bids are linear in spend, so interpolate between the endpoints.
    fraction = F.try_divide(
        F.sum("cost") - _total_spend(low_bid), _total_spend(high_bid - low_bid)
    )
    daily_df = (
        _narrow_level_range(eligible_df)
        .groupBy("date", "level", "step")
        .agg(
            F.sum("cost").alias("day_budget"),
            (_total_spend(F.col("lowest")) <= F.sum("cost") * (1 + _SLACK)).alias(
                "feasible"
            ),
            clamp_non_null(F.coalesce(fraction, F.lit(0.0)), 0.0, 1.0).alias("share"),
        )
    )
    bids_df = Lookup.of(daily_df, ["date"]).join(eligible_df)
    bids_df = bids_df.withColumn(
        "bid_new", low_bid + F.col("share") * (high_bid - low_bid)
    )
    projections = build_projection_columns(scenario)
    return bids_df.withColumn("bid_ratio", floored_ratio("bid_new", "bid_old")).select(
        *("row_id", "date", "day_budget", "feasible", "bid_old", "bid_new"),
        *(projections[name].alias(name) for name in ("cost_pred", "rev_pred")),
    )


def _narrow_level_range(eligible_df: DataFrame) -> DataFrame:
    """Add `level` and `step` such that each day's optimal level lies in [level, level + step]."""
    level, step = F.col("level"), F.col("step")
    breakpoints = [F.log(bound) - F.col("merit") for bound in ("lowest", "highest")]
    crosses_lower, crosses_upper = (
        point.between(level, level + step) for point in breakpoints
    )
    intervals_df = eligible_df.groupBy("date").agg(
        (F.min(breakpoints[0]) - 1).alias("level"),
        (F.max(breakpoints[1]) - F.min(breakpoints[0]) + 2).alias("step"),
        F.lit(True).alias("may_bend"),
    )
    n_within_budget = sum(
        (
            _total_spend(_bid_at_level(level + step * (i / _SEARCH_FAN_OUT)))
            <= F.sum("cost")
        ).cast("int")
        for i in range(1, _SEARCH_FAN_OUT)
    )
    while True:
        intervals_df, metrics = materialize_with_metrics(
            intervals_df,
            n_bytes=F.sum(estimate_row_bytes(intervals_df)),
            is_open=F.bool_or("may_bend"),
        )
        joined_df = Lookup(
            intervals_df.drop("may_bend"), ["date"], metrics["n_bytes"] or 0
        ).join(eligible_df)
        if not metrics["is_open"]:
            return joined_df
        intervals_df = joined_df.groupBy("date").agg(
            (F.max(level) + F.max(step) * (n_within_budget / _SEARCH_FAN_OUT)).alias(
                "level"
            ),
            (F.max(step) / _SEARCH_FAN_OUT).alias("step"),
            F.bool_or((crosses_lower | crosses_upper) & (step > _FINEST_STEP)).alias(
                "may_bend"
            ),
        )


def _bid_at_level(level: Column) -> Column:
    return clamp_non_null(F.exp(level + F.col("merit")), "lowest", "highest")


def _total_spend(bid: Column) -> Column:
    return F.sum(F.col("cost_per_bid") * bid)
