"""The bid policy, with reports and checks based on its recommendations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwright.functions.columns import Operand
from bidwright.functions.numeric import clamp, floored_ratio
from bidwright.operators.cleaning import all_not_null, replace_nans_with_nulls
from bidwright.operators.ranking import (
    get_first_per_group,
    with_global_row_number,
    get_top_n_per_group,
)
from bidwright.schema import (
    BID_COLUMNS,
    MEASURE_COLUMNS,
    PLACEMENT_COLUMNS,
    TARGETING_COLUMNS,
)

_CONTEXT_COLUMNS = ("row_id", "date", *TARGETING_COLUMNS, *MEASURE_COLUMNS)
RECOMMENDATION_INPUTS = (*_CONTEXT_COLUMNS, "value_per_click", *BID_COLUMNS)

# Absolute tolerance for treating two bids as equal.
_BID_TOLERANCE = 1e-9
# A change must exceed the step limit by more than this to count as a breach.
_LIMIT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BidPolicy:
    """Step limits for a single recommendation, as multipliers of the current bid."""

    min_ratio: Operand = 0.8
    max_ratio: Operand = 1.2

    def limit(self, ratio: Operand) -> Column:
        """Clamp a bid multiplier to the step limits."""
        return clamp(ratio, self.min_ratio, self.max_ratio)


DEFAULT_POLICY = BidPolicy()


def clamp_to_caps(bid: Operand) -> Column:
    """Clamp a bid to the row's minimum and maximum caps."""
    return clamp(bid, "bid_cap_min", "bid_cap_max")


def relative_bid_change() -> Column:
    """Return the bid change as a fraction of the old bid."""
    return floored_ratio(F.col("bid_new") - F.col("bid_old"), "bid_old")


def bid_change_ordering() -> list[Column]:
    """Return the sort order for recommendations: largest increase first, then by `row_id`."""
    return [F.desc_nulls_last("change_pct"), F.asc("row_id")]


def recommend_bids(
    scored_df: DataFrame, policy: BidPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Scale each bid by the ratio of predicted to current value per click, within safety limits.

    The caps apply after the step limit, so they can force a larger change. Rows with missing
    inputs are kept with a null bid. `change_pct` is a fraction.
    """
    inputs = scored_df.select(
        *_CONTEXT_COLUMNS,
        F.col("value_per_click").alias("value_per_click_current"),
        "value_per_click_pred",
        *BID_COLUMNS,
    )
    return apply_policy(inputs, policy)


def apply_policy(df: DataFrame, policy: BidPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add `ratio_capped`, `bid_new` and `change_pct`, preserving all other columns."""
    return (
        df.withColumn("ratio_capped", policy.limit(_predicted_ratio()))
        .withColumn("bid_new", clamp_to_caps(F.col("bid_old") * F.col("ratio_capped")))
        .withColumn("change_pct", relative_bid_change())
    )


def rank_changes(recommendations: DataFrame) -> DataFrame:
    """Add a global `change_rank` to the recommendations, largest increase first."""
    return with_global_row_number(recommendations, bid_change_ordering(), "change_rank")


def extreme_changes(recommendations: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top and bottom `limit` changes, each in rank order (largest decrease last)."""
    output_columns = [
        "row_id",
        *PLACEMENT_COLUMNS[:-1],
        "bid_old",
        "bid_new",
        "change_pct",
    ]
    changes = recommendations.filter(F.col("change_pct").isNotNull()).select(
        *output_columns
    )
    top_df = changes.orderBy(*bid_change_ordering()).limit(limit)
    bottom_df = changes.orderBy(F.asc("change_pct"), F.desc("row_id")).limit(limit)
    extremes = top_df.withColumn("direction", F.lit("increase")).unionByName(
        bottom_df.withColumn("direction", F.lit("decrease"))
    )
    rank = F.row_number().over(
        Window.partitionBy("direction").orderBy(*bid_change_ordering())
    )
    return extremes.select("direction", rank.alias("place"), *output_columns)


def get_top_changes_per_campaign(
    recommendations: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each campaign's largest bid increases and decreases, ranked by magnitude."""
    change = F.col("change_pct")
    output_columns = ["row_id", "date", "ad_group", "bid_old", "bid_new", "change_pct"]
    changes = recommendations.filter(
        F.col("campaign").isNotNull() & (change != 0)
    ).select(
        "campaign",
        F.when(change > 0, "increase").otherwise("decrease").alias("direction"),
        *output_columns,
    )
    top_changes = get_top_n_per_group(
        changes, ["campaign", "direction"], [F.abs(change).desc(), "row_id"], limit
    )
    return top_changes.select("campaign", "direction", "place", *output_columns)


def bid_range(recommendations: DataFrame) -> DataFrame:
    """Return one row with bid counts by change direction and the min/max bid and change."""
    change = F.col("change_pct")
    return recommendations.agg(
        F.count("*").alias("n_rows"),
        F.count("bid_new").alias("n_recommended"),
        F.count_if(change > 0).alias("n_raised"),
        F.count_if(change < 0).alias("n_cut"),
        F.count_if(change == 0).alias("n_unchanged"),
        F.min("bid_new").alias("min_bid_new"),
        F.max("bid_new").alias("max_bid_new"),
        F.min(change).alias("min_change_pct"),
        F.max(change).alias("max_change_pct"),
    )


def summarize_binding_limits(
    recommendations: DataFrame, policy: BidPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the bids constrained by a step limit or a cap, per market and channel."""
    bid, ratio = F.col("bid_new"), _predicted_ratio()
    uncapped_bid = F.col("bid_old") * F.col("ratio_capped")
    allowed_range = (
        policy.min_ratio - 1 - _LIMIT_TOLERANCE,
        policy.max_ratio - 1 + _LIMIT_TOLERANCE,
    )
    conditions = {
        "n_limit_low": ratio < policy.min_ratio,
        "n_limit_high": ratio > policy.max_ratio,
        "n_cap_raised": bid > uncapped_bid,
        "n_cap_lowered": bid < uncapped_bid,
        "n_crossed_caps": F.col("bid_cap_min") > F.col("bid_cap_max"),
        "n_beyond_limit": ~F.col("change_pct").between(*allowed_range),
    }
    return recommendations.groupBy("market", "channel").agg(
        F.count("*").alias("n_rows"),
        F.count_if(bid.isNull()).alias("n_no_bid"),
        *[
            F.count_if(bid.isNotNull() & condition).alias(name)
            for name, condition in conditions.items()
        ],
    )


def bid_sheet(recommendations: DataFrame) -> DataFrame:
    """Return the latest non-null recommended bid for each placement."""
    required_columns = [*PLACEMENT_COLUMNS, "row_id", "date", "bid_old", "bid_new"]
    candidates = recommendations.select(*required_columns, "change_pct").filter(
        all_not_null(required_columns)
    )
    return get_first_per_group(
        candidates, PLACEMENT_COLUMNS, [F.desc("date"), F.desc("row_id")]
    )


def find_guardrail_breaches(
    plans: DataFrame, policy: BidPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the manual plans that violate the policy, with the reason and the allowed bid."""
    bid = F.col("bid_new")
    allowed_bid = F.col("bid_allowed")
    step_limited_bid = F.col("bid_old") * policy.limit(floored_ratio(bid, "bid_old"))
    reason = (
        F.when(allowed_bid.isNull(), "missing")
        .when(F.col("bid_cap_min") > F.col("bid_cap_max"), "crossed_caps")
        .when(bid < F.col("bid_cap_min"), "below_cap")
        .when(bid > F.col("bid_cap_max"), "above_cap")
        .otherwise("beyond_limit")
    )
    return (
        replace_nans_with_nulls(plans)
        .withColumn("bid_allowed", clamp_to_caps(step_limited_bid))
        .filter(allowed_bid.isNull() | (F.abs(allowed_bid - bid) > _BID_TOLERANCE))
        .select(
            "plan_id",
            "campaign",
            reason.alias("reason"),
            "bid_old",
            "bid_new",
            "bid_allowed",
        )
    )


def diff_bid_versions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows whose bid was added, withdrawn, raised or lowered between two versions."""
    old_bid = F.col("bid_before")
    new_bid = F.col("bid_after")
    change_type = (
        F.when(old_bid.isNull() & new_bid.isNotNull(), "added")
        .when(old_bid.isNotNull() & new_bid.isNull(), "withdrawn")
        .when(new_bid - old_bid > _BID_TOLERANCE, "raised")
        .when(old_bid - new_bid > _BID_TOLERANCE, "lowered")
    )

    def select_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.select("row_id", "campaign", "bid_new").toDF(
            "row_id", f"campaign_{suffix}", f"bid_{suffix}"
        )

    campaign = F.coalesce("campaign_after", "campaign_before")
    return (
        select_with_suffix(before_df, "before")
        .join(select_with_suffix(after_df, "after"), "row_id", "full")
        .select(
            "row_id",
            campaign.alias("campaign"),
            change_type.alias("change"),
            old_bid,
            new_bid,
        )
        .filter(F.col("change").isNotNull())
    )


def _predicted_ratio() -> Column:
    return floored_ratio("value_per_click_pred", "value_per_click_current")
