"""Queries that apply the bid policy to the full history and validate manual bid plans."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.operators import alternatives, bids, budget
from bidwright.operators.allocation import allocate_spend
from bidwright.operators.bid_paths import compound_bids
from bidwright.queries.inputs import (
    load_snapshots_with_estimates,
    load_recommendation_history,
)
from bidwright.sources.datasets import read_dataset
from bidwright.sources.scratch import new_shared_path
from bidwright.sources.tables import read_table, write_csv, write_table


def ranked_bid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all recommendations by relative bid change, descending.

    Ties are broken by ascending `row_id`, and null bids rank last.
    """
    output_cols = [
        "value_per_click_current",
        "value_per_click_pred",
        "bid_old",
        "ratio_capped",
        "bid_new",
        "change_pct",
    ]
    ranked_df = bids.rank_changes(
        load_recommendation_history(spark, data_dir).select("row_id", *output_cols)
    )
    return ranked_df.select("row_id", "change_rank", *output_cols)


def top_bid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five recommendations by bid change.

    Rows are selected regardless of sign and numbered in rank order, so the largest decrease is
    last.
    """
    return bids.extreme_changes(load_recommendation_history(spark, data_dir))


def top_bid_changes_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest bid increases and five largest decreases per campaign."""
    return bids.get_top_changes_per_campaign(
        load_recommendation_history(spark, data_dir)
    )


def bid_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of recommended bids and changes, with counts of increases and decreases."""
    return bids.bid_range(load_recommendation_history(spark, data_dir))


def bid_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids constrained by the step limit or bid caps, by market and channel."""
    return bids.summarize_binding_limits(load_recommendation_history(spark, data_dir))


def current_bid_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest bid per placement as CSV for upload to an ad platform."""
    path = new_shared_path(spark, "bid_sheet")
    write_csv(bids.bid_sheet(load_recommendation_history(spark, data_dir)), path)
    return read_table(spark, path)


def compounded_bid_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each placement's bid over time, assuming every recommendation is applied.

    Each step starts from the previous recommendation instead of the actual historical bid, so
    small changes in the same direction compound until the bid reaches a cap.
    """
    return compound_bids(load_recommendation_history(spark, data_dir))


def step_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project cost and revenue for a range of step limits under the conservative scenario."""
    return alternatives.sweep_step_limits(load_recommendation_history(spark, data_dir))


def plan_policy_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure directional agreement of manual plans with the bid policy, by market and channel."""
    plans_df = read_dataset(spark, data_dir, "bid_plans")
    return alternatives.compute_plan_agreement(
        plans_df, load_recommendation_history(spark, data_dir)
    )


def plan_guardrail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans that violate the step limit or bid caps, along with the allowed bid."""
    return bids.find_guardrail_breaches(read_dataset(spark, data_dir, "bid_plans"))


def budget_neutral_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write planned bids scaled to each campaign's actual spend and return the scaling factors.

    Each factor is the largest that stays within budget, to four decimal places. Bid caps still
    apply, so a campaign that exceeds its budget at the minimum caps is marked infeasible.
    """
    path = new_shared_path(spark, "scaled_bids")
    plans_df = read_dataset(spark, data_dir, "bid_plans").select(
        "plan_id", *budget.SCALING_INPUTS
    )
    write_table(budget.scale_to_budget(plans_df), path)
    return budget.summarize_budget(read_table(spark, path))


def break_even_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the click elasticity at which bid increases break even, by market and channel.

    The result is computed to three decimal places and is null if it exceeds 2. Compare it with
    `observed_click_elasticity`.
    """
    return budget.find_break_even_elasticity(read_dataset(spark, data_dir, "bid_plans"))


def optimal_spend_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the revenue-maximizing bids for each day's actual spend, subject to all bid limits."""
    return allocate_spend(load_snapshots_with_estimates(spark, data_dir))
