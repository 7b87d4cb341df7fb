"""Comparisons of the bid policy with alternative step limits and manual bid plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.operators.bids import BidPolicy, apply_policy, relative_bid_change
from bidwright.operators.cleaning import all_not_null, replace_nans_with_nulls
from bidwright.operators.impact import filter_to_planned_period, aggregate_plan_totals
from bidwright.operators.whatif import CONSERVATIVE, Scenario, project_plans
from bidwright.schema import PLACEMENT_COLUMNS

STEP_LIMITS_PCT = (0, 5, 10, 20, 35, 50)


def sweep_step_limits(
    recommendations: DataFrame,
    limits_pct: Sequence[int] = STEP_LIMITS_PCT,
    scenario: Scenario = CONSERVATIVE,
) -> DataFrame:
    """Project total cost and revenue under each step limit, for rows with a recommended bid.

    A limit of 0 isolates the effect of the caps and the predictions. All limits are evaluated in
    one pass, and only the aggregated totals are shuffled.
    """
    limit = F.col("step_limit_pct")
    sweep_df = recommendations.filter(F.col("bid_new").isNotNull()).withColumn(
        "step_limit_pct", F.explode(F.lit(list(limits_pct)))
    )
    policy = BidPolicy((100 - limit) / 100.0, (100 + limit) / 100.0)
    return aggregate_plan_totals(
        project_plans(apply_policy(sweep_df, policy), scenario), ["step_limit_pct"]
    )


def compute_plan_agreement(plans: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Compare manually planned and recommended bid changes per market and channel.

    Plans have no foreign key to a snapshot, so the join key is placement and date. Each side is
    first deduplicated to its most recently loaded change to prevent join fan-out.
    """
    join_keys = ["date", *PLACEMENT_COLUMNS]

    def get_latest_change(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
        return (
            replace_nans_with_nulls(
                df.select(order_col, *join_keys, "bid_old", "bid_new")
            )
            .filter(all_not_null([*join_keys, "bid_new"]) & (F.col("bid_old") > 0))
            .groupBy(*join_keys)
            .agg(F.max_by(relative_bid_change(), order_col).alias(output_col))
        )

    planned = F.col("planned")
    recommended = F.col("recommended")
    return (
        get_latest_change(plans, "plan_id", "planned")
        .join(
            get_latest_change(
                filter_to_planned_period(recommendations, plans),
                "row_id",
                "recommended",
            ),
            join_keys,
        )
        .groupBy("market", "channel")
        .agg(
            F.count("*").alias("n_paired"),
            F.count_if(F.signum(planned) == F.signum(recommended)).alias("n_agreeing"),
            F.count_if(F.signum(planned) * F.signum(recommended) < 0).alias(
                "n_opposed"
            ),
            F.avg(planned).alias("avg_planned_change"),
            F.avg(recommended).alias("avg_recommended_change"),
        )
    )
