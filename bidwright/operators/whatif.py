"""Project the effect of new bids on clicks, cost, revenue and conversions.

Projections reflect scenario assumptions rather than measured effects: the optimistic scenario adds
15% to revenue even when no bid changes, and cost scales with the bid but not with extra clicks.
"""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.numeric import floored_ratio, zero_if_missing
from bidwright.operators.frames import collect_at_most

OUTCOME_COLUMNS = ("cost", "conversions", "revenue")
PROJECTION_INPUTS = (
    "clicks",
    *OUTCOME_COLUMNS,
    "value_per_click_pred",
    "bid_old",
    "bid_new",
)


@dataclass(frozen=True)
class Scenario:
    """The bid elasticity of clicks, and multipliers for value per click and conversion rate."""

    name: str
    elasticity: float
    vpc_bonus: float
    cvr_bonus: float


# The built-in scenarios.
CONSERVATIVE = Scenario("conservative", elasticity=0.5, vpc_bonus=1.00, cvr_bonus=1.00)
OPTIMISTIC = Scenario("optimistic", elasticity=0.9, vpc_bonus=1.15, cvr_bonus=1.10)
SCENARIOS = {scenario.name: scenario for scenario in (CONSERVATIVE, OPTIMISTIC)}


def resolve_scenario(scenario: Scenario | str) -> Scenario:
    """Return a `Scenario` unchanged or look up a built-in one by name, raising if it is unknown."""
    if isinstance(scenario, Scenario):
        return scenario
    if scenario not in SCENARIOS:
        raise ValueError(
            f"Unknown scenario {scenario!r}; choose from {', '.join(SCENARIOS)}"
        )
    return SCENARIOS[scenario]


def load_scenarios(df: DataFrame, max_scenarios: int = 1_000) -> list[Scenario]:
    """Load scenarios from a table with `scenario`, `elasticity`, `vpc_bonus` and `cvr_bonus`.

    Scenarios become literals in the query plan, so more than `max_scenarios` raises an error.
    """
    settings_df = df.withColumnRenamed("scenario", "name").select(
        *[field.name for field in fields(Scenario)]
    )
    return [
        Scenario(*row)
        for row in collect_at_most(settings_df, max_scenarios, "scenarios")
    ]


def with_bid_ratio(plans_df: DataFrame) -> DataFrame:
    """Fill missing projection inputs with 0 and add `bid_ratio`, the new bid divided by the old."""
    filled_df = plans_df.withColumns(
        {name: zero_if_missing(name) for name in PROJECTION_INPUTS}
    )
    return filled_df.withColumn("bid_ratio", floored_ratio("bid_new", "bid_old"))


def build_projection_columns(scenario: Scenario) -> dict[str, Column]:
    """Build projections for `with_bid_ratio` output. For a negative bid, all but cost are null."""
    bid_ratio = F.col("bid_ratio")
    clicks = F.when(
        bid_ratio >= 0, F.col("clicks") * F.pow(bid_ratio, scenario.elasticity)
    )
    return {
        "clicks_pred": clicks,
        "cost_pred": F.col("cost") * bid_ratio,
        "rev_pred": clicks * F.col("value_per_click_pred") * scenario.vpc_bonus,
        "conv_pred": clicks
        * floored_ratio("conversions", "clicks")
        * scenario.cvr_bonus,
    }


def project_plans(plans_df: DataFrame, scenario: Scenario = OPTIMISTIC) -> DataFrame:
    """Add each plan's projected outcomes and changes. The two `_pct` columns are fractions.

    A plan is any row with a `bid_new`, whether set by the bid policy or manually.
    """
    revenue_change = F.col("rev_pred") - F.col("revenue")
    return (
        with_bid_ratio(plans_df)
        .withColumns(build_projection_columns(scenario))
        .withColumns(
            {
                "roas_pred": floored_ratio("rev_pred", "cost_pred"),
                "bid_change_pct": F.col("bid_ratio") - 1.0,
                "rev_change_abs": revenue_change,
                "rev_change_pct": floored_ratio(revenue_change, "revenue"),
            }
        )
    )
