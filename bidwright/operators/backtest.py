"""Backtesting of what-if projections against historical bid changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidwright.functions.columns import explode_records
from bidwright.functions.numeric import zero_if_missing
from bidwright.operators.cleaning import all_not_null
from bidwright.operators.ranking import get_first_per_group
from bidwright.operators.whatif import OPTIMISTIC, Scenario, build_projection_columns
from bidwright.schema import PLACEMENT_COLUMNS

# Maps each projected measure's report alias to its source column.
_MEASURE_COLUMN_BY_ALIAS = {
    "clicks": "clicks",
    "cost": "cost",
    "rev": "revenue",
    "conv": "conversions",
}


def applied_changes(snapshots: DataFrame) -> DataFrame:
    """Return pairs of consecutive snapshots per placement whose bids are positive and differ.

    The earlier snapshot keeps its column names and the later one's are suffixed with `_after`.
    Before the window runs, each placement and date is deduplicated to its last loaded row.
    """
    snapshot_keys = [*PLACEMENT_COLUMNS, "date"]
    measures = [
        zero_if_missing(name).alias(name) for name in _MEASURE_COLUMN_BY_ALIAS.values()
    ]
    daily_df = snapshots.filter(all_not_null(snapshot_keys)).select(
        *snapshot_keys, "row_id", "bid_old", *measures
    )
    placement_window = Window.partitionBy(*PLACEMENT_COLUMNS).orderBy("date")
    lead_columns = ("row_id", "date", *_MEASURE_COLUMN_BY_ALIAS.values())
    return (
        get_first_per_group(daily_df, snapshot_keys, [F.desc("row_id")])
        .withColumns(
            {
                f"{name}_after": F.lead(name).over(placement_window)
                for name in lead_columns
            }
        )
        .withColumn("bid_new", F.lead("bid_old").over(placement_window))
        .filter("bid_old > 0 and bid_new > 0 and bid_new != bid_old")
    )


def compute_projection_errors(
    changes: DataFrame, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Compare actual and projected outcomes per scenario and bid change direction.

    Only changes whose earlier snapshot has a `value_per_click_pred` are included.
    """
    if not scenarios:
        return compute_projection_errors(changes, [OPTIMISTIC]).limit(0)
    exploded_scenarios = explode_records(map(vars, scenarios))
    projections = build_projection_columns(Scenario(*map(F.col, vars(OPTIMISTIC))))
    sum_exprs = [
        sum_expr
        for alias, source_col in _MEASURE_COLUMN_BY_ALIAS.items()
        for sum_expr in (
            F.sum(f"{source_col}_after").alias(alias),
            F.sum(projections[f"{alias}_pred"]).alias(f"{alias}_pred"),
        )
    ]
    direction = F.when(F.col("bid_ratio") > 1, "raise").otherwise("cut")
    return (
        changes.filter(F.col("value_per_click_pred").isNotNull())
        .select(
            "*",
            (F.col("bid_new") / F.col("bid_old")).alias("bid_ratio"),
            exploded_scenarios,
        )
        .groupBy(F.col("name").alias("scenario"), direction.alias("direction"))
        .agg(
            F.count("*").alias("n_changes"),
            *sum_exprs,
            F.avg(F.abs(projections["rev_pred"] - F.col("revenue_after"))).alias(
                "rev_mae"
            ),
        )
    )
