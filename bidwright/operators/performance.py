"""Campaign performance reports, built from the output of `cleaning.clean_snapshots`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwright.functions.marketing import (
    marketing_ratios,
    season_name,
    value_per_click,
    weekend_flag,
)
from bidwright.functions.numeric import floored_ratio, ratio_if_positive, total
from bidwright.operators.cleaning import all_not_null
from bidwright.operators.impact import ACTUAL_KPIS, actual_total_aggs
from bidwright.operators.trends import with_rolling_means, with_running_totals
from bidwright.operators.whatif import OUTCOME_COLUMNS
from bidwright.schema import MEASURE_COLUMNS, PLACEMENT_COLUMNS, SEGMENT_COLUMNS

_REPORTED_RATIOS = ("ctr", "cpc", "cvr", "cpa", "roas")


def daily_aggregates(df: DataFrame) -> DataFrame:
    """Compute daily totals and the marketing ratios derived from them."""
    return _with_ratios(
        _aggregate_totals(df.filter(F.col("date").isNotNull()), ["date"])
    )


def build_performance_cube(
    df: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute totals and ratios for every combination of dimensions; null marks a subtotal.

    Rows are pre-aggregated at the finest grain, so each is aggregated once rather than once per
    grouping set.
    """
    base_totals = _aggregate_totals(df, dimensions)
    return _with_ratios(
        base_totals.cube(*dimensions).agg(*_sum_aggs("n_rows", *MEASURE_COLUMNS))
    )


def compute_seasonal_performance(df: DataFrame) -> DataFrame:
    """Aggregate by channel, season and weekend flag, indexing revenue to the channel's daily mean."""
    daily_groups = df.filter(F.col("date").isNotNull()).groupBy("channel", "date")
    seasonal_totals = (
        daily_groups.agg(*_sum_aggs(*OUTCOME_COLUMNS))
        .groupBy(
            "channel",
            season_name(F.col("date")).alias("season"),
            weekend_flag(F.col("date")).alias("is_weekend"),
        )
        .agg(F.count("*").alias("n_days"), *_sum_aggs(*OUTCOME_COLUMNS))
    )
    channel_window = Window.partitionBy("channel")
    revenue_per_day = F.col("revenue") / F.col("n_days")
    channel_mean = F.sum("revenue").over(channel_window) / F.sum("n_days").over(
        channel_window
    )
    return seasonal_totals.withColumns(
        {
            "roas": floored_ratio("revenue", "cost"),
            "revenue_per_day": revenue_per_day,
            "revenue_index": ratio_if_positive(revenue_per_day, channel_mean),
        }
    )


def compute_campaign_trends(df: DataFrame) -> DataFrame:
    """Compute each campaign's daily totals with rolling means and cumulative revenue."""
    daily = (
        df.filter(all_not_null(["campaign", "date"]))
        .groupBy("campaign", "date")
        .agg(*actual_total_aggs())
        .withColumn("roas", floored_ratio("rev", "cost"))
    )
    smoothed = with_rolling_means(daily, ACTUAL_KPIS, by=["campaign"])
    return with_running_totals(smoothed, ["rev"], by=["campaign"])


def compute_target_attainment(df: DataFrame) -> DataFrame:
    """Compare each campaign's monthly results with its CPA and ROAS targets.

    A `cpa_index` above 1 indicates overspending; a `roas_index` below 1 indicates a revenue
    shortfall.
    """
    required_columns = [
        "date",
        "campaign",
        *OUTCOME_COLUMNS,
        "target_cpa",
        "target_roas",
    ]
    return (
        df.filter(all_not_null(required_columns))
        .groupBy("campaign", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            *_sum_aggs("cost", "revenue"),
            F.sum(F.col("conversions") * F.col("target_cpa")).alias("allowed_cost"),
            F.sum(F.col("cost") * F.col("target_roas")).alias("required_revenue"),
        )
        .withColumn("cpa_index", ratio_if_positive("cost", "allowed_cost"))
        .withColumn("roas_index", ratio_if_positive("revenue", "required_revenue"))
    )


def compare_experiment_groups(df: DataFrame) -> DataFrame:
    """Compare treatment and control value per click by market and channel.

    Reports the difference in means (treatment minus control) and its standard error.
    """
    group = F.col("experiment_group")
    control = F.when(group == "control", F.col("value"))
    treatment = F.when(group == "treatment", F.col("value"))
    variance = sum(
        F.try_divide(F.var_samp(arm), F.count(arm)) for arm in (control, treatment)
    )
    return (
        df.filter(group.isin("control", "treatment"))
        .withColumn("value", value_per_click())
        .groupBy("market", "channel")
        .agg(
            F.count(control).alias("n_control"),
            F.count(treatment).alias("n_treatment"),
            F.avg(control).alias("vpc_control"),
            F.avg(treatment).alias("vpc_treatment"),
            (F.avg(treatment) - F.avg(control)).alias("vpc_diff"),
            F.sqrt(variance).alias("std_error"),
        )
        .filter((F.col("n_control") > 0) & (F.col("n_treatment") > 0))
    )


def estimate_click_elasticity(df: DataFrame) -> DataFrame:
    """Estimate the elasticity of clicks with respect to bids, by market and channel.

    This is the slope of log clicks on log bid with a fixed effect per placement. Each placement
    is aggregated to centered sums of squares, which avoids joining its means back to the rows.
    """
    bid = F.col("bid_old")
    log_bid = F.log("bid_old")
    log_clicks = F.log("clicks")
    return (
        df.filter(all_not_null(PLACEMENT_COLUMNS) & (F.col("clicks") > 0) & (bid > 0))
        .groupBy(*PLACEMENT_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            (F.min(bid) < F.max(bid)).alias("bid_changed"),
            F.regr_sxy(log_clicks, log_bid).alias("sxy"),
            F.regr_sxx(log_clicks, log_bid).alias("sxx"),
        )
        .filter("bid_changed")
        .groupBy("market", "channel")
        .agg(
            F.count("*").alias("n_placements"),
            F.sum("n_rows").alias("n_rows"),
            F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )


def _sum_aggs(*columns: str) -> list[Column]:
    return [total(name).alias(name) for name in columns]


def _aggregate_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), *_sum_aggs(*MEASURE_COLUMNS)
    )


def _with_ratios(totals: DataFrame) -> DataFrame:
    ratios = marketing_ratios()
    return totals.withColumns({name: ratios[name] for name in _REPORTED_RATIOS})
