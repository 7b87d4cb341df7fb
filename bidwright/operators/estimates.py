"""Join snapshots to an external service's value-per-click predictions and evaluate accuracy."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.accuracy import bias, mean_absolute_error, r_squared
from bidwright.functions.numeric import nan_to_null
from bidwright.operators.cleaning import all_not_null, is_complete
from bidwright.operators.quantiles import compute_exact_quantiles
from bidwright.operators.splitting import create_split_names_df
from bidwright.schema import SEGMENT_COLUMNS
from bidwright.sources.scratch import materialize

LABEL = "value_per_click"
PREDICTION = "value_per_click_pred"
ESTIMATE_INPUTS = ("estimate_id", "row_id", PREDICTION)


def with_latest_estimate(df: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add each row's latest estimate (highest `estimate_id`), even if its value is null."""
    return _with_estimate(df, estimates, F.max_by)


def with_first_estimate(df: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add each row's earliest estimate (lowest `estimate_id`)."""
    return _with_estimate(df, estimates, F.min_by)


def find_coverage_issues(raw_snapshots: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return each `row_id` that fails snapshot-to-estimate reconciliation, with the reason.

    `unscored`: no estimate exists. `unusable`: the latest estimate is null or NaN. `dropped`:
    cleaning removes the scored snapshot. `unknown`: the estimate has no matching snapshot.
    """
    estimate_summary = (
        estimates.groupBy("row_id", "estimate_id")
        .agg(F.bool_or(nan_to_null(PREDICTION).isNotNull()).alias("has_value"))
        .groupBy("row_id")
        .agg(
            F.count("*").alias("n_estimates"),
            F.max("estimate_id").alias("estimate_id"),
            F.max_by("has_value", "estimate_id").alias("has_value"),
        )
    )
    complete = F.col("complete")
    has_estimate = F.col("estimate_id").isNotNull()
    problem = (
        F.when(complete.isNull(), "unknown")
        .when(~complete, F.when(has_estimate, "dropped"))
        .when(~has_estimate, "unscored")
        .when(~F.col("has_value"), "unusable")
    )
    return (
        raw_snapshots.select("row_id", is_complete().alias("complete"))
        .join(estimate_summary, "row_id", "full")
        .select(
            "row_id",
            problem.alias("problem"),
            F.coalesce("n_estimates", F.lit(0)).alias("n_estimates"),
            "estimate_id",
        )
        .filter(F.col("problem").isNotNull())
    )


def compute_accuracy_by_split(split_df: DataFrame) -> DataFrame:
    """Compute MAE and R-squared per split, over rows with both a label and a prediction."""
    metrics = (
        split_df.filter(all_not_null([LABEL, PREDICTION]))
        .groupBy("split")
        .agg(
            F.count("*").alias("n_scored"),
            mean_absolute_error(LABEL, PREDICTION).alias("mae"),
            r_squared(LABEL, PREDICTION).alias("r2"),
        )
    )
    splits = create_split_names_df(split_df.sparkSession)
    return splits.join(metrics, "split", "left").fillna({"n_scored": 0})


def compute_error_by_segment(
    df: DataFrame, dimensions: Sequence[str] = (*SEGMENT_COLUMNS, "campaign")
) -> DataFrame:
    """Compute MAE, bias and R-squared for each value of each dimension in a single pass."""
    return (
        df.filter(all_not_null([LABEL, PREDICTION]))
        .unpivot([LABEL, PREDICTION], list(dimensions), "dimension", "segment")
        .filter(F.col("segment").isNotNull())
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n_scored"),
            mean_absolute_error(LABEL, PREDICTION).alias("mae"),
            bias(LABEL, PREDICTION).alias("bias"),
            r_squared(LABEL, PREDICTION).alias("r2"),
        )
    )


def compute_calibration(df: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compare mean predicted and actual values in equal-frequency bands, numbered low to high.

    Bids depend on the magnitude of a prediction, so a model that is unbiased overall but too
    extreme in both tails still misallocates spend. Tied predictions fall in the same band, which
    can leave another band empty.
    """
    scored = materialize(
        df.select(LABEL, PREDICTION).filter(all_not_null([LABEL, PREDICTION]))
    )
    probabilities = [index / n_bands for index in range(1, n_bands)]
    edges = (
        compute_exact_quantiles(scored, [PREDICTION], probabilities)[PREDICTION] or []
    )
    band = sum(((F.col(PREDICTION) > edge).cast("int") for edge in edges), F.lit(1))
    return scored.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_scored"),
        F.min(PREDICTION).alias("lowest_pred"),
        F.max(PREDICTION).alias("highest_pred"),
        F.avg(PREDICTION).alias("mean_pred"),
        F.avg(LABEL).alias("mean_actual"),
        mean_absolute_error(LABEL, PREDICTION).alias("mae"),
    )


def _with_estimate(
    df: DataFrame, estimates: DataFrame, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    """Deduplicate estimates by `row_id` before joining, so both sides have unique join keys."""
    prediction = nan_to_null(agg_func(PREDICTION, "estimate_id")).alias(PREDICTION)
    return df.join(estimates.groupBy("row_id").agg(prediction), "row_id", "left")
