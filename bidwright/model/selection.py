"""Hyperparameter tuning and backtesting with periodic retraining."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.errors import NoTrainingRowsError
from bidwright.functions.accuracy import mean_absolute_error, r_squared
from bidwright.functions.columns import date_literal
from bidwright.model.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    TrainingSet,
    ValueModel,
)
from bidwright.model.evaluation import MIN_ROUNDS_TO_EVALUATE, measure
from bidwright.operators.frames import create_literal_df
from bidwright.session import run_concurrently

# A fit caches up to roughly 100 bytes per training row, so this is about 100 MB per core.
CACHED_ROWS_PER_CORE = 1_000_000


def tune_hyperparameters(
    train_df: DataFrame,
    validation_df: DataFrame,
    test_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    depths: Sequence[int] = (4, 6),
    learning_rates: Sequence[float] = (0.08, 0.16),
) -> tuple[ValueModel, DataFrame]:
    """Grid-search depth and learning rate by validation MAE; ties go to lower depth, then rate.

    Returns the best model and one report row per candidate. Only the best model is evaluated on
    the test set, so its test error has no selection bias. The data is encoded once, and every
    candidate trains for as many rounds as the one with the lowest depth and rate needs to converge.
    """
    spark = train_df.sparkSession
    training_set = TrainingSet.of(train_df)
    validation_examples = training_set.encoder.examples(validation_df)
    base_settings, *other_settings = (
        replace(settings, max_depth=depth, learning_rate=rate)
        for depth in sorted(depths)
        for rate in sorted(learning_rates)
    )
    base_model = training_set.fit_at_least(MIN_ROUNDS_TO_EVALUATE, base_settings)
    with_fixed_rounds = partial(
        replace, n_rounds=base_model.trees.getNumTrees, min_gain=None
    )
    models = [replace(base_model, settings=with_fixed_rounds(base_settings))]
    models += _fit_all(
        spark,
        [(training_set, with_fixed_rounds(candidate)) for candidate in other_settings],
    )
    trials = [
        (model, measure(model, model.predict_encoded(validation_examples)))
        for model in models
    ]
    best_model, _ = min(
        trials, key=lambda trial: math.inf if trial[1].mae is None else trial[1].mae
    )
    test_mae = measure(best_model, best_model.predict(test_df)).mae
    report_rows = (
        {
            "max_depth": model.settings.max_depth,
            "learning_rate": model.settings.learning_rate,
            "n_rounds": model.settings.n_rounds,
            "valid_mae": F.lit(metrics.mae).cast("double"),
            "baseline_mae": F.lit(metrics.baseline_mae).cast("double"),
            "chosen": model is best_model,
            "test_mae": F.lit(test_mae if model is best_model else None).cast("double"),
        }
        for model, metrics in trials
    )
    return best_model, create_literal_df(spark, report_rows)


def backtest_monthly(
    cleaned_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    n_months: int = 3,
) -> DataFrame:
    """Score each of the latest `n_months` months with a model trained on all earlier data.

    Months with no earlier labelled rows are skipped.
    """
    spark = cleaned_df.sparkSession
    date = F.col("date")
    month_start = F.trunc("date", "month").alias("month_start")
    months_df = cleaned_df.filter(date.isNotNull()).select(month_start).distinct()
    cutoffs = [
        date_literal(day)
        for (day,) in months_df.orderBy(F.desc("month_start")).take(n_months)
    ]

    def build_training_set(cutoff: Column) -> TrainingSet | None:
        try:
            return TrainingSet.of(cleaned_df.filter(date < cutoff))
        except NoTrainingRowsError:
            return None

    def select_output(scored_df: DataFrame, n_train: int) -> DataFrame:
        return scored_df.select(
            "row_id",
            month_start,
            F.lit(n_train).cast("bigint").alias("n_train"),
            "value_per_click",
            "value_per_click_pred",
        )

    def score_month(first_day: Column, model: ValueModel) -> DataFrame:
        month_df = cleaned_df.filter(date.between(first_day, F.last_day(first_day)))
        return select_output(model.predict(month_df), model.encoder.n_train)

    training_sets = run_concurrently(
        spark, [partial(build_training_set, day) for day in cutoffs]
    )
    # Only the earliest months can lack training data, so the models stay aligned with `cutoffs`.
    models = _fit_all(
        spark,
        [(training_set, settings) for training_set in training_sets if training_set],
    )
    empty_df = select_output(
        cleaned_df.withColumn("value_per_click_pred", F.lit(0.0)), 0
    ).limit(0)
    return reduce(DataFrame.unionByName, map(score_month, cutoffs, models), empty_df)


def accuracy_by_month(backtest_df: DataFrame) -> DataFrame:
    """Compute mean absolute error and R-squared for each month of a backtest."""
    return (
        backtest_df.filter(F.col("value_per_click").isNotNull())
        .groupBy("month_start", "n_train")
        .agg(
            F.count("*").alias("n_scored"),
            mean_absolute_error("value_per_click", "value_per_click_pred").alias("mae"),
            r_squared("value_per_click", "value_per_click_pred").alias("r2"),
        )
    )


def _fit_all(
    spark: SparkSession, fits: Sequence[tuple[TrainingSet, BoostingSettings]]
) -> list[ValueModel]:
    """Fit models concurrently, limiting concurrency by size since each fit caches its own rows."""
    cache_capacity = spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE
    max_train_rows = max(
        (training_set.encoder.n_train for training_set, _ in fits),
        default=cache_capacity,
    )
    actions = [partial(training_set.fit, settings) for training_set, settings in fits]
    return run_concurrently(
        spark, actions, at_once=max(cache_capacity // max_train_rows, 1)
    )
