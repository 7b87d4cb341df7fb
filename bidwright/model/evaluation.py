"""Model evaluation: validation metrics, learning curves and feature importance."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.accuracy import mean_absolute_error, r_squared
from bidwright.model.boosting import TrainingSet, ValueModel, as_vectors
from bidwright.operators.frames import create_literal_df
from bidwright.session import run_concurrently
from bidwright.sources import files

# With fewer rounds, the learning curve is too short to evaluate or compare.
MIN_ROUNDS_TO_EVALUATE = 20

_METRIC_DECIMALS = 4


class RegressionMetrics(NamedTuple):
    """Metrics on labeled rows. `baseline_mae` is the MAE of predicting the training mean."""

    mae: float | None
    baseline_mae: float | None
    r2: float | None


def measure(model: ValueModel, scored_df: DataFrame) -> RegressionMetrics:
    """Compute regression metrics for `model` on the labeled rows of `scored_df`."""
    label = model.encoder.label
    prediction_col = f"{label}_pred"
    metrics_df = scored_df.filter(F.col(label).isNotNull()).agg(
        mean_absolute_error(label, prediction_col),
        mean_absolute_error(label, model.encoder.label_mean),
        r_squared(label, prediction_col),
    )
    return RegressionMetrics(*metrics_df.first())


def write_metrics(
    spark: SparkSession, path: str, mae: float | None, r2: float | None
) -> None:
    """Write validation MAE and R-squared as a JSON document."""
    mae, r2 = (
        None if value is None else round(value, _METRIC_DECIMALS) for value in (mae, r2)
    )
    files.write_json(spark, path, {"mae": mae, "r2": r2})


def feature_importance(spark: SparkSession, model: ValueModel) -> DataFrame:
    """Return each feature's share of the squared-error reduction, in descending order."""
    roles = model.encoder.roles.by_name()
    importances = dict(zip(roles, model.trees.featureImportances.toArray().tolist()))
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    return create_literal_df(
        spark,
        (
            {
                "feature": name,
                "role": roles[name],
                "importance": importances[name],
                "place": rank,
            }
            for rank, name in enumerate(ranked_features, start=1)
        ),
    )


def error_by_round(
    model: ValueModel, training_set: TrainingSet, valid_df: DataFrame
) -> DataFrame:
    """Return the training and validation error after each boosting round.

    Each dataset is evaluated in a single pass by accumulating tree predictions per row. If the
    model was just fitted on `training_set`, the errors recorded during the fit are reused instead.
    """
    spark = valid_df.sparkSession
    holdout_df = model.encoder.examples(valid_df)
    label = model.encoder.label
    baseline_mae = holdout_df.agg(
        mean_absolute_error(label, model.encoder.label_mean)
    ).first()[0]

    def evaluate_rounds(examples: DataFrame, loss: str) -> list[float | None]:
        if examples.isEmpty():
            return [None] * model.trees.getNumTrees
        return list(model.trees.evaluateEachIteration(as_vectors(examples), loss))

    def get_train_errors() -> list[float | None]:
        if model.train_errors and model.encoder is training_set.encoder:
            return list(model.train_errors)
        return evaluate_rounds(training_set.examples, "squared")

    train_mse, valid_mae = run_concurrently(
        spark, [get_train_errors, lambda: evaluate_rounds(holdout_df, "absolute")]
    )
    best_index = None if baseline_mae is None else valid_mae.index(min(valid_mae))
    return create_literal_df(
        spark,
        (
            {
                "round_no": index + 1,
                "train_rmse": math.sqrt(mse) * model.encoder.unit,
                "valid_mae": F.lit(mae).cast("double") * model.encoder.unit,
                "baseline_mae": F.lit(baseline_mae).cast("double"),
                "is_best": index == best_index,
            }
            for index, (mse, mae) in enumerate(zip(train_mse, valid_mae))
        ),
    )
