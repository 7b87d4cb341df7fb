"""Train and evaluate the value-per-click model. Tree models have no exact SQL equivalent."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.model import evaluation, selection
from bidwright.model.boosting import DEFAULT_SETTINGS, TrainingSet, ValueModel
from bidwright.model.roles import OUTCOME_FEATURES, FeatureRoles
from bidwright.operators.cleaning import clean
from bidwright.operators.exports import (
    get_source_header_names,
    get_empty_extra_columns,
    with_row_ids,
)
from bidwright.operators.frames import create_literal_df
from bidwright.operators.splitting import filter_by_split
from bidwright.plans.load import parse_export_snapshots
from bidwright.plans.nightly import BIDS, run_next_day_pipeline
from bidwright.queries.inputs import (
    PreparedRows,
    load_prepared_snapshots,
    read_raw_snapshots,
)
from bidwright.schema import SPLITS
from bidwright.sources.datasets import dataset_path, read_dataset
from bidwright.sources.scratch import materialize, new_shared_path
from bidwright.sources.tables import read_table, write_csv, write_table

log = logging.getLogger(__name__)


def vpc_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled validation rows and add the overall MAE, baseline MAE and R-squared."""
    prepared = load_prepared_snapshots(spark, data_dir)
    model = _train(prepared)
    labelled_df = prepared.splits("valid").filter(F.col("value_per_click").isNotNull())
    scored_df, metrics = _score_and_validate(model, labelled_df)
    return scored_df.drop("split").withColumns(_to_double_literals(metrics._asdict()))


def vpc_model_without_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation and test splits using only features known before the day begins.

    The standard model has target leakage: its features include the revenue and clicks that its
    label is computed from. This model excludes them, so its error reflects a real forecast.
    """
    prepared = load_prepared_snapshots(spark, data_dir)
    model = _train(
        prepared, roles=FeatureRoles.of(prepared.cleaned, exclude=OUTCOME_FEATURES)
    )
    return _score_and_validate(model, prepared.splits("valid", "test"))[0]


def roas_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return on ad spend (ROAS) for the validation and test splits."""
    prepared = load_prepared_snapshots(spark, data_dir)
    scored_df, _ = _score_and_validate(
        _train(prepared, "roas_calc"), prepared.splits("valid", "test")
    )
    return scored_df.withColumnRenamed("roas_calc_pred", "roas_pred")


def vpc_model_reload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with a model before and after a save/load round trip."""
    output_dir = new_shared_path(spark, "scoring")
    prepared = load_prepared_snapshots(spark, data_dir)
    fitted_model = _train(prepared)
    fitted_model.save(f"{output_dir}/model")
    reloaded_model = ValueModel.load(spark, f"{output_dir}/model")
    history_df = prepared.periods.assign(prepared.cleaned)
    scored_df = reloaded_model.predict(
        fitted_model.predict(history_df, "pred_fitted"), "pred_reloaded"
    )
    output_columns = (
        "row_id",
        "split",
        "value_per_click",
        "pred_fitted",
        "pred_reloaded",
    )
    write_table(scored_df.select(*output_columns), f"{output_dir}/scored")
    return read_table(spark, f"{output_dir}/scored")


def vpc_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's input columns by feature importance."""
    prepared = load_prepared_snapshots(spark, data_dir)
    return evaluation.feature_importance(spark, _train(prepared))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error after each boosting round.

    `is_best` marks the first round with the lowest validation error; later trees do not improve it.
    """
    prepared = load_prepared_snapshots(spark, data_dir)
    training_set = TrainingSet.of(prepared.splits("train"))
    model = training_set.fit_at_least(
        evaluation.MIN_ROUNDS_TO_EVALUATE, DEFAULT_SETTINGS
    )
    return evaluation.error_by_round(model, training_set, prepared.splits("valid"))


def vpc_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation error by tree depth and learning rate, and test and save the best model."""
    prepared = load_prepared_snapshots(spark, data_dir)
    best_model, report_df = selection.tune_hyperparameters(
        *map(prepared.splits, SPLITS)
    )
    best_model.save(new_shared_path(spark, "model"))
    return report_df


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward predictions for the last three months and write the monthly errors."""
    cleaned_df = clean(read_raw_snapshots(spark, data_dir))
    predictions_df = materialize(selection.backtest_monthly(cleaned_df))
    write_csv(
        selection.accuracy_by_month(predictions_df),
        new_shared_path(spark, "backtest_accuracy"),
    )
    return predictions_df


def train_on_open_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train directly on the CSV exports, including extra columns, and list the model's features."""
    output_dir = new_shared_path(spark, "open_schema")
    lines_df = read_dataset(spark, data_dir, "export_lines")
    raw_df = parse_export_snapshots(lines_df, f"{output_dir}/quarantine")
    # Materialize so the row ID join and extra field parsing run once, not on every later scan.
    prepared = PreparedRows.of(materialize(with_row_ids(raw_df)))
    model = _train(
        prepared,
        roles=FeatureRoles.of(
            prepared.cleaned, exclude=get_empty_extra_columns(raw_df)
        ),
    )
    model.save(f"{output_dir}/model")
    metrics = evaluation.measure(model, model.predict(prepared.splits("valid")))

    extra_headers = get_source_header_names(raw_df)
    feature_records = (
        {
            "column_name": name,
            "feature": extra_headers.get(name, name),
            "role": role,
            "is_extra": name in extra_headers,
        }
        for name, role in model.encoder.roles.by_name().items()
    )
    level_counts_df = model.encoder.levels.table.groupBy("column_name").agg(
        F.count("*").alias("n_levels")
    )
    error_metrics = {"valid_mae": metrics.mae, "baseline_mae": metrics.baseline_mae}
    return (
        create_literal_df(spark, feature_records)
        .join(level_counts_df, "column_name", "left")
        .drop("column_name")
        .withColumns(_to_double_literals(error_metrics))
    )


def next_day_bid_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each placement's next-day bid with a model trained on the full restated history."""
    output_dir = new_shared_path(spark, "next_day")
    raw_path, updates_path = (
        dataset_path(data_dir, name) for name in ("ad_snapshots", "snapshot_updates")
    )
    run_next_day_pipeline(spark, raw_path, updates_path, output_dir)
    return read_table(spark, f"{output_dir}/{BIDS}")


def _train(
    prepared: PreparedRows,
    label: str = "value_per_click",
    roles: FeatureRoles | None = None,
) -> ValueModel:
    training_set = TrainingSet.of(prepared.splits("train"), label, roles)
    log.info("Learning %s from %s", label, training_set.encoder.roles)
    return training_set.fit()


def _score_and_validate(
    model: ValueModel, df: DataFrame
) -> tuple[DataFrame, evaluation.RegressionMetrics]:
    """Materialize the predictions, then compute and write metrics for the validation split."""
    spark = df.sparkSession
    label = model.encoder.label
    scored_df = materialize(
        model.predict(df).select("row_id", "split", label, f"{label}_pred")
    )
    metrics = evaluation.measure(model, filter_by_split(scored_df, "valid"))
    metrics_path = f"{new_shared_path(spark, 'validation')}/metrics.json"
    evaluation.write_metrics(spark, metrics_path, metrics.mae, metrics.r2)
    return scored_df, metrics


def _to_double_literals(metrics: dict[str, float | None]):
    return {name: F.lit(value).cast("double") for name, value in metrics.items()}
