"""Stage 3: generate and write bid recommendations from model or external predictions."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bidwright.model.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    TrainingSet,
    ValueModel,
)
from bidwright.model.evaluation import (
    RegressionMetrics,
    feature_importance,
    measure,
    write_metrics,
)
from bidwright.model.roles import FeatureRoles
from bidwright.operators import bids
from bidwright.operators.estimates import ESTIMATE_INPUTS, with_latest_estimate
from bidwright.operators.row_ids import require_source_ids, require_unique_ids
from bidwright.operators.splitting import filter_by_split, split_by_row
from bidwright.plans.load import read_stage_input
from bidwright.plans.split import read_splits
from bidwright.plans.working import CLEANED_TABLE_DESCRIPTION, CleanedTable, opened
from bidwright.schema import SPLITS, require_columns
from bidwright.session import run_concurrently
from bidwright.sources import files
from bidwright.sources.scratch import materialize, scratch_scope
from bidwright.sources.tables import write_csv, write_table

log = logging.getLogger(__name__)

METRICS = "metrics.json"
IMPORTANCE = "feature_importance"


class RecommendationReport(NamedTuple):
    """Recommendation summary: missing prediction count, bid range and largest bid changes."""

    n_unpredicted: int
    bid_range: Row
    extreme_changes: list[Row]


class TrainingReport(NamedTuple):
    """Feature roles, validation metrics and recommendation summary for a training run."""

    features: FeatureRoles
    validation: RegressionMetrics
    recommendations: RecommendationReport


def train_stage(
    spark: SparkSession,
    splits_folder: str,
    cleaned_path: str,
    model_folder: str,
    output_path: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    exclude_features: Sequence[str] = (),
) -> TrainingReport:
    """Fit a model on the train split and write recommendations for the test split.

    The model, validation metrics and feature importances are saved to `model_folder`.
    """
    splits_df = read_splits(spark, splits_folder)
    with scratch_scope(spark):
        cleaned_df = read_stage_input(spark, cleaned_path, CLEANED_TABLE_DESCRIPTION)
        require_columns(
            cleaned_df, bids.RECOMMENDATION_INPUTS, CLEANED_TABLE_DESCRIPTION
        )
        for input_path in (splits_folder, cleaned_path):
            files.require_disjoint_paths(spark, input_path, output_path)
        train_df, validation_df, test_df = (
            filter_by_split(splits_df, name) for name in SPLITS
        )
        dates_df = materialize(cleaned_df.select("row_id", "date"))
        test_df = test_df.join(
            split_by_row(dates_df).select(dates_df, "test"), ["row_id", "split"], "left"
        )
        roles = FeatureRoles.of(splits_df, exclude_features)
        return _train_and_recommend(
            materialize(train_df),
            validation_df,
            test_df,
            roles,
            settings,
            model_folder,
            output_path,
        )


def train_on_cleaned(
    cleaned: CleanedTable,
    model_folder: str,
    output_path: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    exclude_features: Sequence[str] = (),
) -> TrainingReport:
    """Train and recommend like `train_stage`, using a pipeline run's shared cleaned table.

    The table already contains features, labels and dates, so no joins are needed.
    """
    _validate_cleaned_table(cleaned, output_path)
    roles = FeatureRoles.of(cleaned.rows, exclude_features)
    with scratch_scope(cleaned.spark):
        return _train_and_recommend(
            *map(cleaned.split, SPLITS), roles, settings, model_folder, output_path
        )


def estimates_stage(
    spark: SparkSession,
    cleaned: str | CleanedTable,
    estimates_path: str,
    output_path: str,
) -> RecommendationReport:
    """Write recommendations for the test split from a Parquet table of external predictions.

    The join key is `row_id`, so duplicate or pipeline-generated IDs in the cleaned table raise
    an error.
    """
    with opened(spark, cleaned) as cleaned:
        _validate_cleaned_table(cleaned, output_path)
        files.require_input(spark, estimates_path, "the predictions")
        files.require_disjoint_paths(spark, estimates_path, output_path)
        estimates_df = spark.read.parquet(estimates_path)
        require_columns(estimates_df, ESTIMATE_INPUTS, "the predictions")
        require_source_ids(cleaned.rows, CLEANED_TABLE_DESCRIPTION)
        require_unique_ids(cleaned.rows, CLEANED_TABLE_DESCRIPTION)
        scored_df = with_latest_estimate(cleaned.split("test"), estimates_df)
        return write_recommendations(scored_df, output_path)


def _validate_cleaned_table(cleaned: CleanedTable, output_path: str) -> None:
    cleaned.require(*bids.RECOMMENDATION_INPUTS)
    files.require_disjoint_paths(cleaned.spark, cleaned.path, output_path)


def _train_and_recommend(
    train_df: DataFrame,
    validation_df: DataFrame,
    test_df: DataFrame,
    roles: FeatureRoles,
    settings: BoostingSettings,
    model_folder: str,
    output_path: str,
) -> TrainingReport:
    spark = train_df.sparkSession
    log.info("Categorical features: %s", ", ".join(roles.categorical))
    log.info("Numeric features: %s", ", ".join(roles.numeric))
    model = TrainingSet.of(train_df, roles=roles).fit(settings)
    log.info(
        "Fitted %d of at most %d rounds", model.trees.getNumTrees, settings.n_rounds
    )

    def evaluate_and_save_model() -> RegressionMetrics:
        metrics = measure(model, model.predict(validation_df))
        log.info("Validation MAE %s, R2 %s", metrics.mae, metrics.r2)
        write_metrics(spark, f"{model_folder}/{METRICS}", metrics.mae, metrics.r2)
        write_csv(feature_importance(spark, model), f"{model_folder}/{IMPORTANCE}")
        model.save(model_folder)
        return metrics

    def recommend() -> RecommendationReport:
        return write_recommendations(model.predict(test_df), output_path)

    return TrainingReport(
        roles, *run_concurrently(spark, [evaluate_and_save_model, recommend])
    )


def write_recommendations(
    scored_df: DataFrame, output_path: str
) -> RecommendationReport:
    """Apply the bid policy and write the result as CSV, sorted by bid change descending."""
    # Materialize to avoid scoring twice, since the sort runs a sampling pass over its input.
    recommendations_df = materialize(bids.recommend_bids(scored_df))
    _, *report_fields = run_concurrently(
        scored_df.sparkSession,
        [
            lambda: write_csv(
                recommendations_df.orderBy(*bids.bid_change_ordering()), output_path
            ),
            recommendations_df.filter(F.col("value_per_click_pred").isNull()).count,
            bids.bid_range(recommendations_df).first,
            bids.extreme_changes(recommendations_df)
            .orderBy(F.desc("direction"), "place")
            .collect,
        ],
    )
    report = RecommendationReport(*report_fields)
    log.info(
        "%d of %d rows have no prediction",
        report.n_unpredicted,
        report.bid_range.n_rows,
    )
    log.info("Recommended bids: %s", report.bid_range.asDict())
    for change in report.extreme_changes:
        log.info("Extreme change: %s", change.asDict())
    return report


def score_stage(
    spark: SparkSession, model_folder: str, input_path: str, output_path: str
) -> None:
    """Score a stored table of cleaned rows with a saved model, without retraining."""
    files.require_disjoint_paths(spark, input_path, output_path)
    files.require_disjoint_paths(spark, model_folder, output_path)
    model = ValueModel.load(spark, model_folder)
    with scratch_scope(spark):
        input_df = read_stage_input(spark, input_path, "the rows to score")
        write_table(model.predict(input_df), output_path)
