"""Nightly pipeline: apply restatements to the history and compute next-day bids per placement."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bidwright.functions.columns import date_literal
from bidwright.functions.marketing import calendar_features
from bidwright.model.boosting import DEFAULT_SETTINGS, BoostingSettings, TrainingSet
from bidwright.model.roles import OUTCOME_FEATURES, FeatureRoles
from bidwright.operators.bids import apply_policy
from bidwright.operators.cleaning import all_not_null, clean
from bidwright.operators.ranking import get_first_per_group
from bidwright.operators.restatements import VERSION_COLUMNS, current_versions
from bidwright.schema import BID_COLUMNS, PLACEMENT_COLUMNS
from bidwright.sources import files
from bidwright.sources.datasets import read_with_schema
from bidwright.sources.ranged import upsert_rows
from bidwright.sources.scratch import materialize, scratch_scope
from bidwright.sources.tables import write_csv

MODEL, BIDS = "model", "bids"


def run_next_day_pipeline(
    spark: SparkSession,
    raw_path: str,
    updates_path: str,
    output_folder: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> None:
    """Retrain on the full restated history, then write the model and the next day's bids.

    To avoid leakage, the model uses only features known before a day begins. Each placement's latest
    snapshot supplies its features, bid and caps; calendar features use the day after the last date.
    """
    raw_df = read_with_schema(spark, raw_path, "ad_snapshots")
    updates_df = read_with_schema(spark, updates_path, "snapshot_updates")
    for input_path in (raw_path, updates_path):
        for output_name in (MODEL, BIDS):
            files.require_disjoint_paths(
                spark, input_path, f"{output_folder}/{output_name}"
            )

    with scratch_scope(spark):
        restated_df = materialize(current_versions(updates_df).drop(*VERSION_COLUMNS))
        # Skip clipping: it only affects same-day outcome columns, which are not used here.
        cleaned_df = clean(
            upsert_rows(raw_df, restated_df, restated_df, "row_id"), bounds={}
        )
        roles = FeatureRoles.of(cleaned_df, exclude=OUTCOME_FEATURES)
        history_df = materialize(
            cleaned_df.select("row_id", "date", "value_per_click", *roles.by_name())
        )
        model = TrainingSet.of(history_df, roles=roles).fit(settings)
        model.save(f"{output_folder}/{MODEL}")

        bid_date = F.date_add(date_literal(history_df.agg(F.max("date")).first()[0]), 1)
        eligible_df = history_df.filter(all_not_null([*PLACEMENT_COLUMNS, "date"]))
        latest_df = get_first_per_group(
            eligible_df, PLACEMENT_COLUMNS, [F.desc("date"), F.desc("row_id")]
        )
        scored_df = model.predict(
            latest_df.withColumns(calendar_features(bid_date))
        ).select(
            *PLACEMENT_COLUMNS,
            bid_date.alias("bid_date"),
            F.lit(model.encoder.n_train).cast("bigint").alias("n_train"),
            "row_id",
            F.col("value_per_click").alias("value_per_click_current"),
            "value_per_click_pred",
            *BID_COLUMNS,
        )
        write_csv(apply_policy(scored_df).drop("change_pct"), f"{output_folder}/{BIDS}")
