"""Queries that clip, split and encode the snapshots and report the effects on the data."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.model import one_hot
from bidwright.model.levels import find_unseen_categories
from bidwright.operators import clipping
from bidwright.operators.audit import compute_feature_drift
from bidwright.operators.splitting import split_by_date, split_by_row, with_split
from bidwright.plans.clean import write_bounds
from bidwright.queries.inputs import load_usable_snapshots
from bidwright.schema import MEASURE_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from bidwright.sources.scratch import new_shared_path
from bidwright.sources.tables import read_table


def clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact clipping bounds, clipped row counts and totals before and after clipping."""
    snapshots_df = load_usable_snapshots(spark, data_dir)
    return clipping.summarize_clipping(snapshots_df, clipping.fit_bounds(snapshots_df))


def approx_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the measures to bounds from a single-pass quantile sketch and include the bounds."""
    snapshots_df = load_usable_snapshots(spark, data_dir).select(
        "row_id", *MEASURE_COLUMNS
    )
    bounds = clipping.fit_approximate_bounds(snapshots_df)
    return clipping.with_clip_bounds(clipping.clip(snapshots_df, bounds), bounds)


def winsorize_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the measures to per-campaign percentiles instead of global ones.

    Global bounds over-clip large campaigns and miss outliers in small ones.
    """
    snapshots_df = load_usable_snapshots(spark, data_dir).select(
        "row_id", "campaign", *clipping.CLIPPED_COLUMNS
    )
    return clipping.winsorize_by_group(snapshots_df, ["campaign"])


def leak_free_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split on date boundaries, clip to bounds fitted on the training split and write the bounds.

    In the standard stages a date can span two splits and the bounds are fitted on all rows. Here
    no validation or test data leaks into training.
    """
    snapshots_df = load_usable_snapshots(spark, data_dir)
    periods = split_by_date(snapshots_df)
    bounds = clipping.fit_bounds(periods.select(snapshots_df, "train"))
    write_bounds(
        spark, f"{new_shared_path(spark, 'leak_free_split')}/clip_bounds.json", bounds
    )
    clipped_df = clipping.clip(periods.assign(snapshots_df), bounds)
    return clipped_df.select("row_id", "date", "split", *clipping.CLIPPED_COLUMNS)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's active one-hot indices, and write the category levels and feature vectors.

    Every category seen in training, including null, gets an index. Unseen categories have none.
    """
    output_dir = new_shared_path(spark, "one_hot")
    snapshots_df = load_usable_snapshots(spark, data_dir)
    periods = split_by_row(snapshots_df)
    one_hot_index = one_hot.fit_one_hot_index(
        periods.select(snapshots_df, "train"), TEXT_COLUMNS
    )
    one_hot_index.save(f"{output_dir}/levels")
    output_columns = ["row_id", "split", "hot_slots", "n_slots"]
    encoded_df = one_hot.with_one_hot_indices(
        periods.assign(snapshots_df), one_hot_index
    )
    one_hot.write_model_input(
        encoded_df, NUMERIC_COLUMNS, output_columns, f"{output_dir}/model_input"
    )
    return read_table(spark, f"{output_dir}/model_input").select(*output_columns)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation and test rows with categories not seen in training."""
    return find_unseen_categories(
        with_split(load_usable_snapshots(spark, data_dir)), TEXT_COLUMNS
    )


def feature_drift_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's drift from the training split to validation and test."""
    return compute_feature_drift(with_split(load_usable_snapshots(spark, data_dir)))
