"""Data quality checks for missing values, rule violations, duplicates and drift."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from bidwright.functions.columns import column, explode_records
from bidwright.functions.numeric import nan_to_null, total
from bidwright.operators.cleaning import (
    all_not_null,
    clicks_exceed_impressions,
    is_complete,
    replace_nans_with_nulls,
)
from bidwright.operators.lookup import Lookup
from bidwright.operators.splitting import (
    SPLIT_CUTOFFS,
    create_split_names_df,
    cutoff_row_count,
)
from bidwright.schema import MEASURE_COLUMNS, NUMERIC_COLUMNS, PLACEMENT_COLUMNS

_QUARTILES = (0.25, 0.5, 0.75)
# Quartile rank error is at most 0.1%; distinct count relative error is about 0.8%.
_QUARTILE_ACCURACY = 1000
_DISTINCT_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column, each read once: type, missing values and summary statistics."""

    def build_stats(field: StructField):
        value = _normalize_field(field)
        is_numeric = isinstance(field.dataType, NumericType)

        def build_numeric_stat(agg_func) -> Column:
            return (agg_func(value) if is_numeric else F.lit(None)).cast("double")

        def build_text_stat(agg_func) -> Column:
            return (F.lit(None) if is_numeric else agg_func(value)).cast("string")

        return {
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "n_rows": F.count("*"),
            "n_missing": F.count("*") - F.count(value),
            "mean_value": build_numeric_stat(F.avg),
            "stddev_value": build_numeric_stat(F.stddev_samp),
            "min_value": build_numeric_stat(F.min),
            "max_value": build_numeric_stat(F.max),
            "min_text": build_text_stat(F.min),
            "max_text": build_text_stat(F.max),
        }

    # String min/max needs a slower aggregation, so isolate it to avoid slowing the other columns.
    string_fields = [
        field for field in df.schema if isinstance(field.dataType, StringType)
    ]
    other_fields = [field for field in df.schema if field not in string_fields]
    profiles = [
        df.select(explode_records(map(build_stats, fields)))
        for fields in (other_fields, string_fields)
        if fields
    ]
    return reduce(DataFrame.unionByName, profiles)


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Return each column's approximate distinct count and quartiles, using a single scan."""

    def build_stats(field: StructField):
        value = _normalize_field(field)
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        quartiles = F.lit(None).cast("array<double>")
        if isinstance(field.dataType, NumericType):
            quartiles = F.percentile_approx(
                value.cast("double"), _QUARTILES, _QUARTILE_ACCURACY
            )
        return {
            "column_name": field.name,
            "n_values": F.count(value),
            "n_distinct": F.hll_sketch_estimate(
                F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS)
            ),
            **{
                f"p{round(100 * quantile)}": quartiles[i]
                for i, quantile in enumerate(_QUARTILES)
            },
        }

    return df.select(explode_records(map(build_stats, df.schema)))


def compute_cleaning_counts(raw_df: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of violations, dropped rows and expected split sizes."""
    is_kept = is_complete()
    n_kept = F.count_if(is_complete())
    n_clicks_over = F.count_if(clicks_exceed_impressions())
    train_end, valid_end = (
        cutoff_row_count(n_kept, fraction) for fraction in SPLIT_CUTOFFS
    )
    return replace_nans_with_nulls(raw_df).agg(
        F.count("*").alias("n_loaded"),
        n_clicks_over.alias("n_clicks_over"),
        (n_clicks_over > 0).alias("has_violations"),
        (F.count("*") - n_kept).alias("n_dropped"),
        n_kept.alias("n_kept"),
        F.count_if(is_kept & F.col("date").isNull()).alias("n_undated"),
        F.count_if(is_kept & F.col("revenue").isNull()).alias("n_no_revenue"),
        train_end.alias("n_train"),
        (valid_end - train_end).alias("n_valid"),
        (n_kept - valid_end).alias("n_test"),
    )


def summarize_duplicate_snapshots(raw_df: DataFrame) -> DataFrame:
    """Summarize duplicate snapshots per placement and date, including the surplus cost they add.

    The most recently loaded row is treated as canonical. All aggregates support partial
    aggregation, so even heavily duplicated keys are reduced before the shuffle. The surplus cost
    requires a second pass, which sums only the groups with duplicates.
    """
    snapshot_keys = ["date", *PLACEMENT_COLUMNS]

    def has_conflicting_values(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | ~F.min(name).eqNullSafe(F.max(name))

    snapshots = replace_nans_with_nulls(raw_df).filter(all_not_null(snapshot_keys))
    group_stats = snapshots.groupBy(*snapshot_keys).agg(
        F.count("*").alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        reduce(or_, map(has_conflicting_values, MEASURE_COLUMNS)).alias(
            "figures_differ"
        ),
    )
    # Subtracting the latest cost from the total would lose precision if that cost is very large.
    surplus_cost = total(F.when(F.col("row_id") != F.col("last_row_id"), F.col("cost")))
    duplicates = Lookup.of(group_stats.filter(F.col("n_rows") > 1), snapshot_keys).join(
        snapshots, "inner"
    )
    return duplicates.groupBy(*group_stats.columns).agg(
        surplus_cost.alias("surplus_cost")
    )


def compute_feature_drift(
    split_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the mean shift from train per split and column, in train standard deviations."""

    def build_stats(name: str):
        value = column(name).cast("double")
        return {
            "column_name": name,
            "n_values": F.count(value),
            "mean_value": F.avg(value),
            "stddev_value": F.stddev_samp(value),
            "_varies": F.min(value) < F.max(value),
        }

    def get_train_stat(name: str) -> Column:
        value = F.when((F.col("split") == "train") & F.col("_varies"), F.col(name))
        return F.max(value).over(Window.partitionBy("column_name"))

    # Add one null row per split so that empty splits appear without affecting any statistic.
    padded_df = split_df.unionByName(
        create_split_names_df(split_df.sparkSession), allowMissingColumns=True
    )
    drift = F.try_divide(
        F.col("mean_value") - get_train_stat("mean_value"),
        get_train_stat("stddev_value"),
    )
    return (
        padded_df.groupBy("split")
        .agg(explode_records(map(build_stats, columns)))
        .withColumn("drift", drift)
        .drop("_varies")
    )


def _normalize_field(field: StructField) -> Column:
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return nan_to_null(field.name) if is_float else column(field.name)
