"""Control totals of pipeline outputs, for verifying that a run did not drop or duplicate rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.numeric import total
from bidwright.operators.splitting import create_split_names_df, filter_by_split
from bidwright.operators.whatif import Scenario
from bidwright.plans.compare import DAILY, get_report_path
from bidwright.plans.run import RunPaths
from bidwright.plans.split import read_features_and_labels
from bidwright.schema import SPLITS
from bidwright.sources.tables import read_table


def summarize_run_outputs(
    spark: SparkSession, paths: RunPaths, scenario: Scenario | str
) -> DataFrame:
    """Return the row count, distinct key count and total revenue of each stage's output."""
    features_df, _ = read_features_and_labels(spark, paths.splits)
    daily_df = read_table(spark, get_report_path(paths.reports, scenario, DAILY))

    def summarize_output(
        name: str, df: DataFrame, key_col: str = "row_id", revenue_col: str = "revenue"
    ):
        return df.agg(
            F.lit(name).alias("stored_output"),
            F.count("*").alias("n_rows"),
            F.count_distinct(key_col).alias("n_keys"),
            total(revenue_col).alias("revenue"),
        )

    summary_dfs = [
        summarize_output("cleaned", read_table(spark, paths.cleaned)),
        *[
            summarize_output(name, filter_by_split(features_df, name))
            for name in SPLITS
        ],
        summarize_output("recommendations", read_table(spark, paths.recommendations)),
        summarize_output("daily", daily_df, "date", "rev"),
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def summarize_splits(spark: SparkSession, splits_folder: str) -> DataFrame:
    """Return per-split control totals that detect corruption of stored strings, nulls or numbers."""
    features_df, labels_df = read_features_and_labels(spark, splits_folder)
    feature_stats_df = features_df.groupBy("split").agg(
        F.count("*").alias("n_feature_rows"),
        F.count_distinct("campaign").alias("n_campaigns"),
        F.sum(F.length("campaign")).alias("campaign_chars"),
        F.count_if(F.col("cost").isNull()).alias("n_null_cost"),
        F.sum("cost").alias("cost_sum"),
    )
    label_stats_df = labels_df.groupBy("split").agg(
        F.count("*").alias("n_label_rows"),
        F.count_if(F.col("value_per_click").isNull()).alias("n_null_label"),
        F.sum("value_per_click").alias("label_sum"),
    )
    return (
        create_split_names_df(spark)
        .join(feature_stats_df, "split", "left")
        .join(label_stats_df, "split", "left")
        .fillna(0)
        .select(
            "split",
            "n_feature_rows",
            "n_label_rows",
            "n_campaigns",
            "campaign_chars",
            "n_null_cost",
            "n_null_label",
            "cost_sum",
            "label_sum",
        )
    )
