"""Stage four: compare the recommendations with the baseline and write the impact reports.

Reports are written to `<folder>/<scenario>/<report>`, so a rerun overwrites only its own scenario.
Each holds the data for one chart; rendering is left to a plotting or dashboard tool.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.numeric import total, zero_if_missing
from bidwright.operators import bid_effects, impact
from bidwright.operators.whatif import (
    OPTIMISTIC,
    OUTCOME_COLUMNS,
    PROJECTION_INPUTS,
    Scenario,
    project_plans,
    resolve_scenario,
)
from bidwright.plans.load import read_stage_input
from bidwright.plans.working import CLEANED_TABLE_DESCRIPTION, CleanedTable, opened
from bidwright.schema import SEGMENT_COLUMNS, require_columns
from bidwright.session import run_concurrently
from bidwright.sources import files
from bidwright.sources.scratch import materialize
from bidwright.sources.tables import read_table, write_csv

log = logging.getLogger(__name__)

KPI_SUMMARY = "kpi_summary"
KPI_TABLE = "kpi_table"
DAILY = "daily"
REPORTS = (
    KPI_SUMMARY,
    KPI_TABLE,
    DAILY,
    "change_points",
    "lift_by_bid_bucket",
    "market_channel_lift",
    "raised_bid_profile",
    "top_gaining_segments",
    *(f"lift_by_{dimension}" for dimension in SEGMENT_COLUMNS),
)

_GRAIN = ("date", *SEGMENT_COLUMNS)


def get_report_path(
    output_folder: str, scenario: Scenario | str, report_name: str
) -> str:
    """Return the output path of a report for the given scenario."""
    return f"{output_folder}/{resolve_scenario(scenario).name}/{report_name}"


def compare_stage(
    spark: SparkSession,
    cleaned: str | CleanedTable,
    recommendations_path: str,
    output_folder: str,
    scenario: Scenario | str = OPTIMISTIC,
) -> Row:
    """Project recommendation outcomes, write all `REPORTS` as CSV and return the KPI summary."""
    scenario = resolve_scenario(scenario)
    required_cols = ["row_id", *_GRAIN, *PROJECTION_INPUTS]
    with opened(spark, cleaned) as cleaned:
        history_df = cleaned.for_one_pass()
        require_columns(
            history_df, [*_GRAIN, *OUTCOME_COLUMNS], CLEANED_TABLE_DESCRIPTION
        )
        recommendations_df = read_stage_input(
            spark, recommendations_path, "the recommendations"
        )
        require_columns(recommendations_df, required_cols, "the recommendations")
        for input_path in (cleaned.path, recommendations_path):
            files.require_disjoint_paths(
                spark, input_path, f"{output_folder}/{scenario.name}"
            )

        projected_df = materialize(
            project_plans(recommendations_df.select(*required_cols), scenario)
        )
        # Pre-aggregate the baseline, since no report needs a finer grain than date and segment.
        baseline_df = materialize(
            impact.filter_to_planned_period(history_df, projected_df)
            .groupBy(*_GRAIN)
            .agg(
                *[total(zero_if_missing(name)).alias(name) for name in OUTCOME_COLUMNS]
            )
        )
        reports = build_impact_reports(baseline_df, projected_df, scenario)
        write_reports(reports, output_folder, scenario)

    summary = read_table(
        spark, get_report_path(output_folder, scenario, KPI_SUMMARY)
    ).first()
    log.info("KPI summary: %s", summary.asDict())
    return summary


def build_impact_reports(
    baseline_df: DataFrame, projected_df: DataFrame, scenario: Scenario
) -> dict[str, DataFrame]:
    """Build all `REPORTS`, keyed by name. The baseline must be filtered to the planned period."""
    # Materialize these small aggregates because several reports reuse each of them.
    shared_dfs = (
        impact.compare_daily(baseline_df, projected_df),
        bid_effects.raised_bid_profile(projected_df),
    )
    daily_df, profile_df, lifts_df = run_concurrently(
        baseline_df.sparkSession,
        [
            *(partial(materialize, df) for df in shared_dfs),
            partial(impact.lift_by_segment, baseline_df, projected_df),
        ],
    )
    summary_df = impact.kpi_summary(daily_df, scenario)
    return {
        KPI_SUMMARY: summary_df,
        KPI_TABLE: impact.kpi_table(summary_df),
        DAILY: impact.compute_daily_trends(daily_df).orderBy("date"),
        "change_points": bid_effects.change_points(projected_df, "row_id"),
        "lift_by_bid_bucket": bid_effects.aggregate_lift_by_bucket(
            projected_df
        ).orderBy("bucket_no"),
        "market_channel_lift": bid_effects.pivot_lift_by_channel(profile_df),
        "raised_bid_profile": profile_df,
        "top_gaining_segments": bid_effects.top_gaining_segments(projected_df),
        **build_segment_reports(lifts_df),
    }


def build_segment_reports(lifts_df: DataFrame) -> dict[str, DataFrame]:
    """Split the output of `impact.lift_by_segment` into one ranked report per dimension."""
    return {
        f"lift_by_{dimension}": lifts_df.filter(F.col("dimension") == dimension)
        .drop("dimension")
        .withColumnRenamed("segment", dimension)
        .orderBy("lift_rank")
        for dimension in SEGMENT_COLUMNS
    }


def write_reports(
    reports: dict[str, DataFrame], output_folder: str, scenario: Scenario
) -> None:
    """Write the reports concurrently to the scenario's folder."""
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        [
            partial(
                write_csv, report_df, get_report_path(output_folder, scenario, name)
            )
            for name, report_df in reports.items()
        ],
    )


def write_kpi_table(
    baseline_df: DataFrame,
    plans_df: DataFrame,
    output_folder: str,
    scenario: Scenario | str = OPTIMISTIC,
) -> None:
    """Write only the KPI table for one scenario, to quickly evaluate any table of bid plans."""
    scenario = resolve_scenario(scenario)
    daily_df = impact.compare_daily(
        impact.filter_to_planned_period(baseline_df, plans_df),
        project_plans(plans_df, scenario),
    )
    kpi_df = impact.kpi_table(impact.kpi_summary(daily_df, scenario))
    write_csv(kpi_df, get_report_path(output_folder, scenario, KPI_TABLE))
