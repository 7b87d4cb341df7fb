"""Run the four pipeline stages individually or end to end, and simulate failure recovery."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.marketing import DERIVED_FEATURES
from bidwright.operators.whatif import OPTIMISTIC
from bidwright.plans.clean import clean_stage, clean_and_write
from bidwright.plans.compare import KPI_SUMMARY, compare_stage, get_report_path
from bidwright.plans.inventory import summarize_run_outputs, summarize_splits
from bidwright.plans.load import parse_export_snapshots
from bidwright.plans.recommend import estimates_stage, train_on_cleaned
from bidwright.plans.run import RunPaths, run_stages
from bidwright.plans.split import read_splits, split_stage
from bidwright.plans.working import CleanedTable
from bidwright.schema import SNAPSHOT_COLUMNS
from bidwright.sources.datasets import dataset_path, read_dataset
from bidwright.sources.scratch import new_shared_path, create_scratch_dir, scratch_scope
from bidwright.sources.tables import read_table


class _InjectedFailure(Exception):
    """Raised to abort a run when simulating a failure."""


def clean_and_engineer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table: complete rows, repaired, with ratios and calendar flags, then clipped.

    Runs the clean stage and returns its CSV, read back. Repeated rows stay and text is untouched.
    """
    path = new_shared_path(spark, "cleaned")
    clean_stage(spark, dataset_path(data_dir, "ad_snapshots"), path)
    return read_table(spark, path)


def clean_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table of all CSV exports together, identified by file and line.

    The clipping bounds span all files. Malformed lines go to quarantine, and columns outside the
    standard layout are stored but not returned.
    """
    paths = RunPaths.under(new_shared_path(spark, "run"))
    lines_df = read_dataset(spark, data_dir, "export_lines")
    with scratch_scope(spark):
        clean_and_write(
            parse_export_snapshots(lines_df, paths.quarantine), paths.cleaned
        )
    return read_table(spark, paths.cleaned).select(
        "file_name", "line_no", *SNAPSHOT_COLUMNS, *DERIVED_FEATURES
    )


def split_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset splits and return each cleaned row's split, features and labels.

    Runs the clean and split stages. The chronological split keeps future data out of training.
    """
    with _temporary_cleaned_table(spark, data_dir) as (cleaned_table, paths):
        split_stage(spark, cleaned_table, paths.splits)
    return read_splits(spark, paths.splits)


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its bid recommendations for the test period.

    Runs the clean, split and train stages. Also saves the model and its validation metrics.
    """
    with _temporary_cleaned_table(spark, data_dir) as (cleaned_table, paths):
        split_stage(spark, cleaned_table, paths.splits)
        train_on_cleaned(cleaned_table, paths.model, paths.recommendations)
    return read_table(spark, paths.recommendations)


def recommend_from_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bid recommendations for the test period based on external predictions.

    Rows without a usable prediction are kept with a null bid so coverage gaps stay visible.
    """
    estimates_path = dataset_path(data_dir, "vpc_estimates")
    with _temporary_cleaned_table(spark, data_dir) as (cleaned_table, paths):
        estimates_stage(spark, cleaned_table, estimates_path, paths.recommendations)
    return read_table(spark, paths.recommendations)


def compare_baseline_vs_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and projected KPIs for bids based on external predictions.

    The baseline covers whole days, so it may include validation rows on the first test day. Also
    writes all the other impact reports.
    """
    estimates_path = dataset_path(data_dir, "vpc_estimates")
    with _temporary_cleaned_table(spark, data_dir) as (cleaned_table, paths):
        estimates_stage(spark, cleaned_table, estimates_path, paths.recommendations)
        compare_stage(spark, cleaned_table, paths.recommendations, paths.reports)
    return read_table(spark, get_report_path(paths.reports, OPTIMISTIC, KPI_SUMMARY))


def end_to_end_market_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages and return the markets with the highest revenue lift from the model's bids.

    Lift compares each market's projected and actual revenue over the recommendation period.
    """
    run_dir = new_shared_path(spark, "run")
    run_stages(spark, dataset_path(data_dir, "ad_snapshots"), run_dir)
    report_path = get_report_path(
        RunPaths.under(run_dir).reports, OPTIMISTIC, "lift_by_market"
    )
    return read_table(spark, report_path).select(
        "market",
        F.col("n_plans").alias("n_recommendations"),
        "rev",
        "rev_pred",
        "lift_abs",
        "lift_pct",
        "lift_rank",
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort a run partway through writing its splits, resume it twice, and return control totals.

    The totals must match those of an uninterrupted run, with no duplicate keys.
    """
    run_dir = new_shared_path(spark, "run")
    raw_path, estimates_path = (
        dataset_path(data_dir, name) for name in ("ad_snapshots", "vpc_estimates")
    )

    def inject_failure(split_path: str) -> None:
        raise _InjectedFailure(split_path)

    with suppress(_InjectedFailure):
        run_stages(
            spark,
            raw_path,
            run_dir,
            estimates_path=estimates_path,
            on_split_stored=inject_failure,
        )
    run_stages(spark, raw_path, run_dir, estimates_path=estimates_path, resume=True)
    run_stages(spark, raw_path, run_dir, estimates_path=estimates_path, resume=True)
    return summarize_run_outputs(spark, RunPaths.under(run_dir), OPTIMISTIC)


def split_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger the CSV fallback with an invalid Parquet codec and summarize the written splits."""
    with _temporary_cleaned_table(spark, data_dir) as (cleaned_table, paths):
        split_stage(spark, cleaned_table, paths.splits, {"compression": "unavailable"})
    return summarize_splits(spark, paths.splits)


@contextmanager
def _temporary_cleaned_table(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[CleanedTable, RunPaths]]:
    """A cleaned table that is stored only for the length of the block, and a new run's paths."""
    with scratch_scope(spark):
        path = f"{create_scratch_dir(spark)}/cleaned"
        clean_stage(spark, dataset_path(data_dir, "ad_snapshots"), path)
        yield CleanedTable(spark, path), RunPaths.under(new_shared_path(spark, "run"))
