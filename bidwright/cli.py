"""Command-line interface with one subcommand per job. Job docstrings are used as help text."""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bidwright import queries
from bidwright.errors import MissingInputError
from bidwright.model.boosting import DEFAULT_SETTINGS, BoostingSettings
from bidwright.model.roles import OUTCOME_FEATURES
from bidwright.operators import audit, exports
from bidwright.operators.cleaning import CLEANING_INPUTS
from bidwright.operators.whatif import OPTIMISTIC, SCENARIOS
from bidwright.plans import upkeep
from bidwright.plans.clean import clean_stage, read_bounds, write_bounds
from bidwright.plans.compare import KPI_TABLE, compare_stage, get_report_path
from bidwright.plans.load import adapt_exports, load_exports, read_raw
from bidwright.plans.nightly import run_next_day_pipeline
from bidwright.plans.recommend import (
    IMPORTANCE,
    estimates_stage,
    score_stage,
    train_stage,
)
from bidwright.plans.run import RunPaths, run_stages
from bidwright.plans.split import split_stage
from bidwright.schema import METADATA_COLUMNS, require_columns
from bidwright.session import create_session
from bidwright.sources import files
from bidwright.sources.datasets import read_with_schema
from bidwright.sources.export_files import read_export_lines
from bidwright.sources.tables import read_table, write_table
from bidwright.streaming.bidding import EstimateBidder, ModelBidder
from bidwright.streaming.feeds import read_export_feed, read_feed
from bidwright.streaming.intake import ExportIngestor, QualityMonitor, UpdateCleaner
from bidwright.streaming.totals import DailyTotals, PlanLift

_MAX_DISPLAY_ROWS = 50
# Maps each landing directory's CLI argument to the table streamed from it.
_STREAM_SOURCES = {
    "updates": "snapshot_updates",
    "estimates": "vpc_estimates",
    "plans": "bid_plans",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Invalid input is reported without a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bidwright").setLevel(logging.INFO)
    try:
        options.job(create_session(options.master, dict(options.conf)), options)
    except (MissingInputError, ValueError) as error:
        print(f"bidwright: {error}", file=sys.stderr)
        return 1
    return 0


def _preview(spark: SparkSession, options: Namespace) -> None:
    """Show the size, columns and first records of CSV exports, and any missing header columns."""
    lines_df = read_export_lines(spark, options.exports)
    _show(exports.preview(lines_df).orderBy("file_name", "record_no"))
    _show(exports.check_headers(lines_df).orderBy("file_name"))


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Profile raw columns (type, missing values, statistics) and count rows affected by cleaning."""
    raw_df = read_raw(spark, options.raw)
    _show(audit.profile_columns(raw_df.drop(*METADATA_COLUMNS)))
    require_columns(raw_df, CLEANING_INPUTS, "the raw snapshots")
    _show(audit.compute_cleaning_counts(raw_df))


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports into a typed table, quarantining malformed lines."""
    files.require_disjoint_paths(spark, options.exports, options.output)
    load_exports(read_export_lines(spark, options.exports), options.output)


def _adapt(spark: SparkSession, options: Namespace) -> None:
    """Normalise platform-specific column names and units in exports using a Parquet alias table."""
    for input_path in (options.exports, options.aliases):
        files.require_disjoint_paths(spark, input_path, options.output)
    aliases_df = read_with_schema(spark, options.aliases, "header_aliases")
    adapt_exports(read_export_lines(spark, options.exports), aliases_df, options.output)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert restated and late-arriving snapshots into a raw table that `clean` can read."""
    updates_df = read_with_schema(spark, options.updates, "snapshot_updates")
    table = upkeep.get_snapshot_table(spark, options.table)
    if options.start_from:
        upkeep.initialize_snapshots(
            table, read_with_schema(spark, options.start_from, "ad_snapshots")
        )
    upkeep.upsert_snapshots(table, updates_df)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Stage one: clean raw snapshots (CSV or Parquet) and add features."""
    report = clean_stage(spark, options.raw, options.output, file_format=options.format)
    if options.bounds:
        write_bounds(spark, options.bounds, report.bounds)


def _split(spark: SparkSession, options: Namespace) -> None:
    """Stage two: split the cleaned table 70/15/15 in time order."""
    split_stage(spark, options.cleaned, options.output)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Stage three: train the model and recommend bids for the test period."""
    paths = (options.splits, options.cleaned, options.model, options.output)
    train_stage(spark, *paths, **_build_training_kwargs(options))
    _show(read_table(spark, f"{options.model}/{IMPORTANCE}").orderBy("place"))


def _recommend(spark: SparkSession, options: Namespace) -> None:
    """Stage three: recommend bids from external predictions instead of a model."""
    estimates_stage(spark, options.cleaned, options.estimates, options.output)


def _compare(spark: SparkSession, options: Namespace) -> None:
    """Stage four: project the impact of the recommended bids and write the reports."""
    compare_stage(
        spark,
        options.cleaned,
        options.recommendations,
        options.output,
        options.scenario,
    )
    _show_impact_reports(spark, options.output, options.scenario)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run all four stages, writing to one output directory."""
    run_stages(
        spark,
        options.raw,
        options.output,
        options.scenario,
        estimates_path=options.estimates,
        cleaned_format=options.format,
        resume=options.resume,
        **_build_training_kwargs(options),
    )
    _show_impact_reports(
        spark, RunPaths.under(options.output).reports, options.scenario
    )


def _nightly(spark: SparkSession, options: Namespace) -> None:
    """Apply restatements, retrain on the full history and generate next-day bids."""
    run_next_day_pipeline(
        spark,
        options.raw,
        options.updates,
        options.output,
        _build_boosting_settings(options),
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score a cleaned table with a saved model."""
    score_stage(spark, options.model, options.cleaned, options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data directory."""
    if options.output:
        files.require_disjoint_paths(spark, options.data_dir, options.output)
    result_df = queries.by_name()[options.name](spark, options.data_dir)
    if options.output:
        write_table(result_df, options.output)
    else:
        _show(result_df)


def _stream_exports(spark: SparkSession, options: Namespace) -> None:
    """Ingest each incoming CSV export once and track the processed files."""
    lines_df = read_export_feed(spark, options.exports, options.files_per_batch)
    ExportIngestor(spark, options.output).start(
        lines_df, options.interval
    ).awaitTermination()


def _stream_clean(spark: SparkSession, options: Namespace) -> None:
    """Clean incoming snapshots with saved clipping bounds."""
    job = UpdateCleaner(spark, options.output, read_bounds(spark, options.bounds))
    _run_streaming_job(job.start, spark, options)


def _stream_quality(spark: SparkSession, options: Namespace) -> None:
    """Count duplicates, invalid click counts, incomplete rows and late arrivals per day."""
    _run_streaming_job(QualityMonitor(spark, options.output).start, spark, options)


def _stream_totals(spark: SparkSession, options: Namespace) -> None:
    """Maintain daily totals per market, updating them as restatements arrive."""
    _run_streaming_job(DailyTotals(spark, options.output).start, spark, options)


def _stream_bids(spark: SparkSession, options: Namespace) -> None:
    """Maintain one current bid per snapshot from incoming external predictions."""
    _run_streaming_job(EstimateBidder(spark, options.output).start, spark, options)


def _stream_score(spark: SparkSession, options: Namespace) -> None:
    """Generate bids for incoming snapshots with a saved model."""
    job = ModelBidder(spark, options.output, options.model, options.bounds)
    _run_streaming_job(job.start, spark, options)


def _stream_plans(spark: SparkSession, options: Namespace) -> None:
    """Maintain the projected lift of incoming bid plans per market and channel."""
    job = PlanLift(spark, options.output, SCENARIOS[options.scenario])
    _run_streaming_job(job.start, spark, options)


def _run_streaming_job(
    start_job: Callable, spark: SparkSession, options: Namespace
) -> None:
    input_streams = [
        read_feed(
            spark, getattr(options, arg_name), table_name, options.files_per_batch
        )
        for arg_name, table_name in _STREAM_SOURCES.items()
        if arg_name in options
    ]
    start_job(*input_streams, options.interval).awaitTermination()


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _show_impact_reports(spark: SparkSession, reports_dir: str, scenario: str) -> None:
    sort_columns = {
        KPI_TABLE: "metric",
        "lift_by_market": "lift_rank",
        "top_gaining_segments": "place",
    }
    for report, sort_column in sort_columns.items():
        _show(
            read_table(spark, get_report_path(reports_dir, scenario, report)).orderBy(
                sort_column
            )
        )


def _build_boosting_settings(options: Namespace) -> BoostingSettings:
    return BoostingSettings(n_rounds=options.rounds, min_gain=options.min_gain or None)


def _build_training_kwargs(options: Namespace) -> dict:
    return {
        "settings": _build_boosting_settings(options),
        "exclude_features": OUTCOME_FEATURES if options.without_outcomes else (),
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "bidwright", description="Bid optimisation on Apache Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_input_commands(subparsers)
    _add_stage_commands(subparsers)
    _add_stream_commands(subparsers)
    _add_query_command(subparsers)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_input_commands(subparsers) -> None:
    _add_command(subparsers, "preview", _preview, "exports")
    _add_command(subparsers, "audit", _audit, "raw")
    _add_command(subparsers, "load", _load, "exports", "output")
    _add_command(subparsers, "adapt", _adapt, "exports", "aliases", "output")
    merge = _add_command(subparsers, "merge", _merge, "updates", "table")
    merge.add_argument("--start-from", help="Parquet snapshots to start the table from")


def _add_stage_commands(subparsers) -> None:
    clean = _add_command(subparsers, "clean", _clean, "raw", "output")
    _add_command(subparsers, "split", _split, "cleaned", "output")
    train = _add_command(
        subparsers, "train", _train, "splits", "cleaned", "model", "output"
    )
    _add_command(subparsers, "recommend", _recommend, "cleaned", "estimates", "output")
    compare = _add_command(
        subparsers, "compare", _compare, "cleaned", "recommendations", "output"
    )
    run = _add_command(subparsers, "run", _run, "raw", "output")
    nightly = _add_command(subparsers, "nightly", _nightly, "raw", "updates", "output")
    _add_command(subparsers, "score", _score, "model", "cleaned", "output")

    for command in (clean, run):
        command.add_argument(
            "--format",
            choices=["csv", "parquet"],
            default="csv",
            help="of the cleaned table",
        )
    for command in (train, run, nightly):
        command.add_argument(
            "--rounds",
            type=int,
            default=DEFAULT_SETTINGS.n_rounds,
            help="most boosting rounds",
        )
        command.add_argument(
            "--min-gain",
            type=float,
            default=DEFAULT_SETTINGS.min_gain,
            help="stop once a tree explains less than this share of the variance; 0 never stops",
        )
    for command in (train, run):
        command.add_argument(
            "--without-outcomes",
            action="store_true",
            help="learn only from what is known before the day",
        )
    for command in (compare, run):
        _add_scenario_argument(command)
    clean.add_argument(
        "--bounds", help="JSON file to keep the clipping bounds in, for streams"
    )
    run.add_argument(
        "--estimates", help="Parquet table of predictions to use instead of a model"
    )
    run.add_argument(
        "--resume", action="store_true", help="skip stages that already finished"
    )


def _add_stream_commands(subparsers) -> None:
    stream = subparsers.add_parser(
        "stream", help="Keep tables current as files land in a folder."
    )
    job_parsers = stream.add_subparsers(required=True, metavar="JOB")
    _add_command(job_parsers, "exports", _stream_exports, "exports", "output")
    _add_command(job_parsers, "clean", _stream_clean, "updates", "bounds", "output")
    _add_command(job_parsers, "quality", _stream_quality, "updates", "output")
    _add_command(job_parsers, "totals", _stream_totals, "updates", "output")
    _add_command(job_parsers, "bids", _stream_bids, "updates", "estimates", "output")
    _add_command(
        job_parsers, "score", _stream_score, "updates", "model", "bounds", "output"
    )
    _add_scenario_argument(
        _add_command(job_parsers, "plans", _stream_plans, "plans", "output")
    )
    for command in job_parsers.choices.values():
        command.add_argument(
            "--interval", help='keep running and look this often, such as "5 minutes"'
        )
        command.add_argument(
            "--files-per-batch", type=int, help="work off a backlog in steps"
        )


def _add_query_command(subparsers) -> None:
    registry = queries.by_name()
    query = _add_command(subparsers, "query", _query)
    query.add_argument("name", choices=list(registry), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="store the result as Parquet instead of showing it"
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n  {registry[name].__doc__.splitlines()[0]}" for name in registry
    )


def _add_scenario_argument(command: ArgumentParser) -> None:
    command.add_argument("--scenario", choices=list(SCENARIOS), default=OPTIMISTIC.name)


def _add_command(
    subparsers, name: str, job: Callable, *path_args: str
) -> ArgumentParser:
    command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
    command.set_defaults(job=job)
    for path_arg in path_args:
        command.add_argument(path_arg)
    return command
