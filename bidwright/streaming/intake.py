"""Streaming jobs that ingest exports and snapshot updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidwright.operators import exports
from bidwright.operators.cleaning import clean, clicks_exceed_impressions, is_complete
from bidwright.operators.clipping import ClipBounds
from bidwright.session import run_concurrently
from bidwright.sources.export_files import add_line_numbers
from bidwright.sources.scratch import materialize
from bidwright.sources.versioned import AppendOnlyTable, VersionedTable
from bidwright.streaming.feeds import MessageDeduplicator, start_job

# A report that arrives more than this many days after its date is late.
LATE_AFTER_DAYS = 3
_SECONDS_PER_DAY = 86_400


class ExportIngestor:
    """Ingests each incoming CSV export exactly once.

    Writes complete rows to `records`, rejected lines to `quarantine`, and a per-file ingestion
    summary to `ledger`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.records = AppendOnlyTable(spark, f"{folder}/records")
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")
        self.ledger = AppendOnlyTable(spark, f"{folder}/ledger")

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a `read_export_feed` stream, or numbered lines batched by whole file."""
        return start_job(lines_df, self.handle_batch, self.folder, interval)

    def handle_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        """Parse a batch of files once and append the results to all three tables."""
        if "line_no" not in lines_df.columns:
            lines_df = add_line_numbers(lines_df)
        parsed_df = materialize(exports.parse_typed_lines(lines_df))
        valid_df = exports.get_accepted_records(parsed_df).filter(is_complete())
        run_concurrently(
            lines_df.sparkSession,
            [
                lambda: self.records.append(valid_df, batch_id),
                lambda: self.quarantine.append(
                    exports.get_rejected_lines(parsed_df), batch_id
                ),
            ],
        )
        # Write the ledger last so that it only lists fully ingested files.
        self.ledger.append(exports.summarize_files(parsed_df), batch_id)


class UpdateCleaner:
    """Deduplicates and cleans incoming messages, using clipping bounds fitted on historical data.

    Writes cleaned rows to `cleaned` and incomplete messages, unmodified, to `quarantine`.
    """

    def __init__(self, spark: SparkSession, folder: str, bounds: ClipBounds):
        self.folder = folder
        self.bounds = bounds
        self.seen = MessageDeduplicator(spark, folder)
        self.cleaned = AppendOnlyTable(spark, f"{folder}/cleaned")
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")

    def start(
        self, updates_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of snapshot updates."""
        return start_job(updates_df, self.handle_batch, self.folder, interval)

    def handle_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Route each previously unseen message to `cleaned` or `quarantine`."""
        deduped_df = self.seen.first_deliveries(updates_df, batch_id)
        run_concurrently(
            updates_df.sparkSession,
            [
                lambda: self.cleaned.append(clean(deduped_df, self.bounds), batch_id),
                lambda: self.quarantine.append(
                    deduped_df.filter(~is_complete()), batch_id
                ),
            ],
        )


class QualityMonitor:
    """Tracks `counts` of duplicates, invalid clicks, incomplete rows and late reports per UTC day.

    `findings` holds the per-message check results, for investigating data quality issues.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.seen = MessageDeduplicator(spark, folder)
        self.findings = AppendOnlyTable(spark, f"{folder}/findings")
        self.counts = VersionedTable(spark, f"{folder}/counts", ["report_day"])

    def start(
        self, updates_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of snapshot updates."""
        return start_job(updates_df, self.handle_batch, self.folder, interval)

    def handle_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Run the quality checks and add this batch's counts to the running totals."""
        # Derive the day from epoch seconds so it is independent of the session time zone.
        epoch_day = F.floor(F.unix_seconds("reported_at") / _SECONDS_PER_DAY).cast(
            "int"
        )
        report_day = F.date_from_unix_date(epoch_day)
        checks = {
            "clicks_over": clicks_exceed_impressions(),
            "incomplete": ~is_complete(),
            "undated": F.col("date").isNull(),
            "late": F.datediff(report_day, "date") > LATE_AFTER_DAYS,
        }
        checked_df = updates_df.withColumns(
            {"report_day": report_day, **checks}
        ).select("update_id", "report_day", *checks)
        deduped_df = self.seen.first_deliveries(checked_df, batch_id)
        self.findings.append(deduped_df, batch_id)

        counts_df = checked_df.select(
            "report_day", F.lit(1).alias("n_deliveries")
        ).unionByName(
            deduped_df.groupBy("report_day").agg(
                F.count("*").alias("n_messages"),
                *[F.count_if(name).alias(f"n_{name}") for name in checks],
            ),
            allowMissingColumns=True,
        )
        if batch_id > 0:
            counts_df = counts_df.unionByName(self.counts.read(batch_id - 1))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name != "report_day"
        ]
        self.counts.replace(counts_df.groupBy("report_day").agg(*sum_exprs), batch_id)
