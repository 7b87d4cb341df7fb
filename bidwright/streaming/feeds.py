"""Reading landing folders as streams, and what all the streaming jobs have in common.

Reports can be restated weeks later and none may be dropped, so no job uses a watermark. A job
stores each batch's output under the batch's number; when Spark repeats a batch after a stop,
whatever was finished is kept and the rest is written.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from bidwright.schema import TABLE_SCHEMAS
from bidwright.session import ROCKSDB_STATE_SETTINGS, set_defaults
from bidwright.sources import files
from bidwright.sources.export_files import add_file_metadata
from bidwright.sources.ranged import RangePartitionedTable
from bidwright.sources.scratch import materialize, scratch_scope

BatchHandler = Callable[[DataFrame, int], object]


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, with the declared schema of `table`."""
    return (
        _create_stream_reader(spark, folder, files_per_batch)
        .schema(TABLE_SCHEMAS[table])
        .parquet(folder)
    )


def read_export_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the CSV files that land in `folder`. Files never span batches."""
    lines_df = _create_stream_reader(spark, folder, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return add_file_metadata(lines_df, folder)


def start_job(
    stream_df: DataFrame,
    handle_batch: BatchHandler,
    output_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in `output_dir`.

    With a trigger `interval` such as "5 minutes", it runs indefinitely. Otherwise it processes all
    available data and stops, which suits scheduled runs.
    """

    def handle_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handle_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_in_scratch_scope)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_stateful_job(
    aggregated_df: DataFrame,
    handle_batch: BatchHandler,
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming aggregation in update mode, passing changed groups to the handler.

    Each batch is materialized first so that state is updated exactly once, even if the handler
    reads the batch twice, or skips it because its output was committed before a restart.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        handle_batch(materialize(batch_df), batch_id)

    set_defaults(aggregated_df.sparkSession, ROCKSDB_STATE_SETTINGS)
    return start_job(
        aggregated_df, materialize_and_handle, output_dir, interval, "update"
    )


class MessageDeduplicator:
    """Deduplicates messages across batches using a table of all ids the job has received.

    Built-in streaming deduplication would keep every id in executor state indefinitely and shuffle
    all duplicates of a message to one task. Here duplicates are reduced before the shuffle, and
    since ids are roughly time-ordered, a batch reads only the latest few id ranges.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.ids = RangePartitionedTable(spark, f"{job_dir}/seen", "update_id")

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return previously unseen messages, deduplicated and materialized, and mark them seen."""
        deduped_df = batch_df.dropDuplicates(["update_id"])

        def merge_seen_ids(seen_df: DataFrame | None) -> DataFrame:
            nonlocal deduped_df
            seen_df = seen_df or batch_df.select("update_id").limit(0)
            deduped_df = materialize(deduped_df.join(seen_df, "update_id", "left_anti"))
            return seen_df.union(deduped_df.select("update_id"))

        self.ids.merge(batch_df, merge_seen_ids, batch_id)
        return deduped_df


def _create_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataStreamReader:
    files.require_input(spark, folder, "the landing folder")
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
