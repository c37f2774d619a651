"""Read a directory as a stream and process its micro-batches with ``foreachBatch``.

A streaming job keeps everything in one ``store`` directory: its tables and, under ``checkpoint``,
its offsets and state. When restarted with the same store, it resumes from the checkpoint. A
micro-batch may then be replayed, so every batch handler must be idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from corater.plans.scratch import scratch_scope
from corater.session import STATE_STORE_DEFAULTS, apply_defaults
from corater.sources import files
from corater.sources.inputs import FEED_SCHEMA


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval``, such as "1 minute", the job processes the available files and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    """Create a file stream reader, setting ``maxFilesPerTrigger`` if a limit is configured."""
    options = (
        {"maxFilesPerTrigger": trigger_config.files_per_batch}
        if trigger_config.files_per_batch
        else {}
    )
    return spark.readStream.options(**options)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams accept only directories or globs."""
    return f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path


def read_feed_stream(
    spark: SparkSession, feed_path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a Parquet feed as a stream, including duplicate events."""
    return (
        stream_reader(spark, trigger_config)
        .schema(FEED_SCHEMA)
        .parquet(to_stream_path(spark, feed_path))
    )


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id`` with no watermark: events and duplicates can be arbitrarily late."""
    return events_df.dropDuplicates(["event_id"])


def consume(
    stream_df: DataFrame,
    store: str,
    trigger_config: TriggerConfig,
    batch_handler: Callable[[DataFrame, int], object],
) -> None:
    """Pass each micro-batch's new or updated rows to ``batch_handler`` until the stream ends."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    apply_defaults(stream_df.sparkSession, STATE_STORE_DEFAULTS)
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store}/checkpoint")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
