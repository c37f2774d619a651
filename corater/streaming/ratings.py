"""Streaming jobs that incrementally update the rating tables and similar item pairs."""

from pyspark.sql import DataFrame, SparkSession

from corater.jobs.base import Outcome
from corater.jobs.refresh import SimilarItemStore
from corater.operators.ratings import (
    CELL_KEY,
    RATING_COLUMNS,
    is_valid_rating,
    get_latest_ratings,
    compute_mean_ratings,
)
from corater.plans.scratch import materialize
from corater.sources import lines
from corater.sources.inputs import RATING_SCHEMA
from corater.sources.keyed_table import KeyedTable
from corater.sources.sinks import append_batch, read_batches
from corater.streaming.runner import (
    TriggerConfig,
    consume,
    deduplicate_events,
    read_feed_stream,
    stream_reader,
    to_stream_path,
)

# Text files have no line ids, so each micro-batch assigns ids from its own range of this size.
LINE_IDS_PER_BATCH = 10**11


def stream_ingest(
    spark: SparkSession, ratings: str, store: str, pace: TriggerConfig = TriggerConfig()
) -> Outcome:
    """Ingest rating files as they arrive, loading each line exactly once.

    The source is a directory of text files or a Parquet table of lines. Parsed ratings are appended
    to ``ratings`` in the store, and malformed lines to ``rejected``.
    """
    reader = stream_reader(spark, pace)
    source_path = to_stream_path(spark, ratings)
    if lines.is_parquet(spark, ratings):
        lines_df = reader.schema(lines.LINE_SCHEMA).parquet(source_path)
    else:
        lines_df = lines.text_splits(reader.text(source_path))

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "line_id" in batch_df.columns:
            parsed = lines.ParsedLines(materialize(batch_df))
        else:
            parsed = lines.ParsedLines(
                lines.number_lines(batch_df, batch_id * LINE_IDS_PER_BATCH + 1)
            )
        append_batch(parsed.rows, f"{store}/ratings", batch_id)
        append_batch(parsed.rejected, f"{store}/rejected", batch_id)

    consume(
        lines.classify_lines(lines_df, RATING_COLUMNS, lines.has_header_token()),
        store,
        pace,
        ingest_batch,
    )
    schema = f"line_id long, file_name string, {RATING_SCHEMA}"
    return Outcome(read_batches(spark, f"{store}/ratings", schema))


def stream_latest(
    spark: SparkSession, feed: str, store: str, pace: TriggerConfig = TriggerConfig()
) -> Outcome:
    """Maintain the latest rating for each user-item pair, handling late and duplicate events."""
    schema = f"{RATING_SCHEMA}, rated_at timestamp, n_events long"
    table = KeyedTable(spark, f"{store}/latest", schema, CELL_KEY)
    events_df = deduplicate_events(
        read_feed_stream(spark, feed, pace).filter(is_valid_rating())
    )
    consume(get_latest_ratings(events_df), store, pace, table.apply)
    return Outcome(table.read())


def stream_means(
    spark: SparkSession, feed: str, store: str, pace: TriggerConfig = TriggerConfig()
) -> Outcome:
    """Maintain the mean rating per user and per item, which the predictors use as a fallback."""
    schema = "side string, id long, n_ratings long, mean_rating double"
    table = KeyedTable(spark, f"{store}/means", schema, ["id", "side"])
    events_df = deduplicate_events(
        read_feed_stream(spark, feed, pace).filter(is_valid_rating())
    )
    consume(compute_mean_ratings(events_df), store, pace, table.apply)
    return Outcome(table.read())


def stream_similar_items(
    spark: SparkSession, feed: str, store: str, pace: TriggerConfig = TriggerConfig()
) -> Outcome:
    """Maintain item pairs with Jaccard similarity >= 0.5 by adding, rescoring and removing pairs."""
    similar_item_store = SimilarItemStore(spark, store)

    def update_similar_items(batch_df: DataFrame, _: int) -> None:
        if similar_item_store.pairs.exists():
            similar_item_store.absorb(batch_df)
        else:
            similar_item_store.build(batch_df)

    consume(
        read_feed_stream(spark, feed, pace).select(*CELL_KEY),
        store,
        pace,
        update_similar_items,
    )
    return Outcome(similar_item_store.pairs.read())
