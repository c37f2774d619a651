"""Streaming job tests covering multiple micro-batches and recovery from a post-write failure."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from corater.operators.ratings import filter_valid_ratings
from corater.queries import streams, streams_sql
from corater.queries.tables import Tables
from corater.sources.inputs import read_feed
from corater.streaming import models, ratings, runner
from corater.streaming.runner import TriggerConfig
from tests import awkward
from tests.dense import assert_same_vectors, solve_ridge, collect_factors
from tests.support import assert_same_table, collect_sorted_rows, run_sql, write_rows


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that runs a job over three input files and replays the second batch."""

    def consume_with_failure(stream, store, trigger, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

        runner.consume(stream, store, trigger, process_then_fail)

    def run_with_restart(job, *history_paths, table="rating_feed", **options):
        rows = awkward.generate_tables()[table]
        source_dir = tmp_path / "source"
        job_args = spark, *history_paths, str(source_dir), str(tmp_path / "store")
        for part in range(2):
            write_rows(
                source_dir / f"{part}.parquet", rows[part::3], awkward.SCHEMAS[table]
            )
        with monkeypatch.context() as patch:
            patch.setattr(ratings, "consume", consume_with_failure)
            patch.setattr(models, "consume", consume_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job(*job_args, pace=TriggerConfig(files_per_batch=1), **options)
        write_rows(source_dir / "2.parquet", rows[2::3], awkward.SCHEMAS[table])
        return job(*job_args, pace=TriggerConfig(files_per_batch=1), **options).table

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            ratings.stream_latest, streams_sql.STREAM_LATEST_RATINGS, id="latest"
        ),
        pytest.param(ratings.stream_means, streams_sql.STREAM_MEAN_RATINGS, id="means"),
        pytest.param(
            ratings.stream_similar_items, streams_sql.STREAM_JACCARD_PAIRS, id="pairs"
        ),
    ],
)
def test_rating_streams_match_sql_after_restart(deliver, awkward_dir, job, sql):
    assert_same_table(deliver(job), run_sql(sql, awkward_dir))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            models.stream_predictions, streams_sql.STREAM_PREDICT, id="predictions"
        ),
        pytest.param(
            models.stream_daily_error, streams_sql.STREAM_DAILY_ERROR, id="errors"
        ),
    ],
)
def test_model_streams_match_sql_after_restart(spark, deliver, awkward_dir, job, sql):
    history_path = Tables(spark, awkward_dir).path("ratings")
    assert_same_table(deliver(job, history_path), run_sql(sql, awkward_dir))


def test_every_line_is_ingested_exactly_once(spark, deliver, awkward_dir, tmp_path):
    ingested_df = deliver(ratings.stream_ingest, table="rating_lines")
    assert_same_table(
        ingested_df, run_sql(streams_sql.STREAM_INGEST_RATINGS, awkward_dir)
    )
    rejected_df = spark.read.parquet(str(tmp_path / "store" / "rejected"))
    line_ids = [
        n
        for n, _, line in awkward.generate_tables()["rating_lines"]
        if "userID" not in line
    ]
    assert collect_sorted_rows(
        ingested_df.select("line_id").union(rejected_df.select("line_id"))
    ) == sorted(zip(line_ids))


def test_text_files_are_ingested_incrementally(spark, tmp_path):
    source_dir = tmp_path / "drop"
    store_path = str(tmp_path / "store")
    source_dir.mkdir()
    assert (
        collect_sorted_rows(
            ratings.stream_ingest(spark, str(source_dir), store_path).table
        )
        == []
    )
    for day in (1, 2):
        (source_dir / f"day{day}.csv").write_text(
            f"{awkward.HEADER}\n{day},5,4.5\n{day},6,1"
        )
        ingested_df = ratings.stream_ingest(spark, str(source_dir), store_path).table
    rows = collect_sorted_rows(ingested_df, "line_id", "user_id", "item_id", "rating")
    assert [row[1:] for row in rows] == [
        (1, 5, 4.5),
        (1, 6, 1.0),
        (2, 5, 4.5),
        (2, 6, 1.0),
    ]
    assert len({row[0] for row in rows}) == 4


def test_stream_with_trigger_interval_runs_until_stopped(spark, awkward_dir, tmp_path):
    feed_path = Tables(spark, awkward_dir).path("rating_feed")
    trigger = TriggerConfig(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ratings.stream_means, spark, feed_path, str(tmp_path), trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            assert not future.done()
            query.stop()
    assert_same_table(
        future.result().table, run_sql(streams_sql.STREAM_MEAN_RATINGS, awkward_dir)
    )


def assert_factors_are_current(factors_df, tables):
    """Assert that every user and item has factors and the correct rating count.

    Factors for items in the feed must also match the ridge solution given the user factors.
    """
    user_factors, item_factors = collect_factors(factors_df)
    events = collect_sorted_rows(
        filter_valid_ratings(read_feed(tables.spark, tables.path("rating_feed")))
    )
    all_ratings = collect_sorted_rows(filter_valid_ratings(tables.ratings())) + events
    counts = Counter(
        key for user, item, _ in all_ratings for key in (("user", user), ("item", item))
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(factors_df, "side", "id", "n_ratings")
    } == counts
    expected = solve_ridge(
        [(item, user, rating) for user, item, rating in all_ratings], user_factors
    )
    feed_item_ids = [item for _, item, _ in events]
    assert_same_vectors(
        {i: item_factors[i] for i in feed_item_ids},
        {i: expected[i] for i in feed_item_ids},
        1e-9,
    )


def test_als_refresh_updates_factors_from_sample_feed(spark, sample_dir):
    factors_df = streams.stream_als_refresh(spark, sample_dir)
    assert_factors_are_current(factors_df, Tables(spark, sample_dir))


def test_new_session_uses_rocksdb_state_store(spark, awkward_dir, tmp_path):
    new_session = spark.newSession()
    ratings.stream_means(
        new_session, Tables(new_session, awkward_dir).path("rating_feed"), str(tmp_path)
    )
    suffixes = {path.suffix for path in (tmp_path / "checkpoint" / "state").rglob("*")}
    assert ".changelog" in suffixes and ".delta" not in suffixes
