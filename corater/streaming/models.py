"""Streaming jobs that apply, monitor and refresh models trained on the rating history.

Each job trains its model on the first run and persists it in its store, so a restart neither
retrains the model nor changes it mid-stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, lit, sqrt, try_divide

from corater.functions.numeric import utc_day
from corater.jobs.base import Outcome
from corater.jobs.factors import FACTOR_SCHEMA, open_factor_table
from corater.jobs.refresh import CELL_SCHEMA, open_event_table
from corater.operators import als
from corater.operators.correlation import correlate
from corater.operators.evaluation import (
    ERROR_BUCKET_LABELS,
    error_counts,
    compute_prediction_errors,
)
from corater.operators.neighbourhood import NeighbourModel
from corater.operators.pairs import symmetrize_pairs
from corater.operators.ratings import (
    CELL_KEY,
    RATING_COLUMNS,
    aggregate_cells,
    has_ids,
    id_columns,
    is_valid_rating,
    compute_side_means,
    filter_valid_ratings,
)
from corater.plans.branches import union_with_label
from corater.plans.scratch import materialize, materialize_with_cleanup, scratch_scope
from corater.plans.skew import skew_join
from corater.sources.inputs import RATING_SCHEMA, Inputs
from corater.sources.keyed_table import KeyedTable
from corater.sources.sinks import append_batch, read_batches
from corater.streaming.runner import (
    TriggerConfig,
    consume,
    deduplicate_events,
    read_feed_stream,
)

LINK_SCHEMA = "id long, member long, n_shared long, score double"
DAILY_SCHEMA = (
    "rated_on date, n_events long, n_scored long, rmse double, error_counts array<long>,"
    " squared_error double"
)
# Ratio of micro-batch events to model cells above which a batch needs much of the model.
LARGE_BATCH = 0.01


class LinkedModel(NeighbourModel):
    """A model whose ``graph`` follows ``LINK_SCHEMA`` and holds all edges of the target ids."""

    @property
    def links(self) -> DataFrame:
        return self.weights


class StoredNeighbours:
    """A neighbourhood model stored in keyed tables, so a micro-batch reads only what it needs."""

    def __init__(self, spark: SparkSession, ratings: str, path: str, side: str) -> None:
        """Open the model at ``path``, training it on all of ``ratings`` if it does not exist."""
        self._side, self._key = side, id_columns(side)[0]
        self._cells = KeyedTable(spark, f"{path}/cells", CELL_SCHEMA, CELL_KEY)
        means_schema = f"{self._key} long, target_mean double"
        self._means = KeyedTable(
            spark, f"{path}/{side}-means", means_schema, [self._key]
        )
        self._links = KeyedTable(spark, f"{path}/{side}-links", LINK_SCHEMA, ["id"])
        if not self._links.exists():
            with scratch_scope(spark):
                self._cells.replace(
                    aggregate_cells(
                        filter_valid_ratings(Inputs(spark).ratings(ratings))
                    )
                )
                cells_df = self._cells.read()
                self._means.replace(compute_side_means(cells_df, side))
                self._links.replace(
                    symmetrize_pairs(correlate(cells_df, side), "n_shared", "score")
                )
        self._n_cells = self._cells.read().count()

    def predict(self, targets_df: DataFrame) -> DataFrame:
        """Run ``NeighbourModel.predict`` on materialized targets.

        For a small batch, the required rows are looked up and materialized first. A large batch
        skips that step, as it would shuffle and store more data than the prediction itself.
        """
        is_large_batch = targets_df.count() > LARGE_BATCH * self._n_cells

        def read_for_keys(table: KeyedTable, keys_df: DataFrame) -> DataFrame:
            return (
                table.parts_of(keys_df)
                if is_large_batch
                else materialize(table.lookup(keys_df))
            )

        links_df = read_for_keys(
            self._links, targets_df.select(col(self._key).alias("id"))
        )
        rater_ids_df = (
            links_df.select("member")
            if self._side == "user"
            else targets_df.select("user_id")
        )
        model = LinkedModel(
            self._side,
            read_for_keys(self._cells, rater_ids_df.toDF("user_id")),
            links_df,
        )
        return model.predict(targets_df, means=self._means.lookup(targets_df))


def stream_predictions(
    spark: SparkSession,
    ratings: str,
    feed: str,
    store: str,
    side: str = "item",
    pace: TriggerConfig = TriggerConfig(),
) -> Outcome:
    """Predict a rating for each incoming event's user and item; null if the model has no mean."""
    model = StoredNeighbours(spark, ratings, f"{store}/model", side)

    def predict_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df)
        predictions_df = model.predict(events_df).select(*CELL_KEY, "prediction")
        append_batch(
            skew_join(events_df, predictions_df, CELL_KEY, "left"),
            f"{store}/predictions",
            batch_id,
        )

    raw_events_df = (
        read_feed_stream(spark, feed, pace)
        .filter(has_ids())
        .select("event_id", *CELL_KEY)
    )
    consume(deduplicate_events(raw_events_df), store, pace, predict_batch)
    schema = "event_id long, user_id long, item_id long, prediction double"
    return Outcome(read_batches(spark, f"{store}/predictions", schema))


def stream_daily_error(
    spark: SparkSession,
    ratings: str,
    feed: str,
    store: str,
    side: str = "user",
    pace: TriggerConfig = TriggerConfig(),
) -> Outcome:
    """Track prediction error by UTC rating date, updating past days when late events arrive."""
    model = StoredNeighbours(spark, ratings, f"{store}/model", side)
    metrics_table = KeyedTable(spark, f"{store}/days", DAILY_SCHEMA, ["rated_on"])

    def evaluate_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df)
        if not metrics_table.has_batch(batch_id):
            scored_df = compute_prediction_errors(
                model.predict(events_df), events_df, "left"
            )
            metrics_table.apply(
                _update_daily_metrics(metrics_table.read(), scored_df), batch_id
            )

    raw_events_df = (
        read_feed_stream(spark, feed, pace)
        .filter(is_valid_rating())
        .dropna(subset="rated_at")
    )
    consume(deduplicate_events(raw_events_df), store, pace, evaluate_batch)
    return Outcome(metrics_table.read().drop("squared_error"))


def stream_factors(
    spark: SparkSession,
    ratings: str,
    feed: str,
    store: str,
    settings: als.Settings = als.Settings(),
    pace: TriggerConfig = TriggerConfig(),
) -> Outcome:
    """Update an ALS model by recomputing the factors of each micro-batch's users and their items.

    A batch reads only its own users' ratings, regardless of how popular their items are. The model
    is saved under ``model`` in the store, where batch jobs can load it at any time.
    """
    history_table = KeyedTable(spark, f"{store}/history", RATING_SCHEMA, ["user_id"])
    event_table = open_event_table(spark, f"{store}/events")
    factor_table = open_factor_table(
        spark, f"{store}/model", f"{FACTOR_SCHEMA}, sums array<double>"
    )
    if not factor_table.exists():
        with scratch_scope(spark):
            history_table.replace(filter_valid_ratings(Inputs(spark).ratings(ratings)))
            factors_df = materialize_with_cleanup(
                spark, lambda: als.fit(history_table.read(), settings).factors
            )
            model = als.FactorModel(factors_df, settings.rank)
            item_sums_df = union_with_label(
                "side", {"item": als.side_sums(history_table.read(), model, "item")}
            )
            factor_table.replace(
                model.factors.join(
                    item_sums_df.drop("n_ratings"), ["side", "id"], "left"
                )
            )

    def refresh_factors(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = event_table.apply(batch_df)
        if not factor_table.has_batch(batch_id):
            user_ids_df = new_events_df.select("user_id")
            prior_events_df = event_table.lookup(user_ids_df).join(
                new_events_df, "event_id", "left_anti"
            )
            prior_ratings_df = materialize(
                history_table.lookup(user_ids_df).union(
                    prior_events_df.select(*RATING_COLUMNS)
                )
            )
            updated_factors_df = als.refresh(
                prior_ratings_df,
                new_events_df.select(*RATING_COLUMNS),
                factor_table.lookup,
                settings,
            )
            factor_table.apply(updated_factors_df, batch_id)

    raw_events_df = (
        read_feed_stream(spark, feed, pace)
        .filter(is_valid_rating())
        .select("event_id", *RATING_COLUMNS)
    )
    consume(deduplicate_events(raw_events_df), store, pace, refresh_factors)
    return Outcome(factor_table.read().drop("sums"))


def _update_daily_metrics(
    daily_metrics_df: DataFrame, scored_df: DataFrame
) -> DataFrame:
    """Merge scored events into the daily metrics and return only the affected days."""
    batch_metrics_df = scored_df.groupBy(utc_day("rated_at").alias("rated_on")).agg(
        count("*").alias("n_events"),
        count("prediction").alias("n_scored"),
        error_counts().alias("error_counts"),
        F.sum(col("abs_error") ** 2).alias("squared_error"),
        lit(True).alias("revised"),
    )
    bucket_counts = (
        F.sum(col("error_counts")[bucket]) for bucket in range(len(ERROR_BUCKET_LABELS))
    )
    return (
        batch_metrics_df.unionByName(daily_metrics_df, allowMissingColumns=True)
        .groupBy("rated_on")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_events", "n_scored", "squared_error")
            ),
            array(*bucket_counts).alias("error_counts"),
            bool_or("revised").alias("revised"),
        )
        .filter("revised")
        .withColumn("rmse", sqrt(try_divide("squared_error", "n_scored")))
        .drop("revised")
    )
