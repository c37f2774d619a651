"""Jobs that incrementally update a stored table from a batch of new ratings.

Each job initialises its store from historical ratings on the first run, then accepts any number of
feeds. Only rows that a feed can affect are recomputed, and only changes are written. Applying a
feed is idempotent, even after an interruption. A feed's new rows are committed last and their
checksum is the batch ID of its changes, so a resumed run recovers those changes and reports the
same result as an uninterrupted run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from corater.functions.measures import Jaccard, Similarity
from corater.functions.numeric import round_column
from corater.jobs.base import Outcome, Report, checksum, job
from corater.operators.correlation import MIN_OVERLAP, correlate, correlate_pairs
from corater.operators.matrix import interactions
from corater.operators.neighbourhood import NeighbourModel
from corater.operators.overlap import cells_to_entries
from corater.operators.pairs import (
    PAIR_KEY,
    symmetrize_pairs,
    diff_pairs,
    filter_pairs_by_ids,
)
from corater.operators.ratings import (
    CELL_KEY,
    merge_ratings,
    aggregate_cells,
    is_valid_rating,
    get_latest_ratings,
    recency_key,
    filter_valid_ratings,
)
from corater.operators.recommend import recommend
from corater.operators.similarity import exact_join
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join
from corater.sources.inputs import RATING_SCHEMA, Inputs, read_feed
from corater.sources.keyed_table import KeyedTable

CELL_SCHEMA = f"{RATING_SCHEMA}, n_ratings long, total double"
SCORE_SCHEMA = "id_a long, id_b long, score double"
PAIR_CHANGES_SCHEMA = (
    "id_a long, id_b long, outcome string, old_score double, new_score double"
)
RECOMMENDATION_SCHEMA = "user_id long, item_id long, place int, score double"
RECOMMENDATION_CHANGES_SCHEMA = (
    "user_id long, item_id long, outcome string, old_place int, new_place int, old_score double,"
    " new_score double"
)
# Correlation differences below this are floating-point error caused by summation order.
SCORE_TOLERANCE = 1e-14


class SimilarItemStore:
    """Stores each item's set of raters and the item pairs with similar rater sets."""

    def __init__(
        self, spark: SparkSession, path: str, similarity: Similarity = Jaccard()
    ) -> None:
        self.audiences = KeyedTable(
            spark, f"{path}/audiences", "id long, member long", ["id", "member"]
        )
        self.pairs = KeyedTable(spark, f"{path}/pairs", SCORE_SCHEMA, PAIR_KEY)
        self._similarity = similarity

    def build(self, ratings: DataFrame) -> None:
        """Initialise the store from historical ratings."""
        self.audiences.replace(cells_to_entries(interactions(ratings), "item"))
        self.pairs.replace(exact_join(self.audiences.read(), self._similarity))

    def absorb(self, ratings: DataFrame) -> DataFrame:
        """Apply new ratings and return the pairs that changed.

        Only pairs involving an item with a new rater can change.
        """
        incoming_df = materialize(cells_to_entries(interactions(ratings), "item"))
        new_entries_df = materialize(self.audiences.lacking(incoming_df))
        affected_ids_df = new_entries_df.select("id").distinct()
        entries_df = self.audiences.read().unionByName(new_entries_df)
        new_pairs_df = exact_join(entries_df, self._similarity, touched=affected_ids_df)
        is_changed = col("old_score") != col("new_score")
        changes_df = diff_pairs(
            filter_pairs_by_ids(self.pairs.read(), affected_ids_df),
            new_pairs_df,
            is_changed,
        )
        changes_df = _apply_score_changes(self.pairs, changes_df, new_entries_df)
        self.audiences.apply(new_entries_df)
        return changes_df


class RatingLog:
    """Stores historical ratings aggregated by user and item, plus all subsequent events."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.history = KeyedTable(spark, f"{path}/history", CELL_SCHEMA, CELL_KEY)
        self.events = open_event_table(spark, f"{path}/events")

    def start(self, ratings: DataFrame) -> DataFrame:
        """Aggregate historical ratings into user-item cells, then store and return them."""
        self.history.replace(aggregate_cells(filter_valid_ratings(ratings)))
        return self.history.read()

    def preview(self, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the new events in a deduplicated feed, and all cells with those events merged in."""
        existing_df = self.events.read()
        incoming_df = materialize(
            feed.filter(is_valid_rating()).select(*existing_df.columns)
        )
        new_events_df = materialize(self.events.lacking(incoming_df))
        return new_events_df, merge_ratings(
            self.history.read(), existing_df.unionByName(new_events_df)
        )


class UserGraphStore:
    """Stores the rating log and the user correlation graph derived from it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = RatingLog(spark, path)
        self.pairs = KeyedTable(spark, f"{path}/pairs", SCORE_SCHEMA, PAIR_KEY)

    def build(self, ratings: DataFrame) -> None:
        """Initialise the store from historical ratings."""
        self.pairs.replace(correlate(self.log.start(ratings), "user"))

    def absorb(self, feed: DataFrame) -> DataFrame:
        """Apply a deduplicated feed and return the pairs that changed.

        Only pairs involving a user with a new event can change.
        """
        new_events_df, cells_df = self.log.preview(feed)
        affected_ids_df = new_events_df.select(col("user_id").alias("id")).distinct()
        old_pairs_df = filter_pairs_by_ids(self.pairs.read(), affected_ids_df)
        new_pairs_df = correlate(cells_df, "user", touched=affected_ids_df)
        is_changed = _score_changed() & (
            round_column("old_score") != round_column("new_score")
        )
        changes_df = _apply_score_changes(
            self.pairs,
            diff_pairs(old_pairs_df, new_pairs_df, is_changed),
            new_events_df,
        )
        self.log.events.apply(new_events_df)
        return changes_df.withColumns(
            {name: round_column(name) for name in ("old_score", "new_score")}
        )


class RecommendationStore:
    """Stores the rating log, correlations between similar items and per-user recommendations."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = RatingLog(spark, path)
        self.lists = KeyedTable(spark, f"{path}/lists", RECOMMENDATION_SCHEMA, CELL_KEY)
        self.pairs = KeyedTable(spark, f"{path}/pairs", SCORE_SCHEMA, PAIR_KEY)

    def build(self, ratings: DataFrame) -> None:
        """Initialise the store from historical ratings."""
        model = NeighbourModel.fit_similar_items(self.log.start(ratings))
        self.lists.replace(recommend(model))
        self.pairs.replace(model.graph)

    def absorb(self, feed: DataFrame) -> DataFrame:
        """Apply a deduplicated feed and return the recommendations that changed.

        Weights and means can only change for items with a new event. The affected users are those
        with a new event and those who rated either item in an old or new pair with such an item.
        """
        new_events_df, cells_df = self.log.preview(feed)
        affected_ids_df = new_events_df.select(col("item_id").alias("id")).distinct()
        graph_df = self.pairs.read()
        similar_df = exact_join(
            cells_to_entries(cells_df, "item"),
            Jaccard(),
            MIN_OVERLAP["item"],
            affected_ids_df,
        )
        new_pairs_df = materialize(
            correlate_pairs(cells_df, similar_df, "item").select(graph_df.columns)
        )
        old_pairs_df = materialize(filter_pairs_by_ids(graph_df, affected_ids_df))
        if not self.lists.has_batch(batch_id := checksum(new_events_df)):
            items_df = symmetrize_pairs(old_pairs_df.union(new_pairs_df)).select(
                col("id").alias("item_id")
            )
            raters_df = skew_join(cells_df, items_df.distinct(), "item_id", "left_semi")
            users_df = materialize(
                raters_df.select("user_id")
                .union(new_events_df.select("user_id"))
                .distinct()
            )
            model = NeighbourModel(
                "item",
                cells_df,
                graph_df.join(old_pairs_df, PAIR_KEY, "left_anti").union(new_pairs_df),
            )
            changes_df = _diff_recommendations(
                self.lists.lookup(users_df), recommend(model, users=users_df)
            )
            self.lists.apply(changes_df, batch_id)
        _apply_score_changes(
            self.pairs,
            diff_pairs(old_pairs_df, new_pairs_df, _score_changed()),
            new_events_df,
        )
        self.log.events.apply(new_events_df)
        return self.lists.last_changes(RECOMMENDATION_CHANGES_SCHEMA)


def open_event_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a store's table of valid ingested events, keyed for lookup by user."""
    return KeyedTable(
        spark, path, f"event_id long, {RATING_SCHEMA}", ["user_id", "event_id"]
    )


def open_current_ratings_table(spark: SparkSession, store: str) -> KeyedTable:
    """Open the table of the latest rating per user and item, maintained by ``merge_feed``."""
    return KeyedTable(spark, store, f"{RATING_SCHEMA}, rated_at timestamp", CELL_KEY)


@job
def merge_feed(spark: SparkSession, ratings: str, feed: str, store: str) -> Outcome:
    """Upsert a feed into the current ratings table; late events never overwrite newer ratings.

    Returns the full table, with each row marked as inserted, updated or kept.
    """
    table = open_current_ratings_table(spark, store)
    if not table.exists():
        table.replace(
            get_latest_ratings(Inputs(spark).ratings(ratings)).drop("n_events")
        )
    incoming_df = materialize(get_latest_ratings(read_feed(spark, feed)))
    existing_df = table.lookup(incoming_df)
    is_new = col("stored").isNull()
    changes_df = table.apply(
        incoming_df.join(
            existing_df.select(*CELL_KEY, recency_key().alias("stored")),
            CELL_KEY,
            "left",
        )
        .filter(is_new | (recency_key() > col("stored")))
        .select(
            *existing_df.columns,
            when(is_new, "inserted").otherwise("updated").alias("outcome"),
        )
    )
    merged_df = table.read().join(
        changes_df.select(*CELL_KEY, "outcome"), CELL_KEY, "left"
    )
    return Outcome(
        merged_df.fillna("kept", ["outcome"]), _count_changes_by_outcome(changes_df)
    )


@job
def refresh_similar_items(
    spark: SparkSession, ratings: str, feed: str, store: str
) -> Outcome:
    """Update the stored item pairs with Jaccard similarity >= 0.5 and return the changes."""
    return _refresh_store(
        SimilarItemStore(spark, store), Inputs(spark), ratings, read_feed(spark, feed)
    )


@job
def refresh_user_graph(
    spark: SparkSession, ratings: str, feed: str, store: str
) -> Outcome:
    """Update the stored user correlation graph and return the changes."""
    return _refresh_store(
        UserGraphStore(spark, store), Inputs(spark), ratings, read_feed(spark, feed)
    )


@job
def refresh_recommendations(
    spark: SparkSession, ratings: str, feed: str, store: str
) -> Outcome:
    """Update each user's stored top 10 item-based recommendations and return the changes."""
    recommendation_store = RecommendationStore(spark, store)
    return _refresh_store(
        recommendation_store, Inputs(spark), ratings, read_feed(spark, feed)
    )


def _refresh_store(
    store: SimilarItemStore | UserGraphStore | RecommendationStore,
    loader: Inputs,
    ratings: str,
    feed: DataFrame,
) -> Outcome:
    if not store.pairs.exists():
        store.build(loader.ratings(ratings))
    changes_df = store.absorb(feed)
    return Outcome(changes_df, _count_changes_by_outcome(changes_df) | loader.report())


def _apply_score_changes(
    table: KeyedTable, changes_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Write a batch's score changes, unless an interrupted run already did, and return them."""
    if not table.has_batch(batch_id := checksum(batch_df)):
        updates_df = changes_df.selectExpr(
            "*", "new_score AS score", "new_score IS NULL AS removed"
        )
        table.apply(updates_df, batch_id)
    return table.last_changes(PAIR_CHANGES_SCHEMA)


def _score_changed() -> Column:
    return F.abs(col("old_score") - col("new_score")) > SCORE_TOLERANCE


def _diff_recommendations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    outcome = (
        when(isnull("old_place"), "added")
        .when(isnull("place"), "removed")
        .when(expr("old_place != place OR old_score != score"), "changed")
    )
    return (
        old_df.selectExpr(*CELL_KEY, "place AS old_place", "score AS old_score")
        .join(
            new_df.selectExpr("*", "place AS new_place", "score AS new_score"),
            CELL_KEY,
            "full",
        )
        .withColumns({"outcome": outcome, "removed": isnull("place")})
        .filter("outcome IS NOT NULL")
    )


def _count_changes_by_outcome(changes_df: DataFrame) -> Report:
    return dict(sorted(changes_df.groupBy("outcome").count().collect()))
