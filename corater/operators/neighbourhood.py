"""Rating prediction with user-based and item-based collaborative filtering.

A *target* is a cell to predict. User-based prediction (Resnick et al., 1994) adds the weighted
deviations of the item's correlated raters to the user's mean. Item-based prediction (Sarwar et
al., 2001) takes the weighted mean of the user's own ratings of correlated items; those are not
centred, so negative weights can make it negative. Without neighbours a prediction falls back to
the user or item mean, and targets without such a mean are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    signum,
    try_divide,
    when,
)

from corater.functions.measures import Jaccard
from corater.functions.numeric import round_column
from corater.operators.correlation import MIN_OVERLAP, correlate, correlate_pairs
from corater.operators.matrix import audiences
from corater.operators.minhash import Banding
from corater.operators.overlap import (
    cells_to_entries,
    intersect_across,
    find_popular_entries,
    compute_set_sizes,
)
from corater.operators.pairs import (
    PAIR_KEY,
    suffix_columns,
    symmetrize_pairs,
    canonicalize_pairs,
)
from corater.operators.ratings import (
    CELL_KEY,
    id_columns,
    leave_one_out_means,
    leave_one_out_mean,
    profile_aggregates,
    weighted_mean_rating,
    compute_side_means,
)
from corater.operators.search import similar_pairs
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join

# The rating scale, and the thresholds that trigger range correction.
LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0
CORRECT_BELOW, CORRECT_ABOVE = 0.0, 5.0
# LSH parameters used by the approximate search to select item pairs to correlate.
ITEM_BANDING = Banding(n_hashes=186, band_rows=3)
COMBINERS = ("weighted", "last")


@dataclass(frozen=True)
class NeighbourModel:
    """The materialized training ``cells`` and correlation ``graph`` for one ``side``."""

    side: str
    cells: DataFrame
    graph: DataFrame

    @classmethod
    def fit(
        cls, cells: DataFrame, side: str, min_overlap: int | None = None
    ) -> "NeighbourModel":
        """Correlate all users, or all items, that share enough ratings."""
        return cls(side, cells, materialize(correlate(cells, side, min_overlap)))

    @classmethod
    def fit_for(
        cls,
        targets: DataFrame,
        cells: DataFrame,
        side: str,
        min_overlap: int | None = None,
    ) -> "NeighbourModel":
        """Fit a model that gives the same predictions as ``fit`` for the given ``targets``.

        A few users who rate everything would make every item pair correlated. Pairs that share
        only popular members are therefore correlated only when a target needs them.
        """
        min_overlap = MIN_OVERLAP[side] if min_overlap is None else min_overlap
        graph = materialize(correlate(cells, side, min_overlap, ordinary=True))
        popular_counts = compute_set_sizes(
            find_popular_entries(cells_to_entries(cells, side))
        )
        popular_counts = popular_counts.filter(col("size") >= min_overlap)
        if popular_counts.isEmpty():
            return cls(side, cells, graph)
        target_entries, train_entries = (
            suffix_columns(
                skew_join(
                    cells_to_entries(df, side), popular_counts, "id", "left_semi"
                ),
                suffix,
                ["member"],
            )
            for suffix, df in zip("ab", (targets.select(*CELL_KEY).distinct(), cells))
        )
        required_pairs = canonicalize_pairs(
            skew_join(target_entries, train_entries, "member")
        )
        missing_pairs = required_pairs.join(graph, PAIR_KEY, "left_anti")
        extra_edges = materialize(
            correlate_pairs(cells, missing_pairs, side, min_overlap)
        )
        return cls(side, cells, graph.unionByName(extra_edges))

    @classmethod
    def fit_similar_items(
        cls,
        cells: DataFrame,
        ratings: DataFrame | None = None,
        method: str = "exact",
        min_overlap: int = MIN_OVERLAP["item"],
    ) -> "NeighbourModel":
        """Correlate only the items whose rater sets have a Jaccard similarity of 0.5 or more.

        Rater sets come from ``ratings`` if given, which may contain more than the training cells.
        ``method`` selects the similarity search algorithm.
        """
        entries = (
            cells_to_entries(cells, "item") if ratings is None else audiences(ratings)
        )
        item_pairs = similar_pairs(
            entries, Jaccard(), method, ITEM_BANDING, min_overlap
        )
        return cls(
            "item",
            cells,
            materialize(correlate_pairs(cells, item_pairs, "item", min_overlap)),
        )

    @property
    def opinions(self) -> DataFrame:
        """The cells with ``rating`` as used in prediction: raw if item-based, else mean-centred."""
        if self.side == "item":
            return self.cells.select(*CELL_KEY, "rating")
        return leave_one_out_means(self.cells).select(
            *CELL_KEY, col("deviation").alias("rating")
        )

    @property
    def weights(self) -> DataFrame:
        """The graph edges that contribute to predictions: those with a non-zero score."""
        return self.graph.filter(round_column("score") != 0)

    @property
    def links(self) -> DataFrame:
        """The ``weights`` in both directions, as ``(id, member, score, n_shared)``."""
        return symmetrize_pairs(self.weights, "score", "n_shared")

    @property
    def means(self) -> DataFrame:
        """The ``target_mean`` of every user or item."""
        return compute_side_means(self.cells, self.side)

    def votes(self, targets: DataFrame) -> DataFrame:
        """Return the ``opinions`` rating and weight of each neighbour contributing to a target."""
        return find_linked_neighbours(
            targets, self.cells, self.links, self.side, self.opinions
        )

    def predict(
        self,
        targets: DataFrame,
        combine: str = "weighted",
        means: DataFrame | None = None,
    ) -> DataFrame:
        """Predict each distinct target that has a mean; see ``combine_votes`` for the columns."""
        means = self.means if means is None else means
        return combine_votes(
            targets.select(*CELL_KEY), self.votes(targets), means, self.side, combine
        )


def find_rated_neighbours(
    targets: DataFrame, cells: DataFrame, graph: DataFrame, side: str
) -> DataFrame:
    """Return ``neighbour_id``, ``rating``, ``weight`` and ``n_shared`` for each distinct target.

    Neighbours are the correlated users who rated the item, or the correlated items that the user
    rated. Both cases intersect a per-user list with a per-item list. The user's list is scanned
    unless it is very long, so neither a popular item nor a very active user is exploded once per
    target.
    """
    edges = symmetrize_pairs(graph, "score", "n_shared")
    return find_linked_neighbours(targets, cells, edges, side, cells)


def find_linked_neighbours(
    targets: DataFrame,
    cells: DataFrame,
    edges: DataFrame,
    side: str,
    contributions: DataFrame,
) -> DataFrame:
    """Like ``find_rated_neighbours``, with stored ``edges`` and ratings from ``contributions``."""
    side_col, other_col = id_columns(side)
    edges = edges.withColumnRenamed("score", "weight")
    rating_entries, contribution_entries = (
        df.select(col(other_col).alias("id"), col(side_col).alias("member"), "rating")
        for df in (cells, contributions)
    )
    adjacency_lists = (
        (edges, contribution_entries, rating_entries)
        if side == "user"
        else (contribution_entries, edges)
    )
    pairs = targets.select(*CELL_KEY).distinct().toDF(*PAIR_KEY)
    return (
        intersect_across(pairs, *adjacency_lists)
        .select(*PAIR_KEY, "member", "rating", "weight", "n_shared")
        .toDF(*CELL_KEY, "neighbour_id", "rating", "weight", "n_shared")
    )


def combine_votes(
    targets: DataFrame,
    votes: DataFrame,
    means: DataFrame,
    side: str,
    combine: str = "weighted",
) -> DataFrame:
    """Combine the neighbour votes for each distinct target with a ``target_mean`` in ``means``.

    Adds that mean, ``n_neighbours``, ``prediction``, and ``raw_prediction``, which is the value
    before range correction and is null without neighbours. Every column of ``targets`` is part of
    the grouping key.
    """
    keys = targets.columns
    aggregated = (
        votes.unionByName(targets, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("weight").alias("n_neighbours"),
            aggregate_votes(combine).alias("consensus"),
        )
    )
    return skew_join(
        aggregated, means, [key for key in keys if key in means.columns]
    ).select(
        *keys,
        "target_mean",
        "n_neighbours",
        raw_prediction(side).alias("raw_prediction"),
        final_prediction(side).alias("prediction"),
    )


def aggregate_votes(combine: str = "weighted", weight: Column | None = None) -> Column:
    """Aggregate votes by weighted mean, or with ``last`` use only the highest neighbour id's vote."""
    weight = col("weight") if weight is None else weight
    rating = col("rating")
    if combine == "weighted":
        return F.sum(weight * rating) / F.sum(F.abs(weight))
    if combine == "last":
        return max_by(signum(weight) * rating, "neighbour_id")
    raise ValueError(f"votes are combined by one of {COMBINERS}, not {combine!r}")


def final_prediction(side: str) -> Column:
    """Return the range-corrected prediction, or ``target_mean`` if ``consensus`` is null."""
    mean = col("target_mean")
    return round_column(coalesce(correct_range(raw_prediction(side), mean), mean))


def raw_prediction(side: str) -> Column:
    """Return the prediction derived from ``consensus``, before range correction."""
    return col("target_mean") + col("consensus") if side == "user" else col("consensus")


def correct_range(raw: Column, mean: Column) -> Column:
    """Shift a value above 5 or below 0 towards the range by half the mean, once. Does not clamp."""
    return (
        when(round_column(raw) > CORRECT_ABOVE, raw - mean / 2)
        .when(round_column(raw) < CORRECT_BELOW, raw + mean / 2)
        .otherwise(raw)
    )


def find_corrected_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions changed by range correction, flagging those still off the scale."""
    raw = round_column("raw_prediction")
    return predictions.filter(~raw.between(CORRECT_BELOW, CORRECT_ABOVE)).select(
        *CELL_KEY,
        raw.alias("raw_prediction"),
        round_column("target_mean").alias("target_mean"),
        "prediction",
        (~col("prediction").between(LOWEST_RATING, HIGHEST_RATING)).alias("off_scale"),
    )


def rescale(predictions: DataFrame) -> DataFrame:
    """Min-max scale ``prediction`` to the rating scale, keeping the original as ``raw_prediction``.

    The result depends on the minimum and maximum of the whole batch, and is null if they are equal.
    """
    materialized = materialize(
        predictions.withColumnRenamed("prediction", "raw_prediction")
    )
    low, high = (
        materialized.agg(F.min("raw_prediction"), F.max("raw_prediction"))
        .fillna(0)
        .first()
    )
    normalized = try_divide(col("raw_prediction") - low, lit(high - low))
    return materialized.withColumn(
        "prediction", normalized * (HIGHEST_RATING - LOWEST_RATING) + LOWEST_RATING
    )


def predict_mean(targets: DataFrame, ratings: DataFrame, side: str) -> DataFrame:
    """Predict the user or item mean as a baseline, dropping target rows with an unknown id."""
    key = id_columns(side)[0]
    return skew_join(
        targets, ratings.groupBy(key).agg(avg("rating").alias("prediction")), key
    )


def predict_with_fallback(model: NeighbourModel, targets: DataFrame) -> DataFrame:
    """Predict every distinct target, recording the source of the prediction in ``basis``.

    Uses the first available of ``neighbours``, ``item_mean``, ``user_mean`` and ``global_mean``.
    """
    neighbour_predictions = model.predict(targets).filter("n_neighbours > 0")
    df = targets.select(*CELL_KEY).distinct()
    df = df.join(
        neighbour_predictions.select(*CELL_KEY, col("prediction").alias("neighbours")),
        CELL_KEY,
        "left",
    )
    for side in ("item", "user"):
        means = compute_side_means(model.cells, side, f"{side}_mean")
        df = skew_join(df, means, f"{side}_id", "left")
    global_mean = lit(model.cells.agg(weighted_mean_rating()).first()[0])
    sources = ["neighbours", "item_mean", "user_mean"]
    source_labels = [when(col(source).isNotNull(), source) for source in sources]
    return df.select(
        *CELL_KEY,
        coalesce(*source_labels, lit("global_mean")).alias("basis"),
        round_column(coalesce(*sources, global_mean)).alias("prediction"),
    )
