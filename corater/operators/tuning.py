"""Experiments that compare neighbourhood predictors and their hyperparameters."""

from collections.abc import Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from corater.functions.numeric import power_of_two_floor, round_column, round_array
from corater.operators.correlation import MIN_OVERLAP, block_pearson, pearson
from corater.operators.evaluation import (
    accuracy_aggregates,
    coverage_aggregates,
    compute_prediction_errors,
    rmse,
)
from corater.operators.neighbourhood import (
    COMBINERS,
    NeighbourModel,
    aggregate_votes,
    final_prediction,
)
from corater.operators.overlap import cells_to_entries
from corater.operators.pair_blocks import reduce_pairs
from corater.operators.pairs import PAIR_KEY
from corater.operators.ratings import (
    CELL_KEY,
    fold_of,
    id_columns,
    leave_one_out_mean,
    materialize_cells,
)
from corater.plans.branches import explode_literals, values_to_df
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join

COUNT_COLUMNS = ["n_pairs", "n_test", "n_scored", "n_dropped", "n_fallback"]
VOTE_COLUMNS = [*CELL_KEY, "neighbour_id", "rating", "weight"]


def compare_combiners(model: NeighbourModel, holdout: DataFrame) -> DataFrame:
    """Return accuracy metrics for the user or item mean baseline and for each vote combiner."""
    combiners = {"mean": lit(None).cast("double")} | {
        name: aggregate_votes(name) for name in COMBINERS
    }
    variants = {f"{model.side}_{name}": expr for name, expr in combiners.items()}
    scored = _score_variants(model, holdout, "predictor", variants)
    metrics = scored.groupBy("predictor").agg(*accuracy_aggregates())
    return _fill_missing_settings("predictor", list(variants), metrics)


def graph_coverage(model: NeighbourModel, holdout: DataFrame) -> DataFrame:
    """Return a single row with the model's graph size, coverage and prediction error."""
    n_pairs = lit(model.graph.count()).cast("long").alias("n_pairs")
    return compute_prediction_errors(model.predict(holdout), holdout).agg(
        n_pairs, *coverage_aggregates()
    )


def error_by_activity(model: NeighbourModel, holdout: DataFrame) -> DataFrame:
    """Compare model error with the mean baseline, by power-of-two bucket of ratings per user."""
    rating_counts = model.cells.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings")
    )
    return (
        skew_join(
            compute_prediction_errors(model.predict(holdout), holdout),
            rating_counts,
            "user_id",
        )
        .groupBy(power_of_two_floor(col("n_ratings")).alias("ratings_from"))
        .agg(
            count_distinct("user_id").alias("n_users"),
            *coverage_aggregates(),
            rmse(round_column("target_mean")).alias("baseline_rmse"),
        )
    )


def overlap_sweep(
    model: NeighbourModel, holdout: DataFrame, overlaps: Sequence[int]
) -> DataFrame:
    """Return graph size, coverage and error for each minimum overlap.

    ``model`` must have been fitted with the lowest value in ``overlaps``.
    """
    weights = {
        overlap: when(col("n_shared") >= overlap, col("weight")) for overlap in overlaps
    }
    variants = {
        overlap: aggregate_votes(weight=weight) for overlap, weight in weights.items()
    }
    scored = _score_variants(model, holdout, "min_overlap", variants)
    metrics = scored.groupBy("min_overlap").agg(*_coverage_aggregates())
    graph_sizes = (
        model.graph.withColumn("min_overlap", explode_literals(overlaps))
        .groupBy("min_overlap")
        .agg(count_if(col("n_shared") >= col("min_overlap")).alias("n_pairs"))
    )
    return _fill_missing_settings("min_overlap", overlaps, graph_sizes, metrics)


def cross_validate_users(
    ratings: DataFrame, n_folds: int = 5, min_overlap: int = MIN_OVERLAP["user"]
) -> DataFrame:
    """Cross-validate the user-based predictor and return coverage and error per fold.

    A cell's fold is ``user_id + item_id`` modulo ``n_folds``. Co-ratings are computed once for the
    whole table. They provide both the graph and the votes of every fold, because a held-out cell's
    neighbours are the other raters of its item. Both are computed where a pair's co-ratings are
    grouped.
    """
    fold_expr = partial(fold_of, n_folds=n_folds)

    def explode_training_folds(
        df: DataFrame, item_col: str, *user_cols: str
    ) -> DataFrame:
        holdout_folds = [fold_expr(user_col, item_col) for user_col in user_cols]
        return df.withColumn("fold", explode_literals(range(n_folds))).where(
            ~col("fold").isin(holdout_folds)
        )

    def compute_votes(co_ratings: DataFrame) -> DataFrame:
        graphs = pearson(
            explode_training_folds(co_ratings, "member", *PAIR_KEY),
            min_overlap,
            [*PAIR_KEY, "fold"],
        )
        both_directions = "stack(2, id_a, id_b, rating_b, id_b, id_a, rating_a)"
        candidate_votes = (
            co_ratings.selectExpr(
                *PAIR_KEY,
                "member AS item_id",
                f"{both_directions} AS (user_id, neighbour_id, rating)",
            )
            .withColumn("fold", fold_expr(*CELL_KEY))
            .where(col("fold") != fold_expr("neighbour_id", "item_id"))
        )
        weighted = skew_join(
            candidate_votes,
            graphs.where(round_column("score") != 0),
            [*PAIR_KEY, "fold"],
        )
        return weighted.withColumnRenamed("score", "weight").select(*VOTE_COLUMNS)

    cells = materialize_cells(ratings)
    compute_block_votes = partial(_fold_votes, n_folds=n_folds, min_overlap=min_overlap)
    votes = reduce_pairs(
        cells_to_entries(cells, "user", "rating"),
        min_overlap,
        compute_block_votes,
        compute_votes,
    )
    profiles = materialize(_fold_profiles(cells, n_folds))
    neighbours = profiles.selectExpr("user_id AS neighbour_id", "n_cells", "cell_sum")
    aggregated_votes = (
        skew_join(votes, neighbours, "neighbour_id")
        .withColumns(
            {name: get(name, fold_expr(*CELL_KEY)) for name in ("n_cells", "cell_sum")}
        )
        .withColumn("rating", col("rating") - leave_one_out_mean())
        .groupBy(*CELL_KEY)
        .agg(aggregate_votes().alias("consensus"))
    )
    metrics = (
        skew_join(ratings, profiles.select("user_id", "target_mean"), "user_id", "left")
        .withColumn("target_mean", get("target_mean", fold_expr(*CELL_KEY)))
        .join(aggregated_votes, CELL_KEY, "left")
        .withColumn("prediction", final_prediction("user"))
        .groupBy(fold_expr(*CELL_KEY).alias("fold"))
        .agg(count("*").alias("n_test"), *_coverage_aggregates())
    )
    return _fill_missing_settings("fold", range(n_folds), metrics)


def _fold_votes(
    co_ratings: pd.DataFrame, n_folds: int, min_overlap: int
) -> pd.DataFrame:
    """Compute the votes of each pair's users on each other's held-out cells. Runs on executors."""
    folds = {
        suffix: (co_ratings[f"id_{suffix}"] % n_folds + co_ratings.member % n_folds)
        % n_folds
        for suffix in "ab"
    }
    votes = []
    for fold in range(n_folds):
        is_held_out = {suffix: folds[suffix] == fold for suffix in "ab"}
        graph = block_pearson(
            co_ratings[~is_held_out["a"] & ~is_held_out["b"]], min_overlap
        )
        weights = graph[round_array(graph.score) != 0]
        for target, neighbour in ("ab", "ba"):
            weighted = co_ratings[is_held_out[target] & ~is_held_out[neighbour]].merge(
                weights, on=PAIR_KEY
            )
            columns = [
                f"id_{target}",
                "member",
                f"id_{neighbour}",
                f"rating_{neighbour}",
                "score",
            ]
            votes.append(weighted[columns].set_axis(VOTE_COLUMNS, axis=1))
    return pd.concat(votes)


def _fold_profiles(cells: DataFrame, n_folds: int) -> DataFrame:
    """Return per-user ``target_mean`` and ``profile_aggregates`` arrays, indexed by test fold."""
    training_filters = [fold_of(*CELL_KEY, n_folds) != fold for fold in range(n_folds)]

    def sum_per_fold(name: str) -> list[Column]:
        return [F.sum(when(is_training, col(name))) for is_training in training_filters]

    return cells.groupBy("user_id").agg(
        array(*map(try_divide, sum_per_fold("total"), sum_per_fold("n_ratings"))).alias(
            "target_mean"
        ),
        array(*map(count_if, training_filters)).alias("n_cells"),
        array(*sum_per_fold("rating")).alias("cell_sum"),
    )


def _score_variants(
    model: NeighbourModel,
    holdout: DataFrame,
    variant_col: str,
    variants: dict[int | str, Column],
) -> DataFrame:
    """Return a ``prediction`` per held-out row and variant, where a variant is a vote aggregate.

    All variants are aggregated in a single pass, and rows are exploded only after the last shuffle.
    """
    variant_aggs = array(*variants.values()).alias("verdicts")
    holdout_with_means = skew_join(
        holdout, model.means, id_columns(model.side)[0], "left"
    )
    return (
        skew_join(
            holdout_with_means,
            model.votes(holdout).groupBy(*CELL_KEY).agg(variant_aggs),
            CELL_KEY,
            "left",
        )
        .select("*", posexplode(lit(list(variants))).alias("variant", variant_col))
        .withColumn("consensus", get("verdicts", col("variant")))
        .withColumn("prediction", final_prediction(model.side))
    )


def _coverage_aggregates() -> list[Column]:
    """Return ``coverage_aggregates`` for rows where a null ``consensus`` means no neighbours."""
    return coverage_aggregates(isnotnull("prediction") & isnull("consensus"))


def _fill_missing_settings(
    key: str, settings: Sequence[int | str], *metric_dfs: DataFrame
) -> DataFrame:
    """Join the metrics into one row per setting, filling missing counts with 0."""
    report = values_to_df(metric_dfs[0].sparkSession, key, settings)
    for df in metric_dfs:
        report = report.join(df, key, "left")
    return report.fillna(0, [name for name in COUNT_COLUMNS if name in report.columns])
