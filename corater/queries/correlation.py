"""Queries for the user and item correlation graphs and results derived directly from them."""

from pyspark.sql import DataFrame, SparkSession

from corater.functions.numeric import round_column
from corater.jobs import neighbours, refresh
from corater.operators import imputation, neighbourhood, pairs
from corater.operators.correlation import correlate
from corater.operators.neighbourhood import NeighbourModel
from corater.operators.ratings import SIDES, filter_valid_ratings
from corater.plans.branches import run_concurrently, union_with_label
from corater.queries.tables import Tables


def user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each user pair with at least six items in common."""
    return _round_scores(correlate(Tables(spark, data_dir).training_cells(), "user"))


def item_pearson_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each item pair with at least two raters in common."""
    return _round_scores(correlate(Tables(spark, data_dir).training_cells(), "item"))


def item_pearson_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of item pairs with similar rater sets, found by MinHash."""
    tables = Tables(spark, data_dir)
    cells = tables.training_cells()
    ratings = filter_valid_ratings(tables.ratings())
    return _round_scores(
        NeighbourModel.fit_similar_items(cells, ratings, "minhash").graph
    )


def threshold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user pairs whose correlation exceeds the imputation threshold."""
    graph = user_pearson(spark, data_dir)
    return pairs.filter_pairs_by_score(graph, imputation.DONOR_CORRELATION, strict=True)


def rated_neighbours_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test cell, return the correlated users who rated the item."""
    tables = Tables(spark, data_dir)
    return _explain_predictions(tables, tables.training_cells(), "user")


def rated_neighbours_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test cell, return the correlated items that the user rated."""
    tables = Tables(spark, data_dir)
    return _explain_predictions(tables, tables.training_cells(), "item")


def rated_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both the user and item neighbours of each test cell, labelled by ``side``."""
    tables = Tables(spark, data_dir)
    cells = tables.training_cells()
    return union_with_label(
        "side",
        run_concurrently(
            spark, lambda s: _explain_predictions(tables, cells, s), SIDES
        ),
    )


def impute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings imputed from strongly correlated users, with the donor of each."""
    cells = Tables(spark, data_dir).training_cells()
    return imputation.impute_ratings(cells, correlate(cells, "user"))


def augment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed training ratings augmented with imputed ratings."""
    tables = Tables(spark, data_dir)
    ratings_path, holdout_path = tables.paths("ratings", "holdout_ratings")
    return neighbours.augment_training(
        spark, ratings_path, tables.output(), holdout_path
    ).table


def refresh_user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the stored user correlation graph after applying the rating feed."""
    tables = Tables(spark, data_dir)
    source_paths = tables.paths("ratings", "rating_feed")
    return refresh.refresh_user_graph(spark, *source_paths, tables.output()).table


def _round_scores(graph: DataFrame) -> DataFrame:
    return graph.withColumn("score", round_column("score"))


def _explain_predictions(tables: Tables, cells: DataFrame, side: str) -> DataFrame:
    graph = NeighbourModel.fit_for(tables.holdout(), cells, side).graph
    neighbour_ratings = neighbourhood.find_rated_neighbours(
        tables.holdout(), cells, graph, side
    )
    return neighbour_ratings.withColumn("weight", round_column("weight")).drop(
        "n_shared"
    )
