"""Queries for holdout rating prediction and neighbourhood-based recommendations."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corater.jobs import neighbours, predict, refresh
from corater.jobs.base import Outcome
from corater.operators import neighbourhood
from corater.operators.neighbourhood import NeighbourModel
from corater.operators.ratings import CELL_KEY, SIDES
from corater.plans.branches import run_concurrently, union_with_label
from corater.queries.tables import Tables
from corater.sources.sinks import PREDICTION_FIELDS, read_scored_lines


def predict_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test cell from all correlated users who rated the item."""
    return _predict_with_support(predict.predict_user_based, spark, data_dir)


def predict_user_based_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test file row using only the correlated user with the highest id."""
    paths = _text_job_paths(spark, data_dir)
    return predict.predict_user_based(spark, *paths, combine="last", per_row=True).table


def predict_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test cell from the user's ratings of items with similar rater sets."""
    return predict.predict_item_based(spark, *_typed_job_paths(spark, data_dir)).table


def predict_item_based_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test file row using only the similar item with the highest id."""
    paths = _text_job_paths(spark, data_dir)
    return predict.predict_item_based(spark, *paths, combine="last", per_row=True).table


def predict_item_based_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test cell from the user's ratings of all correlated items."""
    return _predict_with_support(
        partial(predict.predict_item_based, item_pairs="all"), spark, data_dir
    )


def predict_user_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test cell from user correlations computed on imputed training data."""
    return _predict_with_support(predict.predict_user_imputed, spark, data_dir)


def predict_model_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test file row with a latent factor model, rescaled to [1, 5]."""
    return predict.predict_model_based(spark, *_text_job_paths(spark, data_dir)).table


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test cell, including cold-start users and items, and label the method used."""
    tables = Tables(spark, data_dir)
    model = NeighbourModel.fit(tables.training_cells(), "user")
    return neighbourhood.predict_with_fallback(model, tables.holdout())


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user-mean predictions for the test rows and read them back in file order."""
    *input_paths, output_path = _typed_job_paths(spark, data_dir)
    predict.predict_baseline(spark, *input_paths, output_path)
    return read_scored_lines(spark, output_path, PREDICTION_FIELDS, numbered=True)


def correct_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions changed by range correction, flagging those still out of range."""
    tables = Tables(spark, data_dir)
    cells = tables.training_cells()

    def find_corrections(side: str) -> DataFrame:
        model = NeighbourModel.fit_for(tables.holdout(), cells, side)
        return neighbourhood.find_corrected_predictions(model.predict(tables.holdout()))

    return union_with_label(
        "predictor", run_concurrently(spark, find_corrections, SIDES)
    )


def rescale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from all item correlations, including negative ones, and min-max scale to [1, 5]."""
    tables = Tables(spark, data_dir)
    model = NeighbourModel.fit_for(tables.holdout(), tables.training_cells(), "item")
    return neighbourhood.rescale(
        model.predict(tables.holdout()).select(*PREDICTION_FIELDS)
    )


def recommend_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated items per user, based on correlated users."""
    return _get_recommendations(Tables(spark, data_dir), "user")


def recommend_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated items per user, based on their ratings of similar items."""
    return _get_recommendations(Tables(spark, data_dir), "item")


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated items per user from correlated users, falling back to popularity."""
    tables = Tables(spark, data_dir)
    return neighbours.recommend_for_all(
        spark, tables.path("ratings"), tables.output()
    ).table


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the stored item-based top-ten recommendations and return the changes."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("ratings", "rating_feed")
    return refresh.refresh_recommendations(spark, *input_paths, tables.output()).table


def blend_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-based, item-based and factor predictions and their learned blend per test cell."""
    details_path = Tables(spark, data_dir).output()
    return predict.predict_blended(
        spark, *_typed_job_paths(spark, data_dir), details=details_path
    ).table


def _predict_with_support(
    job: Callable[..., Outcome], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a job on the typed tables and return its predictions with their neighbour counts."""
    result = job(
        spark,
        *_typed_job_paths(spark, data_dir),
        details=Tables(spark, data_dir).output()
    )
    return result.table.select(*CELL_KEY, "n_neighbours", "prediction")


def _get_recommendations(tables: Tables, side: str) -> DataFrame:
    paths = tables.path("ratings"), tables.output()
    return neighbours.recommend_by_neighbours(tables.spark, *paths, side).table


def _typed_job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the ratings, holdout and output paths for a prediction job on the typed tables."""
    tables = Tables(spark, data_dir)
    return [*tables.paths("ratings", "holdout_ratings"), tables.output()]


def _text_job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the ratings, holdout and output paths for a prediction job on the text files."""
    tables = Tables(spark, data_dir)
    return [*tables.paths("rating_lines", "holdout_lines"), tables.output()]
