"""Queries that run each streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from corater.queries.tables import Tables
from corater.streaming import models, ratings


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files into a typed table as they arrive."""
    tables = Tables(spark, data_dir)
    return ratings.stream_ingest(
        spark, tables.path("rating_lines"), tables.output()
    ).table


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user-item pair in the feed."""
    tables = Tables(spark, data_dir)
    return ratings.stream_latest(
        spark, tables.path("rating_feed"), tables.output()
    ).table


def stream_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per user and per item in the feed."""
    tables = Tables(spark, data_dir)
    return ratings.stream_means(
        spark, tables.path("rating_feed"), tables.output()
    ).table


def stream_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with similar rater sets in the feed, using Jaccard similarity."""
    tables = Tables(spark, data_dir)
    return ratings.stream_similar_items(
        spark, tables.path("rating_feed"), tables.output()
    ).table


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each feed event using item correlations fitted on historical data."""
    return models.stream_predictions(spark, *_model_job_paths(spark, data_dir)).table


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for the user-based predictor on the feed."""
    return models.stream_daily_error(spark, *_model_job_paths(spark, data_dir)).table


def stream_als_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ALS factors trained on historical ratings and then updated from the feed."""
    return models.stream_factors(spark, *_model_job_paths(spark, data_dir)).table


def _model_job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the ratings, feed and output paths for a streaming job that needs a model."""
    tables = Tables(spark, data_dir)
    return [*tables.paths("ratings", "rating_feed"), tables.output()]
