"""Jobs that use a correlation graph to augment training data and generate recommendations."""

from pyspark.sql import DataFrame, SparkSession

from corater.jobs.base import Outcome, finalize_output, job, load_training
from corater.operators.correlation import correlate
from corater.operators.imputation import (
    DONOR_CORRELATION,
    augment_ratings,
    impute_ratings,
)
from corater.operators.neighbourhood import NeighbourModel
from corater.operators.ratings import materialize_cells, filter_valid_ratings
from corater.operators.recommend import fill_with_popular, recommend
from corater.plans.scratch import materialize
from corater.sources.inputs import Inputs
from corater.sources.sinks import write_table


@job
def augment_training(
    spark: SparkSession,
    ratings: str,
    output: str,
    holdout: str | None = None,
    min_correlation: float = DONOR_CORRELATION,
) -> Outcome:
    """Write a training table of observed ratings plus those imputed from highly correlated users."""
    loader = Inputs(spark)
    cells_df = materialize_cells(load_training(loader, ratings, holdout))
    imputed_df = impute_ratings(cells_df, correlate(cells_df, "user"), min_correlation)
    return finalize_output(
        write_table(augment_ratings(cells_df, imputed_df), output), output, loader
    )


@job
def recommend_by_neighbours(
    spark: SparkSession, ratings: str, output: str, side: str = "user", k: int = 10
) -> Outcome:
    """Write each user's top-k unrated items, based on correlated users or similar items."""
    loader = Inputs(spark)
    model = build_recommender(
        materialize_cells(load_training(loader, ratings, None)), side
    )
    return finalize_output(write_table(recommend(model, k), output), output, loader)


@job
def recommend_for_all(
    spark: SparkSession, ratings: str, output: str, side: str = "user", k: int = 10
) -> Outcome:
    """Write neighbour-based recommendations for all users, padded with popular unrated items."""
    loader = Inputs(spark)
    ratings_df = loader.ratings(ratings)
    cells_df = materialize_cells(filter_valid_ratings(ratings_df))
    users_df = ratings_df.select("user_id").dropna().distinct()
    top_k_df = fill_with_popular(
        materialize(recommend(build_recommender(cells_df, side), k)),
        users_df,
        cells_df,
        k,
    )
    return finalize_output(write_table(top_k_df, output), output, loader)


def build_recommender(cells_df: DataFrame, side: str) -> NeighbourModel:
    """Fit a neighbourhood model on all correlated users, or on items with similar rater sets."""
    if side == "item":
        return NeighbourModel.fit_similar_items(cells_df)
    return NeighbourModel.fit(cells_df, side)
