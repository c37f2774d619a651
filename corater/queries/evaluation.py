"""Evaluation queries for the neighbourhood predictors and recommenders."""

from pyspark.sql import DataFrame, SparkSession

from corater.jobs import predict
from corater.jobs.neighbours import build_recommender
from corater.operators import evaluation, tuning
from corater.operators.neighbourhood import NeighbourModel
from corater.operators.ratings import SIDES, RATING_COLUMNS, filter_valid_ratings
from corater.operators.recommend import recommend
from corater.plans.branches import run_concurrently, union_with_label
from corater.queries.tables import Tables

SWEPT_OVERLAPS = (3, 4, 6, 8, 10)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-based prediction with its actual rating and absolute error."""
    tables = Tables(spark, data_dir)
    errors_df = _compute_prediction_errors(tables, tables.training_cells(), "user")
    return errors_df.select(*RATING_COLUMNS, "prediction", "abs_error")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-based predictor's RMSE and the number of test rows scored."""
    return evaluation.compute_accuracy(prediction_errors(spark, data_dir)).select(
        "n_scored", "rmse"
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the absolute errors of the user-based and item-based predictors into five buckets."""
    tables = Tables(spark, data_dir)
    cells = tables.training_cells()

    def build_histogram(side: str) -> DataFrame:
        return evaluation.compute_error_histogram(
            _compute_prediction_errors(tables, cells, side)
        )

    return union_with_label(
        "predictor", run_concurrently(spark, build_histogram, SIDES)
    )


def rmse_by_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE and coverage of the mean baselines and the neighbourhood predictors."""
    tables = Tables(spark, data_dir)
    cells = tables.training_cells()

    def compare_predictors(side: str) -> DataFrame:
        holdout_df = tables.holdout()
        return tuning.compare_combiners(
            NeighbourModel.fit_for(holdout_df, cells, side), holdout_df
        )

    user_df, item_df = run_concurrently(spark, compare_predictors, SIDES).values()
    return user_df.unionByName(item_df).select(
        "predictor", "n_scored", "n_dropped", "rmse"
    )


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user-based RMSE with the user-mean baseline, bucketed by ratings per user."""
    tables = Tables(spark, data_dir)
    model = NeighbourModel.fit(tables.training_cells(), "user")
    return tuning.error_by_activity(model, tables.holdout())


def min_overlap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user graph size, coverage and RMSE for each minimum number of co-rated items."""
    tables = Tables(spark, data_dir)
    model = NeighbourModel.fit(tables.training_cells(), "user", min(SWEPT_OVERLAPS))
    return tuning.overlap_sweep(model, tables.holdout(), SWEPT_OVERLAPS)


def tune_item_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item graph size, coverage and RMSE per minimum rater overlap, and flag the best."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("ratings", "holdout_ratings")
    return predict.tune_item_overlap(spark, *input_paths, tables.output()).table


def item_pruning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare graph size, coverage and RMSE with and without pruning to similar item pairs."""
    tables = Tables(spark, data_dir)
    cells = tables.training_cells()
    variants = {
        "all_pairs": lambda: NeighbourModel.fit(cells, "item"),
        "similar_pairs": lambda: NeighbourModel.fit_similar_items(
            cells, filter_valid_ratings(tables.ratings())
        ),
    }

    def evaluate_variant(variant: str) -> DataFrame:
        return tuning.graph_coverage(variants[variant](), tables.holdout())

    return union_with_label(
        "variant", run_concurrently(spark, evaluate_variant, variants)
    )


def cross_validate_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the user-based predictor; no test file is needed."""
    return tuning.cross_validate_users(
        filter_valid_ratings(Tables(spark, data_dir).ratings())
    )


def recommendation_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of both recommenders' top-ten lists on the holdout set."""
    tables = Tables(spark, data_dir)
    cells = tables.training_cells()

    def evaluate_recommender(side: str) -> DataFrame:
        recommendations_df = recommend(
            build_recommender(cells, side), users=tables.holdout()
        )
        return evaluation.ranking_precision_recall(recommendations_df, tables.holdout())

    return union_with_label(
        "recommender", run_concurrently(spark, evaluate_recommender, SIDES)
    )


def _compute_prediction_errors(
    tables: Tables, cells: DataFrame, side: str
) -> DataFrame:
    holdout_df = tables.holdout()
    model = NeighbourModel.fit_for(holdout_df, cells, side)
    return evaluation.compute_prediction_errors(model.predict(holdout_df), holdout_df)
