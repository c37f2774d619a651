"""Jobs that train, save, update and apply a latent factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corater.jobs.base import Outcome, checksum, finalize_output, job, load_training
from corater.operators import als, top_scores
from corater.operators.rating_blocks import RatingBlocks
from corater.operators.ratings import CELL_KEY, filter_valid_ratings
from corater.plans.branches import union
from corater.plans.scratch import materialize
from corater.sources.inputs import Inputs, read_feed
from corater.sources.keyed_table import KeyedTable
from corater.sources.sinks import write_table

FACTOR_SCHEMA = "side string, id long, n_ratings long, features array<double>"
ITERATION_SCHEMA = f"{FACTOR_SCHEMA}, squared_error double, squared_norms double"


def open_factor_table(
    spark: SparkSession, path: str, schema: str = FACTOR_SCHEMA
) -> KeyedTable:
    """Open the factor table at ``path``."""
    return KeyedTable(spark, path, schema, ["id", "side"])


def load_model(spark: SparkSession, path: str) -> als.FactorModel:
    """Load the factor model saved at ``path``."""
    table = open_factor_table(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"no factor model is stored at {path}")
    factors_df = table.read()
    first_row = factors_df.select("features").first()
    return als.FactorModel(
        factors_df, len(first_row.features) if first_row else als.Settings.rank
    )


@job
def fit_model(
    spark: SparkSession,
    ratings: str,
    model: str,
    holdout: str | None = None,
    settings: als.Settings = als.Settings(),
) -> Outcome:
    """Fit and save latent factors for every user and item, overwriting any existing model."""
    loader = Inputs(spark)
    table = open_factor_table(spark, model)
    table.replace(
        als.fit(materialize(load_training(loader, ratings, holdout)), settings).factors
    )
    return Outcome(table.read(), loader.report())


@job
def score_with_model(
    spark: SparkSession, model: str, holdout: str, output: str
) -> Outcome:
    """Score holdout user-item pairs with a saved model and count those dropped as unknown."""
    loader = Inputs(spark)
    targets_df = (
        filter_valid_ratings(loader.ratings(holdout, "holdout"))
        .select(*CELL_KEY)
        .distinct()
    )
    predictions_df = write_table(load_model(spark, model).predict(targets_df), output)
    n_scored = predictions_df.count()
    report = {"cells_scored": n_scored, "cells_unknown": targets_df.count() - n_scored}
    return finalize_output(predictions_df, output, loader, report)


@job
def recommend_by_model(
    spark: SparkSession, model: str, ratings: str, output: str, k: int = 10
) -> Outcome:
    """Write each user's top-k unrated items, as scored by a saved model."""
    loader = Inputs(spark)
    top_k_df = top_scores.recommend(
        load_model(spark, model), filter_valid_ratings(loader.ratings(ratings)), k
    )
    return finalize_output(write_table(top_k_df, output), output, loader)


@job
def fold_in_users(
    spark: SparkSession, model: str, feed: str, reg: float = als.Settings.reg
) -> Outcome:
    """Fold new users from a feed into a saved model, leaving the item factors unchanged."""
    new_factors_df = als.fold_in(
        filter_valid_ratings(read_feed(spark, feed)), load_model(spark, model), reg
    )
    added_df = open_factor_table(spark, model).apply(new_factors_df)
    return Outcome(added_df, {"users_added": added_df.count()})


@job
def train_resumably(
    spark: SparkSession,
    ratings: str,
    output: str,
    holdout: str | None = None,
    settings: als.Settings = als.Settings(),
) -> Outcome:
    """Train a factor model with a checkpoint after each iteration and return the loss curve.

    A rerun with the same ratings and settings resumes from the last completed iteration. Each
    checkpoint is a model that other jobs can load; the report gives the path of the last one.
    """
    loader = Inputs(spark)
    training_df = materialize(load_training(loader, ratings, holdout))
    run_dir = f"{output}/{_compute_run_id(training_df, settings)}"
    model = als.initial_model(training_df, settings)
    loss_dfs = []
    with RatingBlocks.of(training_df).resident() as blocks:
        for iteration in range(1, settings.iterations + 1):
            path = f"{run_dir}/iteration-{iteration:03d}"
            table = open_factor_table(spark, path, ITERATION_SCHEMA)
            if not table.exists():
                table.replace(als.iterate(blocks, model, settings.reg))
            model = als.FactorModel(table.read(), settings.rank)
            loss_df = als.training_loss(model.factors, settings.reg)
            loss_dfs.append(loss_df.select(lit(iteration).alias("iteration"), "*"))
    return Outcome(union(loss_dfs), {"model": path} | loader.report())


def _compute_run_id(training_df: DataFrame, settings: als.Settings) -> str:
    """Derive a run ID from the ratings and settings so that only matching checkpoints are reused."""
    return f"rank{settings.rank}-reg{settings.reg}-seed{settings.seed}-{checksum(training_df)}"
