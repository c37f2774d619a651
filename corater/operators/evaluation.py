"""Evaluate predictions, similar pairs and recommendations against holdout or ground-truth data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
)

from corater.functions.measures import MEASURES
from corater.functions.numeric import root_mean_square, round_column
from corater.operators.pair_counts import sweep_thresholds
from corater.operators.pairs import PAIR_KEY, canonicalize_pairs, order_pair_ids
from corater.operators.ratings import CELL_KEY
from corater.operators.similarity import overlap_terms, score_pairs
from corater.plans.skew import skew_join

# Histogram buckets for absolute errors.
ERROR_BUCKET_LABELS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")


def abs_error() -> Column:
    """Return the absolute difference of ``rating`` and ``prediction``, rounded to nine decimals."""
    return round_column(F.abs(col("rating") - col("prediction")))


def rmse(prediction: Column | None = None) -> Column:
    """Return an aggregate for the root mean squared error over rows that have a prediction."""
    prediction = col("prediction") if prediction is None else prediction
    return root_mean_square(col("rating") - prediction)


def error_counts() -> Column:
    """Return an array aggregate with the error count for each of ``ERROR_BUCKET_LABELS``."""
    error = abs_error()
    last_bucket = len(ERROR_BUCKET_LABELS) - 1
    bounded_counts = [
        count_if((error >= low) & (error < low + 1)) for low in range(last_bucket)
    ]
    return array(*bounded_counts, count_if(error >= last_bucket))


def coverage_aggregates(is_fallback: Column | None = None) -> list[Column]:
    """Return aggregates for the scored row count, the mean-fallback row count and the RMSE."""
    is_fallback = col("n_neighbours") == 0 if is_fallback is None else is_fallback
    return [
        count("prediction").alias("n_scored"),
        count_if(is_fallback).alias("n_fallback"),
        rmse().alias("rmse"),
    ]


def compute_prediction_errors(
    predictions: DataFrame, actual: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each actual rating to the single prediction for its cell and add ``abs_error``.

    Duplicate ratings are kept. With ``how="left"``, ratings without a prediction are kept too.
    """
    return actual.join(predictions, CELL_KEY, how).withColumn("abs_error", abs_error())


def accuracy_aggregates() -> list[Column]:
    """Return aggregates for the scored row count, the null prediction count and the RMSE."""
    return [
        count("prediction").alias("n_scored"),
        count_if(col("prediction").isNull()).alias("n_dropped"),
        rmse().alias("rmse"),
    ]


def compute_accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with ``n_scored``, ``n_dropped``, ``rmse`` and ``error_counts``."""
    return scored.agg(*accuracy_aggregates(), error_counts().alias("error_counts"))


def compute_error_histogram(scored: DataFrame) -> DataFrame:
    """Return ``(bucket, label, n_rows)`` for all five error buckets, including empty ones."""
    counts = compute_accuracy(scored).select(
        posexplode("error_counts").alias("bucket", "n_rows")
    )
    label = lit(list(ERROR_BUCKET_LABELS))[col("bucket")]
    return counts.select("bucket", label.alias("label"), "n_rows")


def with_precision_recall(
    counts: DataFrame, hits_col: str, found_col: str, truth_col: str
) -> DataFrame:
    """Add ``precision`` and ``recall`` columns, each null where its denominator is 0."""
    return counts.withColumns(
        {
            "precision": try_divide(hits_col, found_col),
            "recall": try_divide(hits_col, truth_col),
        }
    )


def pair_precision_recall(predicted: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row with the precision and recall of the distinct ``predicted`` pairs.

    ``ground_truth`` may contain duplicates and ids in either order. ``tp`` counts each pair once,
    while ``n_truth`` counts every ground-truth row with two non-null ids.
    """
    truth_pairs = order_pair_ids(ground_truth.select(*PAIR_KEY).dropna()).withColumn(
        "found", lit(False)
    )
    is_found = col("found")
    n_truth_rows = col("n_lines")
    counts = (
        truth_pairs.unionByName(predicted.select(*PAIR_KEY, lit(True).alias("found")))
        .groupBy(*PAIR_KEY)
        .agg(bool_or("found").alias("found"), count_if(~is_found).alias("n_lines"))
        .agg(
            zeroifnull(F.sum(n_truth_rows)).alias("n_truth"),
            count_if(is_found).alias("n_found"),
            count_if(is_found & (n_truth_rows > 0)).alias("tp"),
        )
    )
    return with_precision_recall(counts, "tp", "n_found", "n_truth")


def evaluate_measures(
    entries: DataFrame, ground_truth: DataFrame, percent: int = 50
) -> DataFrame:
    """Compute precision and recall of each measure's exact join against raw ground-truth pairs.

    Matching pairs are counted rather than enumerated, and only the ground-truth pairs are scored.
    ``distinct_recall`` divides by the number of distinct ground-truth pairs, excluding self-pairs,
    rather than by the row count.
    """
    n_truth = ground_truth.select(*PAIR_KEY).dropna().count()
    has_overlap = col("n_shared") > 0
    tp_aggregates = [
        count_if(has_overlap & measure(percent / 100).met(*overlap_terms())).alias(name)
        for name, measure in MEASURES.items()
    ]
    true_positives = (
        score_pairs(canonicalize_pairs(ground_truth), entries)
        .agg(count("*").alias("n_distinct"), *tp_aggregates)
        .unpivot("n_distinct", list(MEASURES), "measure", "tp")
    )
    counts = true_positives.join(
        sweep_thresholds(entries, [percent], count_sets=False), "measure"
    )
    counts = counts.selectExpr(
        "measure", "tp", "n_pairs AS n_found", f"{n_truth}L AS n_truth", "n_distinct"
    )
    return with_precision_recall(counts, "tp", "n_found", "n_truth").withColumn(
        "distinct_recall", try_divide("tp", "n_distinct")
    )


def ranking_precision_recall(
    recommendations: DataFrame, holdout: DataFrame, cutoffs: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute precision@k and recall@k against the holdout set for each cutoff ``k``.

    Only recommendations for users with a held-out rating are counted.
    """
    holdout_cells = holdout.select(*CELL_KEY).distinct().withColumn("held", lit(True))
    test_recommendations = skew_join(
        recommendations,
        holdout_cells.select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    cutoff_metrics = [
        struct(
            lit(k).alias("k"),
            count_if(col("place") <= k).alias("n_recommended"),
            count("held").alias("n_held_out"),
            count_if((col("place") <= k) & col("held")).alias("n_hits"),
        )
        for k in cutoffs
    ]
    totals = test_recommendations.join(holdout_cells, CELL_KEY, "full").agg(
        array(*cutoff_metrics).alias("reports")
    )
    return with_precision_recall(
        totals.select(inline("reports")), "n_hits", "n_recommended", "n_held_out"
    )
