"""Queries that compute and evaluate exact item similarity over rater sets."""

from pyspark.sql import DataFrame, SparkSession

from corater.functions.measures import Cosine, Jaccard
from corater.jobs import refresh, similar_items
from corater.operators import evaluation, pairs
from corater.operators.components import cluster_similar_sets
from corater.operators.pair_counts import sweep_thresholds
from corater.operators.similarity import exact_join, top_k_similar, score_pairs
from corater.queries.tables import Tables
from corater.sources.sinks import PAIR_FIELDS, read_scored_lines


def exact_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item pairs with Jaccard similarity >= 0.5 and write them as ground truth."""
    return _ground_truth(Tables(spark, data_dir), "jaccard")


def exact_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item pairs with cosine similarity >= 0.5 and write them as ground truth."""
    return _ground_truth(Tables(spark, data_dir), "cosine")


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the curated list of related items into distinct unordered pairs."""
    return pairs.canonicalize_pairs(Tables(spark, data_dir).listed_pairs())


def score_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard and cosine similarity of each curated item pair."""
    scored_df = score_pairs(
        canonical_pairs(spark, data_dir), Tables(spark, data_dir).audiences()
    )
    return scored_df.withColumnsRenamed({"size_a": "n_a", "size_b": "n_b"})


def top_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by rater set, for a "people also rated" list."""
    return top_k_similar(Tables(spark, data_dir).audiences()).withColumnRenamed(
        "id", "item_id"
    )


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and items retained at each similarity threshold."""
    sweep_df = sweep_thresholds(Tables(spark, data_dir).audiences())
    return sweep_df.withColumnRenamed("n_sets", "n_items")


def similar_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components of the cosine similarity graph."""
    components_df = cluster_similar_sets(Tables(spark, data_dir).audiences(), Cosine())
    return components_df.withColumnRenamed("id", "item_id")


def matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile similar and curated pairs as ``matched``, ``found_only`` or ``listed_only``."""
    tables = Tables(spark, data_dir)
    return pairs.reconcile_pairs(
        exact_join(tables.audiences(), Jaccard()), tables.listed_pairs()
    )


def pair_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of Jaccard and cosine similarity against the curated pairs."""
    tables = Tables(spark, data_dir)
    return evaluation.evaluate_measures(tables.audiences(), tables.listed_pairs())


def write_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Jaccard scores of item pairs sharing >= 2 raters and read them back in file order."""
    tables = Tables(spark, data_dir)
    output_path = tables.output()
    similar_items.export_overlaps(spark, tables.path("ratings"), output_path)
    return read_scored_lines(spark, output_path, PAIR_FIELDS, numbered=True)


def refresh_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the stored table of similar items and return the changes."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("ratings", "rating_feed")
    return refresh.refresh_similar_items(spark, *input_paths, tables.output()).table


def _ground_truth(tables: Tables, measure: str) -> DataFrame:
    output_paths = tables.output(), tables.output()
    return similar_items.ground_truth(
        tables.spark, tables.path("ratings"), *output_paths, measure
    ).table
