"""Queries for loading, splitting and profiling the ratings."""

from pyspark.sql import DataFrame, SparkSession

from corater.functions.numeric import round_column
from corater.jobs import ingest, refresh
from corater.operators import matrix, ratings
from corater.operators.correlation import MIN_OVERLAP
from corater.operators.overlap import cells_to_entries
from corater.plans.branches import run_concurrently, union_with_label
from corater.plans.scratch import materialize
from corater.queries.tables import Tables


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating text files into a typed table, dropping headers and invalid lines."""
    tables = Tables(spark, data_dir)
    result = ingest.load_ratings(spark, tables.path("rating_lines"), tables.output())
    return result.table.drop("file_name")


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the curated item pair files into distinct unordered pairs."""
    tables = Tables(spark, data_dir)
    return ingest.load_pairs(spark, tables.path("pair_lines"), tables.output()).table


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parse errors for each rating and test file, and whether a strict read would pass."""
    tables = Tables(spark, data_dir)
    source_tables = {"ratings": "rating_lines", "holdout": "holdout_lines"}
    result = ingest.validate_files(
        spark, *tables.paths(*source_tables.values()), tables.output()
    )
    return result.table.replace(source_tables, subset="source")


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training ratings after excluding the holdout set."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("ratings", "holdout_ratings")
    return ingest.split_training(spark, *input_paths, tables.output()).table


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows that are invalid, cold-start or leaked into the training set."""
    tables = Tables(spark, data_dir)
    return ratings.audit_holdout(tables.ratings(), tables.ratings("holdout_ratings"))


def repeated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-item pairs with duplicate ratings and report the spread of those ratings."""
    return ratings.find_duplicate_ratings(Tables(spark, data_dir).ratings())


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the rating history and return the latest rating per user-item pair."""
    tables = Tables(spark, data_dir)
    return refresh.merge_feed(
        spark, *tables.paths("ratings", "rating_feed"), tables.output()
    ).table


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs, regardless of rating value."""
    return matrix.interactions(Tables(spark, data_dir).ratings())


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and density of the user-item matrix."""
    return matrix.matrix_shape(Tables(spark, data_dir).ratings())


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of interactions per user and per item to show data skew."""
    return matrix.compute_activity_distribution(Tables(spark, data_dir).ratings())


def rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dense core, where every user and item has enough ratings for a correlation."""
    cells = ratings.aggregate_cells(
        ratings.filter_valid_ratings(Tables(spark, data_dir).ratings())
    )
    return matrix.extract_dense_core(cells, MIN_OVERLAP["user"], MIN_OVERLAP["item"])


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map users and items to contiguous zero-based ids."""
    tables = Tables(spark, data_dir)
    output_paths = tables.output(), tables.output()
    return ingest.renumber_ids(spark, tables.path("ratings"), *output_paths).table


def member_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's items and each item's raters, sorted and split into bounded chunks."""
    cells = materialize(interactions(spark, data_dir))

    def build_sets(side: str) -> DataFrame:
        return matrix.build_member_sets(cells_to_entries(cells, side))

    return union_with_label("side", run_concurrently(spark, build_sets, ratings.SIDES))


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each item's raters as a sparse binary vector indexed by user id."""
    return matrix.build_item_vectors(Tables(spark, data_dir).ratings())


def rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated items and corresponding ratings from the training set."""
    return matrix.build_rating_profiles(Tables(spark, data_dir).training_cells())


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating per user and per item, used as the prediction fallback."""
    return ratings.compute_mean_ratings(Tables(spark, data_dir).training())


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training cell's leave-one-out user mean and its deviation from that mean."""
    cells = ratings.leave_one_out_means(Tables(spark, data_dir).training_cells())
    return cells.withColumns(
        {name: round_column(name) for name in ("loo_mean", "deviation")}
    )
