"""Cleaning, splitting and aggregating rating rows.

*Ratings* are ``(user_id, item_id, rating)`` rows, including duplicates. A *cell* is one user-item
combination. The *cells* table has one row per cell, with its mean ``rating`` and the ``n_ratings``
and ``total`` used to compute it. A *side* is ``"user"`` or ``"item"``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from corater.functions.numeric import is_finite
from corater.plans.branches import values_to_df
from corater.plans.packs import sum_by_key, join_lookup
from corater.plans.scratch import materialize
from corater.plans.skew import SPLIT_HOT_KEYS, skew_join
from corater.session import apply_defaults

CELL_KEY = ["user_id", "item_id"]
RATING_COLUMNS = [*CELL_KEY, "rating"]
SIDES = ("user", "item")
HOLDOUT_STATUSES = (
    "unusable",
    "cold_both",
    "cold_user",
    "cold_item",
    "leaked",
    "ready",
)
# Changes are merged on read as long as they affect at most this fraction of all cells.
MAX_MERGE_ON_READ_FRACTION = 0.001


def id_columns(side: str) -> tuple[str, str]:
    """Return the id column names for ``side`` and for the opposite side."""
    if side not in SIDES:
        raise ValueError(f"a side is one of {SIDES}, not {side!r}")
    return ("user_id", "item_id") if side == "user" else ("item_id", "user_id")


def has_ids() -> Column:
    """Return a predicate for rows with non-null user and item ids."""
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def is_valid_rating() -> Column:
    """Return a predicate for rows with both ids and a finite rating."""
    return has_ids() & col("rating").isNotNull() & is_finite(col("rating"))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, rating)`` for rows with both ids and a finite rating."""
    return ratings.filter(is_valid_rating()).select(*RATING_COLUMNS)


def explode_by_side(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each row into user and item ``(side, id)`` rows, to aggregate both in one pass."""
    return df.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)", *columns
    )


def exclude_holdout(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the valid ratings whose ``(user_id, item_id, rating)`` is not in ``holdout``.

    All occurrences of a holdout triple are removed, and other duplicates are kept. A holdout row
    with a different rating removes nothing; ``audit_holdout`` reports such rows as leaked.

    The rating is compared with a range condition to keep it out of the join key. Rows are therefore
    partitioned by cell, so aggregating them into cells afterwards needs no second shuffle.
    """
    apply_defaults(ratings.sparkSession, SPLIT_HOT_KEYS)
    holdout_triples = (
        filter_valid_ratings(holdout).distinct().toDF("held_user", "held_item", "held")
    )
    join_condition = "user_id = held_user AND item_id = held_item AND rating >= held AND rating <= held"
    return filter_valid_ratings(ratings).join(
        holdout_triples, expr(join_condition), "left_anti"
    )


def fold_of(user: str, item: str, n_folds: int) -> Column:
    """Return a cell's fold: the sum of its ids modulo ``n_folds``, computed without overflow."""
    modulus = lit(n_folds)
    return pmod(pmod(user, modulus) + pmod(item, modulus), modulus).cast("int")


def aggregate_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ``ratings`` into one row per user and item."""
    return _merge_partial_cells(
        ratings.selectExpr(*CELL_KEY, "1L AS n_ratings", "rating AS total")
    )


def materialize_cells(ratings: DataFrame) -> DataFrame:
    """Materialize the result of ``aggregate_cells`` for operators that read it several times."""
    return materialize(aggregate_cells(ratings))


def merge_ratings(cells: DataFrame, ratings: DataFrame) -> DataFrame:
    """Merge new valid ``ratings`` into materialized ``cells``, re-aggregating only affected cells.

    Small updates are merged on read. Large updates would shuffle all cells on every read, so
    their result is materialized instead.
    """
    new_cells = materialize_cells(ratings)
    updated_cells = materialize(
        _merge_partial_cells(
            cells.join(new_cells, CELL_KEY, "left_semi").unionByName(new_cells)
        )
    )
    merged = cells.join(updated_cells, CELL_KEY, "left_anti").unionByName(updated_cells)
    return (
        materialize(merged)
        if updated_cells.count() > MAX_MERGE_ON_READ_FRACTION * cells.count()
        else merged
    )


def weighted_mean_rating() -> Column:
    """Return an aggregate expression for the mean rating of cells, weighted by ``n_ratings``."""
    return F.sum("total") / F.sum("n_ratings")


def compute_side_means(
    cells: DataFrame, side: str, output_col: str = "target_mean"
) -> DataFrame:
    """Compute the mean rating per user or item as ``output_col``."""
    key = id_columns(side)[0]
    sums = sum_by_key(cells.select(key, "total", "n_ratings"), [key])
    return sums.select(key, (col("total") / col("n_ratings")).alias(output_col))


def compute_mean_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, n_ratings, mean_rating)`` for a batch or stream of valid ratings."""
    return (
        explode_by_side(ratings, "rating")
        .groupBy("side", "id")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))
    )


def profile_aggregates() -> list[Column]:
    """Return the aggregates over a user's cells that ``leave_one_out_mean`` requires."""
    return [count("*").alias("n_cells"), F.sum("rating").alias("cell_sum")]


def leave_one_out_mean(rating: Column | None = None) -> Column:
    """Return the mean of a user's cells excluding the current one, or null if it is the only one."""
    rating = col("rating") if rating is None else rating
    return try_divide(col("cell_sum") - rating, col("n_cells") - 1)


def leave_one_out_means(cells: DataFrame) -> DataFrame:
    """Return each cell with its user's leave-one-out ``loo_mean`` and its ``deviation`` from it."""
    terms = cells.selectExpr("user_id", "1L AS n_cells", "rating AS cell_sum")
    return (
        join_lookup(
            cells.select(*RATING_COLUMNS), sum_by_key(terms, ["user_id"]), "item_id"
        )
        .select(*RATING_COLUMNS, leave_one_out_mean().alias("loo_mean"))
        .withColumn("deviation", col("rating") - col("loo_mean"))
    )


def find_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the cells rated more than once, with the counts, range and mean of their ratings."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            avg("rating").alias("mean_rating"),
        )
        .filter(col("n_rows") > 1)
    )


def recency_key() -> Column:
    """Return the sort key for a cell's ratings: ``rated_at`` (nulls oldest), then ``rating``."""
    return struct("rated_at", "rating")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each cell's latest ``rating`` and ``rated_at``, and its valid row count ``n_events``."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*CELL_KEY)
        .agg(F.max(recency_key()).alias("latest"), count("*").alias("n_events"))
        .select(*CELL_KEY, "latest.rating", "latest.rated_at", "n_events")
    )


def audit_holdout(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count holdout rows by their first matching status in ``HOLDOUT_STATUSES``.

    A row is cold-start if its user or item has no training rows, and leaked if its cell has any.
    ``n_in_ratings`` counts the rows whose triple occurs in ``ratings``.
    """
    tagged_ratings = filter_valid_ratings(ratings).withColumn("held", lit(False))
    triples = materialize(
        tagged_ratings.unionByName(
            holdout.select(*RATING_COLUMNS, lit(True).alias("held"))
        )
        .groupBy(*RATING_COLUMNS)
        .agg(
            count_if("held").alias("n_rows"), bool_or(~col("held")).alias("in_ratings")
        )
    )
    training_triples = triples.filter(col("n_rows") == 0)
    holdout_triples = triples.filter(col("n_rows") > 0)
    for flag, key in {
        "has_user": ["user_id"],
        "has_item": ["item_id"],
        "has_cell": CELL_KEY,
    }.items():
        training_keys = (
            training_triples.select(*key).distinct().withColumn(flag, lit(True))
        )
        holdout_triples = skew_join(holdout_triples, training_keys, key, "left")
    is_cold_user = col("has_user").isNull()
    is_cold_item = col("has_item").isNull()
    status = (
        when(~is_valid_rating(), "unusable")
        .when(is_cold_user & is_cold_item, "cold_both")
        .when(is_cold_user, "cold_user")
        .when(is_cold_item, "cold_item")
        .when(col("has_cell"), "leaked")
        .otherwise("ready")
    )
    counts = holdout_triples.groupBy(status.alias("status")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(col("in_ratings"), col("n_rows"))).alias("n_in_ratings"),
    )
    statuses = values_to_df(ratings.sparkSession, "status", HOLDOUT_STATUSES)
    return statuses.join(counts, "status", "left").fillna(0)


def _merge_partial_cells(partial_cells: DataFrame) -> DataFrame:
    return partial_cells.groupBy(*CELL_KEY).agg(
        weighted_mean_rating().alias("rating"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("total").alias("total"),
    )
