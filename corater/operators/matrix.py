"""Shape, skew statistics and vector representations of the user-item matrix.

*Interactions* are the distinct ``(user_id, item_id)`` rows, regardless of rating.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from corater.functions.numeric import power_of_two_floor, safe_increment
from corater.operators.overlap import cells_to_entries
from corater.operators.ratings import (
    CELL_KEY,
    SIDES,
    RATING_COLUMNS,
    explode_by_side,
    has_ids,
)
from corater.plans.numbering import with_position
from corater.plans.packs import sum_by_key
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join

PIECE_SIZE = 10_000
# Limits for incremental pruning: the most pruned ids to broadcast, and their max share of all ids.
MAX_FALLEN, FALLEN_SHARE = 500_000, 0.1


def interactions(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs, ignoring rows with a null id."""
    return sum_by_key(ratings.select(*CELL_KEY), CELL_KEY)


def audiences(ratings: DataFrame) -> DataFrame:
    """Return the raters of each item as materialized entries for similarity search."""
    return materialize(cells_to_entries(interactions(ratings), "item"))


def compute_degrees(ratings: DataFrame) -> DataFrame:
    """Return the interaction count of every user and item as ``(side, id, degree)``."""
    return (
        explode_by_side(interactions(ratings))
        .groupBy("side", "id")
        .agg(count("*").alias("degree"))
    )


def extract_dense_core(cells: DataFrame, min_items: int, min_raters: int) -> DataFrame:
    """Return the largest subset of cells with ``min_items`` per user and ``min_raters`` per item.

    Users and items below their minimum are pruned until convergence (k-core filtering). The
    remaining cells get their user and item degrees as ``n_items`` and ``n_raters``. While few ids
    are pruned, cascading removals are found by scanning the cells, then applied in a single rewrite.
    """
    min_degree = when(col("side") == "user", min_items).otherwise(min_raters)
    cells = materialize(cells.select(*RATING_COLUMNS))
    while True:
        degrees = materialize(_count_cells_by_side(cells, "degree"))
        pruned_ids = materialize(
            degrees.filter(col("degree") < min_degree).select("side", "id")
        )
        n_pruned, prev_n_pruned = pruned_ids.count(), 0
        if not n_pruned:
            break
        incremental_limit = min(MAX_FALLEN, degrees.count() * FALLEN_SHARE)
        while prev_n_pruned < n_pruned <= incremental_limit:
            removed_counts = _count_cells_by_side(
                _with_pruned_flag(cells, pruned_ids, True).filter("is_out"), "n_lost"
            )
            below_min = degrees.join(removed_counts, ["side", "id"]).filter(
                expr("degree - n_lost") < min_degree
            )
            pruned_ids = materialize(below_min.select("side", "id"))
            n_pruned, prev_n_pruned = pruned_ids.count(), n_pruned
        flagged = _with_pruned_flag(cells, pruned_ids, n_pruned <= MAX_FALLEN)
        cells = materialize(flagged.filter("NOT is_out").select(*RATING_COLUMNS))
    for side, name in zip(SIDES, ("n_items", "n_raters")):
        side_degrees = (
            degrees.filter(col("side") == side).drop("side").toDF(f"{side}_id", name)
        )
        cells = skew_join(cells, side_degrees, f"{side}_id")
    return cells


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Return one row with the user, item and interaction counts, item vector width and density."""
    is_user = col("side") == "user"
    n_cells = col("n_users").cast("double") * col("n_items")
    return (
        compute_degrees(ratings)
        .agg(
            count_if(is_user).alias("n_users"),
            count_if(~is_user).alias("n_items"),
            zeroifnull(F.sum(when(is_user, col("degree")))).alias("n_interactions"),
            safe_increment(F.max(when(is_user, col("id")))).alias("width"),
        )
        .withColumn("density", try_divide("n_interactions", n_cells))
    )


def compute_activity_distribution(ratings: DataFrame) -> DataFrame:
    """Bin users and items by power-of-two degree and count the co-rating pairs each bin yields."""
    return (
        compute_degrees(ratings)
        .groupBy("side", power_of_two_floor(col("degree")).alias("degree_from"))
        .agg(
            count("*").alias("n_ids"),
            F.max("degree").alias("max_degree"),
            F.sum("degree").alias("n_interactions"),
            F.sum(expr("degree * (degree - 1) div 2")).alias("n_pairs"),
        )
    )


def dense_ids(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, dense_id)``, numbering the ids of each side from 0 in numeric order."""
    ids = explode_by_side(ratings.filter(has_ids())).distinct()
    numbered = with_position(ids, ["side", "id"])
    is_item = col("side") == "item"
    n_items = numbered.filter(is_item).count()
    offset = when(is_item, 0).otherwise(n_items)
    return numbered.select("side", "id", (col("position") - offset).alias("dense_id"))


def remap_ids(ratings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace user and item ids using a ``dense_ids`` mapping, dropping rows that lack either."""
    remapped = ratings
    for side in SIDES:
        key = f"{side}_id"
        side_mapping = mapping.filter(col("side") == side).select(
            col("id").alias(key), "dense_id"
        )
        remapped = (
            skew_join(remapped, side_mapping, key)
            .withColumn(key, col("dense_id"))
            .drop("dense_id")
        )
    return remapped


def build_member_sets(entries: DataFrame, piece_size: int = PIECE_SIZE) -> DataFrame:
    """Return ``(id, piece, size, members)``: each set sorted ascending, in numbered chunks.

    Set sizes are unbounded, so members are chunked rather than collected into a single array.
    ``size`` is the size of the whole set.
    """
    numbered = with_position(entries.select("id", "member"), ["id", "member"])
    set_stats = numbered.groupBy("id").agg(
        F.min("position").alias("start"), count("*").alias("size")
    )
    chunk_index = expr(f"int((position - start) div {piece_size}) AS piece")
    return (
        skew_join(numbered, set_stats, "id")
        .groupBy("id", chunk_index, "size")
        .agg(sort_array(collect_list("member")).alias("members"))
    )


def build_item_vectors(ratings: DataFrame, piece_size: int = PIECE_SIZE) -> DataFrame:
    """Return each item's raters as chunked ``indices`` of a sparse 0/1 vector of size ``width``."""
    width = ratings.filter(has_ids()).agg(safe_increment(F.max("user_id"))).first()[0]
    return build_member_sets(
        cells_to_entries(interactions(ratings), "item"), piece_size
    ).select(
        col("id").alias("item_id"),
        "piece",
        lit(width).cast("long").alias("width"),
        col("size").alias("n_raters"),
        col("members").alias("indices"),
    )


def build_rating_profiles(cells: DataFrame) -> DataFrame:
    """Return one row per user, with ascending ``item_ids`` and the matching ``item_ratings``.

    This is an export format whose row size grows with the profile. No other operator depends on
    it; use ``build_member_sets`` for sets of arbitrary size.
    """
    profile = sort_array(collect_list(struct("item_id", "rating")))
    return (
        cells.groupBy("user_id")
        .agg(count("*").alias("n_items"), profile.alias("profile"))
        .select(
            "user_id",
            "n_items",
            col("profile.item_id").alias("item_ids"),
            col("profile.rating").alias("item_ratings"),
        )
    )


def _count_cells_by_side(cells: DataFrame, name: str) -> DataFrame:
    return explode_by_side(cells).groupBy("side", "id").agg(count("*").alias(name))


def _with_pruned_flag(
    cells: DataFrame, pruned_ids: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Add ``is_out``: whether the cell's user or item is in ``pruned_ids``."""
    for side in SIDES:
        ids = pruned_ids.filter(col("side") == side).selectExpr(
            f"id AS {side}_id", f"1 AS {side}_out"
        )
        cells = skew_join(
            cells, broadcast(ids) if use_broadcast else ids, f"{side}_id", "left"
        )
    return cells.select(
        *RATING_COLUMNS, coalesce("user_out", "item_out").isNotNull().alias("is_out")
    )
