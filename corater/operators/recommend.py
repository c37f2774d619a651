"""Top-k recommendations from a neighbourhood model."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from corater.functions.numeric import round_column
from corater.operators.copies import Copies, set_hashes
from corater.operators.neighbourhood import (
    NeighbourModel,
    aggregate_votes,
    correct_range,
    raw_prediction,
)
from corater.operators.pairs import symmetrize_pairs
from corater.operators.ratings import (
    CELL_KEY,
    id_columns,
    leave_one_out_mean,
    profile_aggregates,
)
from corater.plans.numbering import with_position
from corater.plans.scratch import materialize
from corater.plans.skew import (
    find_frequent_keys,
    shard_id,
    skew_join,
    find_stored_hot_keys,
    top_k,
)

# Above this many ratings, a neighbour's profile is not fully exploded for every linked user.
PROLIFIC = 5_000
# Number of most popular items collected to the driver, as a multiple of the list length k.
HEAD_LISTS = 4
# Columns of one neighbour's votes for a user; ``votes`` is an array of ``(item_id, rating)``.
BALLOT = ["user_id", "target_mean", "weight", "votes"]


def recommend(
    model: NeighbourModel, k: int = 10, users: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``k`` unrated items as ``(user_id, place, item_id, score)``.

    Only items with at least one neighbour's vote are candidates. Ties go to the lower item id.
    If ``users`` is given, recommendations are generated only for those users.
    """
    id_col = id_columns(model.side)[0]
    edges = symmetrize_pairs(model.weights, "score").toDF(
        id_col, "neighbour_id", "weight"
    )

    def filter_users(df: DataFrame) -> DataFrame:
        if users is None:
            return df
        return skew_join(df, users.select("user_id").distinct(), "user_id", "left_semi")

    if model.side == "user":
        unrated = _aggregate_user_votes(
            skew_join(edges, filter_users(model.means), id_col), model, k
        )
    else:
        neighbour_ratings = model.opinions.withColumnRenamed(id_col, "neighbour_id")
        aggregated_votes = (
            skew_join(filter_users(neighbour_ratings), edges, "neighbour_id")
            .groupBy(*CELL_KEY)
            .agg(aggregate_votes().alias("consensus"))
            .join(model.cells.select(*CELL_KEY), CELL_KEY, "left_anti")
        )
        unrated = skew_join(aggregated_votes, model.means, id_col)
    score = round_column(correct_range(raw_prediction(model.side), col("target_mean")))
    return select_top_items(unrated.select(*CELL_KEY, score.alias("score")), k)


def select_top_items(scored: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` items by score, then lowest item id; ``place`` starts at 1."""
    top_items = top_k(scored, ["user_id"], [desc("score"), "item_id"], k)
    return top_items.select("user_id", "place", "item_id", "score")


def fill_with_popular(
    recs: DataFrame, users: DataFrame, cells: DataFrame, k: int
) -> DataFrame:
    """Pad materialized ``recs`` to ``k`` items for all distinct ``users`` with the most rated items.

    Adds ``basis`` and the item's ``n_raters`` to each row. Most users are filled from the top of the
    popularity ranking, using one row per user. Only those who exhaust it need the full ranking.
    """
    item_counts = materialize(
        cells.groupBy("item_id").agg(count("*").alias("n_raters"))
    )
    neighbour_recs = skew_join(recs, item_counts, "item_id").withColumn(
        "basis", lit("neighbours")
    )
    top_items = item_counts.orderBy(desc("n_raters"), "item_id").take(HEAD_LISTS * k)
    top_ids, top_counts = (
        expr(f"array({', '.join(f'{row[name]}L' for row in top_items)})").cast(
            "array<long>"
        )
        for name in item_counts.columns
    )
    top_item_id = when(
        col("item_id").isin([row.item_id for row in top_items]), col("item_id")
    )
    user_items = (
        recs.select("user_id", top_item_id.alias("item_id"), "place")
        .unionByName(
            cells.filter(top_item_id.isNotNull()).select(*CELL_KEY),
            allowMissingColumns=True,
        )
        .unionByName(users.select("user_id"), allowMissingColumns=True)
    )
    users_to_fill = user_items.groupBy("user_id").agg(
        count("place").cast("int").alias("n_listed"),
        collect_set("item_id").alias("had"),
    )
    users_to_fill = materialize(users_to_fill.filter(col("n_listed") < k))
    n_missing = k - col("n_listed")
    can_use_top = (len(top_items) - size("had") >= n_missing) | lit(
        len(top_items) < HEAD_LISTS * k
    )
    unseen_items = posexplode(
        F.slice(array_except(top_ids, "had"), 1, n_missing)
    ).alias("step", "item_id")
    popular_recs = (
        users_to_fill.filter(can_use_top)
        .select("user_id", "n_listed", unseen_items)
        .withColumn("place", col("step") + 1)
        .withColumn("n_raters", map_from_arrays(top_ids, top_counts)[col("item_id")])
    )
    if not (
        remaining_users := users_to_fill.filter(~can_use_top).drop("had")
    ).isEmpty():
        seen = cells.select(*CELL_KEY).union(recs.select(*CELL_KEY))
        fallback_recs = _top_unseen_items(
            materialize(remaining_users), seen, item_counts, k
        )
        popular_recs = popular_recs.unionByName(fallback_recs, allowMissingColumns=True)
    popular_recs = popular_recs.withColumns(
        {"place": expr("n_listed + place"), "basis": lit("popular")}
    )
    all_recs = neighbour_recs.unionByName(
        popular_recs, allowMissingColumns=True
    ).filter(col("place") <= k)
    return all_recs.select("user_id", "place", "item_id", "basis", "score", "n_raters")


def _top_unseen_items(
    users: DataFrame, seen: DataFrame, item_counts: DataFrame, k: int
) -> DataFrame:
    """Return each user's ``k`` most rated items that are not in ``seen``, ranked by ``place``.

    ``users`` must be materialized. Runs of unseen items start at the top of the ranking or right
    after a seen item, so the full ranking is never exploded per user.
    """
    ranking = with_position(
        item_counts.withColumn("few", -col("n_raters")), ["few", "item_id"]
    )
    position_key = ["user_id", "position"]
    position = col("position")
    seen = skew_join(skew_join(seen, users, "user_id", "left_semi"), ranking, "item_id")
    seen_positions = materialize(
        seen.select(*position_key).union(users.select("user_id", lit(-1)))
    )
    gap_starts = seen_positions.withColumn("position", position + 1).join(
        seen_positions, position_key, "left_anti"
    )
    unseen_positions = (
        top_k(gap_starts, ["user_id"], ["position"], k)
        .select("user_id", explode(sequence(position, position + k - col("place"))))
        .toDF(*position_key)
        .subtract(seen_positions)
    )
    top_unseen = top_k(
        skew_join(unseen_positions, ranking, "position"), ["user_id"], ["position"], k
    )
    return skew_join(top_unseen, users, "user_id")


def _aggregate_user_votes(edges: DataFrame, model: NeighbourModel, k: int) -> DataFrame:
    """Compute ``consensus`` and ``target_mean`` for unrated cells that could rank in the top ``k``.

    Votes are shuffled as arrays and exploded afterwards, with a null-weight marker row for each
    rated cell. Only the arrays of skewed users are split before the shuffle and sharded by item.
    """
    rated_markers = model.cells.selectExpr(
        "user_id", "array(struct(item_id, 0D AS rating)) AS votes"
    )
    linked_ids = symmetrize_pairs(model.weights).select("id")
    hot_keys = find_stored_hot_keys(
        rated_markers.select("user_id").union(linked_ids), "user_id"
    )
    votes = _candidate_votes(edges, model, k)
    vote_chunks = expr(
        "if(heavy_rows IS NULL, array(votes), transform(votes, vote -> array(vote)))"
    )
    weight = col("weight")
    return (
        skew_join(
            votes.unionByName(rated_markers, allowMissingColumns=True),
            hot_keys,
            "user_id",
            "left",
        )
        .withColumn("votes", explode(vote_chunks))
        .select(
            *BALLOT, shard_id(col("votes")[0].item_id, col("heavy_rows")).alias("shard")
        )
        .repartition("user_id", "shard")
        .select("user_id", "shard", "target_mean", weight, inline("votes"))
        .groupBy(*CELL_KEY, "shard")
        .agg(
            aggregate_votes().alias("consensus"),
            F.max("target_mean").alias("target_mean"),
            bool_or(weight.isNull()).alias("is_rated"),
        )
        .filter(~col("is_rated"))
    )


def _candidate_votes(edges: DataFrame, model: NeighbourModel, k: int) -> DataFrame:
    """Return all votes for items that could rank in a user's top ``k``, as ``BALLOT`` rows.

    Users who rated most of the catalogue are everyone's neighbours, so exploding their ratings would
    give users times items rows. They vote only on the cells from ``_select_candidate_cells``.
    """

    def centre_rating(cell: Column) -> Column:
        return cell.withField("rating", cell.rating - leave_one_out_mean(cell.rating))

    cells = model.cells
    vote = struct("item_id", "rating")
    prolific_users = find_frequent_keys(cells, "user_id", PROLIFIC, "count")
    profiles = (
        skew_join(cells, prolific_users, "user_id", "left_anti")
        .groupBy(col("user_id").alias("neighbour_id"))
        .agg(collect_list(vote).alias("votes"), *profile_aggregates())
        .select("neighbour_id", transform("votes", centre_rating).alias("votes"))
    )
    regular_votes = skew_join(edges, profiles, "neighbour_id").select(*BALLOT)
    if prolific_users.isEmpty():
        return regular_votes
    prolific_ids = prolific_users.selectExpr("user_id AS neighbour_id")
    prolific_edges = materialize(
        skew_join(edges, prolific_ids, "neighbour_id", "left_semi")
    )
    prolific_ratings = replace(
        model, cells=skew_join(cells, prolific_users, "user_id", "left_semi")
    ).opinions
    prolific_ratings = materialize(
        prolific_ratings.withColumnRenamed("user_id", "neighbour_id")
    )
    affected_users = prolific_edges.select("user_id").distinct()
    affected_edges, rated_cells = (
        skew_join(df, affected_users, "user_id", "semi") for df in (edges, cells)
    )
    voted_cells = skew_join(affected_edges, profiles, "neighbour_id").select(
        "user_id", inline("votes")
    )
    seen = voted_cells.select(*CELL_KEY).union(rated_cells.select(*CELL_KEY)).distinct()
    candidates = skew_join(
        _select_candidate_cells(prolific_edges, prolific_ratings, seen, k),
        prolific_edges,
        "user_id",
    )
    prolific_votes = skew_join(
        candidates, prolific_ratings, ["item_id", "neighbour_id"]
    )
    return regular_votes.union(
        prolific_votes.withColumn("votes", array(vote)).select(*BALLOT)
    )


def _select_candidate_cells(
    edges: DataFrame, neighbour_ratings: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return the ``seen`` cells rated by a user's neighbours, plus unseen top-``k`` candidates.

    Users with the same linked neighbours share a ``panel``. Items whose only votes come from that
    panel score the same if their neighbour ratings are identical, so only the ``k`` lowest unseen
    item ids of each such tie group can rank in the top ``k``.
    """
    neighbour_sets = edges.selectExpr("user_id AS id", "neighbour_id AS member")
    duplicates = Copies.find(neighbour_sets)
    user_panels = duplicates.sets.selectExpr("id AS user_id", "stand_in AS panel")
    panel_members = duplicates.reduce(neighbour_sets).selectExpr(
        "id AS panel", "member AS neighbour_id"
    )
    group_key = ["panel", "hash0", "hash1"]
    rating_hashes = (
        skew_join(neighbour_ratings, panel_members, "neighbour_id")
        .groupBy("panel", "item_id")
        .agg(*set_hashes("neighbour_id", "rating"))
    )
    indexed_items = with_position(rating_hashes, [*group_key, "item_id"])
    group_ranges = indexed_items.groupBy(*group_key).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    seen_with_panel = skew_join(seen, user_panels, "user_id")
    seen_candidates = materialize(
        skew_join(seen_with_panel, indexed_items, ["item_id", "panel"])
    )
    seen_counts = seen_candidates.groupBy("user_id", *group_key).agg(
        count("*").alias("n_seen")
    )
    end_position = least("last", col("first") + zeroifnull("n_seen") + k - 1)
    top_positions = (
        skew_join(user_panels, group_ranges, "panel")
        .join(seen_counts, ["user_id", *group_key], "left")
        .select("user_id", explode(sequence("first", end_position)).alias("position"))
    )
    top_candidates = skew_join(top_positions, indexed_items, "position")
    return (
        top_candidates.select(*CELL_KEY)
        .union(seen_candidates.select(*CELL_KEY))
        .distinct()
    )
