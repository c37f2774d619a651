"""Exact set similarity: joins, pair scoring and nearest neighbours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nth_value, zeroifnull

from corater.functions.measures import MEASURES, Cosine, Similarity
from corater.functions.numeric import DECIMALS, round_column
from corater.operators.copies import Copies
from corater.operators.kinds import Kinds
from corater.operators.overlap import (
    OVERLAP,
    SIZES,
    count_shared_members,
    find_overlapping_pairs,
    compute_set_sizes,
    generate_similarity_candidates,
)
from corater.operators.pairs import (
    PAIR_KEY,
    suffix_columns,
    symmetrize_pairs,
    order_pair_ids,
    with_pair_attributes,
)
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join, top_k


def overlap_terms() -> list[Column]:
    """Return a pair's ``n_shared`` and size columns, the arguments of a similarity measure."""
    return [col(name) for name in OVERLAP]


def verify_candidates(
    candidates: DataFrame,
    entries: DataFrame,
    similarity: Similarity,
    min_shared: int = 1,
) -> DataFrame:
    """Return ``(id_a, id_b, n_shared, score)`` for the candidates that meet both thresholds.

    ``candidates`` must be distinct and include the set sizes.
    """
    return order_pair_ids(
        count_shared_members(candidates, entries)
        .filter(similarity.met(*overlap_terms()) & (col("n_shared") >= min_shared))
        .select(
            *PAIR_KEY, "n_shared", similarity.score(*overlap_terms()).alias("score")
        )
    )


def exact_join(
    entries: DataFrame,
    similarity: Similarity,
    min_shared: int = 1,
    touched: DataFrame | None = None,
    ordinary: bool = False,
) -> DataFrame:
    """Return all pairs of sets that meet ``similarity`` and share at least ``min_shared`` members.

    ``touched``, a DataFrame of distinct ids, restricts the result to pairs with at least one id in
    it. ``ordinary`` restricts it to pairs that share a non-popular member.
    """
    candidates = generate_similarity_candidates(
        entries, similarity, min_shared, touched, ordinary
    )
    return verify_candidates(candidates, entries, similarity, min_shared)


def score_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add set sizes, ``n_shared``, ``jaccard`` and ``cosine`` to distinct ``pairs``.

    No threshold applies, and an id without entries is an empty set. Pairs that already have sizes
    and a non-null ``n_shared`` must have the lower id first, and their overlap is not recomputed.
    """
    has_overlap_columns = set(OVERLAP) <= set(pairs.columns)
    pending_pairs = pairs.filter("n_shared IS NULL") if has_overlap_columns else pairs
    sized_pairs = with_pair_attributes(
        order_pair_ids(pending_pairs.select(*PAIR_KEY)),
        compute_set_sizes(entries),
        "left",
    )
    sized_pairs = materialize(sized_pairs.fillna(0, SIZES))
    shared_counts = order_pair_ids(
        count_shared_members(sized_pairs, entries).drop(*SIZES)
    )
    overlaps = sized_pairs.join(shared_counts, PAIR_KEY, "left").fillna(0, ["n_shared"])
    if has_overlap_columns:
        overlaps = overlaps.union(
            pairs.filter("n_shared IS NOT NULL").select(overlaps.columns)
        )
    scores = {
        name: measure.score(*overlap_terms()) for name, measure in MEASURES.items()
    }
    return overlaps.withColumns(scores)


def top_k_similar(entries: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(id, place, neighbour_id, n_shared, score)`` for each set's ``k`` nearest by cosine.

    There is no threshold, and ties go to the lower id. Pairs that share two or more members come
    from the overlap join, or from ``Kinds`` if all shared members are popular. Among neighbours that
    share a single member, the smallest sets score highest, so only each member's few smallest sets
    are needed as candidates.
    """
    duplicates = Copies.find(entries, keep=k + 1)
    deduplicated = duplicates.reduce(entries)
    multi_member_pairs = symmetrize_pairs(
        find_overlapping_pairs(deduplicated, 2, ordinary=True), "n_shared"
    )
    multi_member_pairs = with_pair_attributes(
        multi_member_pairs.toDF(*PAIR_KEY, "n_shared"),
        duplicates.stand_ins.drop("copies"),
    )
    multi_member_pairs = materialize(_top_k_by_cosine(multi_member_pairs, k))
    min_scores = multi_member_pairs.filter(col("place") == k).select(
        "id_a", round_column("score").alias("floor")
    )
    sized_entries = deduplicated.drop("copies")
    query_entries = skew_join(
        suffix_columns(sized_entries, "a", ["member"]), min_scores, "id_a", "left"
    )
    single_member_pairs = (
        skew_join(
            query_entries,
            suffix_columns(_smallest_sets(sized_entries, k + 1), "b", ["member"]),
            "member",
        )
        .withColumn("n_shared", lit(1))
        .filter("id_a != id_b")
        .filter(round_column(Cosine.score(*overlap_terms())) >= zeroifnull("floor"))
    )
    candidates = (
        multi_member_pairs.unionByName(single_member_pairs, allowMissingColumns=True)
        .unionByName(
            _top_k_by_popular_members(Kinds.find(deduplicated), k),
            allowMissingColumns=True,
        )
        .groupBy(*PAIR_KEY, *SIZES)
        .agg(F.max("n_shared").alias("n_shared"))
    )
    nearest = _top_k_by_cosine(candidates, k).selectExpr(
        "id_a AS stand_in", "place", "id_b AS neighbour_id", "n_shared", "score"
    )
    return skew_join(
        duplicates.sets.select("id", "stand_in"), nearest, "stand_in"
    ).drop("stand_in")


def _top_k_by_cosine(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.withColumn("score", Cosine.score(*overlap_terms()))
    return top_k(scored, ["id_a"], [round_column("score").desc(), "id_b"], k)


def _top_k_by_popular_members(kinds: Kinds, k: int) -> DataFrame:
    """Return each set's ``k`` nearest neighbours, counting only shared popular members.

    No other set can outrank them on popular members alone.
    """
    lowest_ids = top_k(kinds.sets, ["kind"], ["id"], k + 1).selectExpr(
        "kind AS kind_b", "id AS id_b"
    )
    candidates = skew_join(kinds.pairs, lowest_ids, "kind_b").withColumnRenamed(
        "kind_a", "id_a"
    )
    nearest = _top_k_by_cosine(candidates, k + 1).selectExpr(
        "id_a AS kind", "id_b", *OVERLAP
    )
    query_sets = kinds.sets.selectExpr("id AS id_a", "kind")
    return skew_join(query_sets, nearest, "kind").filter("id_a != id_b")


def _smallest_sets(sized_entries: DataFrame, n_sets: int) -> DataFrame:
    """Return each member's ``n_sets`` smallest sets, plus any that could tie after rounding."""
    lowest_ids = top_k(sized_entries, ["member", "size"], ["id"], n_sets)
    member_window = (
        Window.partitionBy("member")
        .orderBy("size")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    nth_size = nth_value("size", n_sets).over(member_window)
    max_size = F.max("size").over(member_window)
    n_shared = lit(1)
    score_gap = Cosine.score(n_shared, max_size, nth_size) - Cosine.score(
        n_shared, max_size, col("size")
    )
    return (
        lowest_ids.withColumn("gap", zeroifnull(score_gap))
        .filter(col("gap") <= 10.0**-DECIMALS)
        .select(*sized_entries.columns)
    )
