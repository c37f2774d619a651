"""Exact set overlap computation that avoids a quadratic self-join on popular members.

A collection of sets is represented as *entries*: distinct ``(id, member)`` rows with an optional
``rating``. The sets are the raters of each item or the items of each user. A set is never collected
into a single row. Entries are read several times, so callers pass a materialized DataFrame.

The searches use prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for
similarity joins in data cleaning", 2006): two sets that share many members also share one that is
not among their most popular, so only the rarer members have to be joined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from corater.functions.bitmaps import bitmap_aggregates, overlap_upper_bound
from corater.functions.measures import Similarity
from corater.functions.numeric import MAX_LONG
from corater.operators.pairs import (
    PAIR_KEY,
    suffix_columns,
    swap_ends_if,
    with_pair_attributes,
)
from corater.operators.ratings import id_columns
from corater.operators.set_blocks import generate_candidate_pairs, add_index_columns
from corater.operators.walks import join_shared_members
from corater.plans.packs import sum_by_key
from corater.plans.scratch import materialize
from corater.plans.skew import (
    find_frequent_keys,
    shard_counts,
    shard_id,
    skew_join,
    tiled_join,
    with_shard_count,
    with_shards,
)

# Members of at most this many sets are treated as equally rare, since joining on them is cheap.
RARE = 64
# Above this many sets per member, avoid self-joining on the member where possible.
POPULAR = 2_000
# Up to this size, scanning a set is cheaper than checking whether the other set is smaller.
SHORT = 5_000
# Estimated total number of entries across all candidate matches of one set.
ENTRIES_AROUND_A_SET = 1_000
# Up to this pair-to-entry ratio, a plain join can broadcast the pairs without shuffling entries.
FEW_PAIRS = 0.001
SIZES = ["size_a", "size_b"]
OVERLAP = ["n_shared", *SIZES]


def cells_to_entries(cells: DataFrame, side: str, *columns: str) -> DataFrame:
    """Convert cells to entries, with one set per user or per item depending on ``side``."""
    id_col, member_col = id_columns(side)
    return cells.select(
        col(id_col).alias("id"), col(member_col).alias("member"), *columns
    )


def compute_set_sizes(entries: DataFrame) -> DataFrame:
    """Return ``(id, size)`` for every set."""
    return sum_by_key(entries.select("id", lit(1).alias("size")), ["id"])


def find_popular_entries(entries: DataFrame) -> DataFrame:
    """Materialize the entries whose member is in more than ``POPULAR`` sets.

    All other members are called *ordinary*.
    """
    popular_members = find_frequent_keys(entries, "member", POPULAR, "crowd")
    if popular_members.isEmpty():
        return entries.limit(0)
    return materialize(skew_join(entries, popular_members, "member", "left_semi"))


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for a set's ``size`` and bitmap words."""
    words = [word.alias(name) for name, word in bitmap_aggregates("member").items()]
    return [count("*").alias("size"), *words]


def generate_similarity_candidates(
    entries: DataFrame,
    similarity: Similarity,
    min_shared: int = 1,
    touched: DataFrame | None = None,
    ordinary: bool = False,
) -> DataFrame:
    """Return distinct candidate pairs and their sizes, covering all pairs meeting ``similarity``.

    The smaller set comes first. Pairs that share fewer than ``min_shared`` members may be omitted.
    If ``touched`` is given, pairs with neither id in it are excluded. If ``ordinary`` is true,
    pairs that share only popular members are excluded.
    """
    size, reach = col("size"), col("reach")
    # Best case: a smaller match lies entirely within ``reach``, and a larger one has equal size.
    viable_as_larger = similarity.within_reach(reach, reach, size) & (
        reach >= min_shared
    )
    viable_as_smaller = similarity.within_reach(reach, size, size)
    entries = entries.select("id", "member")
    entries = _get_affected_entries(
        entries, touched, min_shared, similarity.lowest_jaccard
    )
    index = (
        _build_prefix_index(entries, min_shared, touched)
        .filter(viable_as_larger)
        .drop("cutoff", "n_held")
    )
    index = materialize(index)
    if touched is None:
        prefix_entries = index.filter(col("crowd") <= POPULAR) if ordinary else index
        candidates = generate_candidate_pairs(
            prefix_entries.withColumn("leads", viable_as_smaller),
            similarity.lowest_jaccard,
        )
    else:
        candidates = _meetings(index.filter(viable_as_smaller), index, "size", ordinary)
        candidates = candidates.withColumn(
            "possible", least("reach_a", "reach_b", overlap_upper_bound())
        )
    is_viable = similarity.within_reach(col("possible"), col("size_a"), col("size_b"))
    return candidates.filter(is_viable).select(*PAIR_KEY, *SIZES).distinct()


def find_shared_members(
    entries: DataFrame,
    min_shared: int,
    touched: DataFrame | None = None,
    ordinary: bool = False,
    named: bool = True,
) -> DataFrame:
    """Return all ``(id_a, id_b, member)`` rows of pairs sharing at least ``min_shared`` members.

    Ratings are included as ``rating_a`` and ``rating_b``. Each pair appears in one orientation,
    not necessarily with the smaller id first. Some pairs with a smaller overlap are also returned,
    with all their shared members, so callers must filter after counting. If ``ordinary`` is true,
    pairs that share only popular members are excluded. If ``named`` is false, the ``member`` column
    is omitted.

    Each set defers its ``min_shared - 1`` most popular members, excluding them from the join. In a
    matched pair, ``a`` is the set with the lower frequency cutoff. The join therefore finds every
    shared member except the few that ``a`` deferred, which are then looked up in ``b``.
    """
    value_columns = [name for name in entries.columns if name not in ("id", "member")]
    index = build_overlap_index(entries, min_shared, touched, ordinary)
    return find_shared_members_in_index(index, min_shared, value_columns, named)


def build_overlap_index(
    entries: DataFrame,
    min_shared: int,
    touched: DataFrame | None = None,
    ordinary: bool = False,
) -> DataFrame:
    """Build and materialize the prefix index that ``find_shared_members`` searches for pairs."""
    if min_shared < 1:
        raise ValueError(f"an overlap is at least 1, not {min_shared}")
    ceiling = POPULAR if ordinary else MAX_LONG
    index = _build_prefix_index(
        _get_affected_entries(entries, touched, min_shared),
        min_shared,
        touched,
        ceiling=ceiling,
    )
    return materialize(index.filter(col("size") >= min_shared).drop("reach"))


def find_shared_members_in_index(
    index: DataFrame, min_shared: int, value_columns: list[str], named: bool
) -> DataFrame:
    """Run the ``find_shared_members`` search on a prebuilt index, including ``value_columns``."""
    columns = shared_member_columns(value_columns, named)
    prefix_entries = index.filter(~is_deferred())
    matches = _meetings(prefix_entries, prefix_entries, "cutoff")
    if min_shared > 1:
        matches = _prune_by_min_overlap(
            matches.filter(overlap_upper_bound() >= min_shared), min_shared, columns
        )

    deferred, popular = get_deferred_and_popular_entries(index, value_columns)
    pairs = matches.filter("n_held_a > 0").select(*PAIR_KEY).distinct()
    deferred_matches = skew_join(pairs, deferred, "id_a").join(
        popular, ["id_b", "member"]
    )
    return matches.select(*columns).unionByName(deferred_matches.select(*columns))


def shared_member_columns(value_columns: list[str], named: bool) -> list[str]:
    """Return the output columns of ``find_shared_members`` for entries with ``value_columns``."""
    keys = [*PAIR_KEY, "member"] if named else PAIR_KEY
    return [*keys, *(f"{name}_{suffix}" for name in value_columns for suffix in "ab")]


def is_deferred() -> Column:
    """Return a predicate for index rows that are excluded from the join and looked up later."""
    return col("crowd") > col("cutoff")


def get_deferred_and_popular_entries(
    index: DataFrame, value_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the deferred entries of set ``a`` and the entries of ``b`` that could match them."""
    deferred, popular = (
        suffix_columns(
            index.filter(condition).select("id", "member", *value_columns),
            suffix,
            ["member"],
        )
        for suffix, condition in zip("ab", (is_deferred(), col("crowd") > 0))
    )
    return deferred, popular


def find_overlapping_pairs(
    entries: DataFrame, min_shared: int, ordinary: bool = False
) -> DataFrame:
    """Return ``(id_a, id_b, n_shared)``, in either orientation, for ``n_shared >= min_shared``."""
    return (
        find_shared_members(
            entries.select("id", "member"), min_shared, ordinary=ordinary, named=False
        )
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("n_shared"))
        .filter(col("n_shared") >= min_shared)
    )


def intersect_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per given pair and shared ``member``.

    ``pairs`` must include ``size_a`` and ``size_b``. In the result, ``a`` is the smaller set. It is
    scanned and the larger set is probed, so the cost is bounded by the smaller set's size.
    Ratings are included as ``rating_a`` and ``rating_b``.
    """
    sets = {suffix: suffix_columns(entries, suffix, ["member"]) for suffix in "ab"}
    return _probe_shared_members(
        swap_ends_if(pairs, "size_b < size_a", ["id", "size"]), sets, "a", "b"
    )


def intersect_across(
    pairs: DataFrame,
    sets_a: DataFrame,
    sets_b: DataFrame,
    materialized_b: DataFrame | None = None,
) -> DataFrame:
    """Return the shared members of pairs spanning two set collections, with the columns of both.

    Sets in ``sets_a`` are scanned if they have at most ``SHORT`` members. For larger ones, the
    smaller set of each pair is scanned. If ``sets_b`` is not materialized, pass ``materialized_b``
    with the same ids to use for counting.
    """
    inputs = {"a": sets_a, "b": sets_b}
    sets = {
        suffix: df.withColumnRenamed("id", f"id_{suffix}")
        for suffix, df in inputs.items()
    }
    ids_b = (sets_b if materialized_b is None else materialized_b).select("id")
    large_sets = suffix_columns(find_frequent_keys(sets_a, "id", SHORT, "size"), "a")
    if large_sets.isEmpty():
        return _probe_shared_members(pairs, sets, "a", "b", ids_b)
    sized_pairs = skew_join(
        pairs, suffix_columns(compute_set_sizes(ids_b), "b"), "id_b"
    )
    sized_pairs = materialize(skew_join(sized_pairs, large_sets, "id_a", "left"))
    b_is_smaller = col("size_b") < zeroifnull("size_a")
    matches_from_a = _probe_shared_members(
        sized_pairs.filter(~b_is_smaller).drop(*SIZES), sets, "a", "b", ids_b
    )
    smaller_b_pairs = sized_pairs.filter(b_is_smaller).drop(*SIZES)
    filtered_sets = {
        suffix: _get_entries_for_pairs(smaller_b_pairs, sets[suffix], f"id_{suffix}")
        for suffix in "ab"
    }
    return matches_from_a.unionByName(
        _probe_shared_members(smaller_b_pairs, filtered_sets, "b", "a")
    )


def count_shared_members(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``n_shared`` to distinct pairs with sizes, smaller set first, dropping disjoint pairs."""
    return (
        intersect_pairs(pairs, entries.select("id", "member"))
        .groupBy(*PAIR_KEY, *SIZES)
        .agg(count("*").alias("n_shared"))
    )


def prune_by_overlap_bound(
    pairs: DataFrame, entries: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs that pass the size and bitmap filters, with their set sizes."""
    summaries = entries.groupBy("id").agg(*summary_aggregates())
    return (
        with_pair_attributes(pairs, summaries)
        .filter(
            similarity.within_reach(overlap_upper_bound(), col("size_a"), col("size_b"))
        )
        .select(*PAIR_KEY, *SIZES)
    )


def _get_entries_for_pairs(pairs: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Materialize the entries of the sets referenced by the ``key`` column of ``pairs``."""
    ids = materialize(pairs.select(key).distinct())
    return materialize(skew_join(entries, ids, key, "left_semi"))


def _probe_shared_members(
    pairs: DataFrame,
    sets: dict[str, DataFrame],
    scan_side: str,
    probe_side: str,
    probe_ids: DataFrame | None = None,
) -> DataFrame:
    """Find each pair's shared members, sharding probed sets with very many members or pairs."""
    key, pairs = f"id_{probe_side}", materialize(pairs)
    ids = sets[probe_side].select(key) if probe_ids is None else probe_ids
    n_probe_rows = ids.count()
    if pairs.count() <= FEW_PAIRS * n_probe_rows:
        members = skew_join(pairs, sets[scan_side], f"id_{scan_side}")
        return members.join(sets[probe_side], [key, "member"])
    hot_keys = shard_counts(pairs.select(key).union(ids), key)
    pairs, entries = (
        with_shard_count(df, hot_keys, "n_shards") for df in (pairs, sets[probe_side])
    )
    return join_shared_members(pairs, sets[scan_side], entries, n_probe_rows)


def _prune_by_min_overlap(
    matches: DataFrame, min_shared: int, columns: list[str]
) -> DataFrame:
    """Materialize matches of pairs that can reach ``min_shared`` with the members ``a`` deferred.

    A pair's rows are co-located, so a later aggregation shuffles its state once per pair instead of
    once per row. Matches between two oversized sets are sharded, and their ``n_held`` ensures that
    every shard passes the filter.
    """
    shard = shard_id("member", least(*SIZES)).alias("shard")
    n_matches = count("*").over(Window.partitionBy(*PAIR_KEY, "shard"))
    with_counts = matches.select(*columns, "n_held_a", shard).withColumn(
        "n_met", n_matches
    )
    candidates = with_counts.filter(col("n_met") + col("n_held_a") >= min_shared)
    return materialize(candidates.drop("shard", "n_met"))


def _build_prefix_index(
    entries: DataFrame,
    min_shared: int,
    touched: DataFrame | None = None,
    among: DataFrame | None = None,
    ceiling: int = MAX_LONG,
) -> DataFrame:
    """Rank each set's entries by descending member frequency and add prefix filter columns.

    ``crowd`` is the number of sets containing the member (counted in ``among``, if given), or 0 if
    the member is rare. ``reach`` is the rank, which bounds the overlap of any pair whose last
    shared member is this one. ``cutoff`` is the frequency at rank ``min_shared``, capped at
    ``ceiling``, and ``n_held`` counts the set's members above it. A set too large for one task is
    ranked in shards and gets conservative bounds that prune nothing.
    """
    among = entries if among is None else among
    frequencies = sum_by_key(among.select("member", lit(1).alias("crowd")), ["member"])
    df = with_shards(
        entries.dropna(subset=["id", "member"]), "id", "member", stored=True
    )
    df = skew_join(
        df, materialize(frequencies.filter(col("crowd") > RARE)), "member", "left"
    )
    df = df.fillna(0, ["crowd"])
    if touched is None:
        return add_index_columns(df, entries.count(), min_shared, ceiling)
    df = skew_join(df, touched.withColumn("touched", lit(1)), "id", "left")
    index = add_index_columns(
        df.fillna(0, ["touched"]), entries.count(), min_shared, ceiling
    )
    return index.withColumn("touched", when(col("touched") == 1, True))


def _get_affected_entries(
    entries: DataFrame,
    touched: DataFrame | None,
    min_shared: int,
    min_overlap_ratio: float = 0.0,
) -> DataFrame:
    """Return the entries of the ``touched`` sets and of every set that might pair with one.

    A candidate must contain at least ``min_shared`` members of a touched set, and at least
    ``min_overlap_ratio`` of that set's members. A small update therefore scans the other entries
    without shuffling them. A large update would retain nearly every set, so all are returned.
    """
    if touched is None or touched.count() * ENTRIES_AROUND_A_SET > entries.count():
        return entries
    touched_entries = materialize(skew_join(entries, touched, "id", "left_semi"))
    members = touched_entries.select("member").distinct()
    related_entries = materialize(skew_join(entries, members, "member", "left_semi"))
    required_overlap = greatest(lit(min_shared), floor(col("size") * min_overlap_ratio))
    member_thresholds = (
        _build_prefix_index(touched_entries, min_shared, among=related_entries)
        .filter(col("reach") >= required_overlap)
        .groupBy("member")
        .agg(F.min(required_overlap).alias("need"))
    )
    candidates = (
        skew_join(related_entries, member_thresholds, "member", "left")
        .groupBy("id")
        .agg((count("*") >= F.min("need")).alias("enough"))
        .filter("enough")
    )
    return materialize(skew_join(entries, materialize(candidates), "id", "left_semi"))


def _meetings(
    left: DataFrame, right: DataFrame, order_col: str, ordinary: bool = False
) -> DataFrame:
    """Join index rows on ``member``, with ``a`` before ``b`` by ``order_col`` and then by id.

    If the index has a ``touched`` column, only pairs with at least one touched set are produced.
    """

    def join_on_member(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
        shared_columns = ["member", "crowd"]
        join_inputs = suffix_columns(df_a, "a", shared_columns), suffix_columns(
            df_b, "b", shared_columns
        )
        return tiled_join(*join_inputs, "member", "id_a")

    if ordinary:
        left, right = (df.filter(col("crowd") <= POPULAR) for df in (left, right))
    if "touched" in left.columns:
        from_untouched = join_on_member(
            left.filter("touched IS NULL"), right.filter("touched")
        )
        joined = join_on_member(left.filter("touched"), right).union(from_untouched)
    else:
        joined = join_on_member(left, right)
    return joined.filter(
        f"{order_col}_a < {order_col}_b OR ({order_col}_a = {order_col}_b AND id_a < id_b)"
    )
