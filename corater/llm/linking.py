"""Clustering of linked items that share a bucket, without enumerating all candidate pairs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, max_by, struct

from corater.operators.components import connected_components
from corater.operators.pairs import (
    suffix_columns,
    symmetrize_pairs,
    with_pair_attributes,
)
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join, tiled_join

# Run another pivot iteration while there are more than PAIRS_PER_ENTRY unresolved pairs per entry,
# provided the last iteration reduced the pair count to at most PROGRESS times its previous value.
PAIRS_PER_ENTRY = 32
PROGRESS = 0.75

CompatibilityFn = Callable[[Column, Column], Column]
VerifyFn = Callable[[DataFrame], DataFrame]


def cluster_linked_items(
    entries: DataFrame, is_compatible: CompatibilityFn, verify: VerifyFn
) -> DataFrame:
    """Return ``(id, label)`` for every linked item, with one label per connected component.

    ``entries`` holds materialized ``(bucket, id, traits)`` rows, where ``bucket`` and ``id`` are
    integers. Two items are linked if their traits satisfy ``is_compatible`` in a shared bucket and
    ``verify`` returns their ``(id_a, id_b)`` row.

    The entry with the lowest traits is its bucket's pivot: it is compared with all other entries
    and then removed. This clusters near-duplicates with one comparison per member. A final pass
    compares every remaining cross-group pair, so the result is exact.
    """
    groups = _merge_groups(
        None,
        verify(
            _distinct_compatible_pairs(_generate_pivot_pairs(entries), is_compatible)
        ),
    )
    entries, n_pairs, n_entries = _get_unresolved_entries(entries, groups)
    prev_n_pairs = float("inf")
    while PAIRS_PER_ENTRY * n_entries < n_pairs <= PROGRESS * prev_n_pairs:
        entries = materialize(entries)
        prev_n_pairs = n_pairs
        groups = _merge_groups(
            groups,
            verify(
                _distinct_compatible_pairs(
                    _generate_pivot_pairs(entries), is_compatible
                )
            ),
        )
        entries, n_pairs, n_entries = _get_unresolved_entries(entries, groups)
    if not n_pairs:
        return groups
    return _merge_groups(
        groups,
        verify(
            _distinct_compatible_pairs(
                _generate_cross_group_pairs(entries), is_compatible
            )
        ),
    )


def with_pair_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join large ``contents``, keyed by ``id``, to both sides of each pair as ``*_a`` and ``*_b``.

    A pivot appears in one pair per group member, which skews the join. The pair rows are too small
    for adaptive query execution to split, so they are distributed across tiles, with the pivot's
    content replicated to each tile.
    """
    pairs = materialize(pairs)
    pair_counts = symmetrize_pairs(pairs).groupBy("id").agg(count("*").alias("crowd"))
    paired_contents = materialize(contents.join(pair_counts, "id"))
    enriched_pairs = with_pair_attributes(pairs, paired_contents.select("id", "crowd"))
    for side, other_side in ("ab", "ba"):
        left_df = enriched_pairs.withColumnRenamed(f"crowd_{side}", "crowd")
        enriched_pairs = tiled_join(
            left_df,
            suffix_columns(paired_contents, side, ["crowd"]),
            f"id_{side}",
            f"id_{other_side}",
        )
    return enriched_pairs


def _generate_pivot_pairs(entries: DataFrame) -> DataFrame:
    label = col("label" if "label" in entries.columns else "id").alias("label")
    members = entries.select("bucket", struct("traits", "id", label).alias("b"))
    pivots = members.groupBy("bucket").agg(F.min("b").alias("a"))
    return skew_join(members, pivots, "bucket")


def _generate_cross_group_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry outside its bucket's largest group with every entry in that bucket."""
    entry = struct("traits", "id", "label")
    minority_members = entries.filter("label != largest").select(
        "bucket", "crowd", entry.alias("a"), "id"
    )
    members = entries.select("bucket", "crowd", entry.alias("b"))
    return tiled_join(minority_members, members, "bucket", "id")


def _distinct_compatible_pairs(
    pairs: DataFrame, is_compatible: CompatibilityFn
) -> DataFrame:
    """Return the distinct id pairs of compatible entries ``a`` and ``b`` in different groups."""
    return (
        pairs.filter("a.label != b.label")
        .filter(is_compatible(col("a.traits"), col("b.traits")))
        .select(
            least("a.id", "b.id").alias("id_a"), greatest("a.id", "b.id").alias("id_b")
        )
        .distinct()
    )


def _merge_groups(groups: DataFrame | None, edges: DataFrame) -> DataFrame:
    edges = materialize(edges.select("id_a", "id_b"))
    if groups is None:
        return materialize(connected_components(edges))
    if edges.isEmpty():
        return groups
    return materialize(connected_components(edges.union(groups.select("id", "label"))))


def _get_unresolved_entries(
    entries: DataFrame, groups: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return the non-pivot entries of multi-group buckets, plus those buckets' pair and entry counts."""
    labelled_entries = skew_join(
        entries.select("bucket", "id", "traits"), groups, "id", "left"
    )
    labelled_entries = labelled_entries.withColumn("label", coalesce("label", "id"))
    bucket_stats = materialize(
        labelled_entries.groupBy("bucket", "label")
        .agg(count("*").alias("n"), F.min(struct("traits", "id")).alias("pivot"))
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("crowd"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
            max_by("label", "n").alias("largest"),
            F.min("pivot")["id"].alias("pivot"),
        )
        .filter("outsiders > 0 AND crowd > 2")
    )
    pairs_per_bucket = col("outsiders").cast("double") * col("crowd")
    n_pairs, n_entries = bucket_stats.agg(
        F.sum(pairs_per_bucket), F.sum("crowd")
    ).first()
    unresolved_entries = skew_join(labelled_entries, bucket_stats, "bucket").filter(
        "id != pivot"
    )
    return unresolved_entries, n_pairs or 0, n_entries or 0
