"""Count the pairs that meet each similarity threshold without enumerating them all."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from corater.functions.measures import MEASURES, Cosine
from corater.operators.copies import Copies
from corater.operators.kinds import Kinds
from corater.operators.overlap import OVERLAP, find_overlapping_pairs
from corater.operators.pairs import suffix_columns, with_pair_attributes
from corater.operators.similarity import exact_join, overlap_terms
from corater.plans.branches import explode_literals, values_to_df, union
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join, top_k

# Thresholds below this prune so few pairs that counting all overlaps in the join is cheaper.
SELECTIVITY_THRESHOLD = 0.3


def sweep_thresholds(
    entries: DataFrame,
    threshold_pcts: Sequence[int] = range(10, 101, 10),
    count_sets: bool = True,
) -> DataFrame:
    """Count matching pairs (``n_pairs``) and their sets (``n_sets``) per measure and threshold.

    Only pairs of non-identical sets that share at least two members, including an ordinary one,
    are enumerated. Duplicate sets are counted from their group size, pairs with one shared member
    from that member's histogram of set sizes, and the rest by equivalence class (see ``Kinds``).
    This avoids quadratic work on groups of duplicates or when a few members occur in every set.
    """
    # Cosine is never below Jaccard, so this includes every pair that either measure counts.
    min_similarity = Cosine(min(threshold_pcts) / 100)
    duplicates = Copies.find(entries)
    deduplicated = duplicates.reduce(entries)
    if min_similarity.threshold < SELECTIVITY_THRESHOLD:
        pairs = find_overlapping_pairs(deduplicated, 2, ordinary=True)
    else:
        pairs = exact_join(deduplicated, min_similarity, min_shared=2, ordinary=True)
    pairs = materialize(with_pair_attributes(pairs, duplicates.stand_ins))
    duplicate_groups = duplicates.stand_ins.filter("copies > 1").select(
        "id", "copies", *(col("size").alias(name) for name in OVERLAP)
    )
    report = values_to_df(entries.sparkSession, "measure", MEASURES).select(
        "measure", explode_literals(threshold_pcts).alias("threshold_pct")
    )
    kinds = Kinds.find(deduplicated)
    weighted_overlaps = kinds.all_overlaps(
        pairs.withColumn("weight", expr("copies_a * copies_b"))
    )
    scores_by_metric = {
        "n_pairs": _score_overlaps(
            _compute_weighted_overlaps(
                deduplicated, weighted_overlaps, duplicate_groups, min_similarity
            ),
            "weight",
        )
    }
    if count_sets:
        max_score_by_kind = (
            _score_overlaps(kinds.pairs, "kind_a")
            .groupBy(col("kind_a").alias("kind"), "measure")
            .agg(F.max("percent").alias("percent"))
        )
        scores_by_metric["n_sets"] = (
            _score_overlaps(
                _find_best_overlaps(deduplicated, pairs, duplicate_groups),
                "id",
                "copies",
            )
            .unionByName(
                skew_join(kinds.sets, max_score_by_kind, "kind").drop("kind", "size")
            )
            .groupBy("measure", "id", col("copies").alias("weight"))
            .agg(F.max("percent").alias("percent"))
        )
    for name, scores in scores_by_metric.items():
        report = report.join(
            _sum_weights_by_threshold(scores, threshold_pcts, name),
            ["measure", "threshold_pct"],
            "left",
        )
    return report.fillna(0)


def _compute_weighted_overlaps(
    deduplicated: DataFrame,
    weighted_overlaps: DataFrame,
    duplicate_groups: DataFrame,
    min_similarity: Cosine,
) -> DataFrame:
    """Count the pairs for each ``(n_shared, size_a, size_b)`` combination as ``weight``."""
    one = lit(1).cast("long")
    # Only small sets qualify with one shared member, which bounds each member's histogram size.
    histogram = (
        deduplicated.filter(min_similarity.met(one, one, col("size")))
        .groupBy("member", "size")
        .agg(
            F.sum("copies").alias("n"), F.sum(expr("copies * copies")).alias("n_alike")
        )
    )
    single_member_overlaps = (
        suffix_columns(histogram, "a", ["member"])
        .join(suffix_columns(histogram, "b", ["member"]), "member")
        .filter("size_a <= size_b")
        .selectExpr(
            "1L AS n_shared",
            "size_a",
            "size_b",
            "if(size_a < size_b, n_a * n_b, (n_a * n_a - n_alike_a) div 2) AS weight",
        )
    )
    # The histograms count a multi-member overlap as one single-member overlap per shared member.
    overcount_correction = weighted_overlaps.selectExpr(
        "1L AS n_shared", "size_a", "size_b", "-n_shared * weight AS weight"
    )
    within_groups = duplicate_groups.selectExpr(
        *OVERLAP, "copies * (copies - 1) div 2 AS weight"
    )
    return (
        union(
            [
                single_member_overlaps,
                overcount_correction,
                weighted_overlaps.select(*OVERLAP, "weight"),
                within_groups,
            ]
        )
        .groupBy(*OVERLAP)
        .agg(F.sum("weight").alias("weight"))
    )


def _find_best_overlaps(
    deduplicated: DataFrame, pairs: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return overlap lower bounds for each representative set, including its best overlap."""
    smallest_sizes = (
        top_k(deduplicated, ["member"], ["size"], 2)
        .groupBy("member")
        .agg(
            F.min("size").alias("first"),
            F.max("size").alias("second"),
            count("*").alias("n"),
        )
        .filter("n = 2")
    )
    single_member_overlaps = (
        skew_join(deduplicated, smallest_sizes, "member")
        .groupBy("id", "copies", col("size").alias("size_a"))
        .agg(F.min(expr("if(size = first, second, first)")).alias("size_b"))
        .withColumn("n_shared", lit(1))
    )
    pair_overlaps = [
        pairs.selectExpr(f"id_{suffix} AS id", f"copies_{suffix} AS copies", *OVERLAP)
        for suffix in "ab"
    ]
    return union([duplicate_groups, single_member_overlaps, *pair_overlaps])


def _score_overlaps(overlaps: DataFrame, *columns: str) -> DataFrame:
    """Return one row per overlap and ``measure``, with the similarity as an integer ``percent``."""
    score_columns = (
        measure.percent(*overlap_terms()).alias(name)
        for name, measure in MEASURES.items()
    )
    scores = overlaps.select(*columns, *score_columns)
    return scores.unpivot(list(columns), list(MEASURES), "measure", "percent")


def _sum_weights_by_threshold(
    scores: DataFrame, threshold_pcts: Sequence[int], output_col: str
) -> DataFrame:
    """Sum ``weight`` per measure over the rows that meet each threshold."""
    return (
        scores.withColumn("threshold_pct", explode_literals(threshold_pcts))
        .filter("percent >= threshold_pct")
        .groupBy("measure", "threshold_pct")
        .agg(F.sum("weight").alias(output_col))
    )
