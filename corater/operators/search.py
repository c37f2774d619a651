"""Similarity search dispatch by method name, with budget tuning and recall evaluation."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from corater.functions.measures import MEASURES, Cosine, Jaccard, Similarity
from corater.operators.copies import Copies, total_weight
from corater.operators.evaluation import with_precision_recall
from corater.operators.hyperplanes import Beam, beam_join, filter_within_beam
from corater.operators.kinds import Kinds
from corater.operators.minhash import Banding, minhash_join, with_signature_agreement
from corater.operators.overlap import SIZES, find_popular_entries
from corater.operators.pairs import PAIR_KEY, suffix_columns
from corater.operators.similarity import exact_join, overlap_terms
from corater.plans.branches import run_concurrently, union_with_label
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join

METHODS = ("minhash", "beam", "exact")
# Maximum signature length when the banding is chosen automatically.
MAX_HASHES = 2_000
TRIAL_SCHEMA = "trial int, budget array<int>, n_truth long, n_found long, recall double, is_chosen boolean"


def similar_pairs(
    entries: DataFrame,
    similarity: Similarity,
    method: str = "minhash",
    banding: Banding | None = None,
    min_shared: int = 1,
    beam: Beam = Beam(),
) -> DataFrame:
    """Return ``(id_a, id_b, n_shared, score)`` for pairs meeting ``similarity``, scored exactly.

    ``exact`` finds every pair. ``minhash`` finds each with probability at least 99% at any input
    size, unless given a weaker ``banding``; it also supports cosine, since a cosine of t between
    binary vectors implies a Jaccard similarity of at least t squared. ``beam`` uses a fixed budget
    per set, so its recall drops as the number of sets grows.
    """
    if method == "exact":
        return exact_join(entries, similarity, min_shared)
    if method == "beam":
        return beam_join(entries, similarity, beam).filter(
            col("n_shared") >= min_shared
        )
    if method == "minhash":
        return minhash_join(
            entries, similarity, banding or choose_banding(similarity), min_shared
        )
    raise ValueError(f"a method is one of {METHODS}, not {method!r}")


def choose_banding(similarity: Similarity) -> Banding:
    """Choose 100 three-row bands for a Jaccard threshold of at least 0.5, else two-row bands."""
    if similarity.lowest_jaccard >= Jaccard.threshold:
        return Banding()
    banding = Banding.for_recall(similarity, recall=0.99, band_rows=2)
    if banding.n_hashes > MAX_HASHES:
        raise ValueError(
            f"a threshold of {similarity.threshold} would take {banding.n_hashes} hashes for each"
            " set; use --method exact, or choose a budget with --n-hashes"
        )
    return banding


def tune_budget(
    entries: DataFrame,
    similarity: Similarity,
    budgets: Sequence[Banding] | Sequence[Beam],
    target_recall: float,
) -> tuple[DataFrame, DataFrame]:
    """Return one ``TRIAL_SCHEMA`` row per budget, and the pairs found by the chosen budget.

    Chooses the first budget that reaches ``target_recall``, or else the first with the most pairs.
    Only ground-truth pairs are tested, so no budget's full candidate set is generated.
    """
    spark = entries.sparkSession
    ground_truth = materialize(exact_join(entries, similarity))
    if isinstance(budgets[0], Banding):
        signature_length = max(banding.n_hashes for banding in budgets)
        agreements = materialize(
            with_signature_agreement(ground_truth, entries, signature_length)
        )
        pairs_by_budget = {
            banding: agreements.filter(banding.meets(col("agreement")))
            for banding in budgets
        }
    else:
        # Co-locate each set's entries so that its many sums are aggregated before the shuffle.
        entries = materialize(entries.hint("rebalance", "id"))
        pairs_by_budget = run_concurrently(
            spark,
            lambda beam: materialize(filter_within_beam(ground_truth, entries, beam)),
            budgets,
        )
    n_truth = ground_truth.count()
    counts = {budget: pairs.count() for budget, pairs in pairs_by_budget.items()}
    recalls = {budget: count / n_truth for budget, count in counts.items() if n_truth}
    qualifying_budgets = (
        budget for budget, recall in recalls.items() if recall >= target_recall
    )
    chosen_budget = next(qualifying_budgets, max(counts, key=counts.get))
    trials = [
        (
            trial,
            astuple(budget),
            n_truth,
            counts[budget],
            recalls.get(budget),
            budget == chosen_budget,
        )
        for trial, budget in enumerate(counts, 1)
    ]
    return spark.createDataFrame(trials, TRIAL_SCHEMA), pairs_by_budget[
        chosen_budget
    ].select(ground_truth.columns)


def audit_recall(entries: DataFrame) -> DataFrame:
    """Compute the precision and recall of the MinHash search for each measure.

    The ground truth comes from a direct count of shared members, independent of the search's filters
    and verification. Duplicate sets have equal signatures, so both the count and the search run on
    deduplicated sets, weighted by group size.
    """
    duplicates = Copies.find(entries)
    deduplicated = duplicates.reduce(entries)
    kinds = Kinds.find(deduplicated, min_shared=1)
    candidate_overlaps = _candidate_overlaps(deduplicated, kinds)

    def evaluate_measure(measure: str) -> DataFrame:
        is_similar = MEASURES[measure]().met(*overlap_terms())
        n_similar = (
            kinds.all_overlaps(candidate_overlaps)
            .agg(total_weight(is_similar))
            .first()[0]
        )
        found_pairs = materialize(
            similar_pairs(deduplicated, MEASURES[measure]()).select(*PAIR_KEY)
        )
        known_overlaps = candidate_overlaps.unionByName(
            kinds.popular_overlaps(found_pairs), allowMissingColumns=True
        )
        true_pairs = (
            known_overlaps.filter(is_similar)
            .select(*PAIR_KEY, lit(True).alias("right"))
            .distinct()
        )
        labelled_pairs = found_pairs.join(true_pairs, PAIR_KEY, "left").withColumn(
            "equal", lit(False)
        )
        return duplicates.weigh(labelled_pairs, right=True, equal=True).agg(
            (n_similar + total_weight(col("equal"))).alias("n_truth"),
            total_weight(lit(True)).alias("n_found"),
            total_weight(col("right")).alias("tp"),
        )

    counts_by_measure = run_concurrently(
        entries.sparkSession, evaluate_measure, MEASURES
    )
    return with_precision_recall(
        union_with_label("measure", counts_by_measure), "tp", "n_found", "n_truth"
    )


def _candidate_overlaps(deduplicated: DataFrame, kinds: Kinds) -> DataFrame:
    """Compute the overlap and ``weight`` of candidate pairs that share a non-popular member.

    Most pairs share a single member by chance. Set sizes are carried through the join to prune those
    right after counting. Cosine is never below Jaccard, so its filter is safe for both measures.
    """
    popular_entries = find_popular_entries(deduplicated)
    sizes = [col(name) for name in SIZES]
    ordinary_entries = skew_join(
        deduplicated, popular_entries.select("member").distinct(), "member", "left_anti"
    )
    popular_counts = popular_entries.groupBy("id").agg(F.count("*").alias("n_popular"))
    ordinary_entries = skew_join(ordinary_entries, popular_counts, "id", "left").fillna(
        0, ["n_popular"]
    )
    group_exprs = [
        "copies_a * copies_b AS weight",
        "least(n_popular_a, n_popular_b) AS n_popular",
    ]
    ordinary_overlaps = materialize(
        suffix_columns(ordinary_entries, "a", ["member"])
        .join(suffix_columns(ordinary_entries, "b", ["member"]), "member")
        .filter(
            (col("id_a") < col("id_b")) & Cosine().within_reach(least(*sizes), *sizes)
        )
        .groupBy(*PAIR_KEY, *SIZES, *map(expr, group_exprs))
        .agg(F.count("*").alias("n_ordinary"))
        .filter(Cosine().within_reach(col("n_ordinary") + col("n_popular"), *sizes))
    )
    popular_overlaps = kinds.popular_overlaps(
        ordinary_overlaps.select(*PAIR_KEY)
    ).select(*PAIR_KEY, "n_shared")
    total_expr = "n_ordinary + zeroifnull(n_shared) AS n_shared"
    overlaps = ordinary_overlaps.join(popular_overlaps, PAIR_KEY, "left").selectExpr(
        *PAIR_KEY, total_expr, *SIZES, "weight"
    )
    return materialize(overlaps)
