"""Jobs that find items rated by similar sets of users."""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corater.functions.measures import MEASURES, Cosine, Jaccard, Similarity
from corater.jobs.base import Outcome, finalize_output, job
from corater.operators.evaluation import pair_precision_recall
from corater.operators.hyperplanes import Beam
from corater.operators.matrix import audiences
from corater.operators.minhash import Banding, bucket_index
from corater.operators.overlap import find_overlapping_pairs, compute_set_sizes
from corater.operators.pairs import PAIR_KEY, order_pair_ids, with_pair_attributes
from corater.operators.search import similar_pairs, tune_budget
from corater.operators.similarity import exact_join, overlap_terms
from corater.plans.branches import union_with_label
from corater.plans.scratch import materialize
from corater.sources.inputs import Inputs
from corater.sources.sinks import (
    PAIR_FIELDS,
    read_scored_lines,
    write_sorted_lines,
    write_table,
)

# Search configurations tried by ``tune_search``, ordered from cheapest to most thorough.
BANDINGS_BY_MEASURE = {
    "jaccard": [
        Banding(300, 7),
        Banding(300, 5),
        Banding(60, 3),
        Banding(186, 3),
        Banding(300, 3),
    ],
    "cosine": [Beam(12, 6, 20), Beam(20, 6, 50), Beam(20, 18, 150), Beam(40, 36, 150)],
}

PairSearchFn = Callable[[DataFrame], DataFrame]


@job
def jaccard_join(
    spark: SparkSession,
    ratings: str,
    output: str,
    listed: str | None = None,
    threshold: float = 0.5,
    method: str = "minhash",
    header: str = "first",
    n_hashes: int | None = None,
    band_rows: int | None = None,
    beam: Beam = Beam(),
) -> Outcome:
    """Write item pairs whose user sets meet the Jaccard similarity threshold.

    Output lines are ``id_a, id_b, score``, sorted numerically. If ``listed`` points to a file of
    ground-truth pairs, the report includes true positives, precision and recall. ``n_hashes`` and
    ``band_rows`` configure MinHash; ``n_bits``, ``n_permutations`` and ``width`` configure the
    beam search.
    """
    search_fn = _build_pair_search(
        Jaccard(threshold), method, n_hashes, band_rows, beam
    )
    return _run_similarity_join(spark, ratings, listed, output, search_fn, header)


@job
def cosine_join(
    spark: SparkSession,
    ratings: str,
    listed: str,
    output: str,
    threshold: float = 0.5,
    method: str = "minhash",
    header: str = "token",
    n_hashes: int | None = None,
    band_rows: int | None = None,
    beam: Beam = Beam(),
) -> Outcome:
    """Write item pairs whose user sets meet the cosine similarity threshold.

    Output lines are ``id_a, id_b, score``, sorted numerically. The report includes true positives,
    precision and recall against the ground-truth pairs in ``listed``. Search options are the same
    as for ``jaccard_join``.
    """
    search_fn = _build_pair_search(Cosine(threshold), method, n_hashes, band_rows, beam)
    return _run_similarity_join(spark, ratings, listed, output, search_fn, header)


@job
def tune_search(
    spark: SparkSession,
    ratings: str,
    output: str,
    jaccard_recall: float = 0.99,
    cosine_recall: float = 0.9,
) -> Outcome:
    """Find the first search configuration that reaches the target recall for each measure.

    The resulting pairs are written as sorted lines to the ``jaccard`` and ``cosine`` subdirectories
    of ``output``. The report lists the selected settings, which the join jobs accept as options.
    """
    loader = Inputs(spark)
    recall_targets = {"jaccard": jaccard_recall, "cosine": cosine_recall}
    item_users = audiences(loader.interactions(ratings))
    trials = {}
    report = {}
    for measure, configs in BANDINGS_BY_MEASURE.items():
        similarity = MEASURES[measure]()
        trials[measure], pairs = tune_budget(
            item_users, similarity, configs, recall_targets[measure]
        )
        selected = trials[measure].filter("is_chosen").first()
        report[measure] = asdict(configs[selected.trial - 1]) | {
            "recall": selected.recall
        }
        output_dir = f"{output}/{measure}"
        finalize_output(
            _write_pairs(pairs, output_dir), output_dir, loader, report[measure]
        )
    return Outcome(union_with_label("measure", trials), report | loader.report())


@job
def ground_truth(
    spark: SparkSession,
    ratings: str,
    scores: str,
    output: str,
    measure: str = "jaccard",
    threshold: float = 0.5,
) -> Outcome:
    """Run an exact similarity join and write ``id_a,id_b`` lines and a table of scores.

    The lines use the format that the join jobs expect for ``listed``.
    """
    loader = Inputs(spark)
    item_users = audiences(loader.interactions(ratings))
    pairs = write_table(exact_join(item_users, MEASURES[measure](threshold)), scores)
    write_sorted_lines(pairs.select(*PAIR_KEY), output, separator=",")
    return finalize_output(pairs, output, loader)


@job
def export_overlaps(
    spark: SparkSession, ratings: str, output: str, min_shared: int = 2
) -> Outcome:
    """Write Jaccard scores as sorted lines for item pairs sharing at least ``min_shared`` users."""
    loader = Inputs(spark)
    item_users = audiences(loader.interactions(ratings))
    overlaps = with_pair_attributes(
        find_overlapping_pairs(item_users, min_shared), compute_set_sizes(item_users)
    )
    _write_pairs(
        order_pair_ids(overlaps.withColumn("score", Jaccard.score(*overlap_terms()))),
        output,
    )
    return finalize_output(
        read_scored_lines(spark, output, PAIR_FIELDS), output, loader
    )


@job
def build_bucket_index(
    spark: SparkSession,
    ratings: str,
    output: str,
    n_hashes: int = Banding.n_hashes,
    band_rows: int = Banding.band_rows,
) -> Outcome:
    """Write the MinHash LSH index, in which items with similar user sets tend to share a bucket."""
    loader = Inputs(spark)
    item_users = audiences(loader.interactions(ratings))
    index = bucket_index(item_users, Banding(n_hashes, band_rows))
    return finalize_output(
        write_table(index.withColumnRenamed("id", "item_id"), output), output, loader
    )


def _build_pair_search(
    similarity: Similarity,
    method: str,
    n_hashes: int | None,
    band_rows: int | None,
    beam: Beam,
) -> PairSearchFn:
    has_override = n_hashes or band_rows
    banding = has_override and Banding(
        n_hashes or Banding.n_hashes, band_rows or Banding.band_rows
    )
    return partial(
        similar_pairs, similarity=similarity, method=method, banding=banding, beam=beam
    )


def _run_similarity_join(
    spark: SparkSession,
    ratings: str,
    listed: str | None,
    output: str,
    search_fn: PairSearchFn,
    header: str,
) -> Outcome:
    loader = Inputs(spark)
    item_users = audiences(loader.interactions(ratings, header))
    pairs = _write_pairs(search_fn(item_users), output)
    if listed:
        report = pair_precision_recall(pairs, loader.pairs(listed)).first().asDict()
    else:
        report = {"n_found": pairs.count()}
    return finalize_output(
        read_scored_lines(spark, output, PAIR_FIELDS), output, loader, report
    )


def _write_pairs(pairs: DataFrame, output: str) -> DataFrame:
    materialized_pairs = materialize(pairs.select(*PAIR_FIELDS))
    write_sorted_lines(materialized_pairs, output)
    return materialized_pairs
