"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

Shingle frequencies are counted over the whole corpus, the token combinations in each set's prefix
are indexed as described in ``prefixes``, and sets that share a combination are verified. Identical
sets are deduplicated first, and ``linking`` skips pairs already known to be in the same component.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    isnull,
    least,
    size,
    struct,
)

from corater.llm.documents import row_key
from corater.llm.linking import cluster_linked_items, with_pair_contents
from corater.llm.prefixes import SETS, ShingleBlock
from corater.llm.token_counts import map_with_token_counts
from corater.llm.workspace import workspace
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def find_similarity_components(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row of ``docs``.

    Text of any length is split into words on ASCII whitespace, with A-Z lowercased. Each document
    becomes a set of ``n_words``-word shingles, identified by 64-bit hashes; shorter texts produce a
    single shingle. Sets with a Jaccard similarity greater than or equal to ``threshold`` are
    linked, and ``component_id`` is the lowest id in the connected component.

    Null or blank text has no shingles and no links. Each row counts as a document, so duplicate
    rows are linked to each other. Null ids are preserved but ignored when choosing
    ``component_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _assign_components(docs, n_words, threshold).select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep one row, with all its columns, per component from ``find_similarity_components``.

    The row with the lowest id is kept. Ties between rows with the same id and text are broken
    arbitrarily.
    """
    canonical_keys = (
        _assign_components(docs, n_words, threshold)
        .filter("key = keeper")
        .select("key")
    )
    keyed_rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    canonical_rows = keyed_rows.join(canonical_keys, "key", "semi").withColumn(
        "serial", row_number
    )
    return canonical_rows.filter("serial = 1").select("row.*")


def _assign_components(docs: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and ``size`` with its component's id and size.

    ``keeper`` is the key of the component's canonical row.
    """
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    with workspace(docs.sparkSession) as persist_result:
        block_factory = partial(ShingleBlock, n_words=n_words, threshold=ratio)
        sets = materialize(map_with_token_counts(docs, block_factory, SETS))
        representatives = materialize(
            sets.filter("digest IS NOT NULL")
            .groupBy("size", "digest")
            .agg(F.min("id").alias("id"))
        )
        distinct_sets = sets.filter("digest IS NOT NULL").join(
            representatives, "id", "semi"
        )
        groups = cluster_linked_items(
            _build_prefix_index(distinct_sets, ratio),
            partial(_can_meet_threshold, ratio),
            partial(_links, distinct_sets, ratio),
        )
        labels = representatives.join(groups, "id", "left").select(
            "size", "digest", coalesce("label", "id").alias("label")
        )
        labelled_docs = skew_join(sets, labels, ["size", "digest"], "left").select(
            "key", "doc_id", "size", coalesce("label", "id").alias("label")
        )
        components = labelled_docs.groupBy("label").agg(
            F.min("doc_id").alias("component_id"),
            count("*").alias("component_size"),
            F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias("keeper"),
        )
        return persist_result(skew_join(labelled_docs, components, "label"))


def _build_prefix_index(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Materialize the index, pruning entries that cannot match even their bucket's smallest set."""
    entries = sets.select(
        "id",
        "size",
        (col("size") - size("shared")).alias("own"),
        inline(arrays_zip("buckets", "reaches")).alias("bucket", "reach"),
    )
    bucket_stats = (
        entries.groupBy("bucket")
        .agg(F.min("size").alias("smallest"), count("*").alias("n"))
        .filter("n > 1")
    )
    return materialize(
        skew_join(entries, bucket_stats, "bucket").filter(
            _meets_jaccard_threshold(ratio, col("reach"), col("size"), col("smallest"))
        )
        # The set with the fewest unshared tokens is closest to the others, so use it as the pivot.
        .select("bucket", "id", struct("own", "size", "reach").alias("traits"))
    )


def _can_meet_threshold(ratio: Fraction, a: Column, b: Column) -> Column:
    return _meets_jaccard_threshold(
        ratio, least(a["reach"], b["reach"]), a["size"], b["size"]
    )


def _links(sets: DataFrame, ratio: Fraction, pairs: DataFrame) -> DataFrame:
    overlap = size(array_intersect("shared_a", "shared_b")).cast("long")
    return with_pair_contents(pairs, sets.select("id", "size", "shared")).filter(
        _meets_jaccard_threshold(ratio, overlap, col("size_a"), col("size_b"))
    )


def _meets_jaccard_threshold(
    ratio: Fraction, overlap: Column, size_a: Column, size_b: Column
) -> Column:
    return (
        overlap * (ratio.numerator + ratio.denominator)
        >= (size_a + size_b) * ratio.numerator
    )
