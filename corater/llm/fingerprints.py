"""Document fingerprinting and near-duplicate clustering by edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    levenshtein,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from corater.llm.documents import text_or_empty
from corater.llm.edit_embedding import EditEmbedding
from corater.llm.linking import cluster_linked_items, with_pair_contents
from corater.llm.workspace import workspace
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join

MAX_EDITS = 8


def fingerprint_documents(
    docs: DataFrame, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """Return ``(doc_id, n_chars, fingerprint)`` for every row, regardless of id, without a shuffle.

    Null text is treated as empty, text is never truncated, and identical texts have identical
    fingerprints. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id",
        length(text_or_empty()).cast("long").alias("n_chars"),
        embedding.fingerprint(text_or_empty()).alias("fingerprint"),
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``(doc_id, class_id, class_size)`` for every row.

    Two texts match if their fingerprints share a band and their exact Levenshtein distance is at
    most ``max_edits``. Clusters are the connected components of these matches, and ``class_id`` is
    the lowest ``doc_id`` in the cluster. There are no false positive matches, but false negatives
    become more likely as the number of edits grows relative to the text length.

    Identical texts, including duplicate rows, always share a cluster, and null text is treated as
    empty. Null ids are preserved but ignored when choosing ``class_id``. Other columns are ignored,
    and empty input produces empty output.
    """
    hashed_docs = docs.select("doc_id", text_or_empty().alias("text")).select(
        "*", length("text").alias("n_chars"), unhex(sha2("text", 256)).alias("digest")
    )
    dedup_keys = ["n_chars", "digest"]

    def is_similar_length(a: Column, b: Column) -> Column:
        return F.abs(a - b) <= max_edits

    def filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
        pairs_with_text = with_pair_contents(pairs, distinct_docs.select("id", "text"))
        return pairs_with_text.filter(levenshtein("text_a", "text_b", max_edits) >= 0)

    with workspace(docs.sparkSession) as persist_result:
        distinct_docs = materialize(
            hashed_docs.dropDuplicates(dedup_keys).select(
                *dedup_keys,
                "text",
                monotonically_increasing_id().alias("id"),
                embedding.fingerprint(col("text")).alias("fingerprint"),
            )
        )
        bucket = explode(embedding.bands(col("fingerprint"))).alias("bucket")
        bucket_entries = distinct_docs.select(
            bucket, "id", col("n_chars").alias("traits")
        )
        components = cluster_linked_items(
            bucket_entries, is_similar_length, filter_by_edit_distance
        )
        labels = distinct_docs.join(components, "id", "left").select(
            *dedup_keys, coalesce("label", "id").alias("label")
        )
        labeled_docs = materialize(
            skew_join(hashed_docs, labels, dedup_keys).select("doc_id", "label")
        )
        clusters = labeled_docs.groupBy("label").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("class_size")
        )
        return persist_result(skew_join(labeled_docs, clusters, "label").drop("label"))
