"""Cluster sets by the connected components of their similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from corater.functions.measures import Similarity
from corater.operators.copies import Copies
from corater.operators.kinds import Kinds
from corater.operators.pairs import (
    PAIR_KEY,
    symmetrize_pairs,
    canonicalize_pairs,
    with_pair_attributes,
)
from corater.operators.similarity import exact_join, overlap_terms
from corater.plans.branches import union
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join

PASSES_PER_ORDER = 4


def cluster_similar_sets(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(id, group_id, group_size)`` per set; ``group_id`` is the lowest id in its cluster.

    Connectivity needs far fewer edges than there are similar pairs. Duplicates inherit the cluster
    of their representative. Two sets that meet the threshold on a single shared member also both
    match the smallest set containing that member, so a star centred on it replaces all their
    pairwise edges. The sets of two similar kinds (see ``Kinds``) are connected in the same way.
    """
    duplicates = Copies.find(entries)
    deduplicated = duplicates.reduce(entries)
    one = lit(1).cast("long")
    small_set_entries = deduplicated.filter(similarity.met(one, one, col("size")))
    hubs = small_set_entries.groupBy("member").agg(
        F.min(struct("size", "id")).alias("hub")
    )
    star_edges = (
        skew_join(small_set_entries, hubs, "member")
        .filter(similarity.met(one, col("size"), col("hub.size")))
        .selectExpr("id AS id_a", "hub.id AS id_b")
    )
    kinds = Kinds.find(deduplicated)
    kind_edges = kinds.pairs.filter(similarity.met(*overlap_terms()))
    kind_edges = kind_edges.selectExpr("kind_a AS id_a", "kind_b AS id_b")
    membership_edges = skew_join(
        kinds.sets.select("kind", "id").toDF(*PAIR_KEY), kind_edges, "id_a", "left_semi"
    )
    similar_pairs = exact_join(deduplicated, similarity, min_shared=2, ordinary=True)
    edges = union(
        [similar_pairs.select(*PAIR_KEY), star_edges, kind_edges, membership_edges]
    )
    components = connected_components(edges).withColumnRenamed("id", "stand_in")
    labelled = materialize(
        skew_join(duplicates.sets, components, "stand_in", "left").select(
            "id", coalesce("label", "stand_in").alias("label")
        )
    )
    clusters = labelled.groupBy("label").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(labelled, clusters, "label").drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, label)`` for every edge endpoint, labelled with one id from its component.

    Each iteration orders the nodes by a hash and relabels every node with the minimum among itself
    and its neighbours. A new ordering contracts any graph, including long chains, by an expected
    constant factor, so the number of iterations is logarithmic (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Reusing an ordering for a few iterations
    also fully contracts star graphs.
    """
    edges = materialize(edges)
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        mapping = materialize(
            _label_by_min_neighbour(edges, seed=len(label_mappings) // PASSES_PER_ORDER)
        )
        label_mappings.append(mapping)
        relabelled = with_pair_attributes(edges, mapping).selectExpr(
            "label_a AS id_a", "label_b AS id_b"
        )
        edges = materialize(canonicalize_pairs(relabelled).select(*PAIR_KEY))
    labels = label_mappings.pop()
    for previous_mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("id AS label", "label AS final")
        labels = skew_join(previous_mapping, final_labels, "label", "left").select(
            "id", coalesce("final", "label").alias("label")
        )
    return labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = symmetrize_pairs(edges).select(
        "id", explode(array("id", "member")).alias("node")
    )
    min_node = min_by("node", xxhash64(lit(seed), "node"))
    return neighbours.groupBy("id").agg(min_node.alias("label"))
