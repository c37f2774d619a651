"""Group sets into equivalence classes (*kinds*) by their size and the popular members they contain.

If two or three members occur in nearly every set, almost all pairs overlap. However, two sets that
share only popular members have the same overlap as their kinds, and there are few kinds. Operators
with a small result therefore enumerate only the pairs that share a non-popular member, and
aggregate all other pairs by kind.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from corater.operators.copies import FINGERPRINT_COLUMNS, set_hashes
from corater.operators.overlap import (
    OVERLAP,
    find_overlapping_pairs,
    find_popular_entries,
)
from corater.operators.pairs import PAIR_KEY, symmetrize_pairs, with_pair_attributes
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join


@dataclass(frozen=True)
class Kinds:
    """The mapping from sets to kinds, and the overlaps between kinds.

    ``sets`` has ``(id, size, copies, kind)``, where a kind is identified by its lowest set id.

    ``pairs`` has every pair of kinds that shares enough popular members, in both orders and
    including self-pairs: ``kind_a``, ``kind_b``, their overlap, and ``weight``. The weight counts
    the pairs of original sets that have different representatives; it is 0 in the reverse order.
    """

    sets: DataFrame
    pairs: DataFrame

    @classmethod
    def find(cls, deduplicated: DataFrame, min_shared: int = 2) -> "Kinds":
        """Classify the sets from ``Copies.reduce`` with at least ``min_shared`` popular members."""
        popular = find_popular_entries(deduplicated)
        materialize_fn = (lambda df: df.limit(0)) if popular.isEmpty() else materialize
        fingerprints = (
            popular.groupBy("id", "size", "copies")
            .agg(count("*").alias("n_shared"), *set_hashes("member"))
            .filter(col("n_shared") >= min_shared)
        )
        kinds = materialize_fn(
            fingerprints.groupBy(*FINGERPRINT_COLUMNS, "n_shared").agg(
                F.min("id").alias("kind"),
                F.sum("copies").alias("n"),
                F.sum(expr("copies * copies")).alias("n_alike"),
            )
        )
        sets = skew_join(fingerprints, kinds, FINGERPRINT_COLUMNS).select(
            "id", "size", "copies", "kind"
        )
        kind_stats = kinds.selectExpr("kind AS id", "size", "n", "n_alike")
        cross_pairs = find_overlapping_pairs(
            materialize_fn(skew_join(popular, kind_stats, "id", "semi")), min_shared
        )
        self_pairs = kinds.select("kind", "kind", "n_shared")
        overlaps = (
            symmetrize_pairs(cross_pairs, "n_shared")
            .union(self_pairs)
            .toDF(*PAIR_KEY, "n_shared")
        )
        pairs = with_pair_attributes(overlaps, kind_stats).selectExpr(
            "id_a AS kind_a",
            "id_b AS kind_b",
            *OVERLAP,
            "CASE WHEN id_a < id_b THEN n_a * n_b WHEN id_a > id_b THEN 0"
            " ELSE (n_a * n_a - n_alike_a) div 2 END AS weight",
        )
        return cls(materialize_fn(sets), materialize_fn(pairs))

    def popular_overlaps(self, pairs: DataFrame) -> DataFrame:
        """Return the representative pairs whose kinds overlap, with the kind-level overlap."""
        pairs_with_kinds = with_pair_attributes(
            pairs.drop(*OVERLAP), self.sets.select("id", "kind")
        )
        return skew_join(
            pairs_with_kinds, self.pairs.drop("weight"), ["kind_a", "kind_b"]
        )

    def all_overlaps(self, explicit_pairs: DataFrame) -> DataFrame:
        """Return overlap rows whose ``weight`` sums to the total number of pairs per overlap.

        ``explicit_pairs`` has the exact overlap and weight of the pairs that share a non-popular
        member. The kind-level counts include them too, so negative weights cancel the double count.
        """
        corrections = self.popular_overlaps(explicit_pairs).withColumn(
            "weight", -col("weight")
        )
        pair_rows, kind_rows, correction_rows = (
            df.select(*OVERLAP, "weight")
            for df in (explicit_pairs, self.pairs, corrections)
        )
        return pair_rows.union(kind_rows).union(correction_rows)
