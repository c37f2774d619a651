"""Exact deduplication of sets.

A large group of duplicates produces quadratically many equivalent pairs. Operators with smaller
output process a few representatives per group and propagate the results to the other sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from corater.operators.pairs import (
    PAIR_KEY,
    suffix_columns,
    order_pair_ids,
    with_pair_attributes,
)
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join, tiled_join, top_k

# Two sets are treated as equal if their sizes and two independent 64-bit hashes match.
FINGERPRINT_COLUMNS = ["size", "hash0", "hash1"]


@dataclass(frozen=True)
class Copies:
    """Groups of duplicate sets and their representatives.

    ``sets`` has one ``(id, size, copies, stand_in)`` row per set, where ``copies`` is the size of
    its duplicate group and ``stand_in`` is the id of its representative.
    """

    sets: DataFrame

    @classmethod
    def find(cls, entries: DataFrame, keep: int = 1) -> "Copies":
        """Group duplicate sets, using the ``keep`` lowest ids of each group as representatives.

        The remaining sets map to the representative with the highest id.
        """
        sets = entries.groupBy("id").agg(
            count("*").alias("size"), *set_hashes("member")
        )
        groups = sets.groupBy(*FINGERPRINT_COLUMNS).agg(
            count("*").alias("copies"), F.min("id").alias("last_kept")
        )
        if keep > 1:
            last_kept = top_k(sets, FINGERPRINT_COLUMNS, ["id"], keep).filter(
                col("place") == keep
            )
            last_kept = last_kept.select(
                *FINGERPRINT_COLUMNS, col("id").alias("last_kept")
            )
            groups = groups.drop("last_kept").join(
                last_kept, FINGERPRINT_COLUMNS, "left"
            )
        assignments = skew_join(
            sets, groups.filter("copies > 1"), FINGERPRINT_COLUMNS, "left"
        ).select(
            "id",
            "size",
            coalesce("copies", lit(1)).alias("copies"),
            least("id", "last_kept").alias("stand_in"),
        )
        return cls(materialize(assignments))

    @property
    def stand_ins(self) -> DataFrame:
        """The representative sets, as ``(id, size, copies)``."""
        return self.sets.filter("id = stand_in").drop("stand_in")

    def reduce(self, entries: DataFrame) -> DataFrame:
        """Materialize the representatives' entries, each with its set's ``size`` and ``copies``."""
        return materialize(
            skew_join(entries.select("id", "member"), self.stand_ins, "id")
        )

    def weigh(self, pairs: DataFrame, **duplicate_values: object) -> DataFrame:
        """Add a ``weight`` to each pair of representatives: the number of pairs it represents.

        Also adds one row for the pairs within each duplicate group. ``duplicate_values`` maps each
        column to keep to its value for a pair of duplicates.
        """
        weight = expr("copies_a * copies_b AS weight")
        between_groups = with_pair_attributes(pairs, self.stand_ins).select(
            weight, *duplicate_values
        )
        within_groups = self.stand_ins.filter("copies > 1").select(
            expr("copies * (copies - 1) div 2"), *map(lit, duplicate_values.values())
        )
        return between_groups.union(within_groups)

    def expand(self, pairs: DataFrame) -> DataFrame:
        """Expand pairs of representatives into all pairs of the sets they represent.

        A representative paired with itself expands to the pairs within its group.
        """
        value_columns = [name for name in pairs.columns if name not in PAIR_KEY]
        groups = self.sets.select("id", "stand_in", col("copies").alias("crowd"))
        expanded = pairs.withColumnsRenamed(
            {"id_a": "stand_in_a", "id_b": "stand_in_b"}
        )
        group_sizes = self.stand_ins.selectExpr("id AS stand_in_b", "copies AS crowd")
        expanded = skew_join(expanded, group_sizes, "stand_in_b")
        expanded = skew_join(
            expanded, suffix_columns(groups.drop("crowd"), "a"), "stand_in_a"
        )
        expanded = tiled_join(
            expanded, suffix_columns(groups, "b", ["crowd"]), "stand_in_b", "id_a"
        )
        unique_pairs = expanded.filter("stand_in_a != stand_in_b OR id_a < id_b")
        return order_pair_ids(unique_pairs).select(*PAIR_KEY, *value_columns)


def set_hashes(*columns: str) -> list[Column]:
    """Return aggregates for two order-independent hashes of a set of distinct rows."""
    return [
        bit_xor(xxhash64(lit(seed), *columns)).alias(f"hash{seed}") for seed in (0, 1)
    ]


def total_weight(condition: Column) -> Column:
    """Return an aggregate that sums the ``weight`` of the pairs matching ``condition``."""
    return zeroifnull(F.sum(when(condition, col("weight"))))
