"""Random hyperplane signatures and the beam search built on them.

Two vectors fall on different sides of a random hyperplane with a probability proportional to their
angle (Charikar, 2002). Sorting the signatures under several bit permutations brings similar sets
near each other, and each set is compared with a fixed number of neighbours (Ravichandran, Pantel
and Hovy, 2005). The work per set is constant, so recall falls as the number of sets grows.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from corater.functions.bitmaps import BITMAP_COLUMNS
from corater.functions.linear import flatten_list_array
from corater.functions.measures import Cosine, Similarity
from corater.operators.overlap import SIZES, summary_aggregates
from corater.operators.pairs import PAIR_KEY, swap_ends_if, with_pair_attributes
from corater.operators.similarity import verify_candidates
from corater.plans.numbering import with_position
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join

SEED = 1
BEAMS_PER_BLOCK = 20
# A set of at most this size can take its members along into its blocks.
CARRIED = 1_000
PAIR_SCHEMA = "id_a long, id_b long, size_a long, size_b long"


@dataclass(frozen=True)
class Beam:
    """The search budget: sets fewer than ``width`` places apart in some order are candidates."""

    n_bits: int = 20
    n_permutations: int = 18
    width: int = 150

    def __post_init__(self) -> None:
        if self.n_permutations < 1 or self.width < 2:
            raise ValueError(f"a beam needs an order and room for two sets: {self}")

    def permutations(self, seed: int = SEED) -> list[list[int]]:
        """For each order, the place that every bit moves to."""
        draw = random.Random(seed)
        return [
            draw.sample(range(self.n_bits), self.n_bits)
            for _ in range(self.n_permutations)
        ]


def compute_signatures(
    entries: DataFrame, n_bits: int = Beam.n_bits, seed: int = SEED
) -> DataFrame:
    """Each set's ``size``, bitmap words and ``bits``, one for its side of each hyperplane."""
    if not 1 <= n_bits <= 62:
        raise ValueError(f"a signature has from 1 to 62 bits, not {n_bits}")
    sides = (
        f"if(sum({_hyperplane_component_sql(seed, n)}) > 0, {1 << n}L, 0L)"
        for n in range(n_bits)
    )
    return entries.groupBy("id").agg(
        *summary_aggregates(), expr(" + ".join(sides)).alias("bits")
    )


def generate_beam_candidates(
    entries: DataFrame,
    similarity: Similarity | None = None,
    beam: Beam = Beam(),
    counted: bool = False,
) -> DataFrame:
    """The distinct pairs, with their sizes, that lie within one beam.

    Given a ``similarity``, pairs that sizes and bitmaps already rule out are never shuffled.
    Each order is numbered across the cluster and cut into overlapping blocks of a fixed length,
    however many sets have equal bits, and the beam slides along each block.

    Without one there are thousands of pairs for each set, and none is shuffled or stored: a set
    brings its places in all orders, and a pair is listed only in the first order that has it. If
    ``counted``, those pairs also get ``n_shared``, which is null where a set is too long to carry.
    """
    if similarity is None:
        placed = _compute_sort_positions(entries, beam)
        return (
            _scan_beam_pairs_with_overlap(placed, entries, beam)
            if counted
            else _scan_beam_pairs(placed, beam)
        )
    described = struct("position", "is_own", "id", "size", *BITMAP_COLUMNS)
    blocks = (
        _assign_blocks(
            with_position(_permute_signatures(entries, beam), ["order", "key", "id"]),
            beam,
        )
        .groupBy("order", "block")
        .agg(sort_array(collect_list(described)).alias("sets"))
    )
    # Cosine is never below Jaccard, so its test admits every pair that either measure accepts.
    pairs = _generate_sliding_window_pairs(blocks, beam.width, similarity.threshold)
    return materialize(swap_ends_if(pairs, "id_b < id_a", ["id", "size"]).distinct())


def beam_join(
    entries: DataFrame, similarity: Similarity = Cosine(), beam: Beam = Beam()
) -> DataFrame:
    """``(id_a, id_b, n_shared, score)`` for the qualifying pairs within the budget."""
    return verify_candidates(
        generate_beam_candidates(entries, similarity, beam), entries, similarity
    )


def filter_within_beam(pairs: DataFrame, entries: DataFrame, beam: Beam) -> DataFrame:
    """Those of the ``pairs`` that are among the ``beam_candidates``, without listing the others."""
    numbered = with_position(
        _permute_signatures(entries, beam).drop("size", *BITMAP_COLUMNS),
        ["order", "key", "id"],
    )
    places = numbered.groupBy("id").agg(
        sort_array(collect_list("position")).alias("places")
    )
    distances = zip_with("places_a", "places_b", lambda a, b: F.abs(a - b))
    return (
        with_pair_attributes(pairs, places)
        .filter(array_min(distances) < beam.width)
        .select(pairs.columns)
    )


def _permute_signatures(entries: DataFrame, beam: Beam) -> DataFrame:
    """Every set once for each ``order``, with its permuted bits as ``key``."""
    table = ", ".join(
        f"array({', '.join(map(str, places))})" for places in beam.permutations()
    )
    moved = (
        f"shiftleft(shiftright(bits, {n}) & 1, places[{n}])" for n in range(beam.n_bits)
    )
    return (
        materialize(compute_signatures(entries, beam.n_bits))
        .selectExpr("*", f"posexplode(array({table})) AS (order, places)")
        .withColumn("key", expr(" | ".join(moved)))
        .drop("bits", "places")
    )


def _compute_sort_positions(entries: DataFrame, beam: Beam) -> DataFrame:
    """Every set's ``size`` and its ``places``, one for each order."""
    numbered = with_position(
        _permute_signatures(entries, beam).drop(*BITMAP_COLUMNS), ["order", "key", "id"]
    )
    places = sort_array(collect_list("position")).alias("places")
    return numbered.groupBy(col("id").cast("long").alias("id"), "size").agg(places)


def _assign_blocks(numbered: DataFrame, beam: Beam) -> DataFrame:
    """Each row in the ``block`` that ``is_own``, and in the one before if its beams reach there."""
    length = BEAMS_PER_BLOCK * beam.width
    homes = (
        f"sequence((position - {beam.width - 1}) div {length}, position div {length})"
    )
    rows = numbered.withColumn("block", explode(expr(homes)))
    return rows.withColumn("is_own", expr(f"position div {length} = block"))


def _scan_beam_pairs(placed: DataFrame, beam: Beam) -> DataFrame:
    """Every pair of ``placed`` sets within one beam, once, with its sizes."""

    def pair_up(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        return _select_masked_pairs(block, _new_pair_mask(block, beam.width))

    return _group_by_block(placed, beam).applyInArrow(pair_up, PAIR_SCHEMA)


def _scan_beam_pairs_with_overlap(
    placed: DataFrame, entries: DataFrame, beam: Beam
) -> DataFrame:
    """The pairs of ``_sweep``, with ``n_shared`` if both sets carry their members."""
    limit, placed = CARRIED, materialize(placed)

    def both_carry(block: pa.Table) -> np.ndarray:
        carries = block["size"].to_numpy() <= limit
        return _lookahead_windows(carries, beam.width) & carries[:, None]

    def count_short(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        chosen = _new_pair_mask(block, beam.width) & both_carry(block)
        n_shared = pa.array(_overlaps(block, beam.width)[chosen])
        return _select_masked_pairs(block, chosen).append_column("n_shared", n_shared)

    def list_long(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        return _select_masked_pairs(
            block, _new_pair_mask(block, beam.width) & ~both_carry(block)
        )

    long_sets = materialize(placed.filter(col("size") > limit).select("id"))
    short = skew_join(entries, long_sets, "id", "left_anti")
    members = short.groupBy("id").agg(collect_list("member").alias("members"))
    blocks = _group_by_block(placed.join(members, "id", "left"), beam)
    counted = blocks.applyInArrow(count_short, f"{PAIR_SCHEMA}, n_shared long")
    # Known never to be null, these rows are not computed by a search for the uncounted pairs.
    counted = counted.withColumn("n_shared", coalesce("n_shared", lit(0)))
    if long_sets.isEmpty():
        return counted
    uncounted = materialize(
        _group_by_block(placed, beam).applyInArrow(list_long, PAIR_SCHEMA)
    )
    return counted.unionByName(uncounted, allowMissingColumns=True)


def _overlaps(block: pa.Table, width: int) -> np.ndarray:
    """How many ``members`` each set of a sorted block shares with each that follows in its beam."""
    lists = block["members"].combine_chunks()
    owners = np.repeat(
        np.arange(len(block)), lists.value_lengths().fill_null(0).to_numpy()
    )
    members = lists.flatten().to_numpy()
    order = np.argsort(members, kind="stable")
    members, owners = members[order], owners[order]
    counts = np.zeros((len(block), width - 1), dtype=np.int64)
    rows = np.arange(len(members))
    for step in range(1, width):
        rows = rows[rows + step < len(members)]
        gaps = owners[rows + step] - owners[rows]
        is_near = (members[rows + step] == members[rows]) & (gaps < width)
        rows = rows[is_near]
        np.add.at(counts, (owners[rows], gaps[is_near] - 1), 1)
    return counts


def _group_by_block(placed: DataFrame, beam: Beam) -> GroupedData:
    """The sets of each block of each order, with their ``places`` in the earlier orders."""
    rows = placed.select("*", posexplode("places").alias("order", "position"))
    rows = rows.withColumn("places", F.slice("places", 1, col("order")))
    return _assign_blocks(rows, beam).groupBy("order", "block")


def _new_pair_mask(block: pa.Table, width: int) -> np.ndarray:
    """For each set of a sorted block and each that follows in its beam: is this pair new?"""
    is_new = (
        _lookahead_windows(np.ones(len(block), dtype=bool), width)
        & np.c_[block["is_own"].to_numpy()]
    )
    for places in flatten_list_array(block["places"]).reshape(len(block), -1).T:
        places = places.astype(np.min_scalar_type(-places.max() - width))
        is_new &= np.abs(_lookahead_windows(places, width) - places[:, None]) >= width
    return is_new


def _lookahead_windows(values: np.ndarray, width: int) -> np.ndarray:
    """For each value a row of the next ``width - 1``, which are zero beyond the end."""
    return sliding_window_view(np.pad(values[1:], (0, width - 1)), width - 1)


def _select_masked_pairs(block: pa.Table, chosen: np.ndarray) -> pa.Table:
    """The sized pairs that a mask like that of ``_first_meetings`` selects, lower id first."""
    ids = block["id"].to_numpy()
    sizes = block["size"].to_numpy()
    first, step = np.nonzero(chosen)
    second = first + step + 1
    a = np.where(ids[first] < ids[second], first, second)
    b = first + second - a
    return pa.table([ids[a], ids[b], sizes[a], sizes[b]], [*PAIR_KEY, *SIZES])


def _generate_sliding_window_pairs(
    blocks: DataFrame, width: int, min_cosine: float
) -> DataFrame:
    """Pair each block's own sets with those that follow within ``width``, if bitmaps allow it.

    Two sets share at most their common bits plus the members that have no bit of their own.
    """

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["sets"]):
            _, is_own, ids, sizes, *words = map(np.asarray, block.values.flatten())
            words = np.array(words).view(np.uint64)
            roots = np.sqrt(sizes)
            spare = sizes - np.bitwise_count(words).sum(axis=0, dtype=np.int64)
            passed = np.zeros((width, len(ids)), dtype=bool)
            for step in range(1, min(width, len(ids))):
                common = np.bitwise_count(words[:, :-step] & words[:, step:]).sum(
                    axis=0
                )
                bound = common + np.minimum(spare[:-step], spare[step:])
                passed[step, :-step] = (
                    bound >= (min_cosine - 1e-12) * roots[:-step] * roots[step:]
                )
            steps, a = np.nonzero(passed & is_own)
            b = a + steps
            yield pa.record_batch(
                [ids[a], ids[b], sizes[a], sizes[b]], [*PAIR_KEY, *SIZES]
            )

    return blocks.mapInArrow(slide, PAIR_SCHEMA)


def _hyperplane_component_sql(seed: int, plane: int) -> str:
    """SQL for a plane's nearly Gaussian component at ``member``, derived from a hash.

    The count of set bits gives the bell shape and 16 of the bits fill the gaps between counts.
    Whole numbers add up to the same sum in any order.
    """
    hashed = f"xxhash64({seed}, {plane}, member)"
    return f"(bit_count({hashed}) - 32) * 65536L + shiftright({hashed}, 48)"
