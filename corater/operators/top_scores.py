"""Top-k recommendations from a factor model, without scoring the whole catalogue.

A user's ranking depends only on the direction of their vector. Users are clustered around a fixed
number of *centres*, and each centre's top ``depth`` items are its *leaders*. Another item can be in
a nearby user's top ``depth`` only if it outranks a leader, which requires a minimum distance
between the user and the centre. Each user is joined only to the items that could do so at that
distance. The result is exact; the choice of centres affects only performance.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from corater.functions.linear import dot, flatten_list_array
from corater.operators.als import FactorModel
from corater.operators.ratings import CELL_KEY
from corater.operators.recommend import select_top_items
from corater.plans.branches import union
from corater.plans.numbering import with_position
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join, top_k

N_CENTRES = 1_536
# Number of directions sampled in each pass of centre selection.
SCOUTED = 16_384
GRID_STEPS = 8
# Centre index for users with a zero vector, for whom all items tie.
ORIGIN = 0
# Up to this many users, brute-force scoring is cheaper than generating candidates.
FEW_USERS = 16
# Search depth multiplier for users who have already rated most of their top items.
DEEPENING = 8
# Users within 2 ** INNERMOST_RING of their centre share a candidate list; radii double per ring.
INNERMOST_RING = -4
# Tolerance applied to every bound, so that rounding errors can only add candidates.
MARGIN = 1e-9
# Rows compared with all centres at a time: small chunks fit in cache, large ones prune better.
CHUNK_ROWS, SELECTION_ROWS = 64, 4_096
# Approximate number of users, and of items, scored against each other in one tile.
TILE_SIDE = 10_000


class LeaderBounds(NamedTuple):
    """The minimum score and the vector bounding box of each centre's top items."""

    centres: np.ndarray
    lowest: np.ndarray
    middle: np.ndarray
    half_width: np.ndarray


def recommend(model: FactorModel, rated: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` items not in ``rated`` as ``(user_id, place, item_id, score)``."""
    users = model.vectors("user", "u")
    items = model.vectors("item", "v")
    rated = materialize(rated.select(*CELL_KEY).distinct())
    n_items, depth, results = items.count(), 2 * k, []
    while len(user_rows := users.take(FEW_USERS + 1)) > FEW_USERS and n_items:
        top_items = select_top_items(
            _score_candidates(users, items, model.rank, depth), depth
        )
        recs = materialize(
            select_top_items(top_items.join(rated, CELL_KEY, "left_anti"), k)
        )
        if depth >= n_items:
            return union([*results, recs])
        completed_users = recs.filter(col("place") == k).select("user_id")
        results.append(recs.join(completed_users, "user_id", "left_semi"))
        users = materialize(users.join(completed_users, "user_id", "left_anti"))
        depth *= DEEPENING
    remaining_users = array(
        *(struct(lit(user_id), lit(vector)) for user_id, vector in user_rows)
    )
    remaining_users = remaining_users.cast(
        "array<struct<user_id long, u array<double>>>"
    )
    pairs = items.select("*", inline(remaining_users))
    scores = pairs.select(*CELL_KEY, dot("u", "v", model.rank).alias("score"))
    return union(
        [*results, select_top_items(scores.join(rated, CELL_KEY, "left_anti"), k)]
    )


def _score_candidates(
    users: DataFrame, items: DataFrame, rank: int, depth: int
) -> DataFrame:
    """Score a superset of each user's top ``depth`` items."""
    # Among items with identical factors, only the lowest ids can rank in the top ``depth``.
    items = materialize(top_k(items, ["v"], ["item_id"], depth).drop("place"))
    centres = _select_centres(users, rank)
    bounds = _compute_leader_bounds(items, centres, depth)
    assigned_users = materialize(_assign_users_to_centres(users, centres))
    rings = assigned_users.groupBy("centre", "ring").agg(
        F.max("distance"), count("*").alias("crowd")
    )
    rings = materialize(rings.withColumn("list", monotonically_increasing_id()))
    ring_rows = [ring[:3] for ring in rings.collect()]
    candidates = _filter_candidate_items(
        items, bounds, [ring for ring in ring_rows if ring[0] != ORIGIN]
    )
    if any(ring[0] == ORIGIN for ring in ring_rows):
        tied_items = (
            with_position(items, ["item_id"])
            .filter(col("position") < depth)
            .drop("position")
        )
        candidates = candidates.union(
            tied_items.select("*", lit(ORIGIN), lit(INNERMOST_RING))
        )
    ring_users, ring_items = (
        df.join(rings, ["centre", "ring"]) for df in (assigned_users, candidates)
    )
    ring_items = materialize(ring_items.select("list", "crowd", *items.columns))
    return _top_scores_per_tile(
        ring_users.select("list", "crowd", *users.columns), ring_items, rank, depth
    )


def _top_scores_per_tile(
    ring_users: DataFrame, ring_items: DataFrame, rank: int, depth: int
) -> DataFrame:
    """Score the users of each candidate ``list`` against its items, in tiles of bounded size.

    ``crowd`` is the list's user count. Each tile emits only a user's top ``depth`` items and their
    ties, so the remaining scores are never sorted.
    """

    def score_tile(users: pa.Table, items: pa.Table) -> pa.Table:
        u, v = (
            flatten_list_array(column).reshape(-1, rank)
            for column in (users["u"], items["v"])
        )
        n_top = min(depth, len(v))
        flat_indices = [np.empty(0, dtype=np.int64)]
        tolerance = MARGIN * (np.abs(u) @ np.abs(v).max(axis=0, initial=0))
        for start in range(0, len(u) if n_top else 0, CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            scores = u[chunk] @ v.T
            thresholds = np.partition(scores, -n_top)[:, -n_top] - tolerance[chunk]
            flat_indices.append(
                np.flatnonzero(scores >= thresholds[:, None]) + start * len(v)
            )
        user_idx, item_idx = np.divmod(np.concatenate(flat_indices), max(len(v), 1))
        # Matrix products may round differently across tiles; this explicit sum is deterministic.
        score = sum(u[user_idx, dim] * v[item_idx, dim] for dim in range(rank))
        columns = [
            users["user_id"].take(user_idx),
            items["item_id"].take(item_idx),
            score,
        ]
        return pa.table(columns, [*CELL_KEY, "score"])

    def group_by_tile(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> GroupedData:
        df = (
            skew_join(df, list_lengths, "list")
            .withColumn(
                hashed_axis, pmod(xxhash64(f"{hashed_axis}_id"), n_tiles[hashed_axis])
            )
            .withColumn(
                replicated_axis, explode(sequence(lit(0), n_tiles[replicated_axis] - 1))
            )
            .drop("crowd", "length")
        )
        return df.toDF(*df.columns).groupBy("list", *n_tiles)

    list_lengths = materialize(
        ring_items.groupBy("list").agg(count("*").alias("length"))
    )
    n_tiles = {
        "user": ceil(col("crowd") / TILE_SIDE),
        "item": ceil(col("length") / TILE_SIDE),
    }
    tiles = group_by_tile(ring_users, "user", "item").cogroup(
        group_by_tile(ring_items, "item", "user")
    )
    return tiles.applyInArrow(score_tile, "user_id long, item_id long, score double")


def _select_centres(users: DataFrame, rank: int) -> np.ndarray:
    """Return the origin, followed by user directions chosen by farthest-point sampling.

    Half are chosen from a hash-based sample of users, which covers dense regions. The rest are
    chosen from the occupied cells of a grid, which covers outlying directions.
    """
    norm = sqrt(dot("u", "u", rank))
    grid_coordinates = (
        rint(try_divide(col("u")[dim] * GRID_STEPS, norm)) for dim in range(rank)
    )
    grid_cells = users.select(
        array(*map(zeroifnull, grid_coordinates)).alias("u")
    ).distinct()
    centres = [np.zeros(rank), np.eye(rank)[0]]
    for source in (users.select("u"), grid_cells):
        sample = source.orderBy(xxhash64("u")).limit(SCOUTED).toArrow()["u"]
        vectors = np.vstack([centres[1], *sample.to_numpy()])
        norms = np.linalg.norm(vectors, axis=1)
        directions = vectors[norms > 0] / norms[norms > 0, None]
        max_similarity = reduce(
            np.maximum, (directions @ centre for centre in centres[1:])
        )
        for _ in range(min(N_CENTRES // 2, len(directions))):
            centres.append(directions[max_similarity.argmin()])
            max_similarity = np.maximum(max_similarity, directions @ centres[-1])
    return np.array(centres)


def _compute_leader_bounds(
    items: DataFrame, centres: np.ndarray, depth: int
) -> LeaderBounds:
    """Compute the bounds of each centre's top ``depth`` items.

    Each task keeps a running score threshold per centre and emits only the rows that meet it.
    """
    thresholds = np.full(len(centres), -np.inf)

    def select_local_top(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        scores = centres @ vectors.T
        if len(vectors) >= depth:
            np.maximum(
                thresholds, np.partition(scores, -depth)[:, -depth], out=thresholds
            )
        centre_idx, row_idx = np.nonzero(scores >= thresholds[:, None])
        return row_idx, centre_idx, scores[centre_idx, row_idx]

    local_top = _add_vector_columns(
        items, "v", select_local_top, "centre long, score double", SELECTION_ROWS
    )
    coordinates = [col("v")[dim] for dim in range(centres.shape[1])]
    centre_stats = (
        top_k(local_top, ["centre"], [desc("score"), "item_id"], depth)
        .groupBy("centre")
        .agg(
            F.min("score"),
            array(*map(F.min, coordinates)),
            array(*map(F.max, coordinates)),
        )
    )
    _, min_scores, box_min, box_max = map(
        np.array, zip(*sorted(centre_stats.collect()))
    )
    return LeaderBounds(
        centres, min_scores, (box_min + box_max) / 2, (box_max - box_min) / 2
    )


def _assign_users_to_centres(users: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each user's nearest ``centre``, ``distance`` to it and distance bucket (``ring``)."""

    def find_nearest_centres(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        norms = np.linalg.norm(vectors, axis=1)
        directions = vectors / np.where(norms > 0, norms, 1)[:, None]
        centre_idx = np.where(
            norms > 0, (directions @ centres[1:].T).argmax(axis=1) + 1, ORIGIN
        )
        offset = directions - centres[centre_idx]
        return np.arange(len(vectors)), centre_idx, np.linalg.norm(offset, axis=1)

    assigned_users = _add_vector_columns(
        users, "u", find_nearest_centres, "centre long, distance double"
    )
    return assigned_users.withColumn(
        "ring", greatest(ceil(log2("distance")), lit(INNERMOST_RING))
    )


def _filter_candidate_items(
    items: DataFrame, bounds: LeaderBounds, rings: list[tuple]
) -> DataFrame:
    """Return the items that could match a leader's score in each ``(centre, ring, radius)``.

    Moving a distance d from the centre changes the score gap between an item v and a leader s by at
    most d * |v - s|.
    """
    centre_idx, ring, radius = np.array(rings).reshape(-1, 3).T
    centre_idx, ring = centre_idx.astype(np.int64), ring.astype(np.int64)
    directions, min_scores, midpoints, half_widths = (
        field[centre_idx] for field in bounds
    )
    box_radius = np.linalg.norm(half_widths, axis=1)

    def find_candidates(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        squared_norms = (vectors**2).sum(axis=1)[:, None] + (midpoints**2).sum(axis=1)
        midpoint_distances = np.sqrt(
            squared_norms * (1 + MARGIN) - 2 * vectors @ midpoints.T
        )
        upper_bounds = vectors @ directions.T + radius * (
            midpoint_distances + box_radius
        )
        row_idx, ring_idx = np.nonzero(upper_bounds >= min_scores - MARGIN)
        return row_idx, centre_idx[ring_idx], ring[ring_idx]

    return _add_vector_columns(items, "v", find_candidates, "centre long, ring long")


def _add_vector_columns(
    table: DataFrame,
    vector_col: str,
    compute: Callable[[np.ndarray], tuple[np.ndarray, ...]],
    added_schema: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add columns computed from a matrix of vectors.

    ``compute`` returns the source row indices, followed by one array per added column.
    """
    schema = f"{table.schema.toDDL()}, {added_schema}"
    column_names = [
        *table.columns,
        *(field.split()[0] for field in added_schema.split(",")),
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                row_idx, *columns = compute(
                    chunk[vector_col].flatten().to_numpy().reshape(len(chunk), -1)
                )
                yield pa.record_batch(
                    [*chunk.take(row_idx).columns, *columns], column_names
                )

    return table.mapInArrow(append_columns, schema)
