"""Exact top-k vector search that prunes most candidates using segment statistics.

Split two vectors into aligned segments. Within a segment of m components, their inner product is at
most ``m * (mean_a * mean_b + std_a * std_b)``; the same sum gives a lower bound on their distance
(Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012).
Shorter segments give a tighter bound at a higher cost. Each level prunes the pairs that cannot beat
a query's current k-th best score, and only the remaining pairs are scored exactly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, forall, lit, pmod, sequence
from pyspark.sql.types import IntegralType

from corater.plans.skew import top_k

METRICS = ("dot", "euclidean")
# Each task holds one query block and one candidate block, and compares them in batches (strips).
QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 32_768
QUERY_STRIP = 64
CANDIDATE_STRIP = 2_048
EXACT_PAIRS = 2_048
SEGMENT_LENGTHS = (16, 4, 2)
# Bounds are padded by this fraction of the product of the norms, well above any rounding error.
ROUNDING = 1e-9


def find_nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = "dot",
    skip_own: bool = True,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` ``vectors`` of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    inner product (descending) or the squared Euclidean distance (ascending). It is an exact 64-bit
    integer if all components are integers. Ranks start at 1 and ties are broken by lowest id.
    With ``skip_own``, candidates with the same id as the query are excluded.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Candidates are not deduplicated, and queries with the
    same id share one result list. If there are fewer than ``k`` candidates, all are returned, so
    an empty input gives no rows.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    sql_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, vectors = _filter_valid_vectors(queries, sql_type), _filter_valid_vectors(
        vectors, sql_type
    )
    n_candidate_blocks = max(math.ceil(vectors.count() / CANDIDATE_BLOCK), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = math.ceil(
        max(queries.count() / QUERY_BLOCK, parallelism / n_candidate_blocks)
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(
            query_block, candidate_block.sort_by("vec_id"), k, metric, skip_own
        )

    tile_key = ["row", "column"]
    matches = (
        queries.select(
            "*",
            _block_id(n_query_blocks).alias("row"),
            _explode_block_ids(n_candidate_blocks).alias("column"),
        )
        .groupBy(tile_key)
        .cogroup(
            vectors.select(
                "*",
                _explode_block_ids(n_query_blocks).alias("row"),
                _block_id(n_candidate_blocks).alias("column"),
            ).groupBy(tile_key)
        )
        .applyInArrow(search, f"query_id long, vec_id long, merit {sql_type}")
    )
    score = col("merit") if metric == "dot" else F.abs("merit")
    return top_k(matches, ["query_id"], [desc("merit"), "vec_id"], k).select(
        "query_id", col("place").alias("rank"), "vec_id", score.alias("score")
    )


def compute_segment_statistics(matrix: np.ndarray, length: int) -> np.ndarray:
    """Return the scaled mean and standard deviation of each segment of each row.

    The inner product of two output rows is an upper bound on that of the input rows.
    """
    segments = matrix.reshape(len(matrix), matrix.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


@dataclass(frozen=True)
class _Strip:
    """A batch of vectors stored as a matrix, with their segment statistics at each level.

    A pair's ranking score (the ``merit`` column) is its inner product or negated squared distance.
    At each level, the inner product of a query row and a candidate row is an upper bound on it.
    """

    ids: np.ndarray
    matrix: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, width: int, metric: str, is_query: bool) -> "_Strip":
        vectors = rows["embedding"].combine_chunks()
        values = vectors.flatten().to_numpy()
        matrix = np.zeros((len(vectors), width), values.dtype)
        matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
        squared_norms = np.square(matrix, dtype=float).sum(axis=1)
        scale, norm_terms = 1.0, [np.sqrt(ROUNDING * squared_norms)]
        if metric == "euclidean":
            scale, norm_terms = math.sqrt(2), [
                (ROUNDING - 1) * squared_norms,
                np.ones(len(matrix)),
            ]
        norm_terms = norm_terms if is_query else norm_terms[::-1]
        levels = [
            np.column_stack(
                [scale * compute_segment_statistics(matrix, length), *norm_terms]
            )
            for length in SEGMENT_LENGTHS
        ]
        return cls(rows["vec_id"].to_numpy(), matrix, levels)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, metric: str, skip_own: bool
) -> pa.Table:
    """Return the top ``k`` matches per query in one tile. ``candidates`` must be sorted by id."""
    vectors = pa.concat_arrays(
        queries["embedding"].chunks + candidates["embedding"].chunks
    )
    max_length = vectors.value_lengths().to_numpy().max(initial=1)
    width = math.ceil(max_length / SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]
    # Start with small batches, because nothing can be pruned until a query has k matches.
    offsets = [0]
    while offsets[-1] < len(candidates):
        offsets.append(offsets[-1] + min(offsets[-1] + 2 * k, CANDIDATE_STRIP))
    candidate_batches = [
        _Strip.of(candidates[a:b], width, metric, False)
        for a, b in zip(offsets, offsets[1:])
    ]
    fields = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "merit": vectors.type.value_type,
    }
    results = [pa.schema(fields).empty_table()]
    for start in range(0, len(queries), QUERY_STRIP):
        query_batch = _Strip.of(
            queries[start : start + QUERY_STRIP], width, metric, True
        )
        results.append(
            pa.table(
                _select_top_k(query_batch, candidate_batches, k, metric, skip_own),
                list(fields),
            )
        )
    return pa.concat_tables(results)


def _select_top_k(
    queries: _Strip,
    candidate_batches: list[_Strip],
    k: int,
    metric: str,
    skip_own: bool,
) -> list[np.ndarray]:
    """Return the query ids, candidate ids and ranking scores of each query's top ``k`` pairs."""
    query_rows, ids, scores = (
        np.zeros(0, int),
        np.zeros(0, int),
        np.zeros(0, queries.matrix.dtype),
    )
    thresholds = np.full(len(queries.ids), -np.inf)
    for batch in candidate_batches:
        rows, columns = _prune_by_upper_bound(queries, batch, thresholds)
        batch_scores = _score_pairs(queries.matrix, batch.matrix, rows, columns, metric)
        qualifies = (batch_scores >= thresholds[rows]) & ~(
            skip_own & (queries.ids[rows] == batch.ids[columns])
        )
        query_rows, scores = np.append(query_rows, rows[qualifies]), np.append(
            scores, batch_scores[qualifies]
        )
        ids = np.append(ids, batch.ids[columns[qualifies]])
        order = np.lexsort((ids, -scores, query_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        kth_indices = order[ranks == k - 1]
        thresholds[query_rows[kth_indices]] = scores[kth_indices]
        query_rows, ids, scores = (
            values[order[ranks < k]] for values in (query_rows, ids, scores)
        )
    return [queries.ids[query_rows], ids, scores]


def _prune_by_upper_bound(
    queries: _Strip, candidates: _Strip, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose bound meets the query's threshold at every level, coarse to fine."""
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    mask = np.ones((len(rows), len(columns)), bool)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        rows = rows[mask.any(axis=1)]
        columns = columns[mask.any(axis=0)]
        mask = ~(
            query_stats[rows] @ candidate_stats[columns].T < thresholds[rows, None]
        )
    row_indices, column_indices = np.nonzero(mask)
    return rows[row_indices], columns[column_indices]


def _score_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: str,
) -> np.ndarray:
    scores = np.empty(len(rows), queries.dtype)
    for start in range(0, len(rows), EXACT_PAIRS):
        chunk = slice(start, start + EXACT_PAIRS)
        a = queries[rows[chunk]]
        b = candidates[columns[chunk]]
        scores[chunk] = np.einsum(
            "ij,ij->i", *((a, b) if metric == "dot" else (a - b, b - a))
        )
    return scores


def _filter_valid_vectors(vectors: DataFrame, kind: str) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return vectors.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{kind}>")
    )


def _block_id(n_blocks: int) -> Column:
    return pmod(F.hash("vec_id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
