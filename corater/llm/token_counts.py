"""Process documents together with the corpus-wide frequency of each of their tokens.

Exploding to one row per token would produce many times more data than the corpus. Instead,
documents are hash-partitioned into blocks and token counts are pre-aggregated per block. The
partial counts are shuffled to buckets as packed arrays, and the aggregated results are shuffled
back. This limits skew: a token that appears in every document adds only one entry per block to
its bucket.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from corater.llm.arrays import lengths_to_offsets, find_run_boundaries
from corater.llm.documents import row_key, text_or_empty

BLOCK_BYTES = 4 << 20
BLOCKS_PER_BUCKET = 2
# Estimated per-row overhead in a block, excluding the text.
ROW_BYTES = 64

TALLIES = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
ANSWERS = pa.schema(
    {"bucket": pa.int64(), "block": pa.int64(), "magnitudes": pa.binary()}
)


class TokenBlock(Protocol):
    """A block of tokenized documents, where ``tokens`` holds 64-bit token hashes."""

    tokens: np.ndarray

    def rows(self, block_id: int, magnitudes: np.ndarray) -> pa.Table:
        """Return the output rows for this block, given its ID and each token's magnitude."""


def map_with_token_counts(
    docs: DataFrame, tokenize: Callable[[pa.Table], TokenBlock], schema: pa.Schema
) -> DataFrame:
    """Apply ``tokenize`` to blocks of ``(key, doc_id, text)`` and combine their output rows.

    A token's magnitude is ``ceil(log2(count))`` of its corpus-wide count, so it is the same in
    every block. A magnitude of 0 guarantees that the token occurs exactly once. Hashes are
    truncated to 32 bits within a bucket, so a few tokens in ten thousand collide and share a
    count. Counts may be overestimated but are never underestimated.
    """
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + ROW_BYTES)).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), 2 * parallelism)
    n_buckets = math.ceil(n_blocks / BLOCKS_PER_BUCKET)
    blocks = (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .withColumn("key", row_key())
        .withColumn("block", pmod(xxhash64("key"), lit(n_blocks)))
        .repartition("block")
    )

    def count_block_tokens(texts: pa.Table) -> pa.Table:
        return _count_tokens_by_bucket(
            tokenize(texts).tokens, texts["block"][0].as_py(), n_buckets
        )

    def process_block(texts: pa.Table, block_magnitudes: pa.Table) -> pa.Table:
        rows = _build_block_rows(
            tokenize(texts.sort_by("key")), texts["block"][0].as_py(), block_magnitudes
        )
        # The Python worker stays alive during downstream joins, so free unused memory for the JVM.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return rows

    partial_counts = blocks.groupBy("block").applyInArrow(
        count_block_tokens, from_arrow_schema(TALLIES)
    )
    magnitudes = partial_counts.groupBy("bucket").applyInArrow(
        _compute_token_magnitudes, from_arrow_schema(ANSWERS)
    )
    cogrouped = blocks.groupBy("block").cogroup(magnitudes.groupBy("block"))
    return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))


def _count_tokens_by_bucket(tokens: np.ndarray, block: int, n_buckets: int) -> pa.Table:
    """Return a block's distinct tokens in ascending order with their counts, one row per bucket."""
    unique_tokens, counts = np.unique(tokens, return_counts=True)
    buckets = (unique_tokens >> 32) * n_buckets >> 32
    bounds = find_run_boundaries(buckets)
    columns = [
        buckets[bounds[:-1]].astype(np.int64),
        np.full(len(bounds) - 1, block),
        _serialize_slices(unique_tokens.astype(np.uint32), bounds),
        _serialize_slices(counts.astype(np.uint32), bounds),
    ]
    return pa.table(columns, schema=TALLIES)


def _compute_token_magnitudes(tallies: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return each block's token magnitudes in input order."""
    _, inverse_indices = np.unique(
        _deserialize_slices(tallies["keys"], np.uint32), return_inverse=True
    )
    total_counts = np.bincount(
        inverse_indices, _deserialize_slices(tallies["counts"], np.uint32)
    )
    magnitudes = np.ceil(np.log2(total_counts)).astype(np.uint8)[inverse_indices]
    bounds = lengths_to_offsets(
        [len(keys) // 4 for keys in tallies["keys"].to_pylist()]
    )
    columns = [
        tallies["bucket"],
        tallies["block"],
        _serialize_slices(magnitudes, bounds),
    ]
    return pa.table(columns, schema=ANSWERS)


def _build_block_rows(
    block: TokenBlock, block_id: int, block_magnitudes: pa.Table
) -> pa.Table:
    _, inverse_indices = np.unique(block.tokens, return_inverse=True)
    magnitudes = _deserialize_slices(
        block_magnitudes.sort_by("bucket")["magnitudes"], np.uint8
    )
    return block.rows(block_id, magnitudes[inverse_indices])


def _serialize_slices(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in pairwise(bounds.tolist())]


def _deserialize_slices(serialized_slices: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(serialized_slices.to_pylist()), kind)
