"""Vectorized byte-level byte-pair encoding (BPE) and decoding.

A regex pre-tokenizes each text into pieces. The pieces in a batch are deduplicated, bucketed by
length and padded into one matrix per bucket. Each iteration merges the leftmost lowest-rank pair in
every row, compacts the matrix and drops finished rows. Token ids match those from tiktoken,
provided both agree on which Unicode characters are letters and digits.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from corater.llm.arrays import (
    GOLDEN,
    ID_TYPE,
    serialize_token_ids,
    lengths_to_offsets,
    concat_list_groups,
    slice_batches,
)

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The per-row cost of merging is quadratic in the matrix width. Longer pieces use an equivalent
# heap-based merge, so a megabyte without whitespace takes seconds rather than hours.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
BUCKET_CELLS = 1 << 17
NO_TOKEN = np.iinfo(np.int32).max


class BytePairCodec:
    """Column functions that encode text and decode token ids using the BPE ``ranks`` table.

    Token ids are packed as little-endian unsigned 32-bit integers. The functions run row by row
    without a shuffle, so duplicate rows, extra columns and empty inputs need no special handling.
    The rank table has one entry per vocabulary token and is broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = PRETOKENIZE_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = spark.sparkContext.broadcast(dict(ranks))
        self.pattern = pattern

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = PRETOKENIZE_PATTERN
    ) -> "BytePairCodec":
        """Load a codec from a local file with a Base64 token and its rank on each line."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )

    def encode(self, text: Column) -> Column:
        """Encode text without truncation or special tokens. Null or empty text yields no ids."""
        return self._applied(MatrixCodec.encode, text, "binary")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes.

        Returns empty bytes for null input, and null if any id is unknown or truncated.
        """
        return self._applied(MatrixCodec.decode, ids, "binary")

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one UDF call, returning ``ids`` and the ``decoded`` bytes."""
        return self._applied(MatrixCodec.round_trip, text, "ids binary, decoded binary")

    def _applied(self, method: Callable, column: Column, result_type: str) -> Column:
        ranks, pattern = self.ranks, self.pattern

        @arrow_udf(result_type)
        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = MatrixCodec(ranks.value, pattern)
            return (method(codec, values) for values in slice_batches(batches))

        return apply_codec(column)


class MatrixCodec:
    """Vectorized BPE encoder and decoder used within a single task."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.pairs = _MergeRankTable(ranks)
        self.tokens = pa.array(list(ranks), pa.binary())
        self.token_ids = np.fromiter(ranks.values(), np.int32)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        pretokenized = [self.pattern.findall(text) for text in texts.to_pylist()]
        pieces = pa.array(
            list(chain.from_iterable(pretokenized)), pa.string()
        ).dictionary_encode()
        ids = self._piece_ids(pieces.dictionary.cast(pa.binary())).take(pieces.indices)
        return serialize_token_ids(
            concat_list_groups(
                ids, lengths_to_offsets([len(row) for row in pretokenized])
            )
        )

    def decode(self, encoded: pa.Array) -> pa.BinaryArray:
        """Decode each row of packed token ids to bytes."""
        counts, remainder = np.divmod(
            pc.binary_length(encoded).to_numpy(), ID_TYPE.itemsize
        )
        ids = np.frombuffer(
            b"".join(encoded.filter(remainder == 0).to_pylist()), ID_TYPE
        )
        tokens = self.tokens.take(
            pc.index_in(ids, pa.array(self.token_ids.astype(ID_TYPE)))
        )
        rows = pa.ListArray.from_arrays(
            lengths_to_offsets(counts * (remainder == 0)), tokens
        )
        return pc.if_else(remainder == 0, pc.binary_join(rows, b""), None)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and the bytes decoded from them."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _piece_ids(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece, starting from one id per byte. Merges leave trailing slots unused."""
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(lengths)
        byte_ids = self.byte_ids[
            np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
        ]
        merged = np.full_like(byte_ids, NO_TOKEN)
        vocab_idx = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        merged[offsets[:-1][vocab_idx >= 0]] = self.token_ids[vocab_idx[vocab_idx >= 0]]
        buckets = np.where(vocab_idx < 0, np.searchsorted(BUCKET_WIDTHS, lengths), -1)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            for start in range(0, len(bucket_rows), BUCKET_CELLS // width):
                rows = bucket_rows[start : start + BUCKET_CELLS // width, None]
                positions = offsets[rows] + np.arange(width)
                mask = np.arange(width) < lengths[rows]
                matrix = np.where(mask, byte_ids.take(positions, mode="clip"), NO_TOKEN)
                merged[positions[mask]] = self._merged_rows(matrix)[mask]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            ids = self._merged_by_heap(pieces[row].as_py())
            merged[offsets[row] : offsets[row] + len(ids)] = ids
        is_token = merged != NO_TOKEN
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], merged[is_token]
        )

    def _merged_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of a padded matrix until no mergeable pairs remain.

        ``ranks`` holds the merge rank of each id and its right neighbor.
        """
        result, rows = np.full_like(ids, NO_TOKEN), np.arange(len(ids))
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
        ranks = self.pairs.lookup(ids.ravel(), np.roll(ids.ravel(), -1)).reshape(
            ids.shape
        )
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(pos)), pos]
            active = min_rank != NO_TOKEN
            result[rows[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
            ids, ranks, rows, pos, min_rank = (
                arr[active] for arr in (ids, ranks, rows, pos, min_rank)
            )
            left_mask = np.arange(ids.shape[1] - 1) <= pos[:, None]
            ids, ranks = (
                np.where(left_mask, arr[:, :-1], arr[:, 1:]) for arr in (ids, ranks)
            )
            row_idx = np.arange(len(pos))
            ids[row_idx, pos] = min_rank
            ranks[row_idx, pos - 1] = self.pairs.lookup(ids[row_idx, pos - 1], min_rank)
            ranks[row_idx, pos] = self.pairs.lookup(min_rank, ids[row_idx, pos + 1])
        return result

    def _merged_by_heap(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a long piece using a min-heap.

        ``ends`` and ``starts`` form a doubly linked list of token boundaries. A removed boundary
        is marked with 0 in ``ends``.
        """
        size, heap = len(piece), []
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))

        def push_candidate(start: int, end: int) -> None:
            rank = self.ranks.get(piece[start:end])
            if start >= 0 and end <= size and rank is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if start < middle < end and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                push_candidate(starts[start], end)
                push_candidate(start, ends[end])
        return [
            self.ranks[piece[start : ends[start]]]
            for start in range(size)
            if ends[start]
        ]


class _MergeRankTable:
    """Linear-probing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merge_ranks = np.array(pairs, np.int32).reshape(-1, 3).T
        self.bits = (4 * len(pairs) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1)
        self.values = np.full(1 << self.bits, NO_TOKEN, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_empty = self.keys[slots] < 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.values[slots[inserted]] = merge_ranks[inserted]
            keys = keys[~inserted]
            merge_ranks = merge_ranks[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_TOKEN`` if it cannot be merged."""
        keys, slots = self._hashed(left, right)
        stored_keys = self.keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] = self._next(slots[pending])
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self.values[slots]

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * GOLDEN >> (64 - self.bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)
