"""Shingle sets and token-combination signatures for prefix filtering.

Tokens are ordered globally, rarest first, and partitioned into arbitrary groups, each with an
arity k. If two sets share no k-token combination from a group, all but at most k - 1 of each set's
tokens in that group are mismatches. A set's *prefix* is extended until these guaranteed mismatches
exceed what the threshold allows. Two similar sets must therefore share a complete k-token
combination in their prefixes (Wang et al., "Local similarity search for unstructured text", 2016).
Rare tokens are selective on their own and have arity 1. Frequent tokens are indexed in pairs and
triples, which far fewer sets have in common.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from corater.llm.arrays import mix_hash64, lengths_to_offsets

# Minimum token frequency magnitudes for arity 2 and arity 3, respectively.
CLASS_MAGNITUDES = (6, 11)
# Frequency classes are hash-partitioned into more groups for larger sets, which keeps the number of
# combinations linear in set size. Sizes are binned by powers of this factor, and sets in the same
# bin use the same number of groups.
SIZE_STEP = 4

# ``shared`` holds the tokens that also occur in another set, and ``digest`` hashes the whole set.
# ``reaches[n]`` is an upper bound on the overlap with a set whose first shared bucket is
# ``buckets[n]``. These four columns are null if the set has too many unshared tokens to match any
# other set.
SETS = pa.schema(
    {
        "id": pa.int64(),
        "key": pa.string(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "buckets": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int64()),
    }
)


class ShingleBlock:
    """A block of documents, each represented as a sorted set of shingle hashes."""

    def __init__(self, docs: pa.Table, n_words: int, threshold: Fraction) -> None:
        self.documents = docs.select(["key", "doc_id"]).to_pylist()
        self.threshold = threshold
        shingle_sets = _build_shingle_sets(docs["text"].combine_chunks(), n_words)
        self.tokens = np.concatenate(shingle_sets)
        self.bounds = lengths_to_offsets([len(tokens) for tokens in shingle_sets])

    def rows(self, block_id: int, magnitudes: np.ndarray) -> pa.Table:
        """Return one row per document, using the ``SETS`` schema."""
        rows = [
            {"id": (block_id << 32) + doc_index}
            | self.documents[doc_index]
            | self._indexed(self.tokens[start:end], magnitudes[start:end])
            for doc_index, (start, end) in enumerate(pairwise(self.bounds.tolist()))
        ]
        return pa.Table.from_pylist(rows, SETS)

    def _indexed(self, tokens: np.ndarray, magnitudes: np.ndarray) -> dict:
        size = len(tokens)
        min_overlap = math.ceil(self.threshold * len(tokens))
        if np.count_nonzero(magnitudes) < max(min_overlap, 1):
            return {"size": size}
        # A pair is matched using the smaller set's grouping; its size is at least ``min_overlap``.
        levels = range(_size_level(min_overlap), _size_level(size) + 1)
        signatures = [
            hash_prefix_combinations(tokens, magnitudes, n_groups, min_overlap)
            for n_groups in {self._n_groups(SIZE_STEP**level) for level in levels}
        ]
        buckets, max_overlaps = map(np.concatenate, zip(*signatures))
        order = np.argsort(-max_overlaps)
        buckets, max_overlap_indices = np.unique(buckets[order], return_index=True)
        return {
            "size": size,
            "digest": xxhash.xxh3_128_digest(tokens),
            "shared": tokens[magnitudes > 0].view(np.int64),
            "buckets": buckets.view(np.int64),
            "reaches": max_overlaps[order[max_overlap_indices]],
        }

    def _n_groups(self, size: int) -> int:
        """Return the maximum groups per class that allow a full prefix for sets of at least ``size``."""
        extra_tokens_per_group = sum(range(len(CLASS_MAGNITUDES) + 1))
        return (math.ceil(self.threshold * size) - 1) // extra_tokens_per_group


def hash_prefix_combinations(
    tokens: np.ndarray, magnitudes: np.ndarray, n_groups: int, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the token combinations in the prefix of a set that must share ``min_overlap`` tokens.

    Each hash is returned with the maximum overlap possible if no earlier combination matches.
    Tokens with magnitude 0 occur in no other set: they count towards the prefix but are not indexed.
    """
    order = np.argsort(magnitudes, kind="stable")
    tokens = tokens[order]
    magnitudes = magnitudes[order]
    arity = 1 + np.searchsorted(CLASS_MAGNITUDES, magnitudes, "right") * (n_groups > 0)
    group_ids = ((tokens >> 32) * n_groups >> 32).astype(np.int64) + arity * n_groups
    group_order = np.argsort(group_ids, kind="stable")
    sorted_positions = np.argsort(group_order)
    rank_in_group = sorted_positions - np.searchsorted(
        group_ids[group_order], group_ids
    )
    # Each token that completes a combination adds one guaranteed mismatch.
    completing_indices = np.flatnonzero(rank_in_group >= arity - 1)[
        : len(tokens) - min_overlap + 1
    ]
    max_overlaps = len(tokens) - np.arange(len(completing_indices))
    is_shared = magnitudes[completing_indices] > 0
    token_indices, max_overlaps = completing_indices[is_shared], max_overlaps[is_shared]
    hashes, n_remaining = tokens[token_indices], arity[token_indices] - 1
    while n_remaining.any():
        # Expand each incomplete combination once per earlier token in its group.
        n_choices = np.where(n_remaining, rank_in_group[token_indices], 1)
        lookback = (
            np.arange(n_choices.sum())
            - np.repeat(lengths_to_offsets(n_choices)[:-1], n_choices)
            + 1
        )
        hashes, max_overlaps, token_indices, n_remaining = (
            np.repeat(values, n_choices)
            for values in (hashes, max_overlaps, token_indices, n_remaining)
        )
        token_indices = group_order[
            sorted_positions[token_indices] - lookback * (n_remaining > 0)
        ]
        hashes = np.where(
            n_remaining, mix_hash64(hashes) + tokens[token_indices], hashes
        )
        n_remaining = np.maximum(n_remaining - 1, 0)
    return hashes, max_overlaps


def _size_level(size: int) -> int:
    return (size.bit_length() - 1) // (SIZE_STEP.bit_length() - 1)


def _build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.binary_length(word_lists.values).to_numpy() > 0
    doc_offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    encoded_words = word_lists.values.dictionary_encode()
    vocabulary = encoded_words.dictionary.cast("binary").to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # ``ngram_hashes[n]`` holds the hashes of all word (n + 1)-grams.
    ngram_hashes = [word_hashes[encoded_words.indices.to_numpy()[is_nonempty]]]
    for length in range(1, n_words):
        ngram_hashes.append(
            mix_hash64(ngram_hashes[-1][:-1]) + ngram_hashes[0][length:]
        )
    shingle_sets = []
    for start, end in pairwise(doc_offsets.tolist()):
        last_word_offset = max(min(n_words, end - start) - 1, 0)
        sorted_hashes = np.sort(
            ngram_hashes[last_word_offset][start : end - last_word_offset]
        )
        shingle_sets.append(
            np.delete(
                sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            )
        )
    return shingle_sets
