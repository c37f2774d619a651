"""Tokenize text with a Hugging Face ``tokenizers`` file."""

import os
import string
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit
from tokenizers import Tokenizer

from corater.llm.arrays import (
    ID_TYPE,
    serialize_token_ids,
    lengths_to_offsets,
    concat_list_groups,
    slice_batches,
)
from corater.llm.documents import text_or_empty

# Each entry takes about 40 bytes. A worker clears its cache once it exceeds this limit.
CACHED_WORDS = 2_000_000
WORDS_PER_LINE = 64
TEXTS_PER_CALL = 64
# Sample text used to detect whether a word's token ids depend on its case or context.
PROBE = " It's a\tTEST,  of the\n\n12 Wörds!?) \x0b\x0c\r in_ it. " + " a".join(
    string.punctuation
)


def token_ids(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Encode the full text as binary token ids using a local tokenizer file.

    No special tokens are added, and null text is treated as empty. If the tokenizer drops
    whitespace, ignores case and splits on punctuation, a word's ids are independent of context, so
    each worker caches them per word. If cached and direct encoding disagree on ``PROBE``, full
    texts are encoded instead.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(definition)
    probe = pa.array([PROBE])
    use_cache = _WordCache(tokenizer).encode(probe) == _encode_texts(tokenizer, probe)
    # Workers reuse a broadcast value across tasks, so a cache stored in it is reused too.
    worker_state = spark.sparkContext.broadcast({"definition": definition})

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "cache" not in worker_state.value:
            # Spark gives each task one core, so tokenizer threads would only add contention.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state.value["cache"] = _WordCache(
                _load_tokenizer(worker_state.value["definition"])
            )
        cache = worker_state.value["cache"]
        for texts in slice_batches(batches):
            yield serialize_token_ids(
                cache.encode(texts)
                if use_cache
                else _encode_texts(cache.tokenizer, texts)
            )

    return tokenize(text)


def tokenize_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, with ``end_id`` appended to its ``token_ids``."""
    ids = token_ids(docs.sparkSession, text_or_empty(), tokenizer_file)
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    return docs.select("doc_id", concat(ids, lit(end_bytes)).alias("ids"))


class _WordCache:
    """Cache of token ids per word, indexed by a sorted array of 64-bit word hashes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab().items()
        self.word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary
                if suffix and token.endswith(suffix)
            ]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        ids_by_part = self._known(parts.dictionary).take(parts.indices)
        ids_by_word = concat_list_groups(ids_by_part, np.arange(0, len(parts) + 1, 2))
        return concat_list_groups(ids_by_word.take(words.indices), word_lists.offsets)

    def _known(self, words: pa.Array) -> pa.ListArray:
        if len(self.ids) > CACHED_WORDS:
            self._forget()
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        order = np.argsort(hashes)
        slots = np.searchsorted(self.hashes, hashes[order])
        is_miss = self.hashes[slots] != hashes[order]
        rows = np.empty_like(order)
        rows[order] = np.where(
            is_miss, len(self.ids) + np.cumsum(is_miss) - 1, self.rows[slots]
        )
        self.hashes = np.insert(self.hashes, slots[is_miss], hashes[order[is_miss]])
        self.rows = np.insert(self.rows, slots[is_miss], rows[order[is_miss]])
        self.ids = pa.concat_arrays(
            [self.ids, self._new_ids(words.take(order[is_miss]))]
        )
        return self.ids.take(rows)

    def _new_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode words joined into lines (twice as fast), then split on end-of-word tokens."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        lines = pa.ListArray.from_arrays(
            [*range(0, len(alpha_words), WORDS_PER_LINE), len(alpha_words)], alpha_words
        )
        ids = _encode_texts(self.tokenizer, pc.binary_join(lines, " ")).values
        end_offsets = np.flatnonzero(np.isin(ids, self.word_ends)) + 1
        if len(end_offsets) != len(alpha_words):
            return _encode_texts(self.tokenizer, words)
        non_alpha_ids = _encode_texts(self.tokenizer, words.filter(~is_alpha))
        all_ids = pa.concat_arrays(
            [non_alpha_ids, pa.ListArray.from_arrays(np.append(0, end_offsets), ids)]
        )
        return all_ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _forget(self) -> None:
        self.hashes, self.rows = np.array([np.iinfo(np.uint64).max]), np.zeros(
            1, np.int32
        )
        self.ids = _encode_texts(self.tokenizer, pa.array([""]))


def _split_trailing_punctuation(words: pa.Array) -> pa.StringArray:
    """Split each word into two strings: its ASCII-lowercased letters and trailing punctuation.

    A word that cannot be split safely is returned unchanged, followed by an empty string.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    # Some non-ASCII letters normalise to end in a mark, which would merge with the punctuation.
    can_split = pc.and_(
        pc.utf8_is_alpha(stems), pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    )
    lowercased = pc.if_else(can_split, pc.ascii_lower(words), words)
    word_lengths, prefix_lengths = (
        pc.binary_length(part) for part in (words, pc.if_else(can_split, stems, words))
    )
    offsets = lengths_to_offsets(
        np.column_stack(
            [prefix_lengths, pc.subtract(word_lengths, prefix_lengths)]
        ).ravel()
    )
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        2 * len(words), offsets_buffer, lowercased.buffers()[2]
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        encoding.ids
        for batch in batched(texts.to_numpy(zero_copy_only=False), TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return pa.array(ids, pa.list_(pa.int32()))
