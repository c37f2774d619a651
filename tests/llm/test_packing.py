"""Test tokenization against the ``tokenizers`` library, and packing limits and round trips."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, shiftright
from tokenizers import Tokenizer

from corater.llm import arrays, packing, queries, tokenizing
from corater.llm.corpus import resolve_tokenizer_path
from corater.llm.packing import (
    SequenceLimits,
    chunk_examples,
    pack_bins_by_dot_product,
    pack,
    build_padded_sequences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    token_ids_to_bytes,
    as_ids,
    add_conflicting_columns,
    documents,
    random_text,
    read_sample_texts,
)
from tests.support import create_df, collect_sorted_rows

EXAMPLE_SCHEMA = "doc_id long, ids binary, prompt_tokens long"


def group_by_sequence(chunks):
    """Group chunks by ``sequence_id``, asserting that each sequence's chunks are contiguous."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 100)
    tokenizer_edge_cases = [
        "a<|endoftext|> b",
        "e ́x ΟΔΟΣ ΟΔΟΣ.",
        "no break \x1c\x85 it 's",
    ]
    tokenizer_edge_cases += [
        "IT'S it' Öl... ÉCOLE!? <|ENDOFTEXT|> x<|endoftext|>, A1. -- 日本。 İ."
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *(random_text(n, 30, 90) for n in range(40)),
        random_text(1, 100_000, 500),
    ]
    ids = tokenizing.token_ids(spark, col("text"), resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert collect_sorted_rows(documents(spark, texts).select("doc_id", ids)) == [
        (
            n,
            token_ids_to_bytes(
                tokenizer.encode(text or "", add_special_tokens=False).ids
            ),
        )
        for n, text in enumerate(texts)
    ]


def test_bin_packing_pairs_complementary_demands():
    loss_heavy, prompt_heavy = [4, 1, 4], [6, 1, 1]
    demands = np.array([loss_heavy] * 10 + [prompt_heavy] * 10).T
    bins, _ = pack_bins_by_dot_product(demands, np.array([10, 4, 5]))
    assert sorted(bins[:10]) == sorted(bins[10:]) == list(range(10))


def test_instruction_packing_respects_limits_and_preserves_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 150)
    rng = random.Random(1)
    limits = SequenceLimits(tokens=60, segments=4, loss_tokens=30)
    lengths = [rng.choice([1, 2, 9, 20, 35, 60, 61, 200]) for _ in range(200)]
    rows = [
        (n, range(1_000 * n, 1_000 * n + size), size // 2)
        for n, size in enumerate(lengths)
    ]
    examples_df = create_df(
        spark,
        [(n, token_ids_to_bytes(ids), prompt_tokens) for n, ids, prompt_tokens in rows],
        EXAMPLE_SCHEMA,
    )
    chunks_df = chunk_examples(add_conflicting_columns(examples_df), limits)
    packed_df = pack(chunks_df, limits)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(chunks_df.repartition(5), limits)
    )
    loss_mask_by_token = {}
    sequences = build_padded_sequences(packed_df, limits.tokens, pad_id=999).collect()
    for sequence in sequences:
        ids, n_tokens = as_ids(sequence.ids), sum(
            segment > 0 for segment in sequence.segment_ids
        )
        assert set(ids[n_tokens:]) <= {999}
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else limits.tokens)
        assert max(sequence.segment_ids) <= 4 and sum(sequence.loss_mask) <= 30
        assert not loss_mask_by_token.keys() & ids[:n_tokens] and not any(
            sequence.loss_mask[n_tokens:]
        )
        loss_mask_by_token |= dict(zip(ids[:n_tokens], sequence.loss_mask))
    assert loss_mask_by_token == {
        token: pos >= prompt_tokens
        for _, ids, prompt_tokens in rows
        for pos, token in enumerate(ids)
    }
    assert len(sequences) <= 1.2 * sum(loss_mask_by_token.values()) / limits.loss_tokens


def test_handles_edge_case_examples_and_conflicting_columns(spark):
    rows = [
        (1, None, 0),
        (2, b"", 0),
        (None, token_ids_to_bytes([5]), None),
        *[(3, token_ids_to_bytes([6, 7]), 9)] * 2,
    ]
    chunks_df = add_conflicting_columns(
        chunk_examples(create_df(spark, rows, EXAMPLE_SCHEMA))
    ).withColumn("offset", lit("x"))
    packed_df = pack(chunks_df)
    assert collect_sorted_rows(packed_df, "doc_id", "loss_tokens", "pool") == [
        (3, 0, "pool")
    ] * 2 + [(None, 1, "pool")]
    assert len(group_by_sequence(packed_df.collect())) == 1
    assert pack(chunk_examples(create_df(spark, [], EXAMPLE_SCHEMA))).count() == 0
    with pytest.raises(PythonException, match="does not fit"):
        pack(chunks_df, SequenceLimits(tokens=1)).collect()


def test_identical_rows_do_not_skew_pool_sizes(spark):
    packed_df = pack(
        spark.range(30_000).selectExpr("1024 AS length", "10 AS loss_tokens")
    )
    pool_sizes = collect_sorted_rows(
        packed_df.groupBy(shiftright("sequence_id", packing.POOL_BITS)).count(), "count"
    )
    assert (
        sum(n for (n,) in pool_sizes) == 30_000
        and max(pool_sizes)[0] < 1.2 * packing.POOL_EXAMPLES
    )


def test_packing_plan_covers_each_token_once_with_little_padding(spark, larger_dir):
    chunks = queries.packing_plan(spark, larger_dir).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    texts = read_sample_texts(larger_dir)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    covered_tokens = dict.fromkeys(ids_by_doc, 0)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            covered_tokens[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        covered_tokens[chunk.doc_id] += chunk.length
    assert covered_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sequence_lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_by_sequence(chunks).values()
    ]
    assert max(sequence_lengths) <= 4_096 and sum(
        sequence_lengths
    ) >= 0.99 * 4_096 * len(sequence_lengths)
