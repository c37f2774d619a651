"""Test byte-pair encoding against tiktoken, and decoding with round trips."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col

from corater.llm import queries
from corater.llm.bpe import PRETOKENIZE_PATTERN, BytePairCodec, MatrixCodec
from corater.llm.corpus import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    token_ids_to_bytes,
    as_ids,
    documents,
    random_text,
    read_sample_texts,
)
from tests.support import create_df, collect_sorted_rows


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_codec_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(1)
    codec = BytePairCodec.from_file(spark, resolve_tokenizer_path(name))
    fragments = [*"aab  \n\t'sé1=\x1c\x85 日😀", "'ll", "the", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(200)),
    ]
    texts += [*("a" * n for n in range(300)), "ab" * 50_000, random_text(1, 200_000)]
    ids = codec.encode(col("text"))
    encode = build_tiktoken_encoding(codec.ranks.value).encode_ordinary
    assert collect_sorted_rows(
        documents(spark, texts).select("doc_id", ids, codec.decode(ids))
    ) == [
        (n, token_ids_to_bytes(encode(text or "")), (text or "").encode())
        for n, text in enumerate(texts)
    ]


def test_encoding_matches_tiktoken_with_shuffled_merge_ranks():
    rng = random.Random(2)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: n
        for n, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("ab", k=n % 400)) for n in range(1_200)]
    encoded = (
        MatrixCodec(ranks, PRETOKENIZE_PATTERN).encode(pa.array(texts)).to_pylist()
    )
    assert list(map(as_ids, encoded)) == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_handles_invalid_ids_empty_input_and_incomplete_vocabulary(spark):
    codec = BytePairCodec(spark, {bytes([byte]): byte for byte in range(256)})
    rows = [
        b"cut short",
        token_ids_to_bytes([104, 255]),
        b"",
        None,
        token_ids_to_bytes([256]),
    ]
    ids_df = create_df(spark, enumerate(rows), "n int, ids binary").coalesce(1)
    decoded = collect_sorted_rows(ids_df.select("n", codec.decode(col("ids"))))
    assert [data for _, data in decoded] == [None, b"h\xff", b"", b"", None]
    assert documents(spark, []).select(codec.encode(col("text"))).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(spark, {b"a": 0})


def test_round_trip_report_matches_tiktoken_on_sample_documents(spark, larger_dir):
    ranks = BytePairCodec.from_file(
        spark, resolve_tokenizer_path(queries.BYTE_BPE_RANKS_FILE)
    ).ranks.value
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    expected = []
    for doc_id, text in sorted(read_sample_texts(larger_dir).items()):
        ids = np.array(encode(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_rows(queries.byte_pair_round_trip(spark, larger_dir)) == expected
    )
