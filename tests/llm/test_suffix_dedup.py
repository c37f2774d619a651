"""Tests for substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random

import pytest

from corater.llm import phrases, queries, suffix_dedup, token_counts
from corater.llm.suffix_dedup import with_repeated_spans, remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    outside,
    random_text,
    repeated_spans,
    read_sample_texts,
)
from tests.support import create_df, collect_sorted_rows


def assert_matches_reference(spark, texts, window):
    actual = collect_sorted_rows(
        with_repeated_spans(documents(spark, texts), window), "doc_id", "spans", "kept"
    )
    expected = repeated_spans(texts, window)
    assert [list(map(tuple, spans)) for _, spans, _ in actual] == expected
    assert [deduplicated for *_, deduplicated in actual] == list(
        map(outside, texts, expected)
    )
    return expected


def generate_overlapping_texts(seed, window, n_texts=60):
    """Generate texts by joining overlapping, roughly window-sized substrings of one source."""
    rng = random.Random(seed)
    source = random_text(seed, 6 * window)

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(window * 3 // 4, window * 3 // 2)]

    return [
        "|".join(sample_substring() for _ in range(rng.randint(1, 3)))
        for _ in range(n_texts)
    ]


def test_spans_near_length_threshold_in_edge_case_and_periodic_texts(spark):
    passage = random_text(1, 400).replace("ö", "o")
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(2, 400),
        "a" * 400,
        "b" * 401,
        "cd" * 201,
        "spam " * 900,
    ]
    for start, length in ((0, 399), (500, 400), (1_000, 401)):
        texts += [
            f"{delimiter}{passage[start : start + length]}{delimiter}"
            for delimiter in "<>"
        ]
    texts += [random_text(3, 80) * 2 + random_text(4, 30), *[random_text(5, 100)] * 40]
    spans = assert_matches_reference(spark, texts, 400)
    assert spans[70:80] == [[], [(0, 401)], [(0, 402)], [(0, 4500)], [], []] + [
        [(1, end)] for end in (401, 401, 402, 402)
    ]


@pytest.mark.parametrize("window", [2, 13, 50])
def test_window_sizes_with_small_blocks_and_regions(spark, monkeypatch, window):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 300)
    monkeypatch.setattr(phrases, "REGION_STRETCHES", 3)
    monkeypatch.setattr(suffix_dedup, "CROWDED_CORE", 3)
    monkeypatch.setattr(phrases, "SCAN_BYTES", 37)
    rng = random.Random(window)
    two_letter_texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(200))) for _ in range(20)
    ]
    assert_matches_reference(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *generate_overlapping_texts(window, window),
            *two_letter_texts,
        ],
        window,
    )


def test_detects_repeat_at_end_of_long_text(spark):
    long_text = random_text(1, 400_000)
    passage = random_text(2, 100)
    actual = with_repeated_spans(
        documents(spark, [f"{long_text}<{passage}", f">{passage}"])
    )
    assert collect_sorted_rows(actual, "doc_id", "kept") == [
        (0, f"{long_text}<".encode()),
        (1, b">"),
    ]


def test_span_removal_preserves_schema_and_utf8_with_null_or_duplicate_ids(spark):
    shared = "0123456789"
    duplicate_text = "the same row"
    # In UTF-8, é and è share their first byte, and á and š share their last byte.
    rows = [
        (1, f"xá{shared}éx"),
        (1, f"yš{shared}èy"),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, None),
        (4, ""),
    ]
    docs = create_df(spark, [*rows, (None, f"z{shared}")], SCHEMA).selectExpr(
        "*", "7 AS spans"
    )
    deduplicated = remove_repeated_spans(docs, 8)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated) == [
        (1, "xx", 7),
        (1, "yy", 7),
        (3, None, 7),
        (4, "", 7),
        (None, "z", 7),
    ]


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert with_repeated_spans(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_bytes"):
        with_repeated_spans(documents(spark, []), 1)


def test_repeated_passages_query_matches_reference(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), repeated_spans(list(texts.values()), 400)
    ):
        n_bytes = len(text.encode())
        deduplicated = outside(text, spans)
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(deduplicated), len(spans), digest)
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == sorted(
        expected
    )
