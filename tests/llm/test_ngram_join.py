"""Test the shingle similarity join against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct, explode, lit

from corater.llm import linking, prefixes, queries, queries_sql, token_counts
from corater.llm.arrays import mix_hash64
from corater.llm.ngram_join import find_similarity_components, drop_near_duplicates
from corater.plans.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    add_conflicting_columns,
    documents,
    random_text,
    shingle_components,
    shingles,
)
from tests.support import assert_same_table, create_df, collect_sorted_rows, run_sql

CLUSTER_SIZES = [3, 5, 17, 20, 66, 70, 260]


def assert_matches_reference(spark, texts, n_words, threshold_pct):
    components_df = find_similarity_components(
        documents(spark, texts), n_words, threshold_pct / 100
    )
    labels = shingle_components(texts, n_words, threshold_pct)
    component_sizes = Counter(labels)
    assert collect_sorted_rows(components_df) == [
        (doc_id, len(shingles(text, n_words)), label, component_sizes[label])
        for doc_id, (text, label) in enumerate(zip(texts, labels))
    ]
    return labels


def generate_near_duplicates(seed, vocab_size):
    """Generate texts of varied lengths, plus variants a few word edits from an earlier text."""
    rng = random.Random(seed)
    texts = [
        random_text(seed + n, size, vocab_size) for n, size in enumerate(CLUSTER_SIZES)
    ]
    for _ in range(250):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(1, 1 + len(words) // 10)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = random_text(
                rng.random(), 1, vocab_size
            ).split()
        texts.append(" ".join(words))
    return texts


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    words = random_text(1, 23).split()
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        "A  b",
        "a\tB",
        "É",
        "é",
    ]
    labels = assert_matches_reference(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *generate_near_duplicates(1, 50_000),
        ],
        4,
        85,
    )
    assert labels[:9] == [0, 0, 2, 3, 3, 5, 6, 7, 8]


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize(
    ("n_words", "percent", "vocabulary"), [(1, 85, 400), (2, 60, 20)]
)
def test_joins_on_combinations_of_frequent_tokens(
    spark, monkeypatch, n_words, percent, vocabulary
):
    monkeypatch.setattr(prefixes, "CLASS_MAGNITUDES", (3, 6))
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(linking, "PAIRS_PER_ENTRY", 0)
    labels = assert_matches_reference(
        spark, generate_near_duplicates(percent, vocabulary), n_words, percent
    )
    assert 7 < len(set(labels)) < 200


@pytest.mark.parametrize("n_groups", [0, 1, 5, 16])
def test_sets_with_minimum_overlap_share_a_bucket(n_groups):
    rng = np.random.default_rng(n_groups)
    size = 60
    min_overlap = math.ceil(0.85 * 60)
    for _ in range(200):
        token_hashes = mix_hash64(
            rng.choice(10_000, 2 * size - min_overlap, replace=False)
        )
        token_sets = [
            np.sort(tokens) for tokens in (token_hashes[:size], token_hashes[-size:])
        ]
        a, b = (
            dict(
                zip(
                    *prefixes.hash_prefix_combinations(
                        tokens, 5 + tokens % 12, n_groups, min_overlap
                    )
                )
            )
            for tokens in token_sets
        )
        assert (
            max(min(a[bucket], b[bucket]) for bucket in a.keys() & b.keys())
            >= min_overlap
        )


def test_comparison_count_is_linear_in_cluster_size(spark):
    entries_df = spark.range(3_000).select(explode(lit([1, 2])).alias("bucket"), "id")
    comparison_counts = []

    def verify_pairs(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df

    entries_df = materialize(entries_df.withColumn("traits", lit(0)))
    clusters_df = linking.cluster_linked_items(
        entries_df, lambda a, b: a == b, verify_pairs
    )
    assert clusters_df.agg(count("id"), count_distinct("label")).first() == (3_000, 1)
    assert comparison_counts == [2_999]


def test_long_texts_are_compared_without_truncation(spark):
    prefix = random_text(1, 150_000)
    texts = [f"{prefix} {random_text(2, 50_000)}", f"{prefix} {random_text(3, 50_000)}"]
    assert assert_matches_reference(spark, [*texts, f"x {texts[1]}"], 5, 80) == [
        0,
        1,
        1,
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (None, a),
        (5, f"{a} more"),
        (7, a),
        (8, b),
        (8, b),
        (8, c),
        (9, None),
        (10, None),
    ]
    docs = add_conflicting_columns(create_df(spark, rows, SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        rows[1],
        *rows[4:],
    }
    assert deduplicated_df.count() == 5


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, larger_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS, larger_dir)
    assert_same_table(queries.near_duplicate_components(spark, larger_dir), expected)
