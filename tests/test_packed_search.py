"""Test the results and shuffle size of the blockwise exact similarity search."""

import random

import pytest

from corater.functions.measures import Cosine, Jaccard
from corater.operators.matrix import audiences
from corater.operators.overlap import generate_similarity_candidates
from corater.operators.similarity import exact_join
from corater.plans import packs
from tests.support import configured, create_df, pairwise_overlaps, collect_sorted_rows
from tests.traffic import N_RATINGS, grouped_ratings, measure_shuffle_bytes


def test_candidate_generation_shuffles_few_bytes_per_rating(spark, monkeypatch):
    monkeypatch.setattr(packs, "BLOCK_ROWS", 20_000)
    ratings = grouped_ratings(spark)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: generate_similarity_candidates(audiences(ratings), Jaccard())
        )
    assert 0 < shuffle_bytes < 20 * N_RATINGS


@pytest.mark.parametrize(
    ("similarity", "is_met"),
    [
        (Jaccard(), lambda n, a, b: 3 * n >= a + b),
        (Cosine(), lambda n, a, b: 4 * n * n >= a * b),
    ],
)
def test_exact_join_finds_all_pairs_across_blocks(
    spark, low_limits, monkeypatch, similarity, is_met
):
    monkeypatch.setattr(packs, "BLOCK_ROWS", 200)
    rng = random.Random(3)
    sets = {
        n: set(rng.sample(range(-5, 25), size))
        for n, size in enumerate([1, 4, 15, 26] * 6)
    }
    rows = [(user, item) for item, users in sets.items() for user in users]
    ratings = create_df(
        spark, [*rows, *rows[::3], (None, 1), (1, None)], "user_id long, item_id long"
    )
    expected = [
        (*pair, counts[0])
        for pair, counts in pairwise_overlaps(sets).items()
        if is_met(*counts)
    ]
    pairs_df = exact_join(audiences(ratings), similarity)
    assert collect_sorted_rows(pairs_df, "id_a", "id_b", "n_shared") == expected
