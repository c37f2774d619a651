"""Tests for approximate search: each stage against brute force, and error against ground truth."""

import math
from itertools import combinations
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from corater.functions.measures import Cosine
from corater.jobs.similar_items import tune_search
from corater.operators import hyperplanes, minhash, overlap
from corater.operators.hyperplanes import Beam
from corater.operators.minhash import Banding
from corater.operators.search import choose_banding
from corater.operators.similarity import score_pairs
from corater.queries import correlation, correlation_sql
from tests.support import (
    assert_same_table,
    configured,
    create_entries_df,
    collect_sorted_rows,
    run_sql,
    query_sets,
)


@pytest.fixture(scope="module")
def sets(sample_dir):
    return query_sets(sample_dir)


def run_beam_search(spark, sets, beam=Beam()):
    signatures = dict(
        collect_sorted_rows(
            hyperplanes.compute_signatures(create_entries_df(spark, sets), beam.n_bits),
            "id",
            "bits",
        )
    )
    pairs = set()
    for permutation in beam.permutations():
        sort_keys = {
            n: sum(
                (signatures[n] >> bit & 1) << target_bit
                for bit, target_bit in enumerate(permutation)
            )
            for n in signatures
        }
        sorted_ids = sorted(sorted(signatures), key=sort_keys.get)
        for index, a in enumerate(sorted_ids):
            pairs |= {
                (min(a, b), max(a, b))
                for b in sorted_ids[index + 1 : index + beam.width]
            }
    return pairs


def assert_recall(actual, ground_truth, min_recall):
    assert actual.items() <= ground_truth.items()
    assert len(actual) >= min_recall * len(ground_truth) > 0


@pytest.mark.parametrize("batch_rows", ["1", "7"])
def test_signatures_are_independent_of_batch_boundaries(spark, batch_rows):
    entries = create_entries_df(spark, {n: set(range(n, 2 * n)) for n in range(1, 25)})
    expected = collect_sorted_rows(minhash.signatures(entries, 5))
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert collect_sorted_rows(minhash.signatures(entries, 5)) == expected


def test_union_signature_is_elementwise_minimum(spark):
    sets = {1: {-(2**63), 4, 5}, 2: {5, 2**63 - 1}, 3: {-(2**63), 4, 5, 2**63 - 1}}
    first, second, union = (
        row[-1]
        for row in collect_sorted_rows(
            minhash.signatures(create_entries_df(spark, sets))
        )
    )
    assert union == list(map(min, first, second))


def test_duplicate_sets_are_not_paired_in_every_band(spark, monkeypatch):
    counts, find_collisions = [], minhash._meetings

    def find_and_count_collisions(df):
        counts.append(find_collisions(df).count())
        return find_collisions(df)

    monkeypatch.setattr(minhash, "_meetings", find_and_count_collisions)
    entries = create_entries_df(spark, {n: {7} for n in range(1_000)} | {1_000: {7, 8}})
    assert minhash.minhash_join(entries).count() == 1_001 * 1_000 // 2
    assert 0 < sum(counts) <= Banding().n_bands


def test_threshold_too_low_for_lsh_suggests_exact_method():
    with pytest.raises(ValueError, match="--method exact"):
        choose_banding(Cosine(0.1))


def test_cosine_banding_meets_recall_target_for_worst_case_pair():
    banding = choose_banding(Cosine())
    assert 1 - (1 - 0.25**banding.band_rows) ** banding.n_bands >= 0.99


@pytest.mark.usefixtures("low_limits")
def test_item_pearson_lsh_matches_reference_sql(spark, awkward_dir):
    expected = run_sql(correlation_sql.SIMILAR_ITEM_PEARSON, awkward_dir)
    assert_same_table(correlation.item_pearson_lsh(spark, awkward_dir), expected)


def test_beam_candidates_match_reference(spark, awkward_dir):
    sets = query_sets(awkward_dir)
    beam = Beam(n_bits=6, n_permutations=3, width=7)
    candidates = hyperplanes.generate_beam_candidates(
        create_entries_df(spark, sets), beam=beam
    )
    assert collect_sorted_rows(candidates, "id_a", "id_b") == sorted(
        run_beam_search(spark, sets, beam)
    )


def count_stored_rows(df):
    return sum(
        pq.read_metadata(urlparse(file).path).num_rows for file in df.inputFiles()
    )


def test_beam_candidates_are_unique_and_not_materialized(spark):
    sets = {n: {n % 11, 20 + n % 7, 30 + n // 3} for n in range(-450, 450)}
    beam = Beam(n_bits=8, n_permutations=4, width=20)
    candidates = hyperplanes.generate_beam_candidates(
        create_entries_df(spark, sets), beam=beam
    )
    assert collect_sorted_rows(candidates, "id_a", "id_b") == sorted(
        run_beam_search(spark, sets, beam)
    )
    assert count_stored_rows(candidates) <= len(sets) * beam.n_permutations


def test_scoring_materializes_only_candidates_with_a_large_set(spark, monkeypatch):
    monkeypatch.setattr(hyperplanes, "CARRIED", 3)
    sets = {n: {n % 11, 20 + n % 7, 200 + n // 3} for n in range(-450, 450)}
    sets |= {n: set(range(n % 5, 25)) for n in range(500, 505)}
    entries = create_entries_df(spark, sets)
    beam = Beam(n_bits=8, n_permutations=4, width=20)
    scored = score_pairs(
        hyperplanes.generate_beam_candidates(entries, beam=beam, counted=True), entries
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in sorted(run_beam_search(spark, sets, beam))
    ]
    assert collect_sorted_rows(scored, "id_a", "id_b", *overlap.OVERLAP) == expected
    assert count_stored_rows(scored) < len(expected) / 10
