"""Test the shuffles and intermediate writes of the similarity searches and the recall audit."""

from itertools import combinations

import pytest

from corater.operators import minhash
from corater.operators.search import audit_recall
from tests.support import (
    collect_by_pair,
    create_entries_df,
    create_df,
    recorded_writes,
    collect_sorted_rows,
)


def test_recall_audit_does_not_materialize_dissimilar_pairs(spark):
    sets = {n: {-1, *range(5 * n, 5 * n + 5)} for n in range(40)}
    with recorded_writes() as written_dfs:
        audit_df = audit_recall(create_entries_df(spark, sets | {40: sets[0] | {-2}}))
    assert collect_sorted_rows(audit_df, "n_truth", "n_found", "tp") == [(1, 1, 1)] * 2
    assert max(df.count() for df in written_dfs if "weight" in df.columns) == 1


@pytest.mark.usefixtures("low_limits")
def test_popular_member_does_not_trigger_signature_materialization(spark):
    sets = {n: {-1, n} if n < 15 else {n} for n in range(60)}
    with recorded_writes() as written_dfs:
        candidates_df = minhash.generate_candidates(
            create_entries_df(spark, sets), minhash.Banding(60, 1)
        )
    assert collect_by_pair(candidates_df, "n_bands").keys() == {
        (a, b) for b in range(15) for a in range(b)
    }
    assert not [df for df in written_dfs if "signature" in df.columns]


def test_small_sets_are_compared_without_materializing_signatures(spark):
    sets = {size: set(range(size)) for size in (1, 2, 7, 8, 9, 30)}
    entries = create_entries_df(spark, sets)
    pairs = list(combinations(sets, 2))
    signatures = dict(
        collect_sorted_rows(minhash.signatures(entries, 8), "id", "signature")
    )
    with recorded_writes() as written_dfs:
        agreement_df = minhash.with_signature_agreement(
            create_df(spark, pairs, "id_a long, id_b long"), entries, 8
        )
    expected = {
        (a, b): [x == y for x, y in zip(signatures[a], signatures[b])] for a, b in pairs
    }
    assert collect_by_pair(agreement_df, "agreement") == expected
    assert [len(values) for _, values in collect_sorted_rows(written_dfs[-1])] == [
        1,
        2,
        7,
        8,
        8,
        8,
    ]


def test_bucket_index_shuffles_only_its_output_columns(spark):
    index_df = minhash.bucket_index(
        create_entries_df(spark, {1: {4}, 2: {4}, 3: {5}}), minhash.Banding(3, 3)
    )
    assert collect_sorted_rows(index_df, "id", "bucket_size") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert "bucket#" not in index_df._jdf.queryExecution().executedPlan().toString()
