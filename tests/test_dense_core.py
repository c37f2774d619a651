"""Tests for pruning a long chain during dense core extraction."""

from corater.operators import matrix
from corater.sources.inputs import RATING_SCHEMA
from tests.support import create_df, collect_sorted_rows


def test_prunes_chain_with_single_rewrite_of_cells(spark, monkeypatch):
    cycle = [(n, (n + step) % 50, 3.0) for n in range(50) for step in (0, 1)]
    chain = [(-n, step - n, 1.0) for n in (1, 2, 3) for step in (0, 1)]
    materialized_dfs = []
    original_materialize = matrix.materialize
    monkeypatch.setattr(
        matrix,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    core = matrix.extract_dense_core(
        create_df(spark, cycle + chain, RATING_SCHEMA), 2, 2
    )
    assert collect_sorted_rows(core) == sorted((*cell, 2, 2) for cell in cycle)
    assert sum("rating" in df.columns for df in materialized_dfs) == 2
