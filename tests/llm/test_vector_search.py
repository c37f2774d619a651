"""Tests for top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from corater.llm import queries, queries_sql, vector_search
from corater.llm.vector_search import (
    SEGMENT_LENGTHS,
    find_nearest_vectors,
    compute_segment_statistics,
)
from tests.llm.support import add_conflicting_columns
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_rows,
)


def create_embeddings_df(spark, rows, element_type="long"):
    return add_conflicting_columns(
        create_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


@pytest.mark.parametrize("metric", ["dot", "euclidean"])
@pytest.mark.parametrize("kind", ["long", "double"])
def test_top_k_across_tiles_with_ties_and_duplicates(spark, monkeypatch, metric, kind):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(vector_search, "CANDIDATE_STRIP", 40)
    monkeypatch.setattr(vector_search, "QUERY_STRIP", 4)
    matrix = np.random.default_rng(1).integers(-2, 3, (400, 21))
    matrix[::3] = matrix[0]
    matrix = matrix if kind == "long" else matrix / 4
    vectors = create_embeddings_df(spark, enumerate(matrix.tolist()), kind)
    expected = []
    for query_id in range(0, 400, 10):
        products = matrix @ matrix[query_id]
        distances = ((matrix - matrix[query_id]) ** 2).sum(axis=1)
        scores, costs = (
            (products, -products) if metric == "dot" else (distances, distances)
        )
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(costs, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, n + 1, vec_id, scores[vec_id].item())
            for n, vec_id in enumerate(top_ids)
        ]
    actual = find_nearest_vectors(vectors.filter("vec_id % 10 = 0"), vectors, 5, metric)
    assert_same_rows(collect_sorted_rows(actual), expected)


def test_upper_bounds_tighten_at_each_level():
    matrix = np.random.default_rng(2).normal(size=(50, 32))
    levels = [
        *(compute_segment_statistics(matrix, length) for length in SEGMENT_LENGTHS),
        matrix,
    ]
    products = [level @ level.T for level in levels]
    for coarse, fine in zip(products, products[1:]):
        assert (coarse >= fine - 1e-9).all() and coarse.mean() > fine.mean()


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [math.inf]),
        (None, [9.0]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (6, []),
        (7, [3.0]),
        (7, [3.0]),
        (8, [-1.0, 0.0, 5.0]),
    ]
    vectors = create_embeddings_df(spark, valid_rows + invalid_rows, "double")
    actual = find_nearest_vectors(vectors.filter("vec_id <= 5"), vectors, 20)
    assert collect_sorted_rows(actual) == [
        (1, 1, 7, 3.0),
        (1, 2, 7, 3.0),
        (1, 3, 6, 0.0),
        (1, 4, 8, -1.0),
    ]
    self_match = find_nearest_vectors(
        vectors.filter("vec_id = 1"), vectors, 1, skip_own=False
    )
    assert collect_sorted_rows(self_match) == [(1, 1, 1, 5.0)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_embeddings_df(spark, [(1, [1])])
    empty_df = create_embeddings_df(spark, [])
    for query_df, candidate_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (empty_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_vectors(query_df, candidate_df, 3).count() == 0


def test_top_inner_products_matches_reference_sql(spark, larger_dir, tmp_path):
    edge_case_rows = [
        (0, [0.5, -0.01]),
        (20, None),
        (1, [math.nan, 1]),
        (2, [None, 1]),
        (3, [-math.inf, 1]),
    ]
    rows = [*edge_case_rows, (-40, [1, 1]), (5, [0.25, 0.0]), (4, [0.25, 0.0])]
    write_rows(
        tmp_path / "embeddings.parquet", rows, "vec_id long, embedding array<float>"
    )
    for data_dir in (larger_dir, str(tmp_path)):
        expected = run_sql(queries_sql.TOP_INNER_PRODUCTS, data_dir)
        assert_same_table(queries.top_inner_products(spark, data_dir), expected)
