"""Tests for merging new ratings into materialized cells."""

import pytest

from corater.operators.ratings import RATING_COLUMNS, merge_ratings, materialize_cells
from corater.sources.inputs import RATING_SCHEMA
from tests.support import get_input_files, create_df, collect_sorted_rows


@pytest.mark.parametrize(("n_added", "is_stored"), [(1, False), (500, True)])
def test_merge_rewrites_cells_only_for_large_updates(spark, n_added, is_stored):
    cells = materialize_cells(
        create_df(spark, [(n, 0, 1.0) for n in range(2000)], RATING_SCHEMA)
    )
    merged = merge_ratings(
        cells, create_df(spark, [(n, 0, 5.0) for n in range(n_added)], RATING_SCHEMA)
    )
    assert collect_sorted_rows(merged, *RATING_COLUMNS) == [
        (n, 0, 3.0 if n < n_added else 1.0) for n in range(2000)
    ]
    assert set(get_input_files(cells)).isdisjoint(get_input_files(merged)) == is_stored
