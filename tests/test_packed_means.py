"""Test the mean ratings used for prediction on inputs that span multiple blocks."""

import pytest

from corater.operators.ratings import (
    leave_one_out_means,
    materialize_cells,
    compute_side_means,
)
from corater.plans import packs
from corater.sources.inputs import RATING_SCHEMA
from tests.support import assert_same_rows, configured, create_df, collect_sorted_rows
from tests.traffic import grouped_ratings, measure_shuffle_bytes


def test_leave_one_out_means_shuffle_few_bytes_per_cell(spark, monkeypatch):
    monkeypatch.setattr(packs, "BLOCK_ROWS", 20_000)
    cells = materialize_cells(grouped_ratings(spark))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert (
            0
            < measure_shuffle_bytes(spark, lambda: leave_one_out_means(cells))
            < 8 * cells.count()
        )


@pytest.mark.parametrize(
    "means", [leave_one_out_means, lambda cells: compute_side_means(cells, "item")]
)
def test_means_are_independent_of_block_size(spark, low_limits, monkeypatch, means):
    rating_counts = {-(2**63): 1, 0: 70, 5: 2, 2**63 - 1: 9}
    rows = [
        (user, item, item % 7 / 3)
        for user, count in rating_counts.items()
        for item in range(count)
    ]
    cells = materialize_cells(create_df(spark, rows + rows[::4], RATING_SCHEMA))
    single_block_df = means(cells)
    monkeypatch.setattr(packs, "BLOCK_ROWS", 20)
    multi_block_df = means(cells)
    assert multi_block_df.dtypes == single_block_df.dtypes
    assert_same_rows(
        collect_sorted_rows(multi_block_df), collect_sorted_rows(single_block_df)
    )
