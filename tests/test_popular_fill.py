"""Test filling recommendation lists with the most popular items."""

from collections import Counter

import pytest

from corater.operators import recommend
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize("longest", [4, 12])
def test_full_ranking_is_used_only_when_top_items_are_exhausted(
    spark, monkeypatch, longest
):
    cells = [(user, item) for user in range(longest + 1) for item in range(user)]
    cells += [(50, item) for item in range(7, 13)]
    users = [*range(longest + 1), 50]
    recs = [(1, 1, 1, 4.5), (2, 1, 9, 4.0), (2, 2, 3, 3.0)]
    rater_counts = Counter(item for _, item in cells)
    expected = []
    for user in users:
        user_recs = [
            (item, "neighbours", score)
            for user_id, _, item, score in recs
            if user_id == user
        ]
        excluded_items = {row[0] for row in user_recs} | {
            item for user_id, item in cells if user_id == user
        }
        candidates = sorted(
            rater_counts.keys() - excluded_items,
            key=lambda item: (-rater_counts[item], item),
        )
        rows = [*user_recs, *((item, "popular", None) for item in candidates)][:2]
        expected += [
            (user, rank, *row, rater_counts[row[0]]) for rank, row in enumerate(rows, 1)
        ]

    calls = []
    original_with_position = recommend.with_position
    monkeypatch.setattr(
        recommend,
        "with_position",
        lambda *args: calls.append(1) or original_with_position(*args),
    )
    filled_df = recommend.fill_with_popular(
        create_df(spark, recs, "user_id long, place int, item_id long, score double"),
        create_df(spark, zip(users), "user_id long"),
        create_df(spark, cells, "user_id long, item_id long"),
        2,
    )
    assert collect_sorted_rows(filled_df) == expected
    assert bool(calls) == (longest == 12)
