"""Tests for user-based recommendations against brute-force prediction of every unrated cell."""

import random
import re
from contextlib import nullcontext

import pytest

from corater.operators.neighbourhood import NeighbourModel
from corater.operators.ratings import materialize_cells
from corater.operators.recommend import select_top_items, recommend
from corater.sources.inputs import RATING_SCHEMA
from tests.support import (
    assert_same_rows,
    create_df,
    lowered_limits,
    collect_sorted_rows,
)


@pytest.mark.parametrize("limits", [nullcontext, lowered_limits])
def test_aggregates_weighted_ratings_without_shuffling_partial_sums(spark, limits):
    rng = random.Random(3)
    rated = {
        (u, i) for u in range(25) for i in rng.sample(range(30), 20 if u < 2 else 6)
    }
    cells = create_df(
        spark, [(*cell, rng.uniform(1, 5)) for cell in rated], RATING_SCHEMA
    )
    edges = [
        (a, b, 6, rng.uniform(-1, 1))
        for a in range(5)
        for b in range(a + 1, 25, 1 + a % 2)
    ]
    graph = create_df(spark, edges, "id_a long, id_b long, n_shared long, score double")
    model = NeighbourModel("user", materialize_cells(cells), graph)
    unrated = {(u, i) for u in range(25) for i in range(30)} - rated
    predicted = model.predict(create_df(spark, unrated, "user_id long, item_id long"))
    scored = predicted.filter("n_neighbours > 0").withColumnRenamed(
        "prediction", "score"
    )
    with limits():
        recommendations = recommend(model, 3)
    assert_same_rows(
        collect_sorted_rows(recommendations),
        collect_sorted_rows(select_top_items(scored, 3)),
    )
    plan = recommendations._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange .*\n.*partial_sum\(\(weight", plan)


def test_user_filter_does_not_shuffle_edges(spark):
    cells = create_df(
        spark, [(u, u + n, 1.0 + n) for u in range(4) for n in range(3)], RATING_SCHEMA
    )
    edges = [(0, 1, 6, 0.5), (1, 2, 6, -0.5), (2, 3, 6, 1.0)]
    graph = create_df(spark, edges, "id_a long, id_b long, n_shared long, score double")
    model = NeighbourModel("user", materialize_cells(cells), graph)
    recommendations = recommend(
        model, users=create_df(spark, [(1,), (1,), (9,)], "user_id long")
    )

    def get_semi_join_outputs(plan):
        outputs = (
            [plan.output().toString()] if "LeftSemi" in plan.simpleString(10) else []
        )
        children = (plan.children().apply(n) for n in range(plan.children().size()))
        return outputs + [
            columns for child in children for columns in get_semi_join_outputs(child)
        ]

    assert not [
        c
        for c in get_semi_join_outputs(
            recommendations._jdf.queryExecution().optimizedPlan()
        )
        if "weight" in c
    ]
    assert (
        collect_sorted_rows(recommendations)
        == collect_sorted_rows(recommend(model).filter("user_id = 1"))
        != []
    )
