"""Test blockwise correlations and intersections against brute force, plus their shuffles and writes."""

import random
import re
from contextlib import nullcontext
from itertools import combinations
from statistics import correlation

import pandas as pd
import pytest

from corater.operators.correlation import correlate
from corater.operators.evaluation import compute_accuracy, compute_prediction_errors
from corater.operators.neighbourhood import NeighbourModel, find_rated_neighbours
from corater.operators.ratings import fold_of, materialize_cells
from corater.operators.tuning import (
    compare_combiners,
    cross_validate_users,
    graph_coverage,
    overlap_sweep,
)
from corater.plans import packs
from corater.plans.skew import find_frequent_keys
from corater.sources.inputs import RATING_SCHEMA
from corater.streaming import models
from tests.support import (
    assert_same_rows,
    collect_by_pair,
    create_df,
    lowered_limits,
    recorded_writes,
    collect_sorted_rows,
)

IDS = [-(2**63), 2**63 - 1, *range(-14, 14)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def profiles():
    """Return ratings by user and item. Three users rate nearly every item, and all rate item 0."""
    rng = random.Random(5)
    return {
        user: {
            item: float(rng.randint(1, 5)) for item in [0, *rng.sample(IDS, n_items)]
        }
        for user, n_items in zip(IDS, [26] * 3 + [2, 7, 12] * 9)
    }


@pytest.fixture(scope="module")
def ratings(spark, profiles):
    rows = [
        (user, *item_rating)
        for user, profile in profiles.items()
        for item_rating in profile.items()
    ]
    return create_df(spark, rows + rows[::9], RATING_SCHEMA)


@pytest.fixture(scope="module")
def cells(ratings):
    return materialize_cells(ratings)


@pytest.fixture(scope="module")
def model(cells):
    return NeighbourModel.fit(cells, "user", 3)


@pytest.fixture(scope="module")
def holdout(spark):
    rows = [(user, item, 3.0) for user in [*IDS, 99] for item in [*IDS[::4], 99]]
    return create_df(spark, rows + rows[::5], RATING_SCHEMA)


@pytest.fixture(params=[nullcontext, lowered_limits])
def small_blocks(request, monkeypatch):
    monkeypatch.setattr(packs, "BLOCK_ROWS", 200)
    with request.param():
        yield


def test_pack_round_trip_is_lossless():
    packing = packs.Packing(
        {"id": "long", "value": "double"}, ["id"], n_blocks=3, block_rows=7
    )
    input_pdf = pd.DataFrame({"id": IDS, "value": [-0.0, 5e-324, 1 / 3] * 10})
    unpacked_pdf = pd.concat(
        packing.chunks(packing.pack([input_pdf[:0], input_pdf[:20], input_pdf[20:]]))
    )
    assert unpacked_pdf.sort_values("id").to_csv(index=False) == input_pdf.sort_values(
        "id"
    ).to_csv(index=False)
    assert packing.unpack([]).dtypes.equals(input_pdf.dtypes)


def test_frequent_keys_are_exact_at_threshold(spark):
    df = spark.range(9_000).selectExpr("if(id <= 2000, id % 2, id) AS key")
    assert collect_sorted_rows(find_frequent_keys(df, "key", 1_000, "n_rows")) == [
        (0, 1_001)
    ]


@pytest.mark.usefixtures("small_blocks")
def test_correlate_does_not_materialize_co_ratings_of_typical_users(profiles, cells):
    expected = {}
    for a, b in combinations(sorted(profiles), 2):
        x, y = zip(
            *((r, profiles[b][i]) for i, r in profiles[a].items() if i in profiles[b])
        )
        if len(x) >= 3 and len(set(x)) > 1 and len(set(y)) > 1:
            expected[a, b] = correlation(x, y)
    with recorded_writes() as written_dfs:
        graph = correlate(cells, "user", 3)
    assert collect_by_pair(graph) == pytest.approx(expected, abs=1e-12)
    assert max(df.count() for df in written_dfs) <= cells.count()


def test_overlap_sweep_shuffles_neighbour_ratings_once_for_all_thresholds(
    model, holdout
):
    sweep_df = overlap_sweep(model, holdout, [3, 6])
    stricter_model = NeighbourModel(
        "user", model.cells, model.graph.where("n_shared >= 6")
    )
    expected = [
        (n, *graph_coverage(m, holdout).first())
        for n, m in [(3, model), (6, stricter_model)]
    ]
    assert not re.search(
        r"hashpartitioning\(user_id\S+ item_id\S+ min_overlap",
        get_executed_plan(sweep_df),
    )
    assert_same_rows(collect_sorted_rows(sweep_df), expected)


def test_compare_combiners_does_not_materialize_neighbour_ratings(model, holdout):
    with recorded_writes() as written_dfs:
        comparison_df = compare_combiners(model, holdout).where(
            "predictor != 'user_mean'"
        )
    expected = []
    for combiner in ("last", "weighted"):
        errors_df = compute_prediction_errors(
            model.predict(holdout, combiner), holdout, "left"
        )
        expected.append((f"user_{combiner}", *compute_accuracy(errors_df).first()[:3]))
    assert_same_rows(collect_sorted_rows(comparison_df), expected)
    assert not [df for df in written_dfs if "neighbour_id" in df.columns]


@pytest.fixture(scope="module")
def fold_by_fold(ratings):
    """Return the expected metrics for three folds, fitting a separate model for each."""
    metrics = []
    for fold in range(3):
        is_holdout = fold_of("user_id", "item_id", 3) == fold
        holdout_df = ratings.where(is_holdout)
        training_cells = materialize_cells(ratings.where(~is_holdout))
        coverage_df = graph_coverage(
            NeighbourModel.fit(training_cells, "user", 3), holdout_df
        )
        metrics.append((fold, holdout_df.count(), *coverage_df.first()[1:]))
    return metrics


@pytest.mark.usefixtures("small_blocks")
def test_cross_validation_does_not_materialize_co_ratings_of_typical_users(
    ratings, cells, fold_by_fold
):
    with recorded_writes() as written_dfs:
        metrics_df = cross_validate_users(ratings, n_folds=3, min_overlap=3)
    assert_same_rows(collect_sorted_rows(metrics_df), fold_by_fold)
    assert max(df.count() for df in written_dfs) <= cells.count()


@pytest.mark.usefixtures("small_blocks")
def test_finds_neighbours_without_shuffling_individual_candidates(
    profiles, model, holdout
):
    weights = collect_by_pair(model.graph)
    expected = [
        (user, item, neighbour, profile[item], weights[pair])
        for user, item in set(collect_sorted_rows(holdout, "user_id", "item_id"))
        for neighbour, profile in profiles.items()
        if item in profile
        and (pair := (min(user, neighbour), max(user, neighbour))) in weights
    ]
    neighbours_df = find_rated_neighbours(
        holdout, model.cells, model.graph, "user"
    ).drop("n_shared")
    assert not re.search(r"Join \[id_b\S+ member", get_executed_plan(neighbours_df))
    assert collect_sorted_rows(neighbours_df) == sorted(expected)


def test_predicts_large_batch_without_copying_model(
    spark, ratings, cells, holdout, tmp_path, monkeypatch
):
    ratings.write.parquet(str(tmp_path / "ratings"))
    stored_model = models.StoredNeighbours(
        spark, str(tmp_path / "ratings"), str(tmp_path), "item"
    )
    expected = collect_sorted_rows(NeighbourModel.fit(cells, "item").predict(holdout))
    with recorded_writes() as written_dfs:
        assert_same_rows(collect_sorted_rows(stored_model.predict(holdout)), expected)
    assert not [df for df in written_dfs if {"score", "rating"} & set(df.columns)]
    monkeypatch.setattr(models, "LARGE_BATCH", 100)
    assert_same_rows(collect_sorted_rows(stored_model.predict(holdout)), expected)
