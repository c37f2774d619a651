"""Test each pipeline stage on the example matrix against values that can be checked by hand."""

import pytest

from corater.functions.measures import Cosine, Jaccard
from corater.operators.evaluation import (
    compute_accuracy,
    compute_error_histogram,
    compute_prediction_errors,
)
from corater.operators.matrix import audiences
from corater.operators.neighbourhood import (
    NeighbourModel,
    find_corrected_predictions,
    rescale,
)
from corater.operators.ratings import materialize_cells, exclude_holdout
from corater.operators.search import METHODS, similar_pairs
from corater.sources.inputs import RATING_SCHEMA
from tests.example import HELD_OUT, MATRIX
from tests.support import collect_by_pair, create_df, collect_sorted_rows


def approx(expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (u, i, float(r)) for u, row in enumerate(MATRIX) for i, r in enumerate(row) if r
    ]
    return create_df(spark, rows, RATING_SCHEMA)


@pytest.fixture(scope="module")
def holdout(spark):
    return create_df(spark, HELD_OUT, RATING_SCHEMA)


@pytest.fixture(scope="module")
def models(ratings, holdout):
    train_df = materialize_cells(exclude_holdout(ratings, holdout))
    return {
        "user": NeighbourModel.fit(train_df, "user", min_overlap=2),
        "item": NeighbourModel.fit_similar_items(train_df, ratings),
    }


@pytest.mark.parametrize("method", METHODS)
def test_jaccard_pairs(ratings, method):
    actual = collect_by_pair(similar_pairs(audiences(ratings), Jaccard(), method))
    assert actual == {
        (0, 1): 1,
        (0, 3): 1,
        (1, 3): 1,
        (0, 2): 0.8,
        (1, 2): 0.8,
        (2, 3): 0.8,
    }


@pytest.mark.parametrize("method", METHODS)
def test_cosine_pairs(ratings, method):
    expected = dict.fromkeys([(0, 1), (0, 3), (1, 3)], 1)
    expected |= dict.fromkeys([(0, 2), (1, 2), (2, 3)], 0.894427)
    expected |= dict.fromkeys([(0, 4), (1, 4), (3, 4)], 0.516398)
    assert collect_by_pair(
        similar_pairs(audiences(ratings), Cosine(), method)
    ) == approx(expected)


def test_user_with_constant_ratings_has_no_correlations(models):
    expected = {(0, 1): 1, (0, 2): -0.866025, (1, 2): 0.596285, (1, 4): -1, (2, 4): -1}
    assert collect_by_pair(models["user"].graph) == approx(expected)


def test_similarity_filter_prunes_item_correlations(models):
    expected = {(0, 1): 0.581675, (0, 2): 0.970725, (0, 3): -0.5}
    expected |= {(1, 2): 0.755929, (1, 3): -0.254824}
    assert collect_by_pair(models["item"].graph) == approx(expected)
    unfiltered_model = NeighbourModel.fit(models["item"].cells, "item")
    assert collect_by_pair(unfiltered_model.graph) == approx(
        expected | {(1, 4): 1, (3, 4): 1}
    )


@pytest.mark.parametrize(
    ("side", "combine", "expected", "rmse", "counts"),
    [
        ("user", "weighted", [3.191458, 3, 3], 0.7425, [2, 1, 0, 0, 0]),
        ("user", "last", [2.666667, 3, 3.666667], 0.7935, [2, 1, 0, 0, 0]),
        ("item", "weighted", [-3.037406, 3, 0.613262, 2.5], 4.1002, [1, 0, 1, 1, 1]),
        ("item", "last", [-2.375, 3, 0.375, 2.5], 3.8740, [1, 0, 1, 1, 1]),
    ],
)
def test_predictions(models, holdout, side, combine, expected, rmse, counts):
    predictions_df = models[side].predict(holdout, combine)
    rows = collect_sorted_rows(predictions_df, "user_id", "item_id", "prediction")
    assert [prediction for *_, prediction in rows] == approx(expected)
    metrics = compute_accuracy(
        compute_prediction_errors(predictions_df, holdout, "left")
    ).first()
    assert metrics == (
        len(expected),
        4 - len(expected),
        pytest.approx(rmse, abs=1e-4),
        counts,
    )


def test_range_correction_does_not_clamp_predictions(models, holdout):
    (row,) = collect_sorted_rows(
        find_corrected_predictions(models["item"].predict(holdout))
    )
    assert row == (0, 3, approx(-4.662406), 3.25, approx(-3.037406), True)


@pytest.mark.parametrize(
    ("raw", "expected"),
    [([-2.0, 0.0, 6.0], [1.0, 2.0, 5.0]), ([3.0, 3.0], [None, None])],
)
def test_rescaling(spark, raw, expected):
    rescaled_df = rescale(create_df(spark, zip(raw), "prediction double"))
    assert collect_sorted_rows(rescaled_df) == list(zip(raw, expected))


def test_boundary_errors_fall_in_upper_histogram_bin(spark):
    scored_df = create_df(
        spark, [(4.3, 3.3), (4.1, 0.1), (5, -9)], "rating double, prediction double"
    )
    assert [n for *_, n in collect_sorted_rows(compute_error_histogram(scored_df))] == [
        0,
        1,
        0,
        0,
        2,
    ]
