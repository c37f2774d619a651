"""Tests for the factor model using dense least squares, brute-force ranking and holdout accuracy."""

import numpy as np
import pytest

from corater.jobs import factors
from corater.operators import top_scores
from corater.operators.ratings import filter_valid_ratings
from corater.queries.prediction import blend_predictors, predict_model_based
from corater.queries.tables import Tables
from corater.sources.inputs import Inputs
from tests.support import create_df, collect_sorted_rows


def compute_residuals(ratings, user_factors, item_factors):
    return np.array(
        [
            rating - user_factors[user] @ item_factors[item]
            for user, item, rating in ratings
        ]
    )


def test_model_based_job_rescales_predictions_to_rating_range(spark, larger_dir):
    rows = collect_sorted_rows(predict_model_based(spark, larger_dir))
    predicted = {(user, item): value for user, item, value in rows}
    ratings_path, holdout_path = Tables(spark, larger_dir).paths(
        "rating_lines", "holdout_lines"
    )
    holdout = collect_sorted_rows(
        filter_valid_ratings(Inputs(spark).ratings(holdout_path, header="first"))
    )
    training = set(
        collect_sorted_rows(filter_valid_ratings(Inputs(spark).ratings(ratings_path)))
    ) - set(holdout)
    users, items, _ = map(set, zip(*training))
    scorable = [row for row in holdout if row[0] in users and row[1] in items]
    assert rows == [(user, item, predicted[user, item]) for user, item, _ in scorable]
    assert (min(predicted.values()), max(predicted.values())) == (1, 5)
    assert (
        np.corrcoef([row[2] for row in scorable], [row[2] for row in rows])[0, 1] > 0.5
    )


def test_blend_is_fitted_out_of_fold_and_outperforms_each_predictor(spark, larger_dir):
    cells = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(blend_predictors(spark, larger_dir))
    }
    assert all(fold == sum(cell) % 5 for cell, (fold, *_) in cells.items())
    holdout = collect_sorted_rows(Tables(spark, larger_dir).holdout())
    rows = np.array(
        [(*cells[user, item], r) for user, item, r in holdout if (user, item) in cells]
    )
    folds = rows[:, 0]
    blended = rows[:, 4]
    ratings = rows[:, 5]
    features = np.column_stack([np.ones(len(rows)), rows[:, 1:4]])
    for fold in range(5):
        weights = np.linalg.lstsq(features[folds != fold], ratings[folds != fold])[0]
        assert blended[folds == fold] == pytest.approx(
            features[folds == fold] @ weights
        )
    *predictor_mses, blend_mse = np.mean((rows[:, 1:5] - ratings[:, None]) ** 2, axis=0)
    assert blend_mse < min(predictor_mses)


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        factors.load_model(spark, str(tmp_path))


def test_emits_only_top_scores_per_tile(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "N_CENTRES", 2)
    monkeypatch.setattr(top_scores, "TILE_SIDE", 50)
    rng = np.random.default_rng(5)
    user_factors = rng.normal(size=(300, 3))
    item_factors = rng.normal(size=(200, 3))
    factor_dfs = (
        create_df(spark, enumerate(vectors.tolist()), schema)
        for vectors, schema in [
            (user_factors, "user_id long, u array<double>"),
            (item_factors, "item_id long, v array<double>"),
        ]
    )
    candidates = collect_sorted_rows(
        top_scores._score_candidates(*factor_dfs, 3, 2), "user_id", "item_id"
    )
    top_items = np.argsort(-user_factors @ item_factors.T)[:, :2].tolist()
    assert set(candidates) >= {
        (user, item) for user, items in enumerate(top_items) for item in items
    }
    assert len(set(candidates)) == len(candidates) <= len(user_factors) * 2 * 4
