"""NumPy helpers for testing factor models, including a closed-form ridge regression solver."""

from collections import defaultdict

import numpy as np

from tests.support import collect_sorted_rows


def collect_factors(df):
    factors = {"user": {}, "item": {}}
    for side, entity_id, features in collect_sorted_rows(df, "side", "id", "features"):
        assert entity_id not in factors[side]
        factors[side][entity_id] = np.array(features)
    return factors["user"], factors["item"]


def solve_ridge(ratings, item_factors, reg=0.5):
    """Solve a ridge regression per user, ignoring ratings of items not in ``item_factors``."""
    samples_by_user = defaultdict(list)
    for user, item, rating in ratings:
        if item in item_factors:
            samples_by_user[user].append((item_factors[item], rating))
    user_factors = {}
    for user, samples in samples_by_user.items():
        x, y = map(np.array, zip(*samples))
        user_factors[user] = np.linalg.solve(
            x.T @ x + reg * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return user_factors


def assert_same_vectors(actual, expected, tolerance):
    assert actual.keys() == expected.keys() and actual
    assert (
        max(np.abs(actual[key] - expected[key]).max() for key in expected) < tolerance
    )
