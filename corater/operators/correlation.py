"""User-user and item-item Pearson correlation over co-ratings.

A correlation graph has the schema ``(id_a, id_b, n_shared, score)``. Each side is mean-centred over
the co-ratings only. Pairs with zero variance on either side have no score and are dropped; negative
and zero scores are kept. Scores are not rounded, because predictions are computed from them.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    isnan,
    sqrt,
    try_divide,
    var_pop,
)

from corater.functions.numeric import round_column, round_array
from corater.operators.overlap import (
    find_shared_members,
    cells_to_entries,
    intersect_pairs,
    compute_set_sizes,
)
from corater.operators.pair_blocks import reduce_pairs
from corater.operators.pairs import PAIR_KEY, order_pair_ids, with_pair_attributes
from corater.plans.packs import find_key_runs

# Minimum number of co-ratings needed to correlate two users or two items.
MIN_OVERLAP = {"user": 6, "item": 2}


def correlate(
    cells: DataFrame,
    side: str,
    min_overlap: int | None = None,
    touched: DataFrame | None = None,
    ordinary: bool = False,
) -> DataFrame:
    """Build the user or item correlation graph, or the subgraph ``find_shared_members`` selects."""
    min_overlap = MIN_OVERLAP[side] if min_overlap is None else min_overlap
    entries = cells_to_entries(cells, side, "rating")
    if touched is None:
        reducers = (
            partial(func, min_overlap=min_overlap) for func in (block_pearson, pearson)
        )
        return order_pair_ids(
            reduce_pairs(entries, min_overlap, *reducers, ordinary, named=False)
        )
    co_ratings = find_shared_members(
        entries, min_overlap, touched, ordinary, named=False
    )
    return order_pair_ids(pearson(co_ratings, min_overlap))


def correlate_pairs(
    cells: DataFrame, pairs: DataFrame, side: str, min_overlap: int | None = None
) -> DataFrame:
    """Build the correlation graph for only the given ``pairs``, which must be distinct."""
    min_overlap = MIN_OVERLAP[side] if min_overlap is None else min_overlap
    entries = cells_to_entries(cells, side, "rating")
    co_ratings = intersect_pairs(
        with_pair_attributes(pairs.select(*PAIR_KEY), compute_set_sizes(entries)),
        entries,
    )
    return order_pair_ids(pearson(co_ratings, min_overlap))


def pearson(
    co_ratings: DataFrame, min_overlap: int, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Correlate ``rating_a`` and ``rating_b`` within each group of ``keys``.

    Spark's ``corr`` fails on zero-variance input in ANSI mode, so the score is computed from the
    same running moments, which avoid the catastrophic cancellation of raw sums of squares.
    """
    x, y = "rating_a", "rating_b"
    score = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return (
        co_ratings.groupBy(*keys)
        .agg(
            count("*").alias("n_shared"),
            score.alias("score"),
            (_has_variance(x) & _has_variance(y)).alias("varies"),
        )
        .where((col("n_shared") >= min_overlap) & col("varies") & ~isnan("score"))
        .select(*keys, "n_shared", expr("greatest(-1D, least(1D, score)) AS score"))
    )


def block_pearson(co_ratings: pd.DataFrame, min_overlap: int) -> pd.DataFrame:
    """Compute ``pearson`` locally within a task. ``co_ratings`` must be sorted by pair."""
    starts, n_shared = find_key_runs(co_ratings, PAIR_KEY)
    is_valid, centred = n_shared >= min_overlap, []
    with np.errstate(all="ignore"):
        for values in (co_ratings.rating_a.to_numpy(), co_ratings.rating_b.to_numpy()):
            minima, maxima = (
                ufunc.reduceat(values, starts) for ufunc in (np.minimum, np.maximum)
            )
            is_valid &= round_array(maxima) > round_array(minima)
            shifted = values - np.repeat(minima, n_shared)
            centred.append(
                shifted
                - np.repeat(np.add.reduceat(shifted, starts) / n_shared, n_shared)
            )
        x, y = centred
        cov_xy, var_x, var_y = (
            np.add.reduceat(terms, starts) / n_shared for terms in (x * y, x * x, y * y)
        )
        score = cov_xy / np.sqrt(var_x * var_y)
    graph = (
        co_ratings[PAIR_KEY]
        .take(starts)
        .assign(n_shared=n_shared, score=score.clip(-1, 1))
    )
    return graph[is_valid & ~np.isnan(score)]


def _has_variance(column: str) -> Column:
    """Return an aggregate that checks whether the column varies at nine decimal places."""
    return round_column(F.max(column)) > round_column(F.min(column))
