"""Linear algebra on small dense matrices, expressed as SQL so it runs in generated JVM code.

A vector is an ``array<double>`` column whose length, ``rank``, is known in advance. NumPy
equivalents are provided for tasks that process a whole block of vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vector columns."""
    return expr(" + ".join(f"{left}[{n}] * {right}[{n}]" for n in range(rank)))


def aggregate_normal_equations(
    df: DataFrame, key: str, rank: int, weight: str = "1"
) -> DataFrame:
    """Aggregate ``n_ratings`` and the normal-equation ``sums`` for each ``key``.

    Each row has a ``rating`` and ``features`` and is weighted by the SQL expression ``weight``.
    Partial aggregation runs before the shuffle, so a key can have any number of rows.
    """
    values = [*(f"features[{n}]" for n in range(rank)), "rating"]
    sums = ", ".join(
        f"sum({weight} * {values[i]} * {values[j]})"
        for i, j in _lower_triangle_indices(rank)
    )
    return df.groupBy(key).agg(
        expr(f"sum({weight}) AS n_ratings"), expr(f"array({sums}) AS sums")
    )


def ridge_regression(equations_df: DataFrame, rank: int, penalty: float) -> DataFrame:
    """Solve a ridge regression for each row returned by ``aggregate_normal_equations``.

    The solution x minimises the sum of (rating - x.f)^2 + penalty * |x|^2 over a key's ratings,
    where f is a rating's feature vector. Adds x as ``features``, along with the totals
    ``squared_error`` and ``squared_norms`` (|x|^2 + |f|^2) over those ratings.
    """
    if penalty <= 0:
        raise ValueError(f"a unique solution needs a positive penalty, not {penalty}")
    dims = range(rank)
    gram = {
        entry: f"sums[{n}]" for n, entry in enumerate(_lower_triangle_indices(rank))
    }
    trace = " + ".join(gram[n, n] for n in dims)
    gram |= {(n, n): f"({gram[n, n]} + {penalty}D * n_ratings)" for n in dims}
    # Gauss-Jordan elimination needs no pivoting because the matrix is positive definite. It leaves
    # the minimum loss in the last diagonal entry.
    solved_df = equations_df
    for p in dims:
        updated_entries = [(i, j) for i, j in gram if i > p and j != p]
        elimination_exprs = (
            f"{gram[i, j]} - {gram[i, p]} * {gram[max(j, p), min(j, p)]} / {gram[p, p]}"
            f" AS g{p}_{i}_{j}"
            for i, j in updated_entries
        )
        solved_df = solved_df.selectExpr("*", *elimination_exprs)
        gram |= {(i, j): f"g{p}_{i}_{j}" for i, j in updated_entries}

    solution = [f"({gram[rank, n]} / {gram[n, n]})" for n in dims]
    solution_norms = f"n_ratings * ({' + '.join(f'{x} * {x}' for x in solution)})"
    return solved_df.selectExpr(
        *equations_df.columns,
        f"array({', '.join(solution)}) AS features",
        f"greatest({gram[rank, rank]} - {penalty}D * {solution_norms}, 0D) AS squared_error",
        f"{trace} + {solution_norms} AS squared_norms",
    )


def flatten_list_array(list_array: pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array in row order."""
    return list_array.combine_chunks().flatten().to_numpy()


def aggregate_normal_equations_array(
    group_ids: np.ndarray, n_groups: int, features: np.ndarray, ratings: np.ndarray
) -> np.ndarray:
    """Compute ``aggregate_normal_equations`` in NumPy.

    Returns one column per group, holding its rating count followed by its sums.
    """
    values = [*np.ascontiguousarray(features.T), ratings]
    entries = _lower_triangle_indices(features.shape[1])
    sums = np.empty((1 + len(entries), n_groups))
    sums[0] = np.bincount(group_ids, minlength=n_groups)
    for total, (i, j) in zip(sums[1:], entries):
        total[:] = np.bincount(group_ids, values[i] * values[j], n_groups)
    return sums


def solve_ridge_systems(
    sums: np.ndarray, rank: int, penalty: float
) -> tuple[np.ndarray, ...]:
    """Compute ``ridge_regression`` in NumPy on the output of ``aggregate_normal_equations_array``.

    Returns rating counts, features, squared errors and squared norms. Overwrites ``sums`` in place.
    """
    n_ratings = sums[0]
    gram = dict(zip(_lower_triangle_indices(rank), sums[1:]))
    dims = range(rank)
    trace = sum(gram[n, n] for n in dims)
    for n in dims:
        gram[n, n] += penalty * n_ratings
    for p in dims:
        for i, j in gram:
            if i > p and j != p:
                gram[i, j] -= gram[i, p] * gram[max(j, p), min(j, p)] / gram[p, p]
    solution = np.stack([gram[rank, n] / gram[n, n] for n in dims], axis=1)
    solution_norms = n_ratings * (solution**2).sum(axis=1)
    squared_errors = np.maximum(gram[rank, rank] - penalty * solution_norms, 0)
    return n_ratings.astype(np.int64), solution, squared_errors, trace + solution_norms


def _lower_triangle_indices(rank: int) -> list[tuple[int, int]]:
    """Return the lower-triangle indices of the Gram matrix of (features, rating).

    The last row holds the right-hand side of the normal equations.
    """
    return [(i, j) for i in range(rank + 1) for j in range(i + 1)]
