"""Lookup of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corater.queries import (
    correlation,
    evaluation,
    factors,
    hashing,
    prediction,
    ratings,
    similarity,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ratings,
    similarity,
    hashing,
    correlation,
    prediction,
    evaluation,
    factors,
    streams,
)


def build_catalog() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
