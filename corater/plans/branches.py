"""Helpers for building independent DataFrames concurrently and unioning them."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_BRANCHES = 4


def run_concurrently(
    spark: SparkSession, build: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Call ``build`` for each key in a thread pool, so concurrent Spark jobs fill idle slots."""
    with ThreadPoolExecutor(MAX_BRANCHES) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(build), key
            )
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[Key, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's key as a first column named by ``label_col``."""
    return union(df.select(lit(key).alias(label_col), "*") for key, df in dfs.items())


def explode_literals(values: Iterable[str | int]) -> Column:
    """Explode a short list of literals, repeating each row once per value."""
    return explode(lit(list(values)))


def values_to_df(
    spark: SparkSession, name: str, values: Iterable[str | int]
) -> DataFrame:
    """Build a single-column DataFrame from a few literals, so reports can include empty groups."""
    return spark.range(1, numPartitions=1).select(explode_literals(values).alias(name))
