"""Temporary storage for the intermediate tables of multi-step operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from corater.plans.scratch import materialize, scratch_scope
from corater.session import PLAN_DEFAULTS, apply_defaults

SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope whose materialized tables are deleted on exit.

    Yields a function that materializes a result in the enclosing scope, so it survives cleanup.
    Every step writes a table to the shared checkpoint directory, so Spark can delete the step's
    shuffle files immediately instead of waiting for garbage collection. Only one step's shuffle
    files are then on disk at a time.
    """
    apply_defaults(spark, PLAN_DEFAULTS)
    outer_context = copy_context()
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        with scratch_scope(spark):
            yield lambda df: outer_context.run(materialize, df)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_setting)
