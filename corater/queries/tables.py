"""Input tables for the queries, each stored as ``<name>.parquet`` in one directory.

Typed tables: ``ratings``, ``holdout_ratings``, ``rating_feed`` and ``related_pairs``. Raw text
tables with one row per line: ``rating_lines``, ``holdout_lines`` and ``pair_lines``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from corater.operators.matrix import audiences
from corater.operators.ratings import (
    materialize_cells,
    exclude_holdout,
    filter_valid_ratings,
)
from corater.plans.scratch import scratch_path
from corater.session import PLAN_DEFAULTS, apply_defaults
from corater.sources.inputs import RATING_SCHEMA, Inputs


@dataclass(frozen=True)
class Tables:
    """Accessors for a directory's input tables and the derived tables shared across queries."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark, PLAN_DEFAULTS)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def paths(self, *names: str) -> list[str]:
        """Return the paths of the named tables."""
        return [self.path(name) for name in names]

    def output(self) -> str:
        """Return a new scratch path for job output."""
        return scratch_path(self.spark, "output")

    def ratings(self, name: str = "ratings") -> DataFrame:
        """Read ``(user_id, item_id, rating)`` rows from a typed table, including invalid ones."""
        return self.spark.read.schema(RATING_SCHEMA).parquet(self.path(name))

    def holdout(self) -> DataFrame:
        """Return the valid holdout ratings."""
        return filter_valid_ratings(self.ratings("holdout_ratings"))

    def training(self) -> DataFrame:
        """Return the valid ratings, excluding the holdout set."""
        return exclude_holdout(self.ratings(), self.holdout())

    def training_cells(self) -> DataFrame:
        """Return the materialized user-item cells of the training set."""
        return materialize_cells(self.training())

    def audiences(self) -> DataFrame:
        """Return the materialized rater set of each item."""
        return audiences(self.ratings())

    def listed_pairs(self) -> DataFrame:
        """Read the curated related items as raw ``(id_a, id_b)`` pairs, not yet canonicalized."""
        return Inputs(self.spark).pairs(self.path("related_pairs"))
