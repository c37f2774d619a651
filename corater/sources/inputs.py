"""Load job inputs from text files, a table of raw lines, or a typed Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from corater.plans.branches import union_with_label
from corater.sources.lines import is_parquet, parse_lines

RATING_SCHEMA = "user_id long, item_id long, rating double"
FEED_SCHEMA = (
    f"event_id long, {RATING_SCHEMA}, rated_at timestamp, received_at timestamp"
)


class Inputs:
    """Loads a job's inputs and tracks the lines rejected during parsing."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._rejected: dict[str, DataFrame] = {}

    @property
    def rejected(self) -> DataFrame | None:
        """The lines rejected so far, labelled by ``source``, or None if no text was read."""
        return union_with_label("source", self._rejected) if self._rejected else None

    def report(self) -> dict[str, int]:
        """Report the rejected line count, or return an empty dict if no text was read."""
        return {"lines_set_aside": self.rejected.count()} if self._rejected else {}

    def ratings(
        self, path: str, source: str = "ratings", header: str = "token"
    ) -> DataFrame:
        """Load ratings with at least the columns ``user_id``, ``item_id`` and ``rating``."""
        return self._load(path, source, ["user_id", "item_id", "rating"], header)

    def interactions(self, path: str, header: str = "token") -> DataFrame:
        """Load rows with ``user_id`` and ``item_id``. A valid rating is not required."""
        return self._load(path, "ratings", ["user_id", "item_id"], header)

    def pairs(self, path: str) -> DataFrame:
        """Load ``(id_a, id_b)`` as listed, from headerless lines or ``item_a``/``item_b`` columns."""
        pairs_df = self._load(path, "pairs", ["item_a", "item_b"], "none")
        return pairs_df.selectExpr("item_a AS id_a", "item_b AS id_b")

    def _load(
        self, path: str, source: str, fields: Sequence[str], header: str
    ) -> DataFrame:
        if is_parquet(self._spark, path):
            df = self._spark.read.parquet(path)
            if "line" not in df.columns:
                column_types = {
                    name: "double" if name == "rating" else "long" for name in fields
                }
                return df.withColumns(
                    {name: df[name].cast(column_types[name]) for name in fields}
                )
        parsed = parse_lines(self._spark, path, fields, header)
        self._rejected[source] = parsed.rejected
        return parsed.rows


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet feed of rating events as a batch, deduplicated by ``event_id``."""
    return spark.read.schema(FEED_SCHEMA).parquet(path).dropDuplicates(["event_id"])
