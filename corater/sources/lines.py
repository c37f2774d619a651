"""Parse comma-separated lines from text files or from a table with one row per raw line.

Lines have the schema ``(line_id, file_name, line)``, where ``line_id`` gives the read order across
all files. Fields are split on every comma, quoting is not supported, and extra trailing fields are
ignored. A malformed line never fails a job: it is rejected with a status that gives the reason.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, size, split, when

from corater.functions.parsing import parse_id, parse_rating
from corater.plans.numbering import number_segments
from corater.plans.scratch import materialize
from corater.sources import files

LINE_SCHEMA = "line_id long, file_name string, line string"
# The text that marks a header line under the "token" rule.
HEADER_TOKEN = "userID"
HEADER_RULES = ("token", "first", "none")
ERROR_STATUSES = ["short", "bad_id", "bad_rating"]


@dataclass(frozen=True)
class ParsedLines:
    """The result of ``classify_lines``, split into valid rows and rejected lines."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The ``line_id``, ``file_name`` and typed fields of each valid line."""
        return self.lines.filter("status = 'good'").drop("status", "line")

    @property
    def rejected(self) -> DataFrame:
        """The malformed lines as ``(line_id, file_name, status, line)``, excluding headers."""
        rejected_df = self.lines.filter(col("status").isin(ERROR_STATUSES))
        return rejected_df.select("line_id", "file_name", "status", "line")

    def by_file(self) -> DataFrame:
        """Return each file's line counts by status and whether it passes strict validation."""
        status = col("status")
        first_bad_line_id = F.min(when(status.isin(ERROR_STATUSES), col("line_id")))
        return self.lines.groupBy("file_name").agg(
            count("*").alias("n_lines"),
            count_if(status == "header").alias("n_headers"),
            *(
                count_if(status == name).alias(f"n_{name}")
                for name in [*ERROR_STATUSES, "good"]
            ),
            first_bad_line_id.alias("first_bad_line_id"),
            first_bad_line_id.isNull().alias("passes"),
        )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` ends in ``.parquet`` or contains Parquet files or partitions."""
    path = path.rstrip("/")
    patterns = (f"{path}{'/*=*' * depth}/*.parquet" for depth in range(4))
    return path.endswith(".parquet") or any(
        files.count_matches(spark, p) for p in patterns
    )


def text_splits(text_df: DataFrame) -> DataFrame:
    """Select ``(file_name, split, line)`` from a batch or streaming text scan, without line ids."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def number_lines(splits: DataFrame, first_id: int = 1) -> DataFrame:
    """Materialize rows from a text scan and assign a consecutive ``line_id`` in file name order."""
    numbered_df = number_segments(splits, ["file_name", "split"])
    output_columns = [name for name in splits.columns if name != "split"]
    return numbered_df.select(
        (col("position") + first_id).alias("line_id"), *output_columns
    )


def classify_lines(
    lines_df: DataFrame, fields: Sequence[str], is_header: Column
) -> DataFrame:
    """Parse the leading ``fields`` and add a ``status``; only rejected lines keep their raw text.

    A field named ``rating`` is parsed as a number and all others as ids. The status is the first
    match among ``header``, ``short``, ``bad_id``, ``bad_rating`` and ``good``.
    """
    raw_fields = split("line", ",", len(fields) + 1)
    typed_columns = {
        name: (parse_rating if name == "rating" else parse_id)(get("parts", index))
        for index, name in enumerate(fields)
    }
    has_invalid_id = reduce(
        or_, (col(name).isNull() for name in fields if name != "rating")
    )
    status = (
        when(is_header, "header")
        .when(size("parts") < len(fields), "short")
        .when(has_invalid_id, "bad_id")
        .when(
            col("rating").isNull() if "rating" in fields else lit(False), "bad_rating"
        )
        .otherwise("good")
    )
    return (
        lines_df.withColumn("parts", raw_fields)
        .withColumns(typed_columns)
        .withColumn("status", status)
        .withColumn("line", when(col("status").isin(ERROR_STATUSES), col("line")))
        .drop("parts")
    )


def parse_lines(
    spark: SparkSession, path: str, fields: Sequence[str], header: str = "token"
) -> ParsedLines:
    """Read and classify the text files or the table of lines at ``path``, in one pass.

    ``header`` selects which lines are treated as headers: those containing ``HEADER_TOKEN``
    ("token"), those equal to the first line of the input ("first"), or no lines ("none").
    """
    if header not in HEADER_RULES:
        raise ValueError(f"a header rule is one of {HEADER_RULES}, not {header!r}")
    if is_parquet(spark, path):
        lines_df = spark.read.schema(LINE_SCHEMA).parquet(path)
        materialize_fn = materialize
    else:
        lines_df = text_splits(spark.read.text(path))
        materialize_fn = number_lines
    is_header = has_header_token() if header == "token" else lit(False)
    if header == "first":
        is_header = col("line") == _first_line(lines_df, path)
    return ParsedLines(materialize_fn(classify_lines(lines_df, fields, is_header)))


def has_header_token() -> Column:
    """Return a predicate that is true for lines containing ``HEADER_TOKEN``."""
    return col("line").contains(HEADER_TOKEN)


def _first_line(lines_df: DataFrame, path: str) -> str | None:
    """Return the first line in read order without scanning the text of every line."""
    if "line_id" in lines_df.columns:
        min_id_row = lines_df.select("line_id").orderBy("line_id").first()
        return (
            min_id_row
            and lines_df.filter(col("line_id") == min_id_row.line_id).first().line
        )
    files_df = lines_df.sparkSession.read.format("binaryFile").load(path)
    file_names_df = files_df.selectExpr("_metadata.file_path AS name")
    file_name = ""
    while (
        file_name := file_names_df.filter(col("name") > file_name)
        .agg(F.min("name"))
        .first()[0]
    ):
        first_split_df = lines_df.filter(
            (col("file_name") == file_name) & (col("split") == 0)
        )
        if first_row := first_split_df.first():
            return first_row.line
    return None
