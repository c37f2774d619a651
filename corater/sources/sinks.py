"""Sinks for job outputs. Writing to a directory again overwrites all of its contents."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    spark_partition_id,
    split,
)

from corater.sources import files
from corater.sources.lines import number_lines, text_splits

# Fields and delimiter of the two text output formats.
PAIR_FIELDS = ("id_a", "id_b", "score")
PREDICTION_FIELDS = ("user_id", "item_id", "prediction")
SEPARATOR = ", "
# Text representation of null.
MISSING_VALUE = "NaN"

Fields = tuple[str, str, str]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    _safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch idempotently as its own partition, which a replay overwrites."""
    _safe_overwrite_writer(batch_df, f"{path}/batch={batch_id}").parquet(
        f"{path}/batch={batch_id}"
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows that ``append_batch`` wrote to ``path``; empty if it has not run yet."""
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).drop("batch")


def write_sorted_lines(df: DataFrame, path: str, separator: str = SEPARATOR) -> None:
    """Write one line per row, without a header, sorted numerically by the first two columns.

    The sort is distributed, and reading the part files in name order gives the global order. Spark
    reads its input twice to sort it, so an expensive ``df`` should be materialized first.
    """
    fields = (
        coalesce(col(name).cast("string"), lit(MISSING_VALUE)) for name in df.columns
    )
    # Break ties by input partition id so that rows with a skewed sort key can span multiple files.
    sorted_df = df.withColumn("_task", spark_partition_id()).orderBy(
        *df.columns[:2], "_task"
    )
    _safe_overwrite_writer(sorted_df.select(concat_ws(separator, *fields)), path).text(
        path
    )


def read_scored_lines(
    spark: SparkSession, path: str, fields: Fields, numbered: bool = False
) -> DataFrame:
    """Read lines of two ids and a value. If ``numbered``, prepend a 1-based ``line_no`` column."""
    lines_df = text_splits(spark.read.text(path))
    raw_fields = split("line", SEPARATOR)
    values = [raw_fields[0].cast("long"), raw_fields[1].cast("long")]
    values.append(nullif(raw_fields[2], lit(MISSING_VALUE)).cast("double"))
    columns = [value.alias(name) for value, name in zip(values, fields)]
    if numbered:
        return number_lines(lines_df).select(col("line_id").alias("line_no"), *columns)
    return lines_df.select(*columns)


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` holds anything but Spark job output."""
    spark = df.sparkSession
    n_entries = files.count_matches(spark, f"{path}/*")
    n_spark_entries = files.count_matches(
        spark, f"{path}/{{part-*,_*,.*.crc,.spark-staging-*}}"
    )
    if files.is_file(spark, path) or n_entries > n_spark_entries:
        raise FileExistsError(
            f"{path} holds files that no job wrote; choose another output folder"
        )
    return df.write.mode("overwrite")
