"""Consecutive global row numbers, without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from corater.plans.scratch import materialize

# The lower bits of ``monotonically_increasing_id``, which hold the row index within a partition.
SERIAL_MASK = 2**33 - 1


def with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, the zero-based global row number when sorted by ``order``."""
    partitioned = _range_partition_and_sort(rows, order)
    position = _range_offset(partitioned, lit(1)) + col("_serial")
    return partitioned.select(*rows.columns, position.alias("position"))


def number_segments(rows: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based ``position`` to rows that are already ordered within their segments.

    A segment is a contiguous run of rows read by one task, such as a file split. Segments are
    ordered by ``segment_cols``. Their offsets are computed on the cluster, and Spark prunes the
    join to them from any query that does not use ``position``.
    """
    materialized = materialize(
        rows.withColumn("_serial", monotonically_increasing_id())
    )
    segments = materialized.groupBy(*segment_cols).agg(
        F.max("_serial").alias("last"), count("*").alias("n")
    )
    segments = _range_partition_and_sort(segments, segment_cols)
    running_count = F.sum("n").over(Window.partitionBy("_range").orderBy("_serial"))
    offsets = (
        segments.withColumn(
            "_shift",
            _range_offset(segments, col("n")) + running_count - 1 - col("last"),
        )
        .groupBy(*segment_cols)
        .agg(F.max("_shift").alias("_shift"))
    )
    return materialized.join(offsets, list(segment_cols), "left").select(
        *rows.columns, (col("_serial") + col("_shift")).alias("position")
    )


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition, sort and materialize the rows.

    Adds ``_range``, the partition id, and ``_serial``, the row index within that partition.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = monotonically_increasing_id().bitwiseAND(SERIAL_MASK)
    return materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_serial": row_index})
    )


def _range_offset(partitioned: DataFrame, amount: Column) -> Column:
    """Return the sum of ``amount`` over preceding ranges, collecting one total per partition."""
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    return split(lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        col("_range")
    ]
