"""Range-partition rows into size-balanced shards using sampled splitters.

Keys are sampled in proportion to row size, and the sample's quantiles define many more ranges than
there are shards. Exact range sizes are then computed, and oversized ranges are resampled and split
again. Each shard is built from consecutive ranges, so balance does not depend on sampling error.
All distributed work runs in Spark SQL. The data collected to the driver (the samples and one row
per range) is bounded by the shard count and does not grow with the input.
"""

import json
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from corater.llm.workspace import workspace
from corater.plans.scratch import materialize

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 8
# A range is oversized when it exceeds this multiple of its target size.
OVERFULL = 2
# Rows with the same key stay in one shard unless their total size exceeds this fraction of a shard.
MAX_GROUP_SHARE = 0.5
LAST_TIE = 2**63 - 1


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tie: Column,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it, ordered by key and tie.

    ``key`` is an integer or string column; hash it to randomise the order. ``tie`` is an integer
    tiebreaker, such as an id, used to split key groups that are too large to keep together. A
    shard's size deviates from the mean by at most the largest unsplit group, the largest row, or
    ``OVERFULL / RANGES_PER_SHARD`` of the mean, whichever is greatest.

    Null keys and tiebreakers sort first, and sizes that are null or below 1 count as 1. Rows with
    the same key and tiebreaker get consecutive slots in the same shard. Some shards may be empty
    if rows are few or very large, and empty input produces empty output. Existing ``shard`` and
    ``slot`` columns are overwritten; all others are preserved. ``rows`` is scanned twice and
    shuffled once.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    point = struct(key.alias("key"), tie.cast("long").alias("tie")).alias("point")
    with workspace(rows.sparkSession):
        row_size = greatest(size.cast("long"), lit(1)).alias("size")
        points = materialize(rows.select(point, row_size))
        splitters, range_stats = _compute_balanced_ranges(points, n_shards, seed)
    shard_ids, first_slots = _assign_ranges_to_shards(
        range_stats, len(splitters) + 1, n_shards
    )
    range_index = col("range")
    offset_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("point")) - 1
    )
    indexed_rows = _with_range_index(
        rows.select(point, struct("*").alias("row")), splitters
    )
    return indexed_rows.select(
        *(col("row")[name].alias(name) for name in rows.drop("shard", "slot").columns),
        array_literal(shard_ids, LongType())[range_index].cast("int").alias("shard"),
        (array_literal(first_slots, LongType())[range_index] + offset_in_range).alias(
            "slot"
        ),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal from one JSON string to avoid passing each element to Spark."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))


def find_range_index(value: Column, splitters: list, kind: DataType) -> Column:
    """Binary search the ascending ``splitters`` and return how many are <= ``value``."""
    bounds = array_literal(splitters, kind)
    steps = [1 << bit for bit in reversed(range(max(len(splitters), 1).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(lit(steps), lit(0), advance)


def _compute_balanced_ranges(
    points: DataFrame, n_shards: int, seed: int
) -> tuple[list[dict], list[Row]]:
    """Split until no splittable range is oversized, then return the splitters and range stats."""
    splitters: list[dict] = []
    range_stats = _collect_range_stats(points, splitters)
    shard_size = sum(stats.size for stats in range_stats) / n_shards
    target_size = shard_size / RANGES_PER_SHARD

    def get_size_limit(stats: Row) -> float:
        is_single_key = stats.first.key == stats.last.key
        return shard_size * MAX_GROUP_SHARE if is_single_key else OVERFULL * target_size

    while oversized := {
        r.range: r
        for r in range_stats
        if r.first != r.last and r.size > get_size_limit(r)
    }:
        seed += 1
        new_splitters = _split_oversized_ranges(
            _with_range_index(points, splitters), oversized, target_size, seed
        )
        existing_splitters = {
            (splitter["key"], splitter["tie"]) for splitter in splitters
        }
        splitters = [
            {"key": k, "tie": t}
            for k, t in sorted(existing_splitters | new_splitters, key=_nulls_first_key)
        ]
        range_stats = _collect_range_stats(points, splitters)
    return splitters, range_stats


def _collect_range_stats(points: DataFrame, splitters: list[dict]) -> list[Row]:
    return (
        _with_range_index(points, splitters)
        .groupBy("range")
        .agg(
            F.sum("size").alias("size"),
            count("*").alias("n_rows"),
            F.min("point").alias("first"),
            F.max("point").alias("last"),
        )
        .collect()
    )


def _split_oversized_ranges(
    indexed_points: DataFrame, oversized: dict[int, Row], target_size: float, seed: int
) -> set[tuple]:
    """Return splitters dividing each oversized range into 2+ subranges of about ``target_size``."""
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "point"), 11) / float(1 << 53)
    oversized_mask = [
        int(range_index in oversized) for range_index in range(max(oversized) + 1)
    ]
    sample = (
        indexed_points.filter(
            uniform_hash < col("size") * (SAMPLES_PER_RANGE / target_size)
        )
        .filter(get(array_literal(oversized_mask, LongType()), "range") == 1)
        .groupBy("range", "point")
        .agg(F.sum(greatest("size", lit(target_size / SAMPLES_PER_RANGE))))
    )
    sample_weights = defaultdict(dict)
    for range_index, point, weight in sample.collect():
        sample_weights[range_index][point] = weight
    splitters = set()
    for range_index, stats in oversized.items():
        points = sorted(sample_weights[range_index], key=_nulls_first_key)
        subrange_ids = [
            total // target_size
            for total in accumulate(
                map(sample_weights[range_index].get, points), initial=0
            )
        ]
        bounds = [
            point
            for point, before, after in zip(points, subrange_ids, subrange_ids[1:])
            if after > before
        ]
        bounds.append(stats.last)
        if stats.first.key == stats.last.key:
            splitters |= set(map(tuple, bounds))
        else:
            # Give each boundary key its own range to isolate hot keys.
            splitters |= {
                (bound.key, tie) for bound in bounds for tie in (None, LAST_TIE)
            }
    return splitters


def _assign_ranges_to_shards(
    range_stats: list[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard (the one containing its midpoint) and the slot of its first row."""
    total_size = sum(stats.size for stats in range_stats)
    cumulative_size = 0
    shard_ids = [0] * n_ranges
    first_slots = [0] * n_ranges
    shard_row_counts = [0] * n_shards
    for stats in sorted(range_stats, key=lambda stats: stats.range):
        shard_id = (2 * cumulative_size + stats.size) * n_shards // (2 * total_size)
        shard_ids[stats.range], first_slots[stats.range] = (
            shard_id,
            shard_row_counts[shard_id],
        )
        shard_row_counts[shard_id] += stats.n_rows
        cumulative_size += stats.size
    return shard_ids, first_slots


def _with_range_index(points: DataFrame, splitters: list[dict]) -> DataFrame:
    point_type = points.schema["point"].dataType
    return points.withColumn(
        "range", find_range_index(col("point"), splitters, point_type)
    )


def _nulls_first_key(point: tuple) -> list[tuple]:
    return [(field is not None, field) for field in point]
