"""Join and aggregation helpers that mitigate data skew caused by hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from corater.plans.scratch import materialize
from corater.session import apply_defaults

EARLY_LIMITS = {"spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1)}
# Split skewed join partitions even if a later aggregation on the key then needs an extra shuffle.
SPLIT_HOT_KEYS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
SHARD_ROWS = 10_000
TILE_ROWS = 1_000
MAX_TILES = 1_024
# Minimum average bucket size at which ``find_frequent_keys`` prefilters keys by hash bucket.
MIN_BUCKET_ROWS = 250


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join whose hot keys adaptive execution (AQE) can always split.

    Spark splits a skewed join partition only if the join shuffles both inputs itself and no later
    step depends on its partitioning. Joining rows to their own per-key totals breaks the first
    condition, and grouping by the key afterwards breaks the second; one task then processes the
    whole hot key. Joining on the bitwise complement of the first key, which must be an integer,
    matches the same rows and satisfies both conditions. The original key is left out of the
    shuffle and restored afterwards.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    complement = bitwise_not(first_key)
    keyed_right = right.withColumn("_key", complement).drop(first_key)
    joined = left.withColumn("_key", complement).join(
        keyed_right, ["_key", *other_keys], how
    )
    return joined.withColumn(first_key, bitwise_not("_key")).drop("_key")


def with_shards(
    rows: DataFrame, key: str, salt_by: str, stored: bool = False
) -> DataFrame:
    """Salt the hot keys, so that grouping by ``(key, shard)`` gives groups of bounded size.

    Adds ``shard``, which is 0 for ordinary keys, and ``heavy_rows``, the row count of a hot key
    and null otherwise. The hot keys are materialized, so Spark broadcasts them only if they are few.
    """
    hot_keys = find_stored_hot_keys(rows, key) if stored else find_hot_keys(rows, key)
    joined = skew_join(rows, hot_keys, key, "left")
    return joined.withColumn("shard", shard_id(salt_by, col("heavy_rows")))


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the keys with more than ``SHARD_ROWS`` rows, with counts in ``heavy_rows``."""
    counts = rows.groupBy(key).agg(count("*").alias("heavy_rows"))
    return materialize(counts.filter(col("heavy_rows") > SHARD_ROWS))


def find_stored_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Like ``find_hot_keys`` but with a much smaller shuffle, for rows that are cheap to rescan."""
    return find_frequent_keys(rows, key, SHARD_ROWS, "heavy_rows")


def shard_counts(rows: DataFrame, key: str) -> DataFrame:
    """Return the number of shards needed for each hot key in the materialized ``rows``."""
    return find_stored_hot_keys(rows, key).select(
        key, ceil(col("heavy_rows") / SHARD_ROWS)
    )


def with_shard_count(rows: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Add each key's count from ``shard_counts`` as column ``name``, defaulting to 1."""
    key = counts.columns[0]
    return skew_join(rows, counts.toDF(key, name), key, "left").fillna(1, [name])


def find_frequent_keys(
    rows: DataFrame, key: str, threshold: int, name: str
) -> DataFrame:
    """Materialize the keys with more than ``threshold`` rows, with counts in column ``name``.

    ``rows`` should already be materialized. A frequent key's hash bucket also exceeds the
    threshold. Buckets average a quarter of the threshold, so few exceed it, and only their keys
    are shuffled for an exact count.
    """
    bucket_rows = threshold // 4
    keys = rows.select(key)
    n_rows = rows.count()
    if n_rows <= threshold:
        return keys.withColumn(name, lit(0).cast("long")).limit(0)
    if bucket_rows >= MIN_BUCKET_ROWS:
        keys = keys.withColumn(
            "_bucket", pmod(xxhash64(key), lit(n_rows // bucket_rows))
        )
        hot_buckets = materialize(
            keys.groupBy("_bucket").count().filter(col("count") > threshold)
        )
        keys = skew_join(keys, hot_buckets, "_bucket", "left_semi")
    return materialize(
        keys.groupBy(key).agg(count("*").alias(name)).filter(col(name) > threshold)
    )


def shard_id(salt_by: Column | str, n_rows: Column) -> Column:
    """Return a row's shard id within its group, or 0 if ``n_rows`` is null or fits one shard."""
    return zeroifnull(pmod(xxhash64(salt_by), ceil(n_rows / SHARD_ROWS)))


def n_tiles() -> Column:
    """Return a key's number of tiles (salt buckets), based on its estimated row count ``crowd``."""
    return least(floor(col("crowd") / TILE_ROWS) + 1, lit(MAX_TILES)).cast("int")


def tiled_join(left: DataFrame, right: DataFrame, on: str, salt_by: str) -> DataFrame:
    """Perform a salted many-to-many equi-join that spreads each hot key across many tasks.

    The cost of such a join is quadratic in a key's row count, which adaptive execution cannot
    detect from input sizes. Both sides must have ``crowd``, a single row count estimate per key.
    Left rows are hashed into tiles by ``salt_by`` and right rows are replicated to every tile, so
    each match is produced exactly once regardless of the estimate.
    """
    tile_count = n_tiles()
    salted = left.withColumn("_tile", pmod(F.hash(salt_by), tile_count)).drop("crowd")
    replicated = right.withColumn(
        "_tile", explode(sequence(lit(0), tile_count - 1))
    ).drop("crowd")
    return salted.join(replicated, [on, "_tile"]).drop("_tile")


def top_k(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in
    full. By default, it would only do so for ``k`` up to 1,000.
    """
    apply_defaults(rows.sparkSession, EARLY_LIMITS)
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= k)
