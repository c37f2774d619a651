"""MinHash signatures and similarity search with banded locality-sensitive hashing (LSH).

The signatures of two sets match at a given position with probability equal to the sets' Jaccard
similarity (Broder, 1997). Signatures are split into bands, and sets that match on a whole band hash
to the same bucket (Leskovec, Rajaraman and Ullman, *Mining of Massive Datasets*, chapter 3).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    arrow_udf,
    bit_get,
    bit_or,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from corater.functions.measures import Jaccard, Similarity
from corater.operators.copies import Copies, total_weight
from corater.operators.overlap import (
    SIZES,
    prune_by_overlap_bound,
    find_popular_entries,
    compute_set_sizes,
    generate_similarity_candidates,
)
from corater.operators.pairs import (
    PAIR_KEY,
    suffix_columns,
    order_pair_ids,
    with_pair_attributes,
)
from corater.operators.similarity import exact_join, verify_candidates
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join, tiled_join, with_shards

SEED = 5
# A bucket whose measured set count exceeds this threshold is treated as skewed.
MAX_BUCKET = 200

# Maps signatures to rows with an ``id`` and a ``bucket``.
BucketFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Banding:
    """LSH parameters: signature length and values per band. A partial last band is kept."""

    n_hashes: int = 300
    band_rows: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.band_rows <= self.n_hashes:
            raise ValueError(f"a band holds from 1 to n_hashes values: {self}")

    @classmethod
    def for_recall(
        cls, similarity: Similarity, recall: float, band_rows: int
    ) -> "Banding":
        """Choose the fewest bands that achieve ``recall`` for the least similar qualifying pair."""
        band_miss_prob = 1 - similarity.lowest_jaccard**band_rows
        n_bands = (
            math.ceil(math.log(1 - recall, band_miss_prob)) if band_miss_prob else 1
        )
        return cls(n_bands * band_rows, band_rows)

    @property
    def n_bands(self) -> int:
        """The number of bands."""
        return math.ceil(self.n_hashes / self.band_rows)

    def buckets(self, signed: DataFrame) -> DataFrame:
        """Return each set's bands with ``bucket``, a 64-bit hash of the band index and values."""
        return bands(signed, self).withColumn("bucket", xxhash64("band", "band_key"))

    def meets(self, agreement: Column) -> Column:
        """Return whether two signatures share a band, given their per-position agreement."""
        starts = sequence(lit(1), lit(self.n_hashes), lit(self.band_rows))
        prefix = F.slice(agreement, 1, self.n_hashes)
        return exists(
            starts, lambda start: array_min(F.slice(prefix, start, self.band_rows))
        )

    def chance_of_meeting(self, jaccard: Column) -> Column:
        """Return the probability that a pair with this similarity collides in at least one band."""
        n_full_bands, remainder = divmod(self.n_hashes, self.band_rows)
        miss_prob = F.pow(1 - F.pow(jaccard, self.band_rows), n_full_bands)
        return 1 - (
            miss_prob * (1 - F.pow(jaccard, remainder)) if remainder else miss_prob
        )


def signatures(
    entries: DataFrame, n_hashes: int = Banding.n_hashes, seed: int = SEED
) -> DataFrame:
    """Return ``(id, size, signature)`` per set. A shorter signature is a prefix of a longer one.

    Large sets are sharded, and the shard signatures are merged by element-wise minimum.
    """
    hashed = entries.select("id", xxhash64(lit(seed), "member").alias("hash"))
    sharded = with_shards(hashed, "id", "hash")
    is_unsharded = col("heavy_rows").isNull()
    merged = (
        _compute_shard_signatures(sharded.filter(~is_unsharded), n_hashes, seed)
        .select("id", "size", posexplode("signature").alias("position", "value"))
        .groupBy("id", "position")
        .agg(F.sum("size").alias("size"), F.min("value").alias("value"))
        .groupBy("id", "size")
        .agg(
            sort_array(collect_list(struct("position", "value"))).value.alias(
                "signature"
            )
        )
    )
    return _compute_shard_signatures(
        sharded.filter(is_unsharded), n_hashes, seed
    ).unionByName(merged)


def bands(signed: DataFrame, banding: Banding) -> DataFrame:
    """Split signatures into consecutive bands, indexed from 0: ``(id, size, band, band_key)``."""
    band = explode(sequence(lit(0), lit(banding.n_bands - 1)))
    start = col("band") * banding.band_rows
    length = least(lit(banding.band_rows), banding.n_hashes - start)
    return signed.withColumn("band", band).select(
        "id", "size", "band", F.slice("signature", start + 1, length).alias("band_key")
    )


def bucket_index(entries: DataFrame, banding: Banding = Banding()) -> DataFrame:
    """Return each set's bands with ``bucket_size``, the number of sets that share the band."""
    ordinary, skewed = _split_skewed_buckets(entries, banding.n_hashes, banding.buckets)
    keys = ["bucket", "band", "band_key"]
    # The bucket hash is redundant given the band values, and would widen every shuffled row.
    index_df = ordinary.withColumn(
        "bucket_size", count("*").over(Window.partitionBy(*keys[1:]))
    )
    if skewed is not None:
        sizes = skewed.groupBy(*keys).agg(count("*").alias("bucket_size"))
        index_df = index_df.unionByName(skew_join(skewed.drop("crowd"), sizes, keys))
    return index_df.drop("bucket", "size")


def generate_candidates(entries: DataFrame, banding: Banding = Banding()) -> DataFrame:
    """Return ``(id_a, id_b, n_bands)`` for each pair of sets that collides in at least one band."""
    duplicates = Copies.find(entries)
    cross_pairs = (
        _generate_bucket_pairs(
            duplicates.reduce(entries), banding.n_hashes, banding.buckets
        )
        .groupBy(*PAIR_KEY)
        .agg(count("*").cast("int").alias("n_bands"))
    )
    self_pairs = duplicates.stand_ins.filter("copies > 1").selectExpr(
        "id AS id_a", "id AS id_b", f"{banding.n_bands} AS n_bands"
    )
    return duplicates.expand(cross_pairs.unionByName(self_pairs))


def minhash_join(
    entries: DataFrame,
    similarity: Similarity = Jaccard(),
    banding: Banding = Banding(),
    min_shared: int = 1,
) -> DataFrame:
    """Return ``(id_a, id_b, n_shared, score)`` for the qualifying pairs that share a bucket.

    Scores are exact and there are no false positives; the false negative rate depends on
    ``banding``. Identical sets are deduplicated to one representative for the search. A very
    popular member can fill a bucket with dissimilar sets. Such skewed buckets are not self-joined:
    an exact search finds the similar pairs among their sets, and the pairs that share a bucket are
    kept, which gives the same result.
    """
    duplicates = Copies.find(entries)
    deduplicated = duplicates.reduce(entries).select("id", "member")
    ordinary, skewed = _split_skewed_buckets(
        deduplicated, banding.n_hashes, banding.buckets
    )
    sizes = [col(name) for name in SIZES]
    candidates = (
        _meetings(ordinary)
        .filter(similarity.within_reach(least(*sizes), *sizes))
        .select(*PAIR_KEY)
    )
    if skewed is not None:
        buckets_by_id = materialize(
            skewed.groupBy("id").agg(collect_list("bucket").alias("buckets"))
        )
        skewed_entries = materialize(
            skew_join(deduplicated, buckets_by_id, "id", "left_semi")
        )
        exact_candidates = with_pair_attributes(
            generate_similarity_candidates(skewed_entries, similarity, min_shared),
            buckets_by_id,
        )
        candidates = candidates.union(
            order_pair_ids(
                exact_candidates.filter("arrays_overlap(buckets_a, buckets_b)").select(
                    *PAIR_KEY
                )
            )
        )
    candidates = materialize(candidates.distinct())
    cross_pairs = verify_candidates(
        prune_by_overlap_bound(candidates, deduplicated, similarity),
        deduplicated,
        similarity,
    )
    self_pairs = duplicates.stand_ins.filter("copies > 1").selectExpr(
        "id", "id", "size", "1D"
    )
    return duplicates.expand(
        cross_pairs.union(self_pairs).filter(col("n_shared") >= min_shared)
    )


def estimate_pair_similarity(
    pairs: DataFrame, entries: DataFrame, n_hashes: int = Banding.n_hashes
) -> DataFrame:
    """Return ``estimate``, the fraction of equal signature positions, per pair of non-empty sets."""
    ids = pairs.select(explode(array(*PAIR_KEY)).alias("id")).distinct()
    pair_entries = materialize(skew_join(entries, ids, "id", "left_semi"))
    n_matches = size(array_remove("agreement", False))
    estimate = (n_matches / n_hashes).alias("estimate")
    return with_signature_agreement(pairs, pair_entries, n_hashes).select(
        *PAIR_KEY, estimate
    )


def with_signature_agreement(
    pairs: DataFrame, entries: DataFrame, n_hashes: int
) -> DataFrame:
    """Add ``agreement``, a boolean array marking the positions where the pair's signatures match.

    Most sets are much smaller than a signature, so they are shuffled as member hashes and their
    signatures are computed after the join. Only the larger sets are shuffled as signatures.
    """
    multipliers = _hash_multipliers(n_hashes, SEED)

    def to_signatures(sketches: pa.Array) -> np.ndarray:
        values = sketches.flatten().to_numpy()
        lengths = sketches.value_lengths().to_numpy()
        starts = lengths.cumsum() - lengths
        is_signature = lengths == n_hashes
        minhashes = _compute_minhashes(values, starts, multipliers)
        minhashes[is_signature] = values[
            starts[is_signature, None] + np.arange(n_hashes)
        ]
        return minhashes

    @arrow_udf("array<boolean>")
    def compare_sketches(left: pa.Array, right: pa.Array) -> pa.Array:
        offsets = np.arange(len(left) + 1, dtype=np.int32) * n_hashes
        return pa.ListArray.from_arrays(
            offsets, (to_signatures(left) == to_signatures(right)).ravel()
        )

    large_set_ids = materialize(
        compute_set_sizes(entries).filter(col("size") >= n_hashes).select("id")
    )
    small_sets, large_sets = (
        skew_join(entries, large_set_ids, "id", how)
        for how in ("left_anti", "left_semi")
    )
    hashes = collect_list(xxhash64(lit(SEED), "member")).alias("sketch")
    sketches = (
        small_sets.groupBy("id")
        .agg(hashes)
        .union(signatures(large_sets, n_hashes).drop("size"))
    )
    pair_sketches = with_pair_attributes(pairs, materialize(sketches))
    return pair_sketches.select(
        *pairs.columns, compare_sketches("sketch_a", "sketch_b").alias("agreement")
    )


def evaluate_bandings(
    entries: DataFrame, bandings: Sequence[Banding], similarity: Jaccard = Jaccard()
) -> DataFrame:
    """Report the candidate count and recall of each banding.

    Bandings with the same band length share buckets, because their signatures have a common prefix.
    Duplicate sets are counted from their group sizes.
    """
    duplicates = Copies.find(entries)
    deduplicated = duplicates.reduce(entries)
    max_hashes = max(banding.n_hashes for banding in bandings)
    candidates = (
        _generate_bucket_pairs(
            deduplicated,
            max_hashes,
            partial(_build_shared_buckets, bandings),
            "bandings",
        )
        .groupBy(*PAIR_KEY)
        .agg(bit_or("bandings").alias("bandings"))
    )
    pairs = candidates.join(exact_join(deduplicated, similarity), PAIR_KEY, "full")
    metrics = [_banding_metrics(banding, bit) for bit, banding in enumerate(bandings)]
    totals = duplicates.weigh(pairs, bandings=-1, score=1.0).agg(
        array(*metrics).alias("reports")
    )
    return totals.select(inline("reports"))


def _banding_metrics(banding: Banding, bit: int) -> Column:
    """Aggregate metrics over weighted pairs; ``score`` is null for a non-qualifying pair."""
    is_candidate = bit_get("bandings", lit(bit)) == 1
    is_similar = col("score").isNotNull()
    n_truth = total_weight(is_similar)
    n_found = total_weight(is_candidate & is_similar)
    n_expected = F.sum(col("weight") * banding.chance_of_meeting(col("score")))
    return struct(
        lit(banding.n_hashes).alias("n_hashes"),
        lit(banding.band_rows).alias("band_rows"),
        lit(banding.n_bands).alias("n_bands"),
        total_weight(is_candidate).alias("n_candidates"),
        n_truth.alias("n_truth"),
        n_found.alias("n_found"),
        try_divide(n_found, n_truth).alias("recall"),
        try_divide(n_expected, n_truth).alias("expected_recall"),
    )


def _build_shared_buckets(bandings: Sequence[Banding], signed: DataFrame) -> DataFrame:
    """Build buckets for several bandings, with a ``bandings`` bitmask of those using each bucket."""
    band_masks: dict[tuple[int, int], int] = {}
    for bit, banding in enumerate(bandings):
        for start in range(0, banding.n_hashes, banding.band_rows):
            band = (start + 1, min(banding.band_rows, banding.n_hashes - start))
            band_masks[band] = band_masks.get(band, 0) | 1 << bit
    bands_sql = ", ".join(
        f"({start}, {length}, {mask}L)" for (start, length), mask in band_masks.items()
    )
    bucket_expr = "xxhash64(start, slice(signature, start, length)) AS bucket"
    exploded = signed.selectExpr(
        "*", f"inline(array({bands_sql})) AS (start, length, bandings)"
    )
    return exploded.selectExpr("id", "size", "bandings", bucket_expr)


def _split_skewed_buckets(
    entries: DataFrame, n_hashes: int, buckets: BucketFn
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of non-skewed buckets and of skewed buckets (``None`` if there are none).

    Skewed rows are materialized with ``crowd``, the estimated number of sets in the bucket. All sets
    in a bucket have a member in common, so only the sets with a popular member are counted.
    """
    bucket_rows = buckets(signatures(entries, n_hashes))
    popular = find_popular_entries(entries)
    if popular.isEmpty():
        return bucket_rows, None
    skew_prone_entries = materialize(
        skew_join(entries, popular.select("id").distinct(), "id", "left_semi")
    )
    skew_prone_buckets = buckets(signatures(skew_prone_entries, n_hashes))
    sizes = skew_prone_buckets.groupBy("bucket").agg(count("*").alias("crowd"))
    skewed_buckets = materialize(sizes.filter(col("crowd") > MAX_BUCKET))
    if skewed_buckets.isEmpty():
        return bucket_rows, None
    skewed = materialize(skew_join(bucket_rows, skewed_buckets, "bucket"))
    return skew_join(bucket_rows, skewed_buckets, "bucket", "left_anti"), skewed


def _meetings(ordinary: DataFrame, *keep: str) -> DataFrame:
    """Self-join the non-skewed buckets, returning one row per bucket and pair.

    The optimizer estimates band rows to be as small as their source entries. The merge hint stops
    it from broadcasting them, and lets both sides reuse one shuffle.
    """
    join_keys = ["bucket", *keep]
    left, right = (
        suffix_columns(ordinary.select("id", "size", *join_keys), suffix, join_keys)
        for suffix in "ab"
    )
    return (
        left.hint("merge")
        .join(right, join_keys)
        .filter("id_a < id_b")
        .select(*PAIR_KEY, *SIZES, *keep)
    )


def _generate_bucket_pairs(
    entries: DataFrame, n_hashes: int, buckets: BucketFn, *keep: str
) -> DataFrame:
    """Return one row per bucket and pair, distributing skewed buckets across many tasks."""
    ordinary, skewed = _split_skewed_buckets(entries, n_hashes, buckets)
    pairs = _meetings(ordinary, *keep)
    if skewed is None:
        return pairs
    left = suffix_columns(skewed, "a", ["bucket", "crowd", *keep])
    skewed_pairs = tiled_join(
        left, suffix_columns(skewed, "b", ["bucket", "crowd"]), "bucket", "id_a"
    )
    return pairs.union(skewed_pairs.filter("id_a < id_b").select(*pairs.columns))


def _compute_shard_signatures(
    sharded: DataFrame, n_hashes: int, seed: int
) -> DataFrame:
    """Compute one signature per set in each partition that holds a shard of it.

    The k-th hash function multiplies a member's 64-bit hash by the k-th seeded odd number. NumPy
    computes the minima several times faster than hundreds of SQL aggregates. Rows are sorted by set
    id, and the last set of each batch is carried over because it may continue in the next.
    """
    multipliers = _hash_multipliers(n_hashes, seed)

    def to_record_batch(
        ids: np.ndarray, sizes: np.ndarray, minhashes: np.ndarray
    ) -> pa.RecordBatch:
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * n_hashes
        columns = [ids, sizes, pa.ListArray.from_arrays(offsets, minhashes.ravel())]
        return pa.record_batch(columns, ["id", "size", "signature"])

    def compute_partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            hashes = batch["hash"].to_numpy()
            ids, starts, sizes = np.unique(
                batch["id"], return_index=True, return_counts=True
            )
            minhashes = _compute_minhashes(hashes, starts, multipliers)
            if pending:
                last_id, last_size, last_minhashes = pending
                if last_id[0] == ids[0]:
                    sizes[:1] += last_size
                    minhashes[:1] = np.minimum(minhashes[:1], last_minhashes)
                else:
                    yield to_record_batch(*pending)
            yield to_record_batch(ids[:-1], sizes[:-1], minhashes[:-1])
            pending = ids[-1:], sizes[-1:], minhashes[-1:]
        if pending:
            yield to_record_batch(*pending)

    members = (
        sharded.repartition("id", "shard")
        .select("id", "hash")
        .sortWithinPartitions("id")
    )
    return members.mapInArrow(
        compute_partition_signatures, "id long, size long, signature array<long>"
    )


def _hash_multipliers(n_hashes: int, seed: int) -> np.ndarray:
    return (np.random.PCG64(seed).random_raw(n_hashes) | np.uint64(1)).view(np.int64)


def _compute_minhashes(
    hashes: np.ndarray, starts: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute a signature for each segment of ``hashes`` beginning at an offset in ``starts``."""
    return np.stack([np.minimum.reduceat(hashes * m, starts) for m in multipliers], 1)
