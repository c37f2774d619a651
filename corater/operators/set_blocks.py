"""Process entries in packed blocks, grouped by set for ranking and by member for pairing."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence, when

from corater.functions.bitmaps import (
    BITMAP_COLUMNS,
    build_bitmap_arrays,
    overlap_upper_bound_array,
)
from corater.functions.numeric import MAX_LONG
from corater.plans.packs import (
    Packing,
    to_record_batch,
    iter_range_chunks,
    find_key_runs,
    sort_by_keys,
)
from corater.plans.skew import n_tiles

POSITION_COLUMNS = ["cutoff", "size", "reach", "n_held"]


def add_index_columns(
    entries: DataFrame, n_rows: int, min_shared: int, max_cutoff: int
) -> DataFrame:
    """Add ``POSITION_COLUMNS`` and bitmap words to entries with a member frequency (``crowd``).

    The ``n_rows`` entries come from ``with_shards``, whose columns are dropped. All other columns
    must be numeric and non-null. Bitmap words are null for sets marked by ``heavy_rows``.
    """
    base_df = entries.drop("heavy_rows", "shard")
    entries = entries.select("id", *entries.drop("id").columns).fillna(
        0, ["heavy_rows"]
    )
    packing = Packing.of(entries.drop("shard"), ["id", "shard"], n_rows)
    output_types = packing.types | dict.fromkeys(
        [*POSITION_COLUMNS, *BITMAP_COLUMNS], "long"
    )

    def index_block(block: pd.DataFrame) -> Iterator[pa.RecordBatch]:
        block = block.take(np.lexsort((block.member, -block.crowd, block.id)))
        starts, sizes = find_key_runs(block, ["id"])
        frequency = block.crowd.to_numpy()
        heavy_rows = block.heavy_rows.to_numpy()
        nth_frequency = frequency[starts + np.minimum(sizes, min_shared) - 1].clip(
            max=max_cutoff
        )
        has_nth_frequency = (sizes >= min_shared) & (heavy_rows[starts] == 0)
        cutoff = np.where(has_nth_frequency, nth_frequency, max_cutoff).repeat(sizes)
        counts = {
            "size": sizes.repeat(sizes),
            "reach": np.arange(len(block)) - starts.repeat(sizes) + 1,
            "n_held": np.add.reduceat(
                frequency > cutoff, starts, dtype=np.int64
            ).repeat(sizes),
        }
        bounds = {
            name: np.where(heavy_rows > 0, heavy_rows, count)
            for name, count in counts.items()
        }
        bitmap_words = build_bitmap_arrays(block.member.to_numpy(), starts)
        bitmap_words = {name: word.repeat(sizes) for name, word in bitmap_words.items()}
        yield to_record_batch(block.assign(cutoff=cutoff, **bounds, **bitmap_words))

    index = packing.apply(packing.packed(entries), index_block, output_types)
    return index.select(
        *(col(name).cast(dtype) for name, dtype in base_df.dtypes),
        *POSITION_COLUMNS,
        *(
            when(col("heavy_rows") == 0, col(name)).alias(name)
            for name in BITMAP_COLUMNS
        ),
    )


def generate_candidate_pairs(index: DataFrame, min_jaccard: float) -> DataFrame:
    """Generate one pair, smaller set first, per member shared by two sets of a materialized index.

    Only rows with ``leads`` set can be the smaller side. ``possible`` is an upper bound on the
    overlap, and most pairs that cannot reach ``min_jaccard`` are pruned. High-frequency members are
    split across tiles as in ``tiled_join``.
    """
    tiled = index.withColumn("tile", explode(sequence(lit(0), n_tiles() - 1)))
    postings = tiled.select(
        *["member", "tile", "id", "size", "reach"],
        (col("leads") & (col("tile") == pmod(F.hash("id"), n_tiles()))).alias("leads"),
        *(coalesce(name, lit(0)).alias(name) for name in BITMAP_COLUMNS),
    )
    packing = Packing.of(postings, ["member", "tile"], postings.count())
    # Lower the ratio slightly so that rounding never drops a pair exactly on the threshold.
    min_overlap_ratio = 0.999 * min_jaccard / (1 + min_jaccard)
    output_types = dict.fromkeys(
        ["id_a", "id_b", "size_a", "size_b", "possible"], "long"
    )

    def generate_block_pairs(block: pd.DataFrame) -> Iterator[pa.RecordBatch]:
        block = sort_by_keys(block, ["member", "tile", "size", "id"])
        ids, sizes, position_bounds = (
            block[name].to_numpy() for name in ("id", "size", "reach")
        )
        bitmap_words = [block[name].to_numpy() for name in BITMAP_COLUMNS]
        has_bitmap = np.any(bitmap_words, axis=0)
        for a, b in iter_tile_pairs(block, packing.block_rows):
            min_overlap = min_overlap_ratio * (sizes[a] + sizes[b])
            max_overlap = np.minimum(position_bounds[a], position_bounds[b])
            is_candidate = max_overlap >= min_overlap
            a = a[is_candidate]
            b = b[is_candidate]
            min_overlap = min_overlap[is_candidate]
            max_overlap = max_overlap[is_candidate]
            bitmap_bounds = overlap_upper_bound_array(sizes, bitmap_words, a, b)
            np.minimum(
                max_overlap,
                bitmap_bounds,
                out=max_overlap,
                where=has_bitmap[a] & has_bitmap[b],
            )
            pairs = pd.DataFrame(
                dict(
                    zip(output_types, (ids[a], ids[b], sizes[a], sizes[b], max_overlap))
                )
            )
            yield to_record_batch(pairs[max_overlap >= min_overlap])

    return packing.apply(packing.packed(postings), generate_block_pairs, output_types)


def iter_tile_pairs(
    block: pd.DataFrame, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each sorted ``leads`` row with later rows of its member and tile. Runs on executors."""
    next_indices, (starts, lengths) = np.arange(len(block)) + 1, find_key_runs(
        block, ["member", "tile"]
    )
    pair_counts = (
        np.repeat(starts + lengths, lengths) - next_indices
    ) * block.leads.to_numpy()
    return iter_range_chunks(next_indices, pair_counts, chunk_size)
