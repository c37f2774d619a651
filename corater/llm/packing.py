"""Sequence packing of training examples under three simultaneous capacity limits.

Each sequence has limits on total tokens, examples (*segments*) and tokens that contribute to the
loss, which makes this a vector bin packing problem. The dot-product heuristic fills one sequence
at a time. Among the examples that fit, it picks the one whose demand has the largest dot product
with the remaining capacity, weighting each dimension by its scarcity (Panigrahy et al.,
"Heuristics for vector bin packing", 2011). Examples are hash-partitioned into pools, which are
packed independently.
"""

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from corater.llm.arrays import ID_TYPE
from corater.llm.documents import concat_binary
from corater.plans.scratch import materialize
from corater.plans.skew import with_shards

# Each pool leaves about one sequence partially filled, and packing cost is quadratic in pool size.
POOL_EXAMPLES = 2_048
POOL_BITS = 24


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4_096
    segments: int = 128
    loss_tokens: int = 4_096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"all limits must be positive: {self}")


def chunk_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split rows of ``doc_id`` and binary ``ids`` into chunks that each fit in an empty sequence.

    The first ``prompt_tokens`` of an example are excluded from the loss; if that column is missing
    or null, all tokens are included. The result has ``doc_id``, the example's ``doc_tokens``, and
    the chunk's token offset ``start``, ``length``, ``loss_tokens`` (always its trailing tokens) and
    ``ids``. Null or empty ids produce no chunks, and other columns are ignored.
    """
    chunk_size = min(limits.tokens, limits.loss_tokens)
    start = col("start")
    prompt_tokens = (
        col("prompt_tokens") if "prompt_tokens" in examples.columns else lit(0)
    )
    doc_tokens = col("doc_tokens")
    masked_tokens = col("unscored")
    id_bytes = ID_TYPE.itemsize
    fits = (doc_tokens <= limits.tokens) & (
        doc_tokens - masked_tokens <= limits.loss_tokens
    )
    step = when(fits, doc_tokens).otherwise(chunk_size)
    length = least(step, doc_tokens - start)
    return (
        examples.select("doc_id", "ids", zeroifnull(prompt_tokens).alias("unscored"))
        .withColumn("doc_tokens", floor(F.length("ids") / id_bytes))
        .withColumn(
            "start",
            explode(when(doc_tokens > 0, sequence(lit(0), doc_tokens - 1, step))),
        )
        .select(
            "doc_id",
            "doc_tokens",
            "start",
            length.alias("length"),
            greatest(least(length, start + length - masked_tokens), lit(0)).alias(
                "loss_tokens"
            ),
            substring("ids", start * id_bytes + 1, length * id_bytes).alias("ids"),
        )
    )


def pack(chunks: DataFrame, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Chunks must have ``length`` and ``loss_tokens``; nulls are treated as 0. A chunk that exceeds a
    limit raises an error; use ``chunk_examples`` to prevent this. Other columns pass through, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Every row, including each
    duplicate, is assigned exactly once. Ties are broken by row hash. Sequence ids are not
    consecutive. Empty input returns an empty DataFrame.
    """
    rows = materialize(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            xxhash64("*").alias("order"),
            monotonically_increasing_id().alias("serial"),
            zeroifnull("length").cast("long").alias("length"),
            zeroifnull("loss_tokens").cast("long").alias("loss_tokens"),
        )
    )
    n_pools = max(math.ceil(rows.count() / POOL_EXAMPLES), 1)
    capacity = np.array(astuple(limits))
    # A very large group of identical rows would skew one pool, so salt each of its rows.
    pool_hash = xxhash64("order", when(col("heavy_rows").isNotNull(), col("serial")))
    pooled_rows = with_shards(rows, "order", "serial").withColumn(
        "pool", pmod(pool_hash, lit(n_pools))
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("order")
        demands = np.array(
            [pool["length"], np.ones(len(pool), int), pool["loss_tokens"]]
        )
        sequence_ids, offsets = pack_bins_by_dot_product(demands, capacity)
        sequence_ids += pool["pool"][0].as_py() << POOL_BITS
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([pooled_rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_chunks = pooled_rows.groupBy("pool").applyInArrow(pack_pool, schema)
    return packed_chunks.select("row.*", "sequence_id", "offset")


def build_padded_sequences(
    packed_chunks: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Build ``(sequence_id, ids, segment_ids, loss_mask)`` from packed ``chunk_examples`` output.

    Each sequence is padded to ``sequence_length`` unless its length is already a power of two.
    Segment ids start at 1; padding has segment id 0 and is excluded from the loss.
    """
    chunks = col("pieces")
    used_tokens = col("used")
    pad_length = when(bit_count(used_tokens) == 1, 0).otherwise(
        sequence_length - used_tokens
    )

    def repeat_value(value: Column | int | bytes, count: Column) -> Column:
        return array_repeat(lit(value), count.cast("int"))

    def build_loss_mask(chunk: Column) -> Column:
        loss_tokens = chunk["loss_tokens"]
        return concat(
            repeat_value(False, chunk["length"] - loss_tokens),
            repeat_value(True, loss_tokens),
        )

    segment_ids = transform(
        chunks, lambda chunk, index: repeat_value(index + 1, chunk["length"])
    )
    ids = concat(
        chunks["ids"], repeat_value(np.array(pad_id, ID_TYPE).tobytes(), pad_length)
    )
    loss_masks = transform(chunks, build_loss_mask)
    chunk_struct = struct("offset", "length", "loss_tokens", "ids")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(chunk_struct)).alias("pieces"),
            F.sum("length").alias("used"),
        )
        .select(
            "sequence_id",
            concat_binary(ids).alias("ids"),
            concat(flatten(segment_ids), repeat_value(0, pad_length)).alias(
                "segment_ids"
            ),
            concat(flatten(loss_masks), repeat_value(False, pad_length)).alias(
                "loss_mask"
            ),
        )
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and first-dimension offset for each item (column) in ``demands``."""
    if ((demands < 0) | (demands > capacity[:, None])).any():
        raise ValueError(
            f"a piece does not fit the limits {capacity.tolist()}; cut it first"
        )
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    n_items = demands.shape[1]
    bin_ids = np.zeros(n_items, int)
    offsets = np.zeros(n_items, int)
    is_unassigned = np.ones(n_items, bool)
    bin_id = 0
    while is_unassigned.any():
        free_capacity = capacity.copy()
        candidates = np.flatnonzero(is_unassigned)
        while len(candidates):
            item = candidates[
                (free_capacity @ weighted_demands.take(candidates, axis=1)).argmax()
            ]
            bin_ids[item], offsets[item], is_unassigned[item] = (
                bin_id,
                capacity[0] - free_capacity[0],
                False,
            )
            free_capacity -= demands[:, item]
            fits = (demands.take(candidates, axis=1) <= free_capacity[:, None]).all(
                axis=0
            )
            candidates = candidates[fits & (candidates != item)]
        bin_id += 1
    return bin_ids, offsets
