"""Compressed batches of numeric rows, for cheaper shuffles into tasks that process them in NumPy.

Spark uses about 13 bytes to shuffle two ids and a rating. A *pack* stores rows that hash to the
same *block* in a compressed columnar format, which takes about a third of that.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from corater.plans.skew import shard_counts, skew_join, with_shard_count

# Approximate rows in memory per task, and the rows that justify an extra block for an idle core.
BLOCK_ROWS, SMALL_BLOCK_ROWS = 1_000_000, 50_000
# Blocks are hash-partitioned, so extra partitions reduce collisions.
PARTITIONS_PER_BLOCK = 3
# Minimum rows per pack at which compressing each byte plane of a column separately pays off.
LONG_PACK_ROWS = 500
PACK_SCHEMA = "block long, n_rows long, data binary"


@dataclass(frozen=True)
class Packing:
    """Pack format for non-null ``long`` and ``double`` columns, hashed into blocks by ``keys``.

    A pack is sorted by its first column, which is delta-encoded. A key that is not in ``types``
    is used for block assignment but is not serialized.
    """

    types: dict[str, str]
    keys: list[str]
    n_blocks: int
    block_rows: int

    @classmethod
    def of(cls, template: DataFrame, keys: Sequence[str], n_rows: float) -> "Packing":
        """Create a packing for the numeric schema of ``template``, sized for ``n_rows`` rows."""
        cores = template.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            math.ceil(n_rows / BLOCK_ROWS), min(cores, n_rows // SMALL_BLOCK_ROWS + 1)
        )
        types = {
            name: "double" if dtype in ("double", "float") else "long"
            for name, dtype in template.dtypes
        }
        return cls(types, list(keys), int(n_blocks), BLOCK_ROWS)

    def packed(self, rows: DataFrame, combine: Callable | None = None) -> DataFrame:
        """Encode ``rows`` as packs, optionally applying ``combine`` to block-sized chunks first."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frames = (batch.to_pandas() for batch in batches)
            return self.pack(
                map(combine, self._gathered(frames)) if combine else frames
            )

        types = dict.fromkeys(self.keys, "long") | self.types
        columns = (col(name).cast(dtype) for name, dtype in types.items())
        return rows.select(*columns).mapInArrow(pack_partition, PACK_SCHEMA)

    def placed(self, packs: DataFrame) -> DataFrame:
        """Repartition by block, so the packs of each block are co-located."""
        return packs.repartition(PARTITIONS_PER_BLOCK * self.n_blocks, "block")

    def apply(
        self, packs: DataFrame, func: Callable, types: dict[str, str]
    ) -> DataFrame:
        """Apply ``func`` to each unpacked block. It must yield batches that match ``types``."""

        def process_block(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from func(self.unpack(block))

        schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
        return self.placed(packs).groupBy("block").applyInArrow(process_block, schema)

    def pack(self, frames: Iterable[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        """Encode a stream of pandas DataFrames as packs. Runs on executors."""
        codec = pa.Codec("zstd")
        for rows in self._gathered(frames):
            hashes = pd.util.hash_pandas_object(rows[self.keys], index=False).to_numpy()
            block_ids = ((hashes >> 16) % self.n_blocks).astype(
                np.min_scalar_type(self.n_blocks)
            )
            columns = [rows[name].to_numpy().view(np.int64) for name in self.types]
            order = np.lexsort((columns[0], block_ids))
            words = np.stack([column[order] for column in columns])
            blocks, sizes = np.unique(block_ids, return_counts=True)
            data = []
            for part in np.split(words, sizes.cumsum()[:-1], axis=1):
                part[0, 1:] = np.diff(part[0])
                byte_planes = (
                    part.view(np.uint8).reshape(len(part), -1, 8).transpose(0, 2, 1)
                )
                buffers = byte_planes.reshape(-1, part.shape[1])
                buffers = buffers if part.shape[1] >= LONG_PACK_ROWS else [buffers]
                data.append(
                    b"".join(codec.compress(buffer.tobytes()) for buffer in buffers)
                )
            yield pa.record_batch(
                {"block": blocks.astype(np.int64), "n_rows": sizes, "data": data}
            )

    def unpack(self, packs: Iterable[pa.RecordBatch]) -> pd.DataFrame:
        """Decode packs into a single pandas DataFrame. Runs on executors."""
        codec = pa.Codec("zstd")
        n_columns = len(self.types)
        parts = [np.empty((n_columns, 0), np.int64)]
        for batch in packs:
            for size, data in zip(
                batch["n_rows"].to_pylist(), batch["data"].to_pylist()
            ):
                byte_planes = np.frombuffer(
                    codec.decompress(data, 8 * n_columns * size), np.uint8
                )
                part = (
                    byte_planes.reshape(n_columns, 8, size)
                    .transpose(0, 2, 1)
                    .copy()
                    .view(np.int64)
                )
                part[0] = part[0].cumsum(axis=0)
                parts.append(part[..., 0])
        columns = dict(zip(self.types, np.concatenate(parts, axis=1)))
        double_cols = (name for name, dtype in self.types.items() if dtype == "double")
        return pd.DataFrame(
            columns | {name: columns[name].view(float) for name in double_cols},
            copy=False,
        )

    def chunks(self, packs: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        """Decode a stream of packs in chunks of about ``block_rows`` rows. Runs on executors."""
        for batch in packs:
            for chunk_slice in _chunk_slices(
                batch["n_rows"].to_numpy(), self.block_rows
            ):
                yield self.unpack([batch[chunk_slice]])

    def _gathered(self, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, n_rows = [], 0
        for frame in frames:
            buffer.append(frame)
            n_rows += len(frame)
            if n_rows >= self.block_rows:
                rows = pd.concat(buffer, ignore_index=True)
                buffer = []
                n_rows = 0
                yield rows
        if n_rows:
            yield pd.concat(buffer, ignore_index=True)


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys``, which must be the leading columns, and sum the other columns.

    ``rows`` must be cheap to rescan and have no null values; rows with a null key are dropped.
    Small groups have only a row or two per task, so map-side aggregation barely reduces the
    shuffle. Inputs larger than one block are therefore shuffled as packs.
    """
    rows = rows.dropna(subset=keys)
    value_cols = rows.drop(*keys).columns
    n_rows = rows.count()
    if n_rows <= BLOCK_ROWS:
        sums = [F.sum(name).alias(name) for name in value_cols]
        return rows.groupBy(*keys).agg(*sums) if sums else rows.distinct()

    def sum_block(block: pd.DataFrame) -> pd.DataFrame:
        block = sort_by_keys(block, keys)
        starts, _ = find_key_runs(block, keys)
        sums = {
            name: np.add.reduceat(block[name].to_numpy(), starts) for name in value_cols
        }
        return block.take(starts).assign(**sums)

    packing = Packing.of(rows, keys, n_rows)
    packs = packing.packed(rows, sum_block)
    summed = packing.apply(
        packs, lambda block: [to_record_batch(sum_block(block))], packing.types
    )
    return summed.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, salt_by: str) -> DataFrame:
    """Join materialized ``rows`` to ``lookup``, which has one row per key.

    The join key is the first column of both, and no value may be null. Inputs larger than one
    block are shuffled as packs, with hot keys salted by a hash of ``salt_by``.
    """
    key, n_rows = rows.columns[0], rows.count()
    if n_rows <= BLOCK_ROWS:
        return skew_join(rows, lookup, key)
    types = dict(rows.dtypes + lookup.dtypes)
    keys = [key, "part"]
    hot_key_shards = shard_counts(rows, key)
    rows, lookup = (
        with_shard_count(df, hot_key_shards, "part") for df in (rows, lookup)
    )
    rows = rows.withColumn("part", pmod(xxhash64(salt_by), "part"))
    lookup = lookup.withColumn("part", explode(sequence(lit(0), col("part") - 1)))
    build_packing = Packing.of(lookup, keys, n_rows)
    stream_packing = replace(build_packing, types=Packing.of(rows, keys, 0).types)

    def join_chunks(
        lookup_pdf: pd.DataFrame, chunks: Iterator[pd.DataFrame]
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(chunk.merge(lookup_pdf, on=keys)) for chunk in chunks)

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (stream_packing.types | build_packing.types).items()
    )
    joined = map_packed_partitions(
        build_packing,
        build_packing.packed(lookup),
        stream_packing,
        stream_packing.packed(rows),
        join_chunks,
        schema,
    )
    return joined.select(*(col(name).cast(dtype) for name, dtype in types.items()))


def map_packed_partitions(
    build_packing: Packing,
    build_packs: DataFrame,
    stream_packing: Packing,
    rows: DataFrame,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Co-partition two packed inputs and apply ``func`` to each partition.

    ``func`` receives all of the partition's ``build_packs`` as one pandas DataFrame, and its
    packed ``rows`` as an iterator of unpacked chunks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        build_batches = []
        for batch in batches:
            build_batches.append(batch.filter(pc.invert(batch["passes"])))
            if len(first_stream_batch := batch.filter(batch["passes"])):
                yield from func(
                    build_packing.unpack(build_batches),
                    stream_packing.chunks(chain([first_stream_batch], batches)),
                )

    tagged_packs = rows.withColumn("passes", lit(True)).union(
        build_packs.withColumn("passes", lit(False))
    )
    return (
        build_packing.placed(tagged_packs)
        .sortWithinPartitions("passes")
        .mapInArrow(process_partition, schema)
    )


def to_record_batch(rows: pd.DataFrame) -> pa.RecordBatch:
    """Convert a pandas DataFrame to an Arrow batch to return to Spark. Runs on executors."""
    return pa.RecordBatch.from_pandas(rows, preserve_index=False, nthreads=1)


def iter_range_chunks(
    starts: np.ndarray, lengths: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range index, element index) arrays, in chunks of about ``chunk_size``."""
    for chunk_slice in _chunk_slices(lengths, chunk_size):
        counts = lengths[chunk_slice]
        offsets = np.repeat(starts[chunk_slice] - counts.cumsum() + counts, counts)
        yield np.repeat(
            np.arange(chunk_slice.start, chunk_slice.stop), counts
        ), offsets + np.arange(len(offsets))


def find_key_runs(
    rows: pd.DataFrame, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal ``keys``."""
    is_first = np.arange(len(rows)) == 0
    for key in keys:
        values = rows[key].to_numpy()
        is_first[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(rows))


def sort_by_keys(rows: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """Return the rows sorted by ``keys``."""
    return rows.take(np.lexsort([rows[key].to_numpy() for key in reversed(keys)]))


def _chunk_slices(sizes: np.ndarray, chunk_size: int) -> list[slice]:
    """Split ``sizes`` into consecutive slices that each sum to about ``chunk_size``."""
    _, starts = np.unique((sizes.cumsum() - sizes) // chunk_size, return_index=True)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]
