"""Intersections of given pairs of sets, computed by scanning one set and probing the other.

The scan expands each pair to one row per set member, so those rows are packed for the shuffle. A
task keeps only its partition of the entries in memory and streams pairs or lookups in chunks.
"""

from collections.abc import Iterator
from dataclasses import replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from corater.plans.packs import (
    PACK_SCHEMA,
    Packing,
    to_record_batch,
    map_packed_partitions,
    iter_range_chunks,
    find_key_runs,
    sort_by_keys,
)
from corater.plans.skew import shard_counts, with_shard_count

# Members are first reduced modulo this prime, so ids with a common stride spread over all shards.
MAX_SHARDS = 1_000_003


def join_shared_members(
    pairs: DataFrame, scanned: DataFrame, probed: DataFrame, n_probed: int
) -> DataFrame:
    """Return one row per pair and shared ``member``, with the columns of all three inputs.

    ``scanned`` must be materialized, and ``n_probed`` is the row count of ``probed``. The first
    column of each is its join key to ``pairs``. In ``pairs`` and ``probed``, ``n_shards`` is the
    number of blocks the probed set is split across. All columns must be numeric. Null ids and
    members never match, and value columns must not be null.
    """
    scan_key = scanned.columns[0]
    probe_key = probed.columns[0]
    pairs, scanned, probed = (
        df.dropna(
            subset=[
                name for name in (scan_key, probe_key, "member") if name in df.columns
            ]
        )
        for df in (pairs, scanned, probed)
    )
    types = dict(
        pairs.drop("n_shards").dtypes + scanned.dtypes + probed.drop("n_shards").dtypes
    )
    lookup_template = pairs.limit(0).join(scanned.limit(0), scan_key).drop("n_shards")
    lookup_packing = Packing.of(
        _move_column_first(lookup_template, probe_key), [probe_key, "shard"], n_probed
    )
    entry_packing = Packing.of(probed.drop("n_shards"), [probe_key, "shard"], n_probed)

    def join_chunks(
        entries_pdf: pd.DataFrame, chunks: Iterator[pd.DataFrame]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            yield to_record_batch(chunk.merge(entries_pdf, on=[probe_key, "member"]))

    shard = pmod(pmod("member", lit(MAX_SHARDS)), "n_shards")
    entry_packs = entry_packing.packed(probed.withColumn("shard", shard))
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (lookup_packing.types | entry_packing.types).items()
    )
    matches = map_packed_partitions(
        entry_packing,
        entry_packs,
        lookup_packing,
        _expand_pair_entries(pairs, scanned, lookup_packing),
        join_chunks,
        schema,
    )
    return matches.select(*(col(name).cast(dtype) for name, dtype in types.items()))


def _expand_pair_entries(
    pairs: DataFrame, scanned: DataFrame, lookup_packing: Packing
) -> DataFrame:
    """Join each pair to the entries of its scanned set and pack the result, salting hot keys."""
    scan_key = scanned.columns[0]
    keys = [scan_key, "part"]
    hot_key_shards = shard_counts(scanned, scan_key)
    entries, pairs = (
        with_shard_count(df, hot_key_shards, "part") for df in (scanned, pairs)
    )
    entries = entries.withColumn("part", pmod(xxhash64("member"), "part"))
    pairs = pairs.withColumn("part", explode(sequence(lit(0), col("part") - 1)))
    entry_packing = Packing.of(entries, keys, scanned.count())
    pair_packing = replace(
        entry_packing,
        types=Packing.of(_move_column_first(pairs, scan_key), keys, 0).types,
    )

    def expand_pairs(
        entries_pdf: pd.DataFrame, chunks: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        entries_pdf = sort_by_keys(entries_pdf, [*keys, "member"])
        starts, lengths = find_key_runs(entries_pdf, keys)
        key_runs = entries_pdf[keys].take(starts).assign(_start=starts, _length=lengths)
        values = {
            name: entries_pdf[name].to_numpy()
            for name in entries_pdf.columns.drop(keys)
        }
        for chunk in chunks:
            chunk = chunk.merge(key_runs, on=keys)
            offsets, counts = (
                chunk.pop(name).to_numpy() for name in ("_start", "_length")
            )
            for pair_idx, entry_idx in iter_range_chunks(
                offsets, counts, lookup_packing.block_rows
            ):
                expanded = chunk.take(pair_idx).assign(
                    **{name: v[entry_idx] for name, v in values.items()}
                )
                yield expanded.assign(
                    shard=expanded.member % MAX_SHARDS % expanded.n_shards
                )

    def expand_and_pack(
        entries_pdf: pd.DataFrame, chunks: Iterator[pd.DataFrame]
    ) -> Iterator[pa.RecordBatch]:
        return lookup_packing.pack(expand_pairs(entries_pdf, chunks))

    return map_packed_partitions(
        entry_packing,
        entry_packing.packed(entries),
        pair_packing,
        pair_packing.packed(pairs),
        expand_and_pack,
        PACK_SCHEMA,
    )


def _move_column_first(df: DataFrame, name: str) -> DataFrame:
    return df.select(name, *df.drop(name).columns)
