"""Exact substring deduplication using distributed prefix doubling.

Prefix doubling (Manber and Myers, "Suffix arrays", 1993) ranks suffixes by increasingly long
prefixes. Each round pairs the rank at a position with the rank at a growing offset, and Spark sorts
the pairs to assign new ranks. A suffix is dropped from later rounds once its rank is unique or its
prefix reaches the threshold (Dementiev et al., "Better external memory suffix array construction",
2008).

One row per byte would shuffle on the order of 100x the corpus size, so the suffix array is sparse:
its symbols are 64-bit hashes of the phrases described in ``phrases``, and suffixes around a phrase
already known to be unique are pruned up front. Ranks identify windows with matching cores. The
context bytes on either side of those cores are then compared, which makes the result byte-exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    least,
    length,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corater.llm.documents import concat_binary, row_key
from corater.llm.phrases import (
    MAX_WINDOW_BYTES,
    PHRASE_BITS,
    REGIONS,
    WINDOW_RUNS,
    PhraseBlock,
    unsettled_windows,
)
from corater.llm.token_counts import map_with_token_counts
from corater.llm.workspace import workspace
from corater.plans.branches import union
from corater.plans.scratch import materialize
from corater.plans.skew import skew_join

MIN_BYTES = 400
# Cores with more distinct contexts than this are salted to spread them across tasks.
CROWDED_CORE = 200
SPANS = "array<struct<start: int, end: int>>"


def with_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add ``spans`` and ``kept`` columns to ``docs``, overwriting them if present.

    ``spans`` holds the maximal UTF-8 byte ranges ``[start, end)`` covered by substrings of length
    ``min_bytes`` that also occur at another position, in the same or another document. ``kept``
    holds the remaining bytes. Every occurrence counts as repeated, including the first.

    Each input row is treated as a document and produces one output row, regardless of its id:
    duplicate rows count as repeats of each other, and null ids are allowed. Null text is treated
    as empty. Texts are searched in full at any length, and those shorter than ``min_bytes`` have
    no spans. Empty input produces empty output.
    """
    docs_with_spans = _join_repeated_spans(docs, min_bytes)
    return _expand_row_with_columns(
        docs_with_spans,
        spans=col("spans"),
        kept=_bytes_outside_spans(col("data"), col("spans")),
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from each document's ``text``.

    Partially covered characters are removed entirely so the text remains valid UTF-8. Documents
    consisting only of repeats are dropped. Documents with no repeats, including null and empty
    texts, are unchanged, as are all other columns.
    """
    data, spans = col("data"), col("spans")
    aligned_spans = transform(
        spans,
        lambda span: struct(
            _character_boundary(data, span["start"], -1).alias("start"),
            _character_boundary(data, span["end"], 1).alias("end"),
        ),
    )
    is_fully_repeated = exists(
        spans, lambda span: span["end"] - span["start"] == length(data)
    )
    text = when(size(spans) == 0, col("row.text"))
    text = text.otherwise(_bytes_outside_spans(data, aligned_spans).cast("string"))
    return _expand_row_with_columns(
        _join_repeated_spans(docs, min_bytes).where(~is_fully_repeated), text=text
    )


def _join_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return each input ``row`` as a struct, with its text as ``data`` and repeated ``spans``."""
    if not 2 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be from 2 to {MAX_WINDOW_BYTES}, not {window}"
        )
    with workspace(docs.sparkSession) as persist_result:
        regions = materialize(
            map_with_token_counts(docs, partial(PhraseBlock, window=window), REGIONS)
        )
        ambiguous_segments = _find_ambiguous_segments(
            regions, _rank_repeated_cores(regions)
        )
        spans = persist_result(
            _build_repeated_spans(
                regions,
                _find_unique_windows(regions, ambiguous_segments, window),
                window,
            )
        )
    keyed_rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return keyed_rows.join(spans, "key", "left").select(
        "row",
        coalesce("row.text", lit("")).cast("binary").alias("data"),
        coalesce("spans", array().cast(SPANS)).alias("spans"),
    )


def _rank_repeated_cores(regions: DataFrame) -> DataFrame:
    """Return ``(position, rank)`` for suffixes with a repeated core. Equal cores share a rank."""
    phrases = regions.select("region", posexplode(arrays_zip("needs", "symbols")))
    rounds = [
        phrases.select(
            _global_position(),
            col("col.needs").alias("need"),
            lit(1).alias("length"),
            col("col.symbols").alias("rank"),
        )
    ]
    while not (active_suffixes := rounds[-1].where("length < need")).isEmpty():
        # The final step overlaps the already ranked prefix so that it stops at the end of the core.
        offset = least("length", col("need") - col("length"))
        next_ranks = rounds[-1].selectExpr("position AS target", "rank AS next_rank")
        pairs = active_suffixes.join(
            next_ranks, col("position") + offset == col("target")
        ).select(
            "position",
            "need",
            (col("length") + offset).alias("length"),
            "rank",
            "next_rank",
        )
        rounds.append(materialize(_rerank_pairs(pairs)))
    return union(
        ranks.where("length = need").select("position", "rank") for ranks in rounds
    )


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    """Assign each group of equal pairs its minimum position as the new rank; drop unique pairs.

    Groups are aggregated first and sort-merge joined back, so a skewed group can be split across
    tasks.
    """
    join_keys = ["rank", "next_rank", "length"]
    repeated_prefixes = (
        pairs.groupBy(join_keys)
        .agg(F.min("position").alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    ranked = skew_join(pairs.hint("merge"), repeated_prefixes, join_keys)
    return ranked.selectExpr("position", "need", "length", "first AS rank")


def _find_ambiguous_segments(regions: DataFrame, core_ranks: DataFrame) -> DataFrame:
    """Return ``(rank, position, n, n_shapes)`` for segments whose windows may differ.

    Each row represents ``n`` identical segments. Inside a repeated passage, all occurrences of a
    core have the same context, so their windows are known to repeat. Only segments at passage
    boundaries need further comparison.
    """
    segments = regions.select("region", posexplode("shapes").alias("pos", "shape"))
    shape_counts = materialize(
        segments.select(_global_position(), "shape")
        .join(core_ranks, "position", "left")
        .groupBy(coalesce("rank", "position").alias("rank"), "shape")
        .agg(F.min("position").alias("position"), count("*").alias("n"))
        .drop("shape")
    )
    ambiguous_ranks = (
        shape_counts.groupBy("rank")
        .agg(count("*").alias("n_shapes"), F.min("n").alias("fewest"))
        .where("n_shapes > 1 OR fewest = 1")
    )
    return skew_join(shape_counts, ambiguous_ranks.drop("fewest"), "rank")


def _find_unique_windows(
    regions: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Return the runs of windows with a unique context in each ``region``, as column ``unique``.

    Segments that share a core are compared in a single task. Skewed cores, such as the end of a
    common boilerplate notice, are salted across tasks and their windows are counted individually.
    """
    content = col("content")
    phrase_offsets = col("cuts")
    bounds = col("bounds")
    index = (col("position") % (1 << PHRASE_BITS)).cast("int")
    core_end = phrase_offsets[index + col("needs")[index]]
    return (
        segments.withColumn("region", shiftright("position", PHRASE_BITS))
        .join(regions, "region")
        .select(
            "rank",
            when(col("n_shapes") > CROWDED_CORE, col("position")).alias("salt"),
            "region",
            "n",
            bounds[index].alias("at"),
            (bounds[index + 1] - bounds[index]).alias("n_windows"),
            _slice_bytes(content, bounds[index], phrase_offsets[index]).alias("head"),
            _slice_bytes(content, core_end, bounds[index + 1] - 1 + window).alias(
                "tail"
            ),
        )
        .repartition("rank", "salt")
        .sortWithinPartitions("rank", "salt")
        .mapInArrow(unsettled_windows, from_arrow_schema(WINDOW_RUNS))
        .groupBy("rank", "digest")
        .agg(
            F.sum("n").alias("n"),
            *(F.min(name).alias(name) for name in ("region", "at", "end")),
        )
        .where("n = 1")
        .groupBy("region")
        .agg(collect_list(array("at", "end")).alias("unique"))
    )


def _build_repeated_spans(
    regions: DataFrame, unique_windows: DataFrame, window: int
) -> DataFrame:
    """Return the ``spans`` covered by non-unique windows for each document ``key``."""

    @arrow_udf(SPANS)
    def compute_spans(batch: pa.Array) -> pa.Array:
        spans = [
            list(_merge_covered_intervals(doc_regions, window))
            for doc_regions in batch.to_pylist()
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    return (
        regions.join(unique_windows, "region", "left")
        .groupBy("key")
        .agg(collect_list(struct("start", "n_windows", "unique")).alias("regions"))
        .select("key", compute_spans("regions").alias("spans"))
    )


def _merge_covered_intervals(
    regions: list[dict], window: int
) -> Iterator[tuple[int, int]]:
    is_repeated = np.zeros(
        max(region["start"] + region["n_windows"] for region in regions), bool
    )
    for start, n_windows, unique_runs in map(dict.values, regions):
        is_repeated[start : start + n_windows] = True
        for run_start, run_end in unique_runs or []:
            is_repeated[start + run_start : start + run_end] = False
    edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] - 1 + window
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return zip(
        np.delete(starts, merge_indices + 1).tolist(),
        np.delete(ends, merge_indices).tolist(),
    )


def _global_position() -> Column:
    return (shiftleft("region", PHRASE_BITS) + col("pos")).alias("position")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes not covered by ``spans``, which must be sorted."""
    starts = array_prepend(spans.getField("end"), 0)
    ends = array_append(spans.getField("start"), length(data))
    return concat_binary(
        zip_with(starts, ends, lambda start, end: _slice_bytes(data, start, end))
    )


def _character_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``position`` in the given direction."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        offset = position + distance * direction
        is_continuation = _slice_bytes(data, offset, offset + 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(offset)
    return boundary


def _expand_row_with_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing or appending the given columns."""
    field_names = df.schema["row"].dataType.names
    projection = {name.lower(): col("row")[name].alias(name) for name in field_names}
    projection |= {name: col(name) for name in columns}
    return df.withColumns(columns).select(*projection.values())
