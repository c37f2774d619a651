"""Selection of the suffixes that must be ranked to find all duplicate substrings.

A *window* is a substring of the minimum duplicate length. Texts are split into *phrases* at their
minimisers (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so identical windows have the same
cut points regardless of position. A *stretch* is a run of consecutive windows with the same first
cut point. Its *core* is the complete phrases that follow that cut point in all of its windows, and
its *context* is the bytes on either side. Two windows are equal if and only if their cores and
contexts are equal, so only suffixes that start at a cut point need to be ranked.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

from corater.llm.arrays import GOLDEN, lengths_to_offsets, find_run_boundaries

# A position packs a block id, a region index and a phrase index into one integer.
REGION_BITS = 23
PHRASE_BITS = 14
REGION_STRETCHES = 2_048
MAX_WINDOW_BYTES = (1 << PHRASE_BITS) - REGION_STRETCHES
SCAN_BYTES = 1 << 16
# Two occurrences prove that a stretch is duplicated, so later occurrences need no ranking.
WITNESSES = 2

# A region is a run of ``n_windows`` windows from byte offset ``start`` of a document. Its
# ``content`` is split at ``cuts`` into phrases whose hashes are ``symbols``. The n-th stretch has
# ``needs[n]`` core phrases, covers the windows from ``bounds[n]`` up to ``bounds[n + 1]``, and has
# the context digest ``shapes[n]``. These six columns are null if the region's stretches have
# already occurred ``WITNESSES`` times in its block.
REGIONS = pa.schema(
    {
        "region": pa.int64(),
        "key": pa.string(),
        "start": pa.int32(),
        "n_windows": pa.int32(),
        "content": pa.binary(),
        "cuts": pa.list_(pa.int32()),
        "symbols": pa.list_(pa.int64()),
        "needs": pa.list_(pa.int32()),
        "bounds": pa.list_(pa.int32()),
        "shapes": pa.list_(pa.binary()),
    }
)
# A run of a region's windows from ``at`` up to ``end``, each representing ``n`` identical windows.
# ``rank`` is the rank of their core, and ``digest`` is the hash of the first window's context.
WINDOW_RUNS = pa.schema(
    {"digest": pa.binary()}
    | dict.fromkeys(["rank", "n", "region", "at", "end"], pa.int64())
)
RUNS_PER_BATCH = 10_000


class PhraseBlock:
    """A block of documents split into phrases."""

    def __init__(self, docs: pa.Table, window: int) -> None:
        self.keys = docs["key"].to_pylist()
        self.texts = [
            ChunkedText(data, window)
            for data in docs["text"].cast("binary").to_pylist()
        ]
        self.tokens = np.concatenate([text.symbols for text in self.texts])
        self.bounds = lengths_to_offsets([len(text.symbols) for text in self.texts])

    def rows(self, block_id: int, magnitudes: np.ndarray) -> pa.Table:
        """Return the regions whose windows contain no phrase that is unique in the corpus."""
        stretch_counts: Counter[bytes] = Counter()
        regions = [
            region | {"key": key}
            for key, text, (start, end) in zip(
                self.keys, self.texts, pairwise(self.bounds)
            )
            for region in text.regions(magnitudes[start:end] == 0, stretch_counts)
        ]
        for region_index, region in enumerate(regions):
            region["region"] = (block_id << REGION_BITS) + region_index
        return pa.Table.from_pylist(regions, REGIONS)


class ChunkedText:
    """A text split at ``cuts``; ``since[n]`` is the earliest window whose first cut is ``cuts[n]``."""

    def __init__(self, data: bytes, window: int) -> None:
        self.data, self.window = data, window
        self.span = max(window // 4, 1)
        ngram_size = min(self.span, 8)
        # Offset within a window of its last run of ``span`` n-grams.
        self.last_run = window - ngram_size - self.span + 1
        self.cuts, self.since = _find_minimisers(
            data if len(data) >= window else b"", ngram_size, self.span
        )
        phrases = [data[start:end] for start, end in pairwise(self.cuts.tolist())]
        self.symbols = np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64)

    def regions(
        self, is_unique: np.ndarray, stretch_counts: Counter[bytes]
    ) -> Iterator[dict]:
        """Yield runs of windows with no unique phrase, updating ``stretch_counts`` in place."""
        window_starts = np.append(self.since, len(self.data))
        unique_indices = np.append(np.flatnonzero(is_unique), len(is_unique))
        next_unique = unique_indices[
            np.searchsorted(unique_indices, np.arange(len(is_unique)))
        ]
        stretch_ends = np.minimum(
            window_starts[1:-1], window_starts[next_unique + 1] - self.last_run
        )
        stretch_ends = np.minimum(stretch_ends, len(self.data) - self.window + 1)
        stretch_indices = np.flatnonzero(stretch_ends > window_starts[:-2])
        if not len(stretch_indices):
            return
        starts = window_starts[stretch_indices]
        ends = stretch_ends[stretch_indices]
        needs_rank = np.empty(len(stretch_indices), bool)
        for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            digest = xxhash.xxh3_128_digest(self.data[start : end - 1 + self.window])
            stretch_counts[digest] += 1
            needs_rank[i] = stretch_counts[digest] <= WITNESSES
        run_keys = 2 * np.cumsum(starts != np.roll(ends, 1)) + needs_rank
        for run_start, run_end in pairwise(find_run_boundaries(run_keys)):
            for region_start in range(run_start, run_end, REGION_STRETCHES):
                region_end = min(region_start + REGION_STRETCHES, run_end)
                bounds = np.append(
                    starts[region_start:region_end], ends[region_end - 1]
                )
                region = {"start": bounds[0], "n_windows": bounds[-1] - bounds[0]}
                yield region | (
                    self._layout(stretch_indices[region_start], bounds)
                    if needs_rank[region_start]
                    else {}
                )

    def _layout(self, first_cut: int, bounds: np.ndarray) -> dict:
        """Build the fields needed to rank the stretches in ``bounds``, from index ``first_cut``."""
        last_cut = self._core_ends(self.cuts[first_cut + len(bounds) - 2])
        core_ends = (
            np.minimum(self._core_ends(self.cuts[first_cut:last_cut]), last_cut)
            - first_cut
        )
        content = self.data[bounds[0] : bounds[-1] - 1 + self.window]
        cuts = self.cuts[first_cut : last_cut + 1] - bounds[0]
        bounds = bounds - bounds[0]
        extents = zip(
            pairwise(bounds.tolist()), cuts.tolist(), cuts[core_ends].tolist()
        )
        context_digests = [
            xxhash.xxh3_128_digest(
                content[start:cut] + content[core_end : end - 1 + self.window],
                cut - start,
            )
            for (start, end), cut, core_end in extents
        ]
        return {
            "content": content,
            "cuts": cuts.astype(np.int32),
            "symbols": self.symbols[first_cut:last_cut].view(np.int64),
            "needs": (core_ends - np.arange(len(core_ends))).astype(np.int32),
            "bounds": bounds.astype(np.int32),
            "shapes": context_digests,
        }

    def _core_ends(self, cuts: np.ndarray) -> np.ndarray:
        """For each given first cut, return the index of the last cut guaranteed in all its windows."""
        return (
            np.searchsorted(self.since, cuts + self.last_run - self.span + 1, "right")
            - 1
        )


def unsettled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare stretches with the same rank and salt, and yield ``WINDOW_RUNS`` that may be unique.

    ``head`` and ``tail`` are the bytes before and after a stretch's core. An unsalted group is
    complete, so only its unique windows are emitted, merged into runs. A salted group emits every
    window.
    """
    stretches = (stretch for batch in batches for stretch in batch.to_pylist())
    groups = groupby(stretches, itemgetter("rank", "salt"))
    runs = (
        run for _, group in groups for run in _find_candidate_unique_runs(list(group))
    )
    for rows in batched(runs, RUNS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), WINDOW_RUNS)


def _find_candidate_unique_runs(stretches: list[dict]) -> Iterator[tuple]:
    contexts = [
        _get_window_contexts(row["head"], row["tail"], row["n_windows"])
        for row in stretches
    ]
    context_counts = Counter(chain.from_iterable(contexts))
    for row, row_contexts in zip(stretches, contexts):
        runs = pairwise(range(len(row_contexts) + 1))
        if row["salt"] is None:
            unique_mask = (
                bytes(context_counts[context] == 1 for context in row_contexts)
                if row["n"] == 1
                else b""
            )
            runs = [match.span() for match in re.finditer(b"\x01+", unique_mask)]
        for start, end in runs:
            head, tail = row_contexts[start]
            digest = xxhash.xxh3_128_digest(head + tail, len(head))
            yield digest, row["rank"], row["n"], row["region"], row["at"] + start, row[
                "at"
            ] + end


def _get_window_contexts(
    head: bytes, tail: bytes, n_windows: int
) -> list[tuple[bytes, bytes]]:
    min_tail_length = len(tail) - n_windows + 1
    return [
        (head[offset:], tail[: min_tail_length + offset]) for offset in range(n_windows)
    ]


def _find_minimisers(
    data: bytes, ngram_size: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimiser positions and the start of the first run that selects each one.

    A minimiser is the n-gram with the lowest hash in a run of ``span`` consecutive n-grams.
    """
    cuts = [np.full(1, -1)]
    run_starts = [np.full(1, -1)]
    for start in range(0, len(data) - ngram_size - span + 2, SCAN_BYTES):
        buffer = data[start : start + SCAN_BYTES + span + ngram_size - 2]
        ngrams = np.ndarray(
            len(buffer) - ngram_size + 1, "<u8", buffer + bytes(8), strides=1
        )
        min_hashes = ((ngrams & (1 << 8 * ngram_size) - 1) * GOLDEN).view(
            np.int64
        ) & -1 << 32
        min_hashes |= np.arange(start, start + len(ngrams))
        covered_span = 1
        while step := min(covered_span, span - covered_span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered_span += step
        change_indices = find_run_boundaries(min_hashes)[:-1]
        cuts.append(min_hashes[change_indices] & 0xFFFFFFFF)
        run_starts.append(change_indices + start)
    cuts = np.concatenate(cuts)
    run_starts = np.concatenate(run_starts)
    distinct_indices = find_run_boundaries(cuts)[1:-1]
    return cuts[distinct_indices], run_starts[distinct_indices]
