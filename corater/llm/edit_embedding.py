"""Text fingerprints that embed edit distance into Hamming distance (CGK embedding).

A random walk over a text emits the current character at every step. A shared random bit, determined
by the step and the character, decides whether the walk advances. After an edit, the walks over two
texts diverge until they resynchronize, and then their outputs match again. As a result, k edits
change about k squared outputs (Chakraborty, Goldenberg and Koucký, "Streaming algorithms for
embedding and computing edit distance", 2016). A fingerprint samples the outputs of several walks,
and bands of samples serve as LSH keys (Zhang and Zhang, "EmbedJoin", 2017).

Samples are drawn by reservoir sampling with shared randomness. Each is uniform over the steps of a
walk, and two walks sample the same step whenever the longer walk's sample falls within both.
Fixed-size fingerprints therefore cover entire texts of any length and remain comparable.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    sequence,
    substring,
    transform,
    xxhash64,
)

from corater.llm.arrays import mix_hash64, lengths_to_offsets, slice_batches

# The random bits form a cyclic sequence that each (character, walk) pair reads at its own offset.
N_RANDOM_BITS = 1 << 16
MAX_STEPS = 1 << 40
CODE_POINT_BITS = 21
TILE_CHARS = 128


@dataclass(frozen=True)
class EditEmbedding:
    """Column functions for fingerprints of ``n_walks * n_bands * band_bytes`` bytes.

    Fingerprints are comparable only if they were computed with the same settings.
    """

    n_walks: int = 4
    n_bands: int = 2
    band_bytes: int = 16
    seed: int = 0

    @property
    def size(self) -> int:
        """Fingerprint size in bytes, with one byte per sample."""
        return self.n_walks * self.n_bands * self.band_bytes

    def fingerprint(self, text: Column) -> Column:
        """Compute a deterministic fingerprint of the full text, treating null as empty."""

        @arrow_udf("binary")
        def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            walks = RandomWalks(self.n_walks, self.size // self.n_walks, self.seed)
            for texts in slice_batches(batches):
                yield pa.array(walks.fingerprints(texts.to_pylist()), pa.binary())

        return fingerprint(text)

    def likeness(self, a: Column, b: Column) -> Column:
        """Return the Hamming similarity: the fraction of matching samples, from 0 to 1."""
        positions = sequence(lit(1), lit(self.size))
        matches = F.filter(
            positions, lambda pos: substring(a, pos, 1) == substring(b, pos, 1)
        )
        return F.size(matches) / self.size

    def bands(self, fingerprint: Column) -> Column:
        """Hash each LSH band. Texts with a small edit distance are likely to share a hash."""
        starts = sequence(lit(1), lit(self.size), lit(self.band_bytes))
        return transform(
            starts,
            lambda pos: xxhash64(pos, substring(fingerprint, pos, self.band_bytes)),
        )


class RandomWalks:
    """Holds the shared random state and runs the walks over the texts in a single task."""

    def __init__(self, n_walks: int, n_samples: int, seed: int) -> None:
        self.n_walks, self.n_samples = n_walks, n_samples
        self.coins = _random_integers(seed, 0, N_RANDOM_BITS) & 1
        advances = np.flatnonzero(np.tile(self.coins, 2))
        positions = np.arange(N_RANDOM_BITS)
        # Number of steps a walk spends on a character, for each start position in the bit cycle.
        self.stays = (
            advances[np.searchsorted(advances, positions)] - positions + 1
        ).astype(np.uint16)
        self.entries = (
            _random_integers(seed, 1, N_RANDOM_BITS * n_walks)
            .astype(np.uint16)
            .reshape(-1, n_walks)
        )
        self.salts = _random_integers(seed, 2, n_walks * n_samples)
        update_steps = [np.zeros(len(self.salts))]
        while update_steps[-1].min() < MAX_STEPS:
            draws = (
                _random_integers(seed, 2 + len(update_steps), len(self.salts)) + 1.0
            ) / 2.0**64
            update_steps.append(np.minimum((update_steps[-1] + 1) // draws, MAX_STEPS))
        # Steps at which each reservoir sample is replaced, flattened into one sorted array.
        self.bases = np.arange(len(self.salts)) * 2 * MAX_STEPS
        self.replacements = (np.array(update_steps, np.int64) + self.bases).T.ravel()

    def fingerprints(self, texts: list[str]) -> list[bytes]:
        """Compute the fingerprint of each text."""
        offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        repeats = self.stays_on(code_points, offsets)
        return [
            self._sampled(code_points[a:b], repeats[a:b])
            for a, b in zip(offsets, offsets[1:])
        ]

    def stays_on(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count how many times each walk emits each character.

        All texts are processed in lockstep, one character at a time.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        repeats = np.empty((len(code_points) + 1, self.n_walks), np.uint8)
        repeats_by_char = repeats.view(f"V{self.n_walks}").ravel()
        steps = np.zeros((len(starts), self.n_walks), np.uint16)
        for tile_start in range(0, lengths.max(initial=0), TILE_CHARS):
            starts, steps, lengths = (
                arr[lengths > tile_start] for arr in (starts, steps, lengths)
            )
            columns = np.arange(tile_start, tile_start + TILE_CHARS)[:, None]
            positions = np.where(columns < lengths, starts + columns, -1)
            tile = self.entries.take(code_points[positions].astype(np.uint16), axis=0)
            for row in tile:
                row[:] = self.stays.take(row + steps)
                steps += row
            repeats_by_char[positions] = tile.astype(np.uint8).view(
                repeats_by_char.dtype
            )[..., 0]
        return repeats[:-1]

    def _sampled(self, code_points: np.ndarray, repeats: np.ndarray) -> bytes:
        if not len(code_points):
            return bytes(len(self.salts))
        end_steps = np.cumsum(repeats.T, axis=1, dtype=np.int64)
        limits = self.bases + np.repeat(end_steps[:, -1], self.n_samples)
        steps = (
            self.replacements[np.searchsorted(self.replacements, limits) - 1]
            - self.bases
        )
        by_walk = zip(end_steps, steps.reshape(self.n_walks, -1))
        samples = code_points[
            np.concatenate([walk.searchsorted(pos, "right") for walk, pos in by_walk])
        ]
        hashes = mix_hash64(
            self.salts + (steps << CODE_POINT_BITS | samples).view(np.uint64)
        )
        return hashes.astype(np.uint8).tobytes()


def _random_integers(seed: int, stream: int, count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across NumPy versions."""
    return mix_hash64(
        mix_hash64(mix_hash64(np.array([seed])) + np.uint64(stream))
        + np.arange(count, dtype="u8")
    )
