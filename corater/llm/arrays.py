"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
# Token ids are serialized as binary because Spark copies binary values in bulk but arrays element
# by element. Training jobs also memory-map this format.
ID_TYPE = np.dtype("<u4")

# The odd integer nearest to 2 ** 64 divided by the golden ratio, for multiplicative hashing.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# The shifts and multipliers of the SplitMix64 finalizer.
MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective, platform-independent mixing function."""
    values = values.astype(np.uint64)
    for shift, multiplier in MIXING_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def concat_list_groups(
    lists: pa.ListArray, bounds: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def serialize_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as packed ``ID_TYPE`` values."""
    offsets = pc.multiply_checked(ids.offsets, pa.scalar(ID_TYPE.itemsize, pa.int32()))
    values = pa.py_buffer(ids.values.to_numpy().astype(ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], values]
    )


def slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split string or binary batches into slices of about ``SLICE_BYTES``. Nulls become empty."""
    for batch in batches:
        batch = batch.fill_null("")
        end_offsets = np.cumsum(pc.binary_length(batch).to_numpy())
        for start, end in pairwise(find_run_boundaries(end_offsets // SLICE_BYTES)):
            yield batch[start:end]
