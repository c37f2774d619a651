"""128-bit set bitmaps that give an upper bound on the overlap of two sets.

Each member is hashed to one bit. A bit set in only one of two bitmaps implies at least one member
that is missing from the other set. The filter has no false negatives and is cheap enough for a join
condition, where it prunes most false-positive candidates before they are shuffled (Sandes, Teodoro
and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import bit_or, expr

BITMAP_COLUMNS = ("bitmap0", "bitmap1")


def bitmap_aggregates(member_col: str) -> dict[str, Column]:
    """Return aggregates that build the bitmap of a group's ``member_col``, one per 64-bit word."""
    bit = f"pmod(xxhash64({member_col}), {64 * len(BITMAP_COLUMNS)})"
    return {
        word: bit_or(
            expr(f"if({bit} div 64 = {index}, shiftleft(1L, int({bit} % 64)), 0L)")
        )
        for index, word in enumerate(BITMAP_COLUMNS)
    }


def build_bitmap_arrays(
    members: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Build bitmap words in NumPy for the sets whose members start at ``offsets``.

    Runs on executors. Uses a different hash from ``bitmap_aggregates``, so bitmaps from the two
    functions are not comparable.
    """
    word, bit = np.divmod(
        pd.util.hash_array(members, categorize=False) % (64 * len(BITMAP_COLUMNS)), 64
    )
    return {
        name: np.bitwise_or.reduceat((word == index).astype("u8") << bit, offsets).view(
            np.int64
        )
        for index, name in enumerate(BITMAP_COLUMNS)
    }


def overlap_upper_bound_array(
    sizes: np.ndarray,
    words: list[np.ndarray],
    indices_a: np.ndarray,
    indices_b: np.ndarray,
) -> np.ndarray:
    """Compute ``overlap_upper_bound`` in NumPy for the sets at ``indices_a`` and ``indices_b``."""
    word_pairs = [
        (word[indices_a].view("u8"), word[indices_b].view("u8")) for word in words
    ]
    only_a = sum(np.bitwise_count(word_a & ~word_b) for word_a, word_b in word_pairs)
    only_b = sum(np.bitwise_count(word_b & ~word_a) for word_a, word_b in word_pairs)
    return np.minimum(sizes[indices_a] - only_a, sizes[indices_b] - only_b)


def overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap of two sets from their ``size`` and bitmap columns.

    Expects the columns of the two sets to be suffixed with ``_a`` and ``_b``. A null bitmap word
    does not tighten the bound.
    """

    def build_bound_sql(side: str, other: str) -> str:
        missing = (
            f"coalesce(bit_count({word}_{side} & ~{word}_{other}), 0)"
            for word in BITMAP_COLUMNS
        )
        return " - ".join([f"size_{side}", *missing])

    return expr(f"least({build_bound_sql('a', 'b')}, {build_bound_sql('b', 'a')})")
