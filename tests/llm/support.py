"""Shared test helpers: synthetic documents and brute-force reference implementations."""

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations, groupby

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id long, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """at block bucket data digest features id ids index key label length n order point pool
    position range rank row score serial shard size slot spans start trusted word words""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "a",
    "\x00",
    "é",
    "İK ǅ",
    "日本語 😀 text",
    "tab\x0bform\x0cfeed",
]


def random_text(seed: int, n_words: int, vocab_size: int = 50_000) -> str:
    """Generate random words, some containing non-ASCII letters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(
        "".join("aeiounrstö"[int(digit)] for digit in str(n)) for n in word_ids
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with ids starting at 0 and extra conflicting columns."""
    return add_conflicting_columns(create_df(spark, enumerate(texts), SCHEMA))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` to ``df``, plus a column with a dot in its name."""
    missing_columns = [
        name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(lit(name).alias(name) for name in missing_columns))


def read_table_rows(sf_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from a sample directory as a list of dicts."""
    return pq.read_table(f"{sf_dir}/{table_name}.parquet").to_pylist()


def read_sample_texts(sf_dir: str) -> dict[int, str]:
    """Read the document texts from a sample directory, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"] or "" for row in read_table_rows(sf_dir, "documents")
    }


def repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans covered by windows that occur more than once in ``texts``."""
    encoded_texts = [(text or "").encode() for text in texts]
    ngrams_by_text = [
        [data[pos : pos + window] for pos in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    result = []
    for data, ngrams in zip(encoded_texts, ngrams_by_text):
        covered = bytearray(len(data))
        for pos, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                covered[pos : pos + window] = b"\x01" * window
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        ]
        result.append([(run[0], run[-1] + 1) for run in runs])
    return result


def outside(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    """Return the UTF-8 bytes of ``text`` with the given spans removed."""
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def shingles(text: str | None, n_words: int) -> set[tuple[str, ...]]:
    """Return the distinct word n-grams of ``text``."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return {tuple(words[start : start + n_words]) for start in starts}


def connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the lowest index in its connected component."""
    labels = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def shingle_components(
    texts: Sequence[str | None], n_words: int, threshold_pct: int
) -> list[int]:
    """Label each text with the lowest index in its component of the Jaccard similarity graph."""
    shingle_sets = [shingles(text, n_words) for text in texts]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    return connected_components(len(shingle_sets), is_similar)


def token_ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return np.array(ids, "<u4").tobytes()


def as_ids(data: bytes) -> list[int]:
    """Deserialize token ids written by ``token_ids_to_bytes``."""
    return np.frombuffer(data, "<u4").tolist()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
