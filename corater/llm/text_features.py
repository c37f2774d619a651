"""Language-agnostic, document-level features for text quality classification."""

import math
import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from corater.llm.arrays import slice_batches

# Character classes, each measured as a fraction of the text's bytes.
SENTENCE_PUNCTUATION = ".,;:'\"()-?"
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": SENTENCE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in SENTENCE_PUNCTUATION
    ),
}
MAX_SHORT_WORD_LENGTH = 3

FEATURE_NAMES = (
    *CHARACTER_CLASSES,
    "plain_words",
    "short_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
    "compressibility",
    "brevity",
)


def extract_text_features(text: Column) -> Column:
    """Return an array of features in [0, 1], in ``FEATURE_NAMES`` order. Null counts as empty."""

    @arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        class_masks = np.array(
            [
                [chr(byte) in chars for byte in range(256)]
                for chars in CHARACTER_CLASSES.values()
            ],
            float,
        )
        for texts in slice_batches(batches):
            feature_vectors = [
                _compute_features(text, class_masks) for text in texts.to_pylist()
            ]
            yield pa.array(feature_vectors, pa.list_(pa.float32()))

    return extract_features(text)


def _compute_features(text: str, class_masks: np.ndarray) -> list[float]:
    text_bytes, words = text.encode(), text.split()
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    alpha_counts = [(word, n) for word, n in word_counts.items() if word.isalpha()]
    n_bytes = max(len(text_bytes), 1)
    n_words = max(len(words), 1)
    return [
        *(
            class_masks
            @ np.bincount(np.frombuffer(text_bytes, np.uint8), minlength=256)
            / n_bytes
        ),
        sum(n for _, n in alpha_counts) / n_words,
        sum(n for word, n in alpha_counts if len(word) <= MAX_SHORT_WORD_LENGTH)
        / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        max(0.0, 1 - len(zlib.compress(text_bytes, 1)) / n_bytes),
        1 / math.sqrt(1 + len(words)),
    ]
