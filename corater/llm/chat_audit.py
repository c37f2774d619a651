"""Parse formatted conversations to verify that turns are preserved and loss masks are aligned."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema

from corater.llm.chat import DelimitedTemplate

BATCH_ROWS = 10_000
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)


def compute_conversation_digests(
    formatted: DataFrame, template: DelimitedTemplate
) -> DataFrame:
    """Compute one row of checksums and counts per conversation from ``format_conversations``.

    ``turns_sha256`` covers the role and text of every turn parsed from the output, each followed by
    a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask.
    Hashing is order-dependent, so all parts of a conversation stream through a single task, which
    processes one part at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {"conv_id": conv_id} | _digest_conversation(parts, template)
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(digest_batch), DIGEST_SCHEMA)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("first_turn"), "serial")
        .mapInArrow(digest_partition, from_arrow_schema(DIGEST_SCHEMA))
    )


def _digest_conversation(parts: Iterable[dict], template: DelimitedTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        stats["formatted_chars"] += len(part["text"])
        stats["rewrites_history"] |= part["rewrites_history"]
        for role, text in template.parse(part["text"]):
            stats["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in filter(itemgetter("loss"), part["spans"]):
            text = template.unescape(
                part["text"][span["text_start"] : span["text_end"]]
            )
            stats["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
