"""Format conversations with any chat template and compute their loss masks.

A template is treated as a black-box function from turns to text. Rendering turns incrementally
gives the span of each turn, and rendering a turn with two different placeholders locates its text
within that span. If an output does not start with the previous output, the template rewrites
history, for example by removing the reasoning from earlier answers. The conversation is then
flagged, and its spans are located in the final output instead.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

MAX_TURNS_PER_PART = 128
BATCH_CHARS = 2 << 20
# The placeholders must differ in their first and last characters and never be escaped by templates.
PLACEHOLDER_TEXTS = ("x", "y")

SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "text_start": pa.int32(),
        "text_end": pa.int32(),
        "loss": pa.bool_(),
    }
)
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "serial": pa.int64(),
        "text": pa.string(),
        "spans": pa.list_(SPAN_TYPE),
        "rewrites_history": pa.bool_(),
    }
)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


ChatTemplate = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class DelimitedTemplate:
    r"""Chat template that renders each turn as ``### role: text</turn>`` followed by a newline.

    Backslashes, ``##`` and ``</`` are backslash-escaped in roles and text, so content cannot be
    mistaken for a delimiter and ``parse`` recovers the original turns exactly.
    """

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(
            f"### {self.escape(role).replace(':', r'\:')}: {self.escape(text)}</turn>\n"
            for role, text in turns
        )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation into turns."""
        matches = re.findall(
            r"### ((?:\\.|[^\\:])*): (.*?)</turn>\n", formatted, re.DOTALL
        )
        return [
            Turn(self.unescape(role), self.unescape(text)) for role, text in matches
        ]

    @staticmethod
    def escape(text: str) -> str:
        """Escape backslashes and delimiter sequences."""
        return text.replace("\\", r"\\").replace("##", r"\#\#").replace("</", r"<\/")

    @staticmethod
    def unescape(escaped: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"\\(.)", r"\1", escaped, flags=re.DOTALL)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DelimitedTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to ``(conv_id, turn, role, text)`` rows, ignoring other columns.

    Conversations are split at every multiple of ``part_turns`` in ``turn``, and each part is capped
    at ``part_turns`` rows if turn numbers repeat. Each part is rendered as a separate example, so a
    very long conversation is distributed across tasks. The result has one row per part, sequenced
    by ``first_turn`` and ``serial``, with its ``text``, a ``rewrites_history`` flag and ``spans``.
    Each span holds a turn's role, its code point range ``[start, end)``, the range of its text, and
    whether that text contributes to the ``loss``.

    Null roles and texts are treated as empty, and text is never truncated. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows are kept. Rows with a null
    ``conv_id`` form a single conversation. Empty input produces empty output.
    """

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer, n_chars = [], 0
        for _, group in groupby(rows, itemgetter("conv_id", "block")):
            for part_idx, part in enumerate(batched(group, part_turns)):
                buffer.append(
                    _format_part(part, template, loss_roles) | {"serial": part_idx}
                )
                n_chars += len(buffer[-1]["text"]) + 1
                if n_chars >= BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)
                    buffer, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)

    return (
        turns.select(
            col("conv_id").cast("long"),
            col("turn").cast("long"),
            *(coalesce(name, lit("")).alias(name) for name in Turn._fields),
        )
        .withColumn("block", col("turn") - pmod("turn", lit(part_turns)))
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "text")
        .mapInArrow(format_partition, from_arrow_schema(FORMATTED_SCHEMA))
    )


def locate_turns(
    turns: Sequence[Turn], template: ChatTemplate
) -> tuple[str, list[dict], bool]:
    """Return the rendered text, each turn's spans, and whether the template rewrites history."""
    output, spans = "", []
    for n_turns in range(1, len(turns) + 1):
        prev_output = output
        output = template(turns[:n_turns])
        if not output.startswith(prev_output):
            return *_locate_in_final_output(turns, template), True
        text_span = _find_text_span(turns[:n_turns], n_turns - 1, output, template)
        spans.append(
            {"start": len(prev_output), "end": len(output)}
            | (text_span or _empty_text_span(len(output)))
        )
    return output, spans, False


def _locate_in_final_output(
    turns: Sequence[Turn], template: ChatTemplate
) -> tuple[str, list[dict]]:
    """Locate turns in the final output of a template that rewrites history.

    Each turn spans from the end of the previous turn's text to the end of its own. The last turn
    extends to the end of the output.
    """
    output, spans, start = template(turns), [], 0
    for index in range(len(turns)):
        text_span = _find_text_span(turns, index, output, template) or _empty_text_span(
            start
        )
        end = (
            max(start, text_span["text_end"]) if index + 1 < len(turns) else len(output)
        )
        spans.append({"start": start, "end": end} | text_span)
        start = end
    return output, spans


def _find_text_span(
    turns: Sequence[Turn], index: int, output: str, template: ChatTemplate
) -> dict | None:
    """Return the span of ``output`` that depends on a turn's text, or None if it is omitted."""
    output_a, output_b = (
        template(
            [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
        )
        for placeholder in PLACEHOLDER_TEXTS
    )
    if output_a == output_b:
        return None
    start = _common_prefix_length(output_a, output_b, output)
    suffix_length = _common_prefix_length(
        *(text[start:][::-1] for text in (output_a, output_b, output))
    )
    return {"text_start": start, "text_end": len(output) - suffix_length}


def _empty_text_span(offset: int) -> dict:
    return {"text_start": offset, "text_end": offset}


def _common_prefix_length(text: str, *others: str) -> int:
    """Find the length of the longest common prefix using binary search."""
    low, high = 0, len(text)
    while low < high:
        middle = (low + high + 1) // 2
        if all(other.startswith(text[low:middle], low) for other in others):
            low = middle
        else:
            high = middle - 1
    return low


def _format_part(
    rows: Sequence[dict], template: ChatTemplate, loss_roles: Sequence[str]
) -> dict:
    turns = [Turn(row["role"], row["text"]) for row in rows]
    text, spans, rewrites_history = locate_turns(turns, template)
    return {
        "conv_id": rows[0]["conv_id"],
        "first_turn": rows[0]["turn"],
        "text": text,
        "spans": [
            span | {"role": turn.role, "loss": turn.role in loss_roles}
            for turn, span in zip(turns, spans)
        ],
        "rewrites_history": rewrites_history,
    }
