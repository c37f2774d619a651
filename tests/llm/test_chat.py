"""Test chat formatting with exact round trips. All conversations and templates are synthetic."""

import hashlib
import random
import re

from corater.llm.chat import DelimitedTemplate, Turn, format_conversations, locate_turns
from corater.llm.chat_audit import compute_conversation_digests
from tests.llm.support import add_conflicting_columns, random_text
from tests.support import create_df, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"
CONVERSATION = [
    Turn("user", "x?"),
    Turn("assistant", "<think>hm</think> y "),
    Turn("user", "ok"),
]


def extract_span_texts(output, spans):
    return [output[span["text_start"] : span["text_end"]] for span in spans]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_delimiters_in_roles_and_texts_round_trip():
    rng = random.Random(1)
    template = DelimitedTemplate()
    fragments = [
        "#",
        "### user: ",
        "</turn>",
        "\n",
        "\\",
        "<",
        "/",
        ":",
        " ",
        "x",
        "y",
        "😀",
    ]
    for _ in range(500):
        random_strings = (
            "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(8)
        )
        turns = [Turn(role, text) for role, text in zip(random_strings, random_strings)]
        output, spans, rewrites_history = locate_turns(turns, template)
        assert template.parse(output) == turns and not rewrites_history
        assert output.count("### ") == output.count("</turn>") == len(turns)
        assert list(map(template.unescape, extract_span_texts(output, spans))) == [
            text for _, text in turns
        ]
        assert [output[span["start"] : span["end"]] for span in spans] == [
            template([turn]) for turn in turns
        ]


def test_locates_trimmed_and_numbered_turns_after_preamble():
    def template(turns):
        rendered_turns = (
            f"[{n} {role}]{text.strip()}|" for n, (role, text) in enumerate(turns)
        )
        return "<s>" + "".join(rendered_turns)

    output, spans, rewrites_history = locate_turns(CONVERSATION, template)
    assert (
        extract_span_texts(output, spans) == ["x?", "<think>hm</think> y", "ok"]
        and not rewrites_history
    )


def test_detects_templates_that_rewrite_history():
    def strip_earlier_reasoning(turns):
        earlier_texts = [
            re.sub("<think>.*</think>", "", text) for _, text in turns[:-1]
        ]
        return "".join(f"({text})" for text in [*earlier_texts, turns[-1].text])

    def append_end_marker(turns):
        return "".join(f"({text})" for _, text in turns) + "<end>"

    def truncate_history(turns):
        return "".join(f"({text})" for _, text in turns[-2:])

    for template, expected in (
        (strip_earlier_reasoning, ["x?", " y ", "ok"]),
        (append_end_marker, ["x?", CONVERSATION[1].text, "ok"]),
        (truncate_history, ["", CONVERSATION[1].text, "ok"]),
    ):
        output, spans, rewrites_history = locate_turns(CONVERSATION, template)
        assert extract_span_texts(output, spans) == expected and rewrites_history
        assert "".join(output[span["start"] : span["end"]] for span in spans) == output


def test_handles_edge_case_rows_and_splits_long_conversations(spark):
    template = DelimitedTemplate()
    edge_case_turns = [
        (-1, None, "a"),
        (0, "assistant", None),
        (0, "user", "b"),
        (0, "user", "b"),
    ]
    conversations = {
        1: [
            *edge_case_turns,
            (9, "assistant", random_text(1, 300_000)),
            (None, "assistant", "last"),
        ],
        2: [(n, ("user", "assistant")[n % 2], f"é{n}") for n in range(100)],
        3: [(5, "assistant", "again")] * 20,
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        add_conflicting_columns(create_df(spark, rows, SCHEMA)), part_turns=8
    )
    assert formatted_df.selectExpr("max(size(spans))").first()[0] == 8
    expected = []
    for conv_id, turn_rows in conversations.items():
        turns = [Turn(role or "", text or "") for _, role, text in turn_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest = sha256_hex("".join(f"{role}\n{text}\n" for role, text in turns))
        n_chars = len(template(turns))
        expected.append(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(loss_text),
                sha256_hex(loss_text),
                n_chars,
                False,
            )
        )
    assert (
        collect_sorted_rows(compute_conversation_digests(formatted_df, template))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    formatted_df = format_conversations(create_df(spark, [], SCHEMA))
    assert compute_conversation_digests(formatted_df, DelimitedTemplate()).count() == 0
