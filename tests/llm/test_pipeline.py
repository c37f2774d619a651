"""Test each stage of the corpus pipeline on the output of the previous stage."""

from collections import defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corater.llm.corpus import read_table, resolve_tokenizer_path
from corater.llm.queries import WORD_TOKENIZER_FILE
from corater.llm.workspace import SHUFFLE_CLEANUP_CONF_KEY, workspace
from corater.plans.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_ids,
    add_conflicting_columns,
    outside,
    repeated_spans,
    read_sample_texts,
    shingle_components,
    read_table_rows,
)
from tests.support import create_df, collect_sorted_rows, write_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic passage injected into two high-quality documents.
PASSAGE = (
    "\n"
    + " ".join(f"the {a}{b} of {b}{a}in," for a in "rstnl" for b in "aeiouy")
    + "\n"
)


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }


@pytest.fixture(scope="module")
def tables(spark, sample_dir, labels):
    """Return the input, with injected edge cases and duplicates, then each stage's output."""
    texts = read_sample_texts(sample_dir)
    longest_doc_id = max(
        (doc_id for doc_id in labels if labels[doc_id]),
        key=lambda doc_id: len(texts[doc_id]),
    )
    words = texts[longest_doc_id].split()
    injected_texts = [
        " ".join(words[start::2]) + PASSAGE for start in (0, 1)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(injected_texts, 10_000), (longest_doc_id, texts[longest_doc_id])]
    injected_df = create_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    stage_dfs = [
        add_conflicting_columns(
            read_table(spark, sample_dir, "documents").unionByName(injected_df)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    return stage_dfs


def collect_texts(df):
    return collect_sorted_rows(df, "doc_id", "text")


def test_stages_before_packing_preserve_schema(tables):
    assert all(df.dtypes == tables[0].dtypes for df in tables[1:-1])


def test_quality_filter_agrees_with_labels(tables, labels):
    accepted_texts = dict(collect_texts(tables[1]))
    assert (
        sum((doc_id in accepted_texts) != label for doc_id, label in labels.items())
        <= 1
    )


def test_deduplication_keeps_first_document_per_cluster(tables):
    input_rows = collect_texts(tables[1])
    first_indices = sorted(
        set(shingle_components([text for _, text in input_rows], 5, 80))
    )
    assert (
        collect_texts(tables[2]) == [input_rows[n] for n in first_indices] != input_rows
    )


def test_removes_repeated_passages_and_preserves_other_texts(tables):
    input_rows = collect_texts(tables[2])
    output_texts = dict(collect_texts(tables[3]))
    spans_by_doc = repeated_spans(
        [text for _, text in input_rows], corpus_pipeline.PASSAGE_BYTES
    )
    for (doc_id, text), spans in zip(input_rows, spans_by_doc):
        remaining_bytes = outside(text, spans)
        if not spans:
            assert output_texts[doc_id] == text
        elif text.isascii():
            assert output_texts.get(doc_id) == (remaining_bytes.decode() or None)
    assert PASSAGE in dict(input_rows)[10_000] and PASSAGE not in output_texts[10_000]
    assert tables[3].filter("NOT n_chars <=> length(text)").count() == 0


def test_packed_chunks_reconstruct_tokenized_texts(tables):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    ids_by_doc = defaultdict(list)
    for doc_id, _, chunk in collect_sorted_rows(tables[4], "doc_id", "start", "ids"):
        ids_by_doc[doc_id] += as_ids(chunk)
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in collect_texts(tables[3])
    }


def test_pipeline_runs_end_to_end_on_empty_tables(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", [], DOCUMENT_SCHEMA)
    write_rows(tmp_path / "labels.parquet", [], "doc_id long, quality int")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_workspace_deletes_intermediate_files_and_retains_result(spark):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    with workspace(spark) as retain:
        intermediate_df = materialize(spark.range(5))
        result_df = retain(intermediate_df)
        intermediate_file = Path(
            intermediate_df.inputFiles()[0].removeprefix("file://")
        )
        assert intermediate_file.exists()
    assert result_df.count() == 5 and not intermediate_file.exists()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY) == original_conf
