"""Tests for the quality classifier, based on its accuracy on held-out labels."""

import zlib

import pytest
from pyspark.sql.functions import col

from corater.llm import queries
from corater.llm.quality import QualityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    add_conflicting_columns,
    documents,
    random_text,
    read_sample_texts,
    read_table_rows,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows, write_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def scores(spark, larger_dir):
    return collect_sorted_rows(queries.quality_scores(spark, larger_dir))


def test_classifies_held_out_documents_of_both_classes(scores, larger_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(larger_dir, "labels")
    }
    ids = sorted(read_sample_texts(larger_dir))
    assert [row[:2] for row in scores] == [
        (doc_id, is_held_out(doc_id)) for doc_id in ids
    ]
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for *_, score, prediction in scores
    )
    for label in (0, 1):
        predictions = [
            row[-1] for row in scores if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_and_negative_labels_do_not_affect_scores(
    spark, scores, larger_dir, tmp_path
):
    labels = [
        (
            row["doc_id"],
            (
                1 - row["quality"]
                if is_held_out(row["doc_id"])
                else row["quality"] or None
            ),
        )
        for row in read_table_rows(larger_dir, "labels")
    ]
    write_rows(tmp_path / "labels.parquet", labels, "doc_id long, quality int")
    write_rows(
        tmp_path / "documents.parquet", read_sample_texts(larger_dir).items(), SCHEMA
    )
    assert_same_rows(
        collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))), scores
    )


def test_estimates_known_class_prior_and_scores_edge_cases(spark):
    # The low-quality documents are synthetic: a single repeated word.
    texts = [
        random_text(n, 80) if n % 5 < 3 else f"{random_text(n, 1)} " * 80
        for n in range(1_000)
    ]
    trusted = create_df(
        spark, [(n,) for n in [*range(0, 1_000, 5), 0, None, -1]], "doc_id long"
    )
    docs = add_conflicting_columns(
        create_df(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])], SCHEMA)
    )
    model = QualityModel.fit(docs, add_conflicting_columns(trusted))
    assert model.prior == pytest.approx(0.6, abs=0.03)
    accepted = model.accepted(docs)
    assert accepted.dtypes == docs.dtypes
    expected_ids = [0, *(n for n in range(1_000) if n % 5 < 3), None]
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(accepted, "doc_id")
    ] == expected_ids

    edge_case_docs = documents(
        spark, [*EDGE_CASE_TEXTS, random_text(1, 2_000) + " spam" * 300_000]
    )
    actual = [
        score
        for _, score in collect_sorted_rows(
            edge_case_docs.select("doc_id", model.score(col("text")))
        )
    ]
    assert (
        all(0 <= score <= 1 for score in actual)
        and actual[0] == actual[1]
        and actual[-1] < 0.3
    )


@pytest.mark.parametrize("texts", [[], ["no trusted document"]])
def test_accepts_all_documents_when_none_are_trusted(spark, texts):
    docs = documents(spark, texts)
    model = QualityModel.fit(docs, create_df(spark, [], "doc_id long"))
    assert model.accepted(docs).count() == len(texts)


def test_accepts_all_documents_when_all_are_trusted(spark):
    docs = documents(spark, [random_text(n, 50) for n in range(30)])
    assert QualityModel.fit(docs, docs).accepted(docs).count() == 30
