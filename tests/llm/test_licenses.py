"""Test license scanning on synthetic documents, and against reference SQL on sample documents."""

from corater.llm import queries, queries_sql
from corater.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, LicenseTemplate
from corater.llm.licenses import find_license_matches, build_license_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    physical_plan,
    random_text,
)
from tests.support import (
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_rows,
)


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{random_text(n, 30)}\n# {template.text}\n{random_text(n, 9)}"
        for n, template in enumerate(TEMPLATES)
    ]
    report = collect_sorted_rows(
        build_license_report(documents(spark, texts)), "doc_id", "labels", "score"
    )
    assert report == [(n, template.label, 1.0) for n, template in enumerate(TEMPLATES)]


def test_fuzzy_notice_matching_requires_exact_key_phrases(spark):
    mit_notice = NOTICE_TEMPLATES[0].text
    texts = [
        mit_notice.replace("person", "natural or legal person").replace(
            "documentation", "manual"
        ),
        mit_notice.removeprefix("Permission is "),
        mit_notice.replace("free of charge", "for a fee"),
        " ".join(sorted(mit_notice.split())) + " free of charge without restriction",
    ]
    report = collect_sorted_rows(
        build_license_report(documents(spark, texts)), "doc_id", "labels", "score"
    )
    assert [labels for _, labels, _ in report] == ["mit", "mit", "", ""]
    assert all(0.8 <= score < 1 for *_, score in report[:2])


def test_custom_templates_return_overlapping_matches(spark):
    templates = [LicenseTemplate("twice", "la la"), LicenseTemplate("once", "Solo")]
    matches_df = find_license_matches(
        documents(spark, ["la la la solo", "la"]), templates
    )
    assert collect_sorted_rows(matches_df, "label", "start") == [
        ("once", 3),
        ("twice", 0),
        ("twice", 1),
    ]


def test_rows_with_null_or_duplicate_ids_are_reported_separately(spark):
    rows = [
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "nothing"),
        (None, "CC-BY-NC, cc_by_nc"),
    ]
    report_df = build_license_report(create_df(spark, rows, SCHEMA))
    assert collect_sorted_rows(report_df, "doc_id", "n_base") == [
        (1, 0),
        (1, 1),
        (1, 1),
        (None, 2),
    ]
    assert build_license_report(documents(spark, [])).count() == 0


def test_report_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, larger_dir, tmp_path
):
    phrase_variants = [
        "UNDER the\nMIT-license!cc by nc",
        "the mit license",
        "cc by ncé",
        "cc by nc",
    ]
    long_texts = [
        f"{random_text(1, 100_000)} Apache License, Version 2.0",
        "cc by nc " * 3_000,
    ]
    write_rows(
        tmp_path / "documents.parquet",
        enumerate(EDGE_CASE_TEXTS + phrase_variants + long_texts),
        SCHEMA,
    )
    for sf_dir in (larger_dir, str(tmp_path)):
        report_df = queries.license_scan(spark, sf_dir)
        expected = run_sql(queries_sql.LICENSE_PHRASES, sf_dir)
        assert_same_table(report_df.drop("labels", "score"), expected)
    assert not any(
        keyword in physical_plan(report_df)
        for keyword in ("Python", "Arrow", "NestedLoop")
    )
