"""End-to-end tests for CLI jobs on text files, reruns and recovery from interrupted refreshes."""

import json
import os
import shutil
from itertools import product

import pytest

from corater import cli
from corater.jobs import refresh
from corater.queries.correlation_sql import AUGMENTED
from corater.queries.ratings_sql import MERGE_RATING_FEED
from corater.queries.tables import Tables
from corater.queries.tables_sql import (
    EVENTS,
    TYPED_RATINGS,
    TYPED_SPLIT,
    IS_VALID_RATING,
    cells,
    graph,
    recommendations,
    build_query,
)
from corater.sources.inputs import FEED_SCHEMA
from corater.sources.keyed_table import KeyedTable
from tests import awkward
from tests.example import HELD_OUT, MATRIX
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_by_pair,
    filter_similar_pairs,
    pairwise_jaccard,
    read_output_lines,
    collect_sorted_rows,
    run_sql,
    query_sets,
    write_rows,
)

ALL_ROWS = f"(FROM rated UNION ALL SELECT user_id, item_id, rating FROM events WHERE {IS_VALID_RATING})"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def files(tmp_path):
    """Write the worked example as CSV files, adding one deliberately malformed line."""
    ratings = [
        (u, i, r) for u, row in enumerate(MATRIX) for i, r in enumerate(row) if r
    ]
    for name, rows in {
        "ratings.csv": [*ratings, ("x", 1, 1)],
        "test.csv": HELD_OUT * 2,
    }.items():
        lines = [awkward.HEADER, *(",".join(map(str, row)) for row in rows)]
        (tmp_path / name).write_text("\n".join(lines))
    return tmp_path / "ratings.csv", tmp_path / "test.csv", tmp_path / "out"


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_rerun_overwrites_entire_output(spark, run, files):
    ratings, _, output = files
    assert run("jaccard-join", ratings, output) == {"n_found": 6, "lines_set_aside": 1}
    assert read_output_lines(output)[:2] == ["0, 1, 1.0", "0, 2, 0.8"]
    (output / "part-99999-left-by-a-stopped-run.txt").write_text("7, 8, 0.9\n")
    report = run(
        "jaccard-join", ratings, output, "--threshold", 0.9, "--method", "exact"
    )
    assert read_output_lines(output) == ["0, 1, 1.0", "0, 3, 1.0", "1, 3, 1.0"]
    assert json.loads((output / "_report.json").read_text()) == report
    rejected = spark.read.parquet(str(output / "_rejected"))
    assert collect_sorted_rows(rejected, "source", "line_id", "line") == [
        ("ratings", 24, "x,1,1")
    ]


def test_job_never_overwrites_its_input(spark, run, files, tmp_path):
    table_path = tmp_path / "data" / "in"
    run("load-ratings", files[0], table_path)
    (tmp_path / "link").symlink_to(table_path)
    relative_path = os.path.relpath(
        table_path, spark._jvm.System.getProperty("user.dir")
    )
    uris = [f"file:{table_path}", table_path.as_uri()]
    equivalent_paths = [
        table_path,
        relative_path,
        f"{table_path}/../in/",
        tmp_path / "link",
        *uris,
    ]
    path_pairs = [
        *product(equivalent_paths, equivalent_paths),
        (table_path, table_path.parent),
        (table_path, table_path / "year=2024"),
    ]
    for ratings, output in [*path_pairs, (f"{tmp_path}/d*/{{in,other}}", table_path)]:
        with pytest.raises(ValueError, match="would replace ratings"):
            run("jaccard-join", ratings, output)
    assert spark.read.parquet(str(table_path)).count() == 22


def test_search_parameters_are_configurable(run, files):
    ratings, _, output = files
    assert (
        run("jaccard-join", ratings, output, "--n-hashes", 90, "--band-rows", 90)[
            "n_found"
        ]
        == 3
    )
    narrow_beam_args = [
        "--method",
        "beam",
        "--n-bits",
        8,
        "--n-permutations",
        1,
        "--width",
        2,
    ]
    assert 0 < run("jaccard-join", ratings, output, *narrow_beam_args)["n_found"] <= 4


def test_item_min_overlap_is_configurable_and_tunable(run, files):
    lines = {}
    for overlap in (2, 10):
        assert (
            run("predict-item-based", *files, "--min-overlap", overlap)[
                "lines_set_aside"
            ]
            == 1
        )
        lines[overlap] = read_output_lines(files[2])
    assert lines[2] != lines[10] and len(lines[2]) == len(lines[10]) > 0
    best_overlap = run("tune-item-overlap", *files)["min_overlap"]
    tuned_lines = read_output_lines(files[2])
    run("predict-item-based", *files, "--min-overlap", best_overlap)
    assert read_output_lines(files[2]) == tuned_lines


def test_factor_model_predicts_from_text_files(run, files):
    report = run("predict-model-based", *files, "--iterations", 2)
    predictions = [
        float(line.rpartition(" ")[2]) for line in read_output_lines(files[2])
    ]
    assert (
        report["n_scored"],
        len(predictions),
        min(predictions),
        max(predictions),
    ) == (6, 6, 1, 5)


def test_cosine_join_is_evaluated_against_ground_truth_output(run, files, tmp_path):
    ratings, _, output = files
    run("ground-truth", ratings, tmp_path / "scores", tmp_path / "truth")
    assert read_output_lines(tmp_path / "truth") == [
        "0,1",
        "0,2",
        "0,3",
        "1,2",
        "1,3",
        "2,3",
    ]
    (tmp_path / "truth" / "part-more.txt").write_text("1,0\n4,4\n")
    report = run("cosine-join", ratings, tmp_path / "truth", output, "--method", "beam")
    expected = {
        "n_truth": 8,
        "n_found": 9,
        "tp": 6,
        "precision": 6 / 9,
        "recall": 6 / 8,
    }
    assert report == expected | {"lines_set_aside": 1}


def test_predictions_are_written_and_scored(run, files):
    report = run(
        "predict-user-based",
        *files,
        "--min-overlap",
        2,
        "--combine",
        "last",
        "--per-row",
    )
    assert read_output_lines(files[2]) == sorted(
        ["0, 3, 2.666666667", "3, 2, 3.0", "4, 0, 3.666666667"] * 2
    )
    assert (report["n_scored"], report["n_dropped"]) == (6, 2)
    assert report["rmse"] == pytest.approx(0.7935, abs=1e-4)
    assert list(report["error_counts"].items())[:2] == [
        (">=0 and <1", 4),
        (">=1 and <2", 2),
    ]


def test_imputation_job_reports_user_pair_counts_before_and_after(
    run, sample_dir, tmp_path
):
    sources = (
        f"{sample_dir}/{name}.parquet" for name in ("ratings", "holdout_ratings")
    )
    report = run("predict-user-imputed", *sources, tmp_path)
    graph_ctes = graph("plain", "cells", "user", 6), graph(
        "filled", "augmented", "user", 3
    )
    select = """SELECT (SELECT count(*) FROM plain) AS user_pairs_before,
                       (SELECT count(*) FROM filled) AS user_pairs_after"""
    counts = run_sql(
        build_query(TYPED_SPLIT, AUGMENTED, *graph_ctes, select=select), sample_dir
    )
    assert counts.to_pylist()[0].items() <= report.items()


def test_loaded_table_feeds_downstream_jobs(spark, run, files, tmp_path):
    ratings, holdout, output = files
    assert run("load-ratings", ratings, tmp_path / "typed") == {
        "ratings": 22,
        "lines_set_aside": 1,
    }
    run(
        "fit-model",
        tmp_path / "typed",
        tmp_path / "model",
        "--holdout",
        holdout,
        "--rank",
        2,
    )
    report = run("score-with-model", tmp_path / "model", holdout, output)
    assert (report["cells_scored"], report["cells_unknown"]) == (3, 1)


def test_strict_load_fails_on_malformed_line(run, files):
    ratings, _, output = files
    with pytest.raises(ValueError, match="line 24 .* bad_id"):
        run("load-ratings", ratings, output, "--strict")
    assert not output.exists()


def test_renumbering_is_idempotent(spark, run, awkward_dir, tmp_path):
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    run(
        "renumber-ids",
        Tables(spark, awkward_dir).path("ratings"),
        tmp_path / "ids",
        first_path,
    )
    run("renumber-ids", first_path, tmp_path / "ids", second_path)
    first_df = spark.read.parquet(first_path)
    second_df = spark.read.parquet(second_path)
    assert (
        first_df.count() == second_df.count() > 0
        and first_df.exceptAll(second_df).isEmpty()
    )


def test_query_command_writes_output(run, sample_dir, tmp_path):
    assert run("query", "matrix_shape", sample_dir, "--output", tmp_path) == {"rows": 1}


class TestRefresh:
    """Apply two overlapping feeds, interrupting the second before each write and then replaying it."""

    @pytest.fixture
    def apply_feeds(self, spark, awkward_dir, tmp_path, monkeypatch):
        events = awkward.generate_tables()["rating_feed"]
        first_feed = write_rows(tmp_path / "first.parquet", events[:130], FEED_SCHEMA)
        second_feed = write_rows(tmp_path / "second.parquet", events[100:], FEED_SCHEMA)
        ratings = Tables(spark, awkward_dir).path("ratings")
        store_path = str(tmp_path / "store")

        def run_with_interruptions(job, n_writes):
            job(spark, ratings, first_feed, store_path)
            uninterrupted = job(
                spark,
                ratings,
                second_feed,
                shutil.copytree(store_path, f"{store_path}-unbroken"),
            )
            interrupted_paths = set()
            original_apply = KeyedTable.apply

            def fail_once_per_table(table, *args):
                if table._path not in interrupted_paths:
                    interrupted_paths.add(table._path)
                    raise InterruptedError
                return original_apply(table, *args)

            monkeypatch.setattr(KeyedTable, "apply", fail_once_per_table)
            for _ in range(n_writes):
                with pytest.raises(InterruptedError):
                    job(spark, ratings, second_feed, store_path)
            resumed = job(spark, ratings, second_feed, store_path)
            assert resumed.report == uninterrupted.report != {}
            assert_same_rows(
                collect_sorted_rows(resumed.table),
                collect_sorted_rows(uninterrupted.table),
            )
            assert job(spark, ratings, second_feed, store_path).report == {}
            return store_path

        return run_with_interruptions

    def test_recommendations(self, spark, awkward_dir, apply_feeds):
        store = refresh.RecommendationStore(
            spark, apply_feeds(refresh.refresh_recommendations, 3)
        )
        ctes = TYPED_RATINGS, EVENTS, recommendations("lists", ALL_ROWS, "item")
        sql = build_query(
            *ctes, select="SELECT user_id, item_id, place, score FROM lists"
        )
        assert_same_table(store.lists.read(), run_sql(sql, awkward_dir))

    def test_current_ratings(self, spark, awkward_dir, apply_feeds):
        actual = refresh.open_current_ratings_table(
            spark, apply_feeds(refresh.merge_feed, 1)
        ).read()
        expected = run_sql(MERGE_RATING_FEED, awkward_dir).drop_columns("outcome")
        assert_same_table(actual, expected)

    def test_similar_items(self, spark, awkward_dir, apply_feeds):
        store = refresh.SimilarItemStore(
            spark, apply_feeds(refresh.refresh_similar_items, 2)
        )
        sql = "SELECT item_id, user_id FROM ratings UNION SELECT item_id, user_id FROM rating_feed"
        assert collect_by_pair(store.pairs.read()) == filter_similar_pairs(
            pairwise_jaccard(query_sets(awkward_dir, sql))
        )

    def test_user_graph(self, spark, awkward_dir, apply_feeds):
        store = refresh.UserGraphStore(
            spark, apply_feeds(refresh.refresh_user_graph, 2)
        )
        ctes = (
            TYPED_RATINGS,
            EVENTS,
            cells("cells", ALL_ROWS),
            graph("pairs", "cells", "user", 6),
        )
        sql = build_query(*ctes, select="SELECT id_a, id_b, score FROM pairs")
        assert_same_table(store.pairs.read(), run_sql(sql, awkward_dir))
