"""Tests that training cells and long neighbour lists do not cause a second full-table shuffle."""

from corater.operators import overlap
from corater.operators.ratings import aggregate_cells, exclude_holdout
from corater.plans.scratch import materialize
from corater.sources.inputs import RATING_SCHEMA
from tests.support import configured, create_df, collect_sorted_rows
from tests.test_plans import AGGRESSIVE_SKEW_SETTINGS, get_executed_plan
from tests.traffic import grouped_ratings, measure_shuffle_bytes


def test_training_cells_shuffle_ratings_once(spark):
    ratings = grouped_ratings(spark)
    training = exclude_holdout(ratings, ratings.filter("user_id % 100 = 0"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_bytes = measure_shuffle_bytes(
            spark, lambda: ratings.repartition("user_id", "item_id")
        )
        assert (
            measure_shuffle_bytes(spark, lambda: aggregate_cells(training))
            < 1.2 * baseline_bytes
        )


def test_cell_with_many_ratings_triggers_skew_join(spark):
    ratings = spark.range(0, 90_000, 1, 6).selectExpr(
        "if(id % 2 = 0, 0, id) AS user_id", "1L AS item_id", "double(id) AS rating"
    )
    holdout = create_df(spark, [(0, 1, -0.0), (0, 1, 2.0), (0, 1, 3.0)], RATING_SCHEMA)
    with configured(spark, AGGRESSIVE_SKEW_SETTINGS):
        cell_counts = (
            aggregate_cells(exclude_holdout(ratings, holdout))
            .groupBy("n_ratings")
            .count()
        )
        assert sorted(cell_counts.collect()) == [(1, 45_000), (44_998, 1)]
        assert "skew=true" in get_executed_plan(cell_counts)


def test_one_large_set_adds_little_shuffle_overhead_to_intersection(spark, monkeypatch):
    entries = spark.range(40_000).selectExpr(
        "if(id < 200, 0, id div 10) AS id",
        "if(id < 200, id, id % 90) AS member",
        "sin(id) AS own",
    )
    sets_a = materialize(entries)
    sets_b = sets_a.withColumnRenamed("own", "other")
    pairs = spark.range(0, 4_000, 20).selectExpr("id AS id_a", "id + 27 AS id_b")
    results = []

    def intersect():
        results.append(materialize(overlap.intersect_across(pairs, sets_a, sets_b)))
        return results[-1]

    baseline_bytes = measure_shuffle_bytes(spark, intersect)
    monkeypatch.setattr(overlap, "SHORT", 100)
    assert measure_shuffle_bytes(spark, intersect) < 1.5 * baseline_bytes
    assert collect_sorted_rows(results[1], *results[0].columns) == collect_sorted_rows(
        results[0]
    )
    assert results[1].filter("id_a = 0").count() == 10
