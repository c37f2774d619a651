"""Test exact searches against brute-force results and check that they scale with hot keys."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from corater.functions.measures import Cosine, Jaccard
from corater.operators import overlap
from corater.operators.components import connected_components, cluster_similar_sets
from corater.operators.correlation import correlate
from corater.operators.evaluation import evaluate_measures
from corater.operators.matrix import build_member_sets
from corater.operators.neighbourhood import NeighbourModel
from corater.operators.overlap import (
    find_shared_members,
    cells_to_entries,
    find_overlapping_pairs,
    generate_similarity_candidates,
)
from corater.operators.pair_counts import sweep_thresholds
from corater.operators.pairs import order_pair_ids
from corater.operators.ratings import (
    RATING_COLUMNS,
    aggregate_cells,
    materialize_cells,
    filter_valid_ratings,
)
from corater.operators.recommend import recommend
from corater.operators.search import audit_recall
from corater.operators.similarity import exact_join, top_k_similar
from corater.plans.scratch import materialize
from corater.queries.ratings import rating_core
from corater.queries.tables import Tables
from corater.sources.inputs import RATING_SCHEMA
from tests.support import (
    collect_by_pair,
    configured,
    create_entries_df,
    create_df,
    pairwise_overlaps,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def sets():
    """Return sets with skewed sizes and member frequencies, including near-duplicates."""
    rng = random.Random(11)
    weights = [1 / rank for rank in range(1, 301)]
    sets = {
        set_id: set(
            rng.choices(range(300), weights, k=rng.choice([1, 2, 4, 8, 20, 60, 400]))
        )
        for set_id in range(90)
    }
    return sets | {
        -1 - set_id: sets[set_id] ^ {300 + set_id % 3} for set_id in range(40)
    }


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("threshold", ["1/5", "1/3", "7/10", "1"])
@pytest.mark.parametrize("measure", [Jaccard, Cosine])
def test_exact_join_matches_brute_force(spark, sets, measure, threshold):
    t = Fraction(threshold)
    expected = {
        pair: c
        for pair, (c, a, b) in pairwise_overlaps(sets).items()
        if (c >= t * (a + b - c) if measure is Jaccard else c * c >= t * t * a * b)
    }
    assert (
        collect_by_pair(
            exact_join(create_entries_df(spark, sets), measure(float(t))), "n_shared"
        )
        == expected
    )


@pytest.mark.usefixtures("low_limits")
@pytest.mark.parametrize("min_shared", [1, 2, 5, 30])
def test_finds_overlaps_with_auto_broadcast_disabled(spark, sets, min_shared):
    expected = {
        pair: c
        for pair, (c, _, _) in pairwise_overlaps(sets).items()
        if c >= min_shared
    }
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = find_overlapping_pairs(create_entries_df(spark, sets), min_shared)
        assert collect_by_pair(order_pair_ids(pairs_df), "n_shared") == expected


@pytest.mark.usefixtures("low_limits")
def test_ordinary_flag_requires_a_shared_non_popular_member(spark, sets):
    member_counts = Counter(member for members in sets.values() for member in members)
    expected = {
        (a, b): c
        for (a, b), (c, _, _) in pairwise_overlaps(sets).items()
        if c >= 2 and min(map(member_counts.get, sets[a] & sets[b])) <= overlap.POPULAR
    }
    pairs_df = find_overlapping_pairs(create_entries_df(spark, sets), 2, ordinary=True)
    assert collect_by_pair(order_pair_ids(pairs_df), "n_shared") == expected


@pytest.mark.usefixtures("low_limits")
def test_searches_return_only_pairs_with_a_touched_set(spark, sets):
    touched_ids = {-3, 1, 8, 30, max(sets, key=lambda set_id: len(sets[set_id])), 12345}
    entries = create_entries_df(spark, sets)
    touched_df = create_df(spark, zip(touched_ids), "id long")
    overlaps = {
        pair: counts
        for pair, counts in pairwise_overlaps(sets).items()
        if touched_ids & set(pair)
    }
    similar_df = exact_join(entries, Jaccard(0.25), touched=touched_df)
    assert collect_by_pair(similar_df, "n_shared") == {
        p: c for p, (c, a, b) in overlaps.items() if 5 * c >= a + b
    }
    counts_df = (
        order_pair_ids(find_shared_members(entries, 3, touched_df))
        .groupBy("id_a", "id_b")
        .count()
    )
    expected = {pair: c for pair, (c, _, _) in overlaps.items() if c >= 3}
    assert collect_by_pair(counts_df.filter("count >= 3"), "count") == expected


def test_large_set_pairs_below_min_overlap_are_pruned(spark):
    # Sets this large saturate their bitmaps, so the bitmap filter cannot prune any pairs.
    sets = {n: {-1, *range(500 * n, 500 * n + 500)} for n in range(12)}
    sets[1] |= {0, 1}
    shared_df = order_pair_ids(find_shared_members(create_entries_df(spark, sets), 3))
    assert collect_sorted_rows(shared_df) == [(0, 1, -1), (0, 1, 0), (0, 1, 1)]


def test_cosine_threshold_boundary_is_exact_for_huge_sets(spark):
    n = 4_000_000_001
    cases_df = create_df(
        spark, [(n, 2 * n, 2 * n), (n, 2 * n, 2 * n + 1)], "c long, a long, b long"
    )
    count_cols = [col(name) for name in "cab"]
    result_df = cases_df.select(Cosine().met(*count_cols), Cosine.percent(*count_cols))
    assert collect_sorted_rows(result_df) == [(False, 49), (True, 50)]


def test_correlation_of_nearly_constant_ratings(spark):
    rows = [(1, 1, 5.0), (2, 1, 4.999999), (1, 2, 1e6), (2, 2, 1e6 + 0.5)]
    graph = correlate(create_df(spark, rows, RATING_SCHEMA), "item")
    assert collect_by_pair(graph) == pytest.approx({(1, 2): -1}, abs=1e-9)


def test_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(3000)
        .filter("id != 1999")
        .selectExpr("id AS id_a", "id + 1 AS id_b")
    )
    components_df = (
        connected_components(edges_df).groupBy("label").agg(F.min("id"), count("*"))
    )
    assert collect_sorted_rows(components_df.drop("label")) == [(0, 2000), (2000, 1001)]


def test_member_sets_are_split_into_chunks(spark):
    chunks_df = build_member_sets(
        create_entries_df(spark, {1: {9, -3, 4, 7, 5}, 2: {8, 6}}), piece_size=2
    )
    expected = [
        (1, 0, 5, [-3, 4]),
        (1, 1, 5, [5, 7]),
        (1, 2, 5, [9]),
        (2, 0, 2, [6, 8]),
    ]
    assert collect_sorted_rows(chunks_df) == expected


def test_rating_core_matches_iterative_pruning(spark, sample_dir):
    cells = collect_sorted_rows(
        aggregate_cells(filter_valid_ratings(Tables(spark, sample_dir).ratings())),
        *RATING_COLUMNS,
    )
    history = []
    while cells not in history:
        history.append(cells)
        user_counts, item_counts, _ = map(Counter, zip(*cells))
        cells = [
            cell
            for cell in cells
            if user_counts[cell[0]] >= 6 and item_counts[cell[1]] >= 2
        ]
    expected = [
        (user, item, rating, user_counts[user], item_counts[item])
        for user, item, rating in cells
    ]
    assert (
        collect_sorted_rows(rating_core(spark, sample_dir)) == expected
        and len(history) > 2
    )


class TestUsersWhoRateEverything:
    """Three users rate every item, so all item pairs overlap. Each item also has one unique rater."""

    N = 60_000
    PAIRS = N * (N - 1) // 2

    @pytest.fixture(scope="class")
    @classmethod
    def cells(cls, spark):
        df = spark.range(cls.N).selectExpr(
            "explode(array(-1L, -2L, -3L, id)) AS user_id", "id"
        )
        return materialize_cells(
            df.selectExpr("user_id", "id AS item_id", "1D + id % 5 AS rating")
        )

    @pytest.fixture
    def entries(self, cells):
        return cells_to_entries(cells, "item")

    def test_top_k_similar(self, entries):
        neighbours_df = (
            top_k_similar(entries, k=2).filter("id IN (1, 77)").drop("place")
        )
        assert collect_sorted_rows(neighbours_df) == [
            (*pair, 3, 0.75) for pair in [(1, 0), (1, 2), (77, 0), (77, 1)]
        ]

    def test_pair_counts(self, entries):
        assert collect_sorted_rows(sweep_thresholds(entries, [10, 70])) == [
            ("cosine", 10, self.PAIRS, self.N),
            ("cosine", 70, self.PAIRS, self.N),
            ("jaccard", 10, self.PAIRS, self.N),
            ("jaccard", 70, 0, 0),
        ]

    def test_clustering(self, entries):
        assert collect_sorted_rows(
            cluster_similar_sets(entries, Cosine()).drop("id").distinct()
        ) == [(0, self.N)]

    def test_precision_and_recall(self, spark, entries):
        metrics_df = evaluate_measures(
            entries, create_df(spark, [(5, 3), (5, -1)], "id_a long, id_b long")
        )
        assert collect_sorted_rows(metrics_df, "tp", "n_found") == [(1, self.PAIRS)] * 2

    def test_item_based_predictions(self, spark, cells):
        biased_cells = cells.withColumn(
            "rating", col("rating") + least("user_id", lit(0))
        )
        targets_df = spark.range(1_000).selectExpr("id AS user_id", "id + 1 AS item_id")
        predictions_df = NeighbourModel.fit_for(
            targets_df, biased_cells, "item"
        ).predict(targets_df)
        assert collect_sorted_rows(predictions_df, "user_id", "prediction") == [
            (n, 1 + n % 5) for n in range(1_000)
        ]

    def test_recommendations_for_correlated_users(self, spark, cells):
        user_items_df = spark.range(self.N, self.N + 5_000).selectExpr(
            "id AS user_id",
            f"explode(sequence(6 * (id - {self.N}), 6 * (id - {self.N}) + 5)) AS item_id",
        )
        extra_cells = materialize_cells(
            user_items_df.withColumn("rating", expr("1D + item_id % 5"))
        )
        recommendations_df = recommend(
            NeighbourModel.fit(cells.union(extra_cells), "user"),
            k=2,
            users=user_items_df,
        )
        counts = collect_sorted_rows(recommendations_df.groupBy("item_id").count())
        # For three in five of these users, the top-rated items score above 5 and are adjusted down.
        assert counts == [(3, 3_000), (4, 1_999), (8, 3_000), (9, 1_999), (14, 2)]


class TestHotKeys:
    """Test inputs with billions of co-occurring pairs, too many for the operators to enumerate."""

    N = 100_000

    @pytest.fixture(scope="class")
    @classmethod
    def hub(cls, spark):
        """Return N sets that each contain the hot member -1 and one unique member."""
        return materialize(
            spark.range(cls.N).selectExpr("id", "explode(array(-1L, id)) AS member")
        )

    @pytest.fixture(scope="class")
    @classmethod
    def hub_and_copies(cls, spark, hub):
        """Return the `hub` sets plus N duplicates of the set {-2, -3}."""
        duplicates_df = spark.range(cls.N, 2 * cls.N).selectExpr(
            "id", "explode(array(-2L, -3L))"
        )
        return materialize(hub.union(duplicates_df))

    def test_member_shared_by_all_sets_generates_no_candidates(self, hub):
        assert find_shared_members(hub, 2).count() == 0
        assert generate_similarity_candidates(hub, Jaccard()).count() == 0

    def test_top_k_similar(self, hub_and_copies):
        neighbours_df = top_k_similar(hub_and_copies, k=2).filter(
            col("id").isin(0, 77, self.N + 77)
        )
        assert collect_sorted_rows(neighbours_df, "id", "neighbour_id", "score") == [
            (0, 1, 0.5),
            (0, 2, 0.5),
            (77, 0, 0.5),
            (77, 1, 0.5),
            (self.N + 77, self.N, 1.0),
            (self.N + 77, self.N + 1, 1.0),
        ]

    def test_pair_counts(self, hub_and_copies):
        n_pairs = self.N * (self.N - 1) // 2
        assert collect_sorted_rows(sweep_thresholds(hub_and_copies, [50])) == [
            ("cosine", 50, 2 * n_pairs, 2 * self.N),
            ("jaccard", 50, n_pairs, self.N),
        ]

    def test_clustering(self, hub_and_copies):
        clusters_df = (
            cluster_similar_sets(hub_and_copies, Cosine()).drop("id").distinct()
        )
        assert collect_sorted_rows(clusters_df) == [(0, self.N), (self.N, self.N)]

    def test_recall_audit(self, spark):
        duplicates_df = spark.range(self.N).selectExpr("id", "-1L AS member")
        n_pairs = self.N * (self.N - 1) // 2
        assert (
            collect_sorted_rows(audit_recall(duplicates_df), "n_truth", "n_found", "tp")
            == [(n_pairs,) * 3] * 2
        )

    @pytest.mark.parametrize("method", ["exact", "minhash"])
    def test_predictions_for_the_only_rater_of_most_items(self, spark, method):
        single_user_df = spark.range(self.N).selectExpr(
            "7L AS user_id", "id AS item_id", "5D AS rating"
        )
        cells = materialize_cells(
            single_user_df.union(
                create_df(spark, [(8, 0, 1.0), (8, 1, 2.0)], RATING_SCHEMA)
            )
        )
        model = NeighbourModel.fit_similar_items(cells, method=method)
        with_neighbours_df = model.predict(single_user_df).filter("n_neighbours > 0")
        assert collect_sorted_rows(with_neighbours_df, "item_id", "prediction") == [
            (0, 5.0),
            (1, 5.0),
        ]
