"""Test that work is distributed across tasks and intermediate tables use the shared directory."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from corater.plans import scratch, skew
from corater.plans.branches import run_concurrently
from corater.plans.numbering import number_segments, with_position
from corater.plans.skew import skew_join, tiled_join, top_k, with_shards
from corater.queries.catalog import build_catalog
from corater.sources.keyed_table import KeyedTable
from tests.support import configured, collect_sorted_rows

AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id % 5000 + 1) AS key", "xxhash64(id) AS value"
    )


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, skewed):
    with configured(spark, AGGRESSIVE_SKEW_SETTINGS):
        joined_df = skew_join(skewed, skewed.groupBy("key").count(), "key")
        result_df = joined_df.groupBy("key").agg(F.max("count"), F.max("value"))
        assert len(result_df.collect()) == 5001
        assert "skew=true" in get_executed_plan(result_df)


def test_sharding_limits_group_size(skewed):
    shard_sizes_df = with_shards(skewed, "key", "value").groupBy("key", "shard").count()
    assert shard_sizes_df.count() == 5003
    assert shard_sizes_df.agg(F.max("count")).first()[0] < 11_000


def test_tiled_join_emits_each_match_once(spark):
    df = spark.range(40).selectExpr(
        "id", "id % 2 AS key", "if(id % 2 = 0, 0, 7000) AS crowd"
    )
    joined_df = tiled_join(df, df.withColumnRenamed("id", "other"), "key", "id")
    expected = [(a, b) for a in range(40) for b in range(a % 2, 40, 2)]
    assert collect_sorted_rows(joined_df, "id", "other") == expected


@pytest.mark.parametrize("k", [3, 5_000])
def test_top_k_is_applied_before_the_shuffle(skewed, k):
    assert f"{k}, Partial" in get_executed_plan(top_k(skewed, ["key"], ["value"], k))


def test_all_hot_keys_are_sharded_at_high_cardinality(spark, monkeypatch):
    monkeypatch.setattr(skew, "SHARD_ROWS", 1)
    df = spark.range(300_000).selectExpr("id div 2 AS key", "id")
    assert with_shards(df, "key", "id").filter("heavy_rows IS NULL").isEmpty()


def test_line_numbering_forces_no_broadcast_and_prunes_unused_join(spark):
    lines_df = spark.range(0, 90, 1, 1).selectExpr("id", "id div 7 AS file")
    numbered_df = number_segments(lines_df, ["file"])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_executed_plan(
            numbered_df
        ) and "Join" not in get_executed_plan(numbered_df.select("id"))
        assert collect_sorted_rows(numbered_df, "id", "position") == [
            (n, n) for n in range(90)
        ]


def test_materialize_cleans_up_shuffle_files(spark):
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        dir_entries = (
            entry
            for local_dir in manager.localDirsString()
            for entry in os.walk(local_dir)
        )
        return {
            name
            for *_, names in dir_entries
            for name in names
            if name.startswith("shuffle_")
        }

    initial_files = list_shuffle_files()
    deadline = time.monotonic() + 10
    materialized_df = scratch.materialize(spark.range(1000).repartition(3))
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING, None) is None
    repartitioned_df = materialized_df.repartition(3)
    assert (
        len(repartitioned_df.collect()) == 1000 and list_shuffle_files() - initial_files
    )


def test_keyed_table_cleans_up_shuffle_files(spark, tmp_path):
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        dir_entries = (
            entry
            for local_dir in manager.localDirsString()
            for entry in os.walk(local_dir)
        )
        return {
            name
            for *_, names in dir_entries
            for name in names
            if name.startswith("shuffle_")
        }

    initial_files = list_shuffle_files()
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.replace(spark.range(1000))
    table.apply(spark.range(900, 1100).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert table.read().count() == 1100


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_rows(with_position(df, ["value"])) == [
            (n, n) for n in range(5000)
        ]


@pytest.mark.parametrize("name", ["predict_user_based", "dense_ids"])
def test_plans_avoid_cross_joins_and_single_partition_shuffles(
    spark, sample_dir, monkeypatch, name
):
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan_and_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan_and_init)
    plans.append(get_executed_plan(build_catalog()[name](spark, sample_dir)))
    assert len(plans) > 2
    for forbidden in (
        "Cartesian",
        "NestedLoop",
        "BatchEvalPython",
        "SinglePartition",
        "review",
    ):
        assert not [plan for plan in plans if forbidden in plan]


def test_scratch_scope_removes_only_its_own_tables(spark, tmp_path):
    (tmp_path / "other").mkdir()
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, settings), configured(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with scratch.scratch_scope(spark):
            materialized_dfs = run_concurrently(
                spark, lambda n: scratch.materialize(spark.range(n)), [2, 3]
            )
            assert all(
                str(tmp_path) in df.inputFiles()[0] for df in materialized_dfs.values()
            )
    assert list(tmp_path.iterdir()) == [tmp_path / "other"]


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_checkpoint_dir_is_required_except_in_local_mode(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    if master == "yarn":
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(session)
    else:
        assert Path(scratch.shared_folder(session)).is_dir()
