"""Tests for shard balance, ordering and slot assignment."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from corater.llm import queries, sharding
from corater.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    add_conflicting_columns,
    physical_plan,
    random_text,
    read_sample_texts,
)
from tests.support import create_df, collect_sorted_rows, write_rows

COLUMNS = ("key", "size", "id")


def shard_sizes(rows):
    """Return the size of each shard, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size or 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


@pytest.mark.parametrize("samples", [8, 1])
def test_splits_hot_key_but_not_small_groups(spark, monkeypatch, samples):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", samples)
    records = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 777, id div 10) AS key",
        "if(id < 3000, 200, 10) + id % 7 AS size",
    )
    rows = (
        assign_shards(records, 7, *map(col, COLUMNS)).orderBy("shard", "slot").collect()
    )
    sizes = shard_sizes(rows)
    assert [(row.key, row.id) for row in rows] == collect_sorted_rows(
        records, "key", "id"
    )
    assert all(
        abs(7 * sizes[shard] / sizes.total() - 1) <= 1 / 32 for shard in range(7)
    )
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert [key for key, n_shards in shards_per_key.items() if n_shards > 1] == [777]


def test_writes_string_keys_and_edge_case_rows_in_order(spark, tmp_path):
    rows = [
        (None, None, None),
        (None, 5, 1),
        ("", 0, 2),
        ("a", 5, 3),
        ("a", 5, 3),
        ('é"', 9, 4),
    ]
    records = add_conflicting_columns(
        create_df(spark, rows[::-1], "key string, size long, id long")
    )
    write_shards(
        assign_shards(records, 3, *map(col, COLUMNS)), str(tmp_path / "shards")
    )
    written = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [(row.key, row.size, row.id) for row in written] == rows
    assert shard_sizes(written) == {0: 7, 1: 10, 2: 9} and written[0].range == "range"


def test_empty_input_returns_no_rows(spark):
    records = create_df(spark, [], "key long, size long, id long")
    assert assign_shards(records, 3, *map(col, COLUMNS)).count() == 0


def test_shard_layout_is_balanced_and_colocates_duplicates(spark, larger_dir, tmp_path):
    write_rows(
        tmp_path / "documents.parquet",
        enumerate([*EDGE_CASE_TEXTS, random_text(1, 200_000)]),
        SCHEMA,
    )
    for data_dir in (str(tmp_path), larger_dir):
        layout = queries.shard_layout(spark, data_dir)
        rows, texts = layout.collect(), read_sample_texts(data_dir)
        assert sorted(row[:4] + row[6:] for row in rows) == [
            (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
            for doc_id, text in sorted(texts.items())
        ]
        sizes, max_row_size = shard_sizes(rows), max(row.size for row in rows)
        assert all(
            abs(sizes[shard] - sizes.total() / 40) <= max_row_size
            for shard in range(40)
        )
        assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
            set(texts.values())
        )
    assert sorted(sizes) == list(range(40)) and "Python" not in physical_plan(layout)
