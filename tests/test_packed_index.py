"""Test the contents and shuffle size of the overlap index used for correlations."""

from collections import Counter

import pandas as pd

from corater.functions.numeric import MAX_LONG
from corater.operators.overlap import (
    cells_to_entries,
    build_overlap_index,
    compute_set_sizes,
)
from corater.operators.ratings import materialize_cells
from corater.plans import packs
from tests.support import create_df, collect_sorted_rows
from tests.traffic import grouped_ratings, measure_shuffle_bytes


def test_indexing_shuffles_few_bytes_per_entry(spark, monkeypatch):
    monkeypatch.setattr(packs, "BLOCK_ROWS", 20_000)
    entries = cells_to_entries(
        materialize_cells(grouped_ratings(spark)), "item", "rating"
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: build_overlap_index(entries, 2))
        < 7 * entries.count()
    )


def test_index_metadata_for_small_and_large_sets(spark, low_limits, monkeypatch):
    monkeypatch.setattr(packs, "BLOCK_ROWS", 20)
    sets = {-size: range(size) for size in (1, 2, 3, 5, 8, 9, 30)}
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    hot_member_counts = {
        member: n if n > 3 else 0 for member, n in Counter(m for _, m in rows).items()
    }
    expected = [
        (
            set_id,
            member,
            hot_member_counts[member],
            -set_id,
            *((MAX_LONG, 30) if set_id == -30 else (5, 2)),
        )
        for set_id, member in rows
        if set_id <= -3
    ]
    index_df = build_overlap_index(create_df(spark, rows, "id long, member long"), 3)
    assert collect_sorted_rows(
        index_df, "id", "member", "crowd", "size", "cutoff", "n_held"
    ) == sorted(expected)


def test_set_sizes_are_summed_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(packs, "BLOCK_ROWS", 50)
    entries = spark.range(300).selectExpr(
        "if(id < 200, -1, id % 50) AS id", "id AS member"
    )
    assert collect_sorted_rows(compute_set_sizes(entries)) == [
        (-1, 200),
        *((set_id, 2) for set_id in range(50)),
    ]


def test_large_pack_round_trip_preserves_all_rows():
    packing = packs.Packing(
        {"id": "long", "value": "double"}, ["id"], n_blocks=2, block_rows=9_000
    )
    input_pdf = pd.DataFrame({"id": range(-2_000, 2_000)}).eval("value = id / 7")
    unpacked_pdf = packing.unpack(packing.pack([input_pdf]))
    assert unpacked_pdf.sort_values("id", ignore_index=True).equals(input_pdf)
