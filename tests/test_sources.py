"""Test text input, sorted text output and keyed tables."""

import gzip

import pytest
from pyspark.errors import PySparkException

from corater.operators.ratings import RATING_COLUMNS
from corater.sources import keyed_table
from corater.sources.inputs import Inputs
from corater.sources.keyed_table import KeyedTable
from corater.sources.lines import parse_lines
from corater.sources.sinks import (
    PAIR_FIELDS,
    read_scored_lines,
    write_sorted_lines,
    write_table,
)
from tests.support import configured, create_df, read_output_lines, collect_sorted_rows

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Synthetic malformed and edge-case lines, mapped to their expected parse status.
EXPECTED_STATUSES = {
    "userID,productID,rating": "header",
    "1,2,3,4,mentions userID": "header",
    "userid,productid,rating": "bad_id",
    "": "short",
    "1,2": "short",
    "1;2;3": "short",
    "1, 2,3": "bad_id",
    '"1",2,3': "bad_id",
    "９,2,3": "bad_id",
    "9223372036854775808,2,3": "bad_id",
    "1,2,": "bad_rating",
    "1,2,NaN": "bad_rating",
    "1,2,1e999": "bad_rating",
    "1,2,4f": "bad_rating",
    "-9223372036854775808,+007, .5 ,extra": "good",
    "1,2,-4.5e0": "good",
}


def test_parse_lines_assigns_expected_statuses(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "\n".join(EXPECTED_STATUSES), encoding="utf-8"
    )
    parsed = parse_lines(spark, str(tmp_path / "ratings.csv"), RATING_COLUMNS)
    assert collect_sorted_rows(parsed.lines, "line_id", "status") == list(
        enumerate(EXPECTED_STATUSES.values(), 1)
    )
    assert collect_sorted_rows(parsed.rows, *RATING_COLUMNS) == [
        (-(2**63), 7, 0.5),
        (1, 2, -4.5),
    ]
    malformed_lines = [
        line
        for line, status in EXPECTED_STATUSES.items()
        if status not in ("header", "good")
    ]
    assert [
        line for _, line in collect_sorted_rows(parsed.rejected, "line_id", "line")
    ] == malformed_lines


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines = [f"{n},{n},3" for n in range(1, 501)]
    (tmp_path / "0.csv").touch()
    (tmp_path / "a 1#%.csv").write_text("\n".join(lines[:3]))
    (tmp_path / "b.csv").write_text("\r\n".join(lines[3:450]))
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress("\n".join([*lines[450:], lines[0]]).encode())
    )
    with configured(spark, SMALL_SPLIT_SETTINGS):
        parsed = parse_lines(spark, str(tmp_path), RATING_COLUMNS, header="first")
    assert collect_sorted_rows(parsed.rows, "line_id", "user_id") == [
        (n, n) for n in range(2, 501)
    ]


def test_loader_widens_column_types_of_partitioned_table(spark, tmp_path):
    input_df = create_df(
        spark, [(1, 2, 3, 2024)], "user_id int, item_id int, rating int, year int"
    )
    input_df.write.partitionBy("year").parquet(str(tmp_path / "ratings"))
    loaded_df = Inputs(spark).ratings(str(tmp_path / "ratings")).select(*RATING_COLUMNS)
    assert [dtype for _, dtype in loaded_df.dtypes] == ["bigint", "bigint", "double"]
    assert collect_sorted_rows(loaded_df) == [(1, 2, 3.0)]


def test_sorted_lines_round_trip_is_lossless(spark, tmp_path):
    rows = [(n * 37 % 300 - 20, n, 1e-5 * n / 3) for n in range(300)] + [
        (2**40, 1, None)
    ]
    with configured(spark, SMALL_SPLIT_SETTINGS):
        write_sorted_lines(
            create_df(spark, rows, "a long, b long, score double"), str(tmp_path)
        )
        loaded_df = read_scored_lines(spark, str(tmp_path), PAIR_FIELDS, numbered=True)
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert collect_sorted_rows(loaded_df) == [
        (n, *row) for n, row in enumerate(sorted(rows), 1)
    ]
    assert read_output_lines(tmp_path)[::300] == ["-20, 0, 0.0", f"{2**40}, 1, NaN"]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


class TestKeyedTable:
    SCHEMA = "key long, value string"

    def open(self, spark, table_dir):
        return KeyedTable(spark, str(table_dir), self.SCHEMA, ["key"])

    def changes(self, spark, *rows):
        return create_df(spark, rows, f"{self.SCHEMA}, removed boolean")

    def test_applies_upserts_and_deletes_in_order(self, spark, tmp_path):
        table = self.open(spark, tmp_path)
        assert not table.exists() and collect_sorted_rows(table.read()) == []
        table.apply(
            self.changes(spark, (1, "a", None), (2, "b", False), (9, None, True))
        )
        table.apply(
            self.changes(spark, (1, None, True), (2, None, True), (3, "c", False))
        )
        table.apply(create_df(spark, [(2, "again"), (3, None)], self.SCHEMA))
        assert collect_sorted_rows(self.open(spark, tmp_path).read()) == [
            (2, "again"),
            (3, None),
        ]

    def test_failed_write_preserves_previous_version(self, spark, tmp_path):
        table = self.open(spark, tmp_path)
        table.replace(create_df(spark, [(1, "a")], self.SCHEMA))
        failing_df = spark.range(9).selectExpr(
            "id AS key", "string(raise_error('stop')) AS value"
        )
        with pytest.raises(PySparkException):
            table.replace(failing_df)
        assert collect_sorted_rows(table.read()) == [(1, "a")]
        table.apply(create_df(spark, [(2, "b")], self.SCHEMA))
        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]

    def test_compaction_deletes_only_versions_from_current_writer(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_VERSIONS", 3)
        self.open(spark, tmp_path).replace(
            create_df(spark, [(-1, "earlier run")], self.SCHEMA)
        )
        (previous_run_dir,) = tmp_path.iterdir()
        table = self.open(spark, tmp_path)
        for batch_id in range(8):
            table.apply(
                create_df(spark, [(batch_id % 3, str(batch_id))], self.SCHEMA), batch_id
            )
            assert table.has_batch(batch_id) and not table.has_batch(batch_id + 1)
        assert collect_sorted_rows(table.read()) == [
            (-1, "earlier run"),
            (0, "6"),
            (1, "7"),
            (2, "5"),
        ]
        assert previous_run_dir.exists() and len(list(tmp_path.iterdir())) <= 8

    def test_small_batches_reuse_snapshot_and_lookup_prunes_partitions(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_VERSIONS", 3)
        table = self.open(spark, tmp_path)
        table.replace(
            spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
        )
        (snapshot_dir,) = tmp_path.iterdir()
        for batch_id in range(5):
            table.apply(
                self.changes(spark, (batch_id, None, True), (7, str(batch_id), False))
            )
        assert table.read().count() == 19_995
        assert any(snapshot_dir.name in name for name in table.read().inputFiles())
        # Corrupt all other partitions so that the lookup fails if it reads any of them.
        key_partition = (
            spark.read.parquet(str(snapshot_dir)).filter("key = 7").first()["_part"]
        )
        other_files = [
            path
            for path in snapshot_dir.glob("*/part-*")
            if path.parent.name != f"_part={key_partition}"
        ]
        for path in other_files:
            path.write_bytes(b"corrupted")
        assert other_files and collect_sorted_rows(
            table.lookup(create_df(spark, [(7,)], "key long"))
        ) == [(7, "4")]
