"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from corater.operators import minhash, overlap, recommend
from corater.plans import skew

# Two engines may round a value differently by one unit in the ninth decimal place.
TOLERANCE = 1.5e-9


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(arrow_table(rows, schema))


def create_entries_df(spark: SparkSession, sets: dict[int, set[int]]) -> DataFrame:
    """Create a DataFrame with one (id, member) row per set member."""
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return create_df(spark, rows, "id long, member long")


def write_rows(path: Path, rows: Iterable[Sequence], schema: str) -> str:
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting columns first."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet files in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicates but ignoring row order."""
    expected_dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert actual.dtypes == expected_dtypes
    assert_same_rows(_to_tuples(actual.toArrow()), _to_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def lowered_limits() -> Iterator[None]:
    """Lower the hot-key thresholds so that a few dozen rows trigger skew handling."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SHARD_ROWS", 20)
        patch.setattr(skew, "TILE_ROWS", 4)
        patch.setattr(overlap, "RARE", 3)
        patch.setattr(overlap, "SHORT", 8)
        patch.setattr(overlap, "ENTRIES_AROUND_A_SET", 0)
        patch.setattr(overlap, "POPULAR", 12)
        patch.setattr(minhash, "MAX_BUCKET", 4)
        patch.setattr(recommend, "PROLIFIC", 12)
        yield


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Record each Parquet write in the block as a DataFrame that reads its output."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        written_dfs.append(writer._spark.read.schema(writer._df.schema).parquet(path))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield written_dfs


def query_sets(
    data_dir: str, sql: str = "SELECT item_id, user_id FROM ratings"
) -> dict[int, set[int]]:
    """Group a query's (id, member) rows into sets by id, ignoring rows with nulls."""
    sets: dict[int, set[int]] = {}
    for set_id, member in _to_tuples(run_sql(sql, data_dir).drop_null()):
        sets.setdefault(set_id, set()).add(member)
    return sets


def pairwise_overlaps(
    sets: dict[int, set[int]],
) -> dict[tuple[int, int], tuple[int, int, int]]:
    """Return the intersection size and both set sizes for every pair of overlapping sets."""
    return {
        (a, b): (len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
    }


def pairwise_jaccard(sets: dict[int, set[int]]) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every pair of overlapping sets."""
    return {
        pair: n_shared / (size_a + size_b - n_shared)
        for pair, (n_shared, size_a, size_b) in pairwise_overlaps(sets).items()
    }


def pairwise_cosine(sets: dict[int, set[int]]) -> dict[tuple[int, int], float]:
    """Return the cosine similarity of every pair of overlapping sets."""
    return {
        pair: n_shared / math.sqrt(size_a * size_b)
        for pair, (n_shared, size_a, size_b) in pairwise_overlaps(sets).items()
    }


def filter_similar_pairs(
    scores: dict[tuple[int, int], float],
) -> dict[tuple[int, int], float]:
    """Return the pairs with a score of at least 0.5."""
    return {pair: score for pair, score in scores.items() if score >= 0.5}


def collect_by_pair(
    df: DataFrame, value_col: str = "score"
) -> dict[tuple[int, int], float]:
    """Collect one column into a dict keyed by (id_a, id_b), asserting that pairs are unique."""
    rows = collect_sorted_rows(df, "id_a", "id_b", value_col)
    values = {(a, b): value for a, b, value in rows}
    assert len(values) == len(rows)
    return values


def get_input_files(df: DataFrame) -> list[Path]:
    """Return the local paths of a DataFrame's input files."""
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all text part files in filename order."""
    parts = sorted(output_dir.glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=TOLERANCE)
    return got == wanted
