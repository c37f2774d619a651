"""Check every query's plans and compare deterministic results with brute-force SQL in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from corater.queries import (
    correlation_sql,
    evaluation_sql,
    prediction_sql,
    ratings_sql,
    similarity_sql,
    streams_sql,
)
from corater.queries.catalog import build_catalog
from tests.support import assert_same_table, lowered_limits, run_sql

QUERIES = build_catalog()
SQL_MODULES = (
    ratings_sql,
    similarity_sql,
    correlation_sql,
    prediction_sql,
    evaluation_sql,
    streams_sql,
)
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}
# Reject cross joins, row-at-a-time Python UDFs, reads of the review text column, and
# single-partition shuffles of rows that have not been aggregated or limited first.
FORBIDDEN_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|BatchEvalPython|review#"
    r"|Exchange SinglePartition.*\n(?!.*(partial_|Limit|functions=\[\]|Range))"
)


def assert_plan_scales(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not (match := FORBIDDEN_PLAN_PATTERN.search(plan)), plan[match.start() :]
    return df


def check_against_statement(spark, folder, name):
    expected = run_sql(REFERENCE_SQL[name], folder)
    assert_same_table(assert_plan_scales(QUERIES[name](spark, folder)), expected)
    return expected.num_rows


def run_selected_checks(request, check):
    """Run `check` concurrently for a class's selected tests, since small queries are latency-bound."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in query_names}


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, sample_dir):
        original_init = DataFrameWriter.__init__

        def check_plan_and_init(writer, df):
            assert_plan_scales(df)
            original_init(writer, df)

        def check_query(name):
            if name in REFERENCE_SQL:
                return check_against_statement(spark, sample_dir, name)
            return assert_plan_scales(QUERIES[name](spark, sample_dir)).count()

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "__init__", check_plan_and_init)
            return run_selected_checks(request, check_query)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_scales_and_matches_reference_sql_if_defined(self, checks, name):
        assert checks[name].result() > 0


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir):
        with lowered_limits():
            return run_selected_checks(
                request, partial(check_against_statement, spark, awkward_dir)
            )

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_query_matches_reference_sql(self, checks, name):
        assert checks[name].result() > 0
