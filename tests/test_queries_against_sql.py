"""Test that every query with a reference SQL implementation returns the same results as that SQL."""

from importlib import import_module

import pytest

from modelmill.plans.index import QUERIES
from tests.support import assert_matches_sql, physical_plan

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
QUERIES_REQUIRING_ROWS = {"discriminant_classifier"}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_generated_tables(spark, small, name):
    result = QUERIES[name](spark, small)
    assert_matches_sql(result, SQL_BY_QUERY[name], small)
    assert not [
        operator for operator in SLOW_OPERATORS if operator in physical_plan(result)
    ]


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_case_tables(spark, awkward, name):
    assert_matches_sql(QUERIES[name](spark, awkward), SQL_BY_QUERY[name], awkward)


@pytest.mark.parametrize(
    "name", [name for name in SQL_BY_QUERY if name not in QUERIES_REQUIRING_ROWS]
)
def test_query_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), SQL_BY_QUERY[name], empty)
