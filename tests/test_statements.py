"""Tests that each query with a reference SQL statement matches that statement's result exactly."""

import pytest

from orderloom.catalog import discover_queries
from orderloom.statements import load_statement
from tests.support import assert_same_table, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_statement(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    expected = run_sql(sample_dir, load_statement(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_skew_and_batching(
    strained, awkward_dir, name
):
    expected = run_sql(awkward_dir, load_statement(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](strained, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
