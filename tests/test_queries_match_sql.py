"""Test that every query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import pytest

from larder.queries.catalog import catalog
from larder.queries.plain_sql import load_statements
from tests.compare import assert_matches_sql

QUERIES = catalog()
STATEMENTS = load_statements()


@pytest.mark.runs(
    *(QUERIES[name] for name in STATEMENTS), on=["awkward", "empty", "medium"]
)
def test_query_matches_reference_sql(case, result, folder):
    query, _ = case
    assert_matches_sql(result, folder, STATEMENTS[query.__name__])


@pytest.mark.runs(
    *(query for name, query in QUERIES.items() if name not in STATEMENTS), on=["empty"]
)
def test_queries_without_reference_sql_handle_empty_exports(result):
    if "stage" in result.columns:
        assert [row.status for row in result.collect()] == ["ok"] * 12
    else:
        assert result.isEmpty()
