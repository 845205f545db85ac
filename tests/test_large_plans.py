"""Test that deterministic queries match their reference SQL under large-table query plans."""

from __future__ import annotations

import pytest

from larder.queries.catalog import catalog
from larder.queries.plain_sql import load_statements
from tests.compare import assert_matches_sql
from tests.scale import plans_for_large_tables

STATEMENTS = load_statements()


@pytest.fixture(scope="module", autouse=True)
def without_broadcasts(spark):
    with plans_for_large_tables(spark):
        yield


@pytest.mark.runs(*(catalog()[name] for name in STATEMENTS), on=["awkward"])
def test_query_matches_reference_sql(case, result, folder):
    query, _ = case
    assert_matches_sql(result, folder, STATEMENTS[query.__name__])
