"""Tests that every query handles empty input tables."""

import pytest

from tests.awkward_tables import write_edge_case_tables
from topupwatch.cli import get_named_queries


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), tries=0)


@pytest.mark.parametrize("name", get_named_queries())
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, name):
    assert get_named_queries()[name](spark, empty_tables).collect() == []
