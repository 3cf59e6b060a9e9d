"""Tests that every query handles empty input tables."""

import pytest

from playtrail import queries
from playtrail.definitions import list_query_names
from tests.support import assert_matches_sql_definition, rows


@pytest.mark.parametrize("name", queries.__all__)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = getattr(queries, name)(spark, empty_dir)
    if name in list_query_names():
        assert_matches_sql_definition(result_df, name, empty_dir)
    else:
        assert rows(result_df) == []
