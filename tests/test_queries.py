"""Compare each query with its equivalent SQL, run on a separate engine."""

import pytest

from streamlens import catalog
from streamlens.plans.equivalent_sql import equivalent_sql, find_sql_files
from streamlens.streaming import replay
from tests.support import assert_same_table, run_sql

QUERIES = catalog.discover_queries()
EXACT_QUERIES = sorted(QUERIES.keys() & find_sql_files().keys())


@pytest.fixture
def several_deliveries(spark):
    """Split replays into several deliveries so state must persist across micro-batches within the edge-case rows."""
    spark.conf.set(replay.DELIVERIES_KEY, "3")
    yield
    spark.conf.unset(replay.DELIVERIES_KEY)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_equivalent_sql(spark, odd_data, several_deliveries, name):
    expected = run_sql(odd_data, equivalent_sql(name))
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, odd_data).toArrow(), expected)
