"""Tests that each named query matches its reference SQL."""

import pytest

from tests.support import assert_matches_sql, get_query_plan, settings
from tillbook.queries.index import QUERIES, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, small_shop, name):
    assert_matches_sql(
        QUERIES[name](spark, small_shop), small_shop, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.usefixtures("without_broadcasts")
def test_matches_reference_sql_on_edge_case_data_without_broadcasts(
    spark, awkward_shop, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result_df = QUERIES[name](spark, awkward_shop)
        assert_matches_sql(result_df, awkward_shop, get_reference_sql(name))
    plan = get_query_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_empty_tables(spark, empty_shop, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_shop), empty_shop, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_returns_no_estimates_on_empty_tables(spark, empty_shop, name):
    assert QUERIES[name](spark, empty_shop).collect() == []
