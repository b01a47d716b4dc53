"""Tests for batch job output after an interruption, a failed validation or a rerun.

All names and addresses are synthetic test data.
"""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    customer,
    make_order,
    make_product,
    collect_sorted_rows,
    make_shop,
    interrupt_at_next_release,
    write_tables,
)
from tillbook.jobs import churn_state
from tillbook.jobs.dashboard import read_dashboard, refresh_dashboard
from tillbook.jobs.deletes import delete_customers
from tillbook.operators.churn import compute_customer_statuses
from tillbook.queries.churn import churn_incremental_refresh
from tillbook.queries.defaults import AS_OF
from tillbook.queries.index import QUERIES, get_reference_sql
from tillbook.queries.loads import shop_analysis_run
from tillbook.sources.inputs import Inputs


def read_all_tables(warehouse):
    return {
        name: collect_sorted_rows(warehouse.read(name))
        for name in warehouse.current().tables
    }


@pytest.fixture
def sound_shop(spark):
    return make_shop(
        spark,
        [customer(10), customer(20)],
        [make_product(5)],
        [make_order(7, 20, 5), make_order(3, 10, 5)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "churn_incremental_refresh",
        "shop_update_run",
        "shop_analysis_run",
        "shop_reload",
        "star_schema_build",
        "dashboard_refresh",
        "customer_order_extract",
    ],
)
def test_job_is_atomic_and_idempotent(spark, awkward_shop, warehouse, name):
    def run_job():
        return QUERIES[name](spark, awkward_shop, output=warehouse.root)

    with interrupt_at_next_release(after_publishing=False), pytest.raises(
        InterruptedError
    ):
        run_job()
    assert not warehouse.current().tables
    with interrupt_at_next_release(after_publishing=True), pytest.raises(
        InterruptedError
    ):
        run_job()

    assert_matches_sql(run_job(), awkward_shop, get_reference_sql(name))
    tables_before_rerun = read_all_tables(warehouse)
    assert_matches_sql(run_job(), awkward_shop, get_reference_sql(name))
    assert read_all_tables(warehouse) == tables_before_rerun


def test_analysis_rerun_overwrites_database(spark, small_shop, awkward_shop, warehouse):
    shop_analysis_run(spark, small_shop, warehouse.root, database="rerun")
    totals_df = shop_analysis_run(spark, awkward_shop, warehouse.root, database="rerun")
    assert_matches_sql(totals_df, awkward_shop, get_reference_sql("shop_analysis_run"))
    assert collect_sorted_rows(spark.table("rerun.products")) == collect_sorted_rows(
        Inputs(spark, awkward_shop).products
    )
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql("INSERT INTO rerun.customers (email) VALUES (repeat('x', 101))")


def test_interrupted_refresh_preserves_previous_dashboard(warehouse, sound_shop):
    refresh_dashboard(warehouse, sound_shop.customers, sound_shop.orders, AS_OF)
    previous_rows = collect_sorted_rows(read_dashboard(warehouse.current()))
    with interrupt_at_next_release(after_publishing=False), pytest.raises(
        InterruptedError
    ):
        refresh_dashboard(
            warehouse, sound_shop.customers, sound_shop.orders.limit(0), AS_OF
        )
    assert collect_sorted_rows(read_dashboard(warehouse.current())) == previous_rows


def test_incremental_churn_refresh_matches_full_rebuild(spark, awkward_shop, warehouse):
    customers, _, orders = Inputs(spark, awkward_shop).shop
    new_orders = orders.filter(col("created_at") > datetime(2025, 10, 1))
    churn_state.rebuild_churn_state(
        warehouse, customers, orders.subtract(new_orders), date(2025, 9, 30)
    )
    expected_rows = collect_sorted_rows(
        compute_customer_statuses(customers, orders, AS_OF),
        "customer_id",
        "last_order_date",
        "churn_status",
    )
    churn_state.refresh_churn_state(warehouse, customers, new_orders, AS_OF)
    refreshed_tables = read_all_tables(warehouse)
    assert (
        refreshed_tables[churn_state.CHURN_STATE] == expected_rows
        and refreshed_tables[churn_state.CHURN_CHANGES]
    )
    churn_state.refresh_churn_state(warehouse, customers, new_orders, AS_OF)
    assert read_all_tables(warehouse) == refreshed_tables


def test_monthly_refresh_does_not_require_historical_orders(spark, tmp_path, warehouse):
    def run_refresh(as_of, orders):
        input_dir = write_tables(
            tmp_path / str(as_of),
            {"shop_customers": [customer(1)], "shop_orders": orders},
        )
        return collect_sorted_rows(
            churn_incremental_refresh(spark, input_dir, warehouse.root, as_of),
            "old_status",
            "new_status",
        )

    november_orders = [
        make_order(1, day=date(2025, 11, 20), recorded=datetime(2025, 11, 20))
    ]
    assert run_refresh(date(2025, 11, 30), november_orders) == [("Churned", "Active")]
    for _ in range(2):
        assert run_refresh(date(2025, 12, 31), []) == [("Active", "At Risk")]
        assert collect_sorted_rows(warehouse.read(churn_state.CHURN_STATE)) == [
            (1, date(2025, 11, 20), "At Risk")
        ]

    skipped_month_orders = [
        make_order(2, day=date(2026, 1, 31), recorded=datetime(2026, 1, 31))
    ]
    assert run_refresh(date(2026, 2, 28), skipped_month_orders) == [
        ("At Risk", "Active")
    ]
    with pytest.raises(ValueError, match="as of 2026-02-28"):
        run_refresh(date(2026, 1, 31), [])
