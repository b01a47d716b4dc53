"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    customer,
    days_ago,
    make_order,
    collect_sorted_rows,
    interrupt_at_next_release,
    max_shuffle_tasks,
    capture_stage_metrics,
    write_tables,
)
from tillbook.plans import probing
from tillbook.queries import streams
from tillbook.queries.defaults import AS_OF
from tillbook.queries.index import QUERIES, get_reference_sql
from tillbook.schema import CUSTOMERS, ORDERS
from tillbook.sources.inputs import Inputs
from tillbook.streaming.customers import ChurnAlerts, ChurnStatus, SignupConversion
from tillbook.streaming.sales import DailySales
from tillbook.streaming.tables import AggregatingTable, AppendOnlyTable, latest

STREAMED_TABLES = {
    "stream_order_intake": ["order_feed"],
    "stream_feed_health": ["order_feed"],
    "stream_sales_kpis": ["shop_orders"],
    "stream_revenue_growth": ["shop_orders"],
    "stream_trending_products": ["shop_orders"],
    "stream_churn_status": ["shop_customers", "shop_orders"],
    "stream_churn_alerts": ["shop_orders"],
    "stream_signup_conversion": ["shop_customers", "shop_orders"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_restarts(spark, tmp_path, warehouse, name):
    tables = generate_edge_case_tables()
    streamed = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    for rows in streamed.values():
        random.Random(4).shuffle(rows)
    input_dir = write_tables(tmp_path / "input", tables)

    def append_and_run(row_slice):
        write_tables(
            input_dir, {table: rows[row_slice] for table, rows in streamed.items()}
        )
        return QUERIES[name](spark, input_dir, output=warehouse.root)

    with interrupt_at_next_release(after_publishing=True), pytest.raises(
        StreamingQueryException
    ):
        append_and_run(slice(60))
    with interrupt_at_next_release(after_publishing=False), pytest.raises(
        StreamingQueryException
    ):
        append_and_run(slice(60, -8))
    assert_matches_sql(
        append_and_run(slice(-8, None)), input_dir, get_reference_sql(name)
    )
    assert warehouse.current().number == 3


@pytest.mark.parametrize(
    "name", ["stream_churn_status", "stream_churn_alerts", "stream_signup_conversion"]
)
def test_view_returns_latest_result_while_stream_runs(spark, tmp_path, warehouse, name):
    tables = {
        table: generate_edge_case_tables()[table]
        for table in ("shop_customers", "shop_orders")
    }
    input_dir = write_tables(tmp_path / "input", tables, files=0)
    customers, orders = map(Inputs(spark, input_dir).stream, (CUSTOMERS, ORDERS))
    job, stream = {
        "stream_churn_status": (
            ChurnStatus(warehouse, AS_OF),
            ChurnStatus.arrivals(customers, orders),
        ),
        "stream_churn_alerts": (ChurnAlerts(warehouse, AS_OF), orders),
        "stream_signup_conversion": (
            SignupConversion(warehouse),
            SignupConversion.arrivals(customers, orders),
        ),
    }[name]
    query = job.start(stream, every="200 milliseconds")
    try:
        for batch_index in range(3):
            write_tables(
                input_dir,
                {table: rows[batch_index::3] for table, rows in tables.items()},
            )
            query.processAllAvailable()
            query.processAllAvailable()
            assert_matches_sql(
                spark.table(f"shop_live.{job.view}"), input_dir, get_reference_sql(name)
            )
    finally:
        query.stop()


def test_late_orders_retract_invalidated_alerts(spark, tmp_path, warehouse):
    def append_and_run(*orders):
        input_dir = write_tables(tmp_path / "input", {"shop_orders": orders})
        return collect_sorted_rows(
            streams.stream_churn_alerts(spark, input_dir, warehouse.root),
            "alert_date",
            "to_status",
        )

    alerts = append_and_run(
        make_order(1, day=days_ago(100)), make_order(2, day=days_ago(40))
    )
    assert alerts == [
        (days_ago(69), "At Risk"),
        (days_ago(40), "Active"),
        (days_ago(9), "At Risk"),
    ]
    assert (
        append_and_run(make_order(3, day=days_ago(69)), make_order(4, day=days_ago(9)))
        == []
    )


def test_running_stream_picks_up_new_customers(spark, tmp_path, warehouse):
    input_dir = write_tables(
        tmp_path / "input",
        {"shop_customers": [customer(1)], "shop_orders": [make_order(1, 1)]},
    )
    inputs = Inputs(spark, input_dir)
    job = DailySales(warehouse, inputs)
    query = job.start(inputs.stream(ORDERS), every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_tables(
            input_dir,
            {
                "shop_customers": [customer(2, "Belmarra")],
                "shop_orders": [make_order(2, 2)],
            },
        )
        # Wait twice: the first call can return after a file listing that started before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        job.result(warehouse.current()), "country", "total_orders"
    ) == [("Ardovia", 1), ("Belmarra", 1)]


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    Path(tmp_path, "shop_orders.parquet").mkdir()
    assert streams.stream_revenue_growth(spark, str(tmp_path)).collect() == []


def test_lost_checkpoint_raises_instead_of_skipping_batches(
    spark, small_shop, warehouse
):
    with warehouse.publishing() as draft:
        draft.notes["RevenueGrowth"] = 5
    with pytest.raises(StreamingQueryException, match="checkpoint was lost"):
        streams.stream_revenue_growth(spark, small_shop, warehouse.root)


def test_compaction_preserves_data_and_limits_directory_count(spark, warehouse):
    log = AppendOnlyTable("log", ["key"], fan_in=3)
    totals = AggregatingTable(
        "totals", ["key"], {"sum": F.sum, "last": latest}, fan_in=3
    )
    rows = [(i % 2, 2**i, str(i) if i < 9 else None) for i in range(10)]
    dir_counts = []
    for row in rows:
        with warehouse.publishing() as draft:
            batch_df = spark.sql(
                "SELECT ? AS key, BIGINT(?) AS sum, STRING(?) AS last", list(row)
            )
            log.add(draft, batch_df)
            totals.add(draft, batch_df)
        dir_counts.append(len(draft.folders(log.name)))
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(log.read(warehouse.current())) == sorted(rows)
    assert collect_sorted_rows(totals.read(warehouse.current())) == [
        (0, 341, "8"),
        (1, 682, None),
    ]


def test_ranking_task_count_scales_with_input_size(spark, tmp_path):
    orders = [
        make_order(key, 1, key, days_ago(key % 20), amount=str(key % 97))
        for key in range(2000)
    ]
    input_dir = write_tables(tmp_path, {"shop_orders": orders})
    with patch.object(probing, "ROWS_PER_TASK", 1000):
        trending_df, stages = capture_stage_metrics(
            spark, lambda: streams.stream_trending_products(spark, input_dir)
        )
    assert max_shuffle_tasks(stages) >= 7 * len(orders) / 1000
    assert_matches_sql(
        trending_df, input_dir, get_reference_sql("stream_trending_products")
    )
