import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, floor, lit, sequence

from tests.awkward_shop import EDGE_CASE_STRINGS
from tests.support import (
    customer,
    days_ago,
    make_dataframe,
    make_order,
    get_query_plan,
    collect_sorted_rows,
    make_shop,
    measure_rows_read,
    write_tables,
)
from tillbook.jobs.dashboard import MART_EXPORT, export_mart
from tillbook.operators.mart import build_customer_order_mart
from tillbook.queries.customers import customer_spending
from tillbook.queries.dashboard import customer_order_view
from tillbook.queries.defaults import AS_OF
from tillbook.schema import ORDERS
from tillbook.sources.catalog import register_table
from tillbook.sources.inputs import Inputs
from tillbook.sources.layout import OrderLayout, write_order_layout
from tillbook.sources.warehouse import Warehouse


def test_tables_are_published_atomically(spark, warehouse):
    with warehouse.publishing() as draft:
        draft.replace_all({"a": spark.range(1), "b": spark.range(2)})
        assert "a" in draft and "a" not in warehouse.current()
    with pytest.raises(Exception, match="disk full"), warehouse.publishing() as draft:
        draft.replace_all(
            {
                "a": spark.range(9),
                "b": spark.sql("SELECT STRING(raise_error('disk full')) AS id"),
            }
        )
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.read("a").count(), reopened.read("b").count()) == (1, 2)


def test_readers_have_snapshot_isolation(spark, warehouse):
    with warehouse.publishing() as draft:
        draft.append("a", spark.range(1))
    snapshot = warehouse.current()
    with warehouse.publishing() as draft:
        draft.append("a", spark.range(5, 6))
    assert collect_sorted_rows(snapshot.read("a")) == [(0,)]
    assert collect_sorted_rows(warehouse.read("a")) == [(0,), (5,)]


def test_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.publishing() as stale_draft:
        stale_draft.replace("a", spark.range(1))
        with warehouse.publishing() as concurrent_draft:
            concurrent_draft.replace("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_expired_lists_only_paths_unreferenced_by_retained_releases(spark, warehouse):
    with warehouse.publishing() as first_draft:
        first_draft.replace_all({"kept": spark.range(1), "replaced": spark.range(1)})
    with warehouse.publishing() as second_draft:
        second_draft.replace("replaced", spark.range(2))
    assert warehouse.expired(keep=2) == []
    assert warehouse.expired(keep=1) == [
        f"{warehouse.root}/releases/0000000001.json",
        *first_draft.folders("replaced"),
    ]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table 'orders'"):
        warehouse.read("orders")


def test_view_reflects_table_changes_and_pushes_down_filters(spark, tmp_path):
    tables = {
        "shop_customers": [customer(1)],
        "shop_orders": [make_order(1, day=days_ago(100))],
    }
    view = customer_order_view(
        spark, write_tables(tmp_path / "it's a shop", tables), database="following"
    )
    assert collect_sorted_rows(view, "order_id", "churn_status") == [(1, "Churned")]

    spark.sql(
        "INSERT INTO following.orders VALUES (2, 1, 1, DATE '2025-12-30', 1, 10, NULL)"
    )
    view = spark.table("following.customer_order_view")
    assert collect_sorted_rows(view, "order_id", "churn_status") == [
        (1, "Active"),
        (2, "Active"),
    ]
    assert "EqualTo(country,Ardovia)" in get_query_plan(
        view.filter("country = 'Ardovia'")
    )


def test_recreating_view_picks_up_moved_and_added_files(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"shop_customers": [customer(1)], "shop_orders": [make_order(1)]}
    )
    assert customer_order_view(spark, input_dir, database="moving").count() == 1
    write_tables(input_dir, {"shop_orders": [make_order(2)]})
    assert customer_order_view(spark, input_dir, database="moving").count() == 2

    register_table(spark, "moving", ORDERS, str(tmp_path / "gone"))
    assert customer_order_view(spark, input_dir, database="moving").count() == 2


def test_csv_export_round_trips_and_overwrites_previous_export(spark, warehouse):
    customer_rows = [
        customer(customer_id, name=text, country=text)
        for customer_id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    customers, _, orders = make_shop(spark, customer_rows, orders=[make_order(1)])
    export_mart(warehouse, customers, orders, days_ago(-40))
    export_mart(warehouse, customers, orders, AS_OF)
    assert collect_sorted_rows(warehouse.read(MART_EXPORT)) == collect_sorted_rows(
        build_customer_order_mart(customers, orders, AS_OF)
    )

    export_dir = Path(warehouse.current().folders(MART_EXPORT)[0].removeprefix("file:"))
    assert sorted(path.name for path in export_dir.glob("churn*")) == [
        "churn_status=Active",
        "churn_status=Churned",
    ]
    names = []
    for path in export_dir.glob("*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            names += [row["customer_name"] for row in csv.DictReader(file)]
    assert sorted(names) == sorted(EDGE_CASE_STRINGS)


def test_layout_lookups_push_filters_down_to_scan(spark, small_shop, warehouse):
    orders = Inputs(spark, small_shop).orders
    write_order_layout(warehouse, orders.limit(5))
    write_order_layout(warehouse, orders)
    layout = OrderLayout(warehouse)

    date_range_plan = get_query_plan(
        layout.between(date(2025, 11, 24), date(2025, 12, 7))
    )
    assert any(
        "PartitionFilters" in line and "2025-11-01" in line
        for line in date_range_plan.splitlines()
    )
    matched_df = layout.matching(spark.range(2000).toDF("customer_id"), "customer_id")
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        orders.filter("customer_id < 2000")
    )


def test_small_and_large_id_lookups_avoid_full_scan(spark, warehouse):
    orders = make_dataframe(spark, ORDERS, [make_order(0)]).withColumn(
        "order_id", explode(sequence(lit(0), lit(199_999)))
    )
    key_exprs = {
        "customer_id": col("order_id") % 100_000,
        "product_id": floor(col("order_id") / 2),
    }
    write_order_layout(
        warehouse,
        orders.withColumns(
            {name: expr.cast("long") for name, expr in key_exprs.items()}
        ),
    )
    layout = OrderLayout(warehouse)
    for key in key_exprs:
        for ids_df in (
            spark.range(0, 100_000, 10_000),
            spark.range(0, 3000, 3).union(spark.range(70_000, 71_000)),
        ):
            matched_rows, rows_read = measure_rows_read(
                spark,
                lambda: collect_sorted_rows(layout.matching(ids_df.toDF(key), key)),
            )
            assert len(matched_rows) == 2 * ids_df.count() < rows_read < 40_000
