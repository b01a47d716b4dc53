"""Jobs that publish the dashboard view, precomputed datasets and CSV export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.functions.columns import union_all
from tillbook.jobs.tables import ChecksFailed
from tillbook.operators.dashboard import DATASETS, build_dashboard_datasets
from tillbook.operators.mart import (
    detect_hot_customers,
    build_customer_order_mart,
    build_mart_sql,
)
from tillbook.schema import CUSTOMERS, ORDERS, TABLES
from tillbook.sources import catalog
from tillbook.sources.formats import CSV
from tillbook.sources.warehouse import Draft, Release, Warehouse

MART_VIEW = "customer_order_view"
MART_EXPORT = "customer_order_extract"


def publish_mart(
    spark: SparkSession, database: str, as_of: date | None, name: str = MART_VIEW
) -> str:
    """Create or replace the dashboard view over `customers` and `orders` in `database`, and return its name."""
    orders = spark.table(catalog.qualify_name(database, ORDERS.name))
    return catalog.publish_view(
        spark, database, name, _build_mart_sql(database, orders, as_of)
    )


def register_shop_tables(
    draft: Draft, database: str, as_of: date | None, name: str = MART_VIEW
) -> None:
    """Register the three typed tables and the dashboard view in `database`. They reflect later loads and deletes."""
    view_sql = _build_mart_sql(database, draft.read(ORDERS.name), as_of)
    draft.expose(database, [spec.name for spec in TABLES], {name: view_sql})


def export_mart(
    warehouse: Warehouse, customers: DataFrame, orders: DataFrame, as_of: date
) -> None:
    """Overwrite the mart export as CSV with headers, partitioned by churn status."""
    with warehouse.publishing() as draft:
        draft.replace(
            MART_EXPORT,
            build_customer_order_mart(customers, orders, as_of),
            ["churn_status"],
            CSV,
        )


def refresh_dashboard(
    warehouse: Warehouse, customers: DataFrame, orders: DataFrame, as_of: date
) -> None:
    """Atomically overwrite the five datasets if their totals reconcile with the overview.

    Raise `ChecksFailed` on a mismatch, which can only occur if the source tables changed while being read.
    """
    with warehouse.publishing() as draft:
        datasets = build_dashboard_datasets(customers, orders, as_of)
        draft.replace_all(
            {_dataset_table_name(name): df for name, df in datasets.items()}
        )
        summary_rows = (
            read_dashboard(draft).groupBy("dataset").sum("orders", "revenue").collect()
        )
        totals = {dataset: metrics for dataset, *metrics in summary_rows}
        if mismatched := [
            name for name, metrics in totals.items() if metrics != totals["overview"]
        ]:
            raise ChecksFailed(f"{name}_totals" for name in mismatched)


def read_dashboard(release: Release) -> DataFrame:
    """Union all dashboard datasets, adding a `dataset` column that identifies each row's source."""
    return union_all(
        release.read(_dataset_table_name(name)).select(lit(name).alias("dataset"), "*")
        for name in DATASETS
    )


def _dataset_table_name(dataset: str) -> str:
    return f"dashboard_{dataset}"


def _build_mart_sql(database: str, orders: DataFrame, as_of: date | None) -> str:
    table_names = (
        catalog.qualify_name(database, spec.name) for spec in (CUSTOMERS, ORDERS)
    )
    return build_mart_sql(*table_names, detect_hot_customers(orders), as_of)
