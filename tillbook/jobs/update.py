"""Incremental update job: ingest the feeds, apply delete requests and refresh the reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillbook.functions.columns import union_all
from tillbook.functions.money import MONEY_TYPE, total
from tillbook.jobs import deletes, feeds
from tillbook.jobs.analysis import write_reports
from tillbook.jobs.dashboard import MART_VIEW, register_shop_tables
from tillbook.jobs.tables import start_over
from tillbook.schema import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED, TABLES
from tillbook.sources import catalog
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Release, Warehouse

_SUMMARY_COLUMN_TYPES = {
    "row_key": "string",
    "figure": "long",
    "amount": MONEY_TYPE,
    "label": "string",
}

# SQL expressions for each output's summary columns, in `_SUMMARY_COLUMN_TYPES` order.
_SUMMARY_EXPRESSIONS = {
    "table_row_counts": ("table_name", "row_count", "NULL", "NULL"),
    "sales_kpis": ("'all'", "total_orders", "total_revenue", "NULL"),
    "customer_churn": (
        "customer_id",
        "days_since_last_order",
        "NULL",
        "customer_status",
    ),
    "top_spenders": ("customer_id", "spending_rank", "total_spent", "email"),
    "revenue_growth": ("month_year", "NULL", "monthly_revenue", "trend"),
    "first_orders": ("order_id", "quantity", "total_order_value", "customer_name"),
    MART_VIEW: ("churn_status", "row_count", "revenue", "NULL"),
}


def run_update(
    warehouse: Warehouse, inputs: Inputs, as_of: date | None, database: str
) -> None:
    """Ingest the three feeds, apply customer and product deletes, then write the six reports.

    Missing warehouse tables are seeded from `inputs`. The view in `database` is published first and
    reflects each step. Every step tracks what it has applied, so an interrupted run is safe to retry.
    """
    with warehouse.publishing() as draft:
        start_over(
            draft,
            {spec: inputs.read(spec) for spec in TABLES if spec.name not in draft},
        )
        register_shop_tables(draft, database, as_of)
    feeds.append_customer_feed(warehouse, inputs.read(CUSTOMER_FEED))
    feeds.append_product_feed(warehouse, inputs.read(PRODUCT_FEED))
    feeds.append_order_feed(warehouse, inputs.read(ORDER_FEED))
    deletes.delete_customers(warehouse, inputs.customer_deletes)
    deletes.delete_products(warehouse, inputs.product_deletes)
    with warehouse.publishing() as draft:
        write_reports(draft, as_of)


def list_outputs(release: Release, database: str) -> DataFrame:
    """Return key metrics for each row of the six reports, plus the view's row count and revenue by churn status."""
    view_df = release.spark.table(catalog.qualify_name(database, MART_VIEW))
    status_totals = view_df.groupBy("churn_status").agg(
        count("*").alias("row_count"), total("order_total_value").alias("revenue")
    )
    return union_all(
        (status_totals if name == MART_VIEW else release.read(name)).select(
            lit(name).alias("output_name"),
            *(
                F.expr(expr).cast(dtype).alias(column)
                for expr, (column, dtype) in zip(exprs, _SUMMARY_COLUMN_TYPES.items())
            ),
        )
        for name, exprs in _SUMMARY_EXPRESSIONS.items()
    )
