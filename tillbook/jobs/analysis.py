"""End-to-end analysis job: load the shop tables, write the reports and publish the dashboard view."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions.columns import union_all
from tillbook.functions.money import MONEY_TYPE, total
from tillbook.jobs.dashboard import MART_VIEW, register_shop_tables
from tillbook.jobs.edits import by_month
from tillbook.jobs.tables import forget_history, start_over
from tillbook.operators import churn, sales, spending
from tillbook.operators.parents import compute_customer_activity, join_dimensions
from tillbook.plans.probing import is_broadcastable
from tillbook.schema import CUSTOMERS, ORDERS, PRODUCTS, Shop
from tillbook.sources import catalog
from tillbook.sources.warehouse import SUBFOLDER, Draft, Release, Warehouse

REJECTED_ORDERS = "rejected_orders"

_ACTIVITY_TABLE = "customer_activity"
_KNOWN_KEY_FLAGS = ("known_customer", "known_product")

# Maps each output table to the monetary column used for its control total.
_CONTROL_COLUMNS = {
    REJECTED_ORDERS: "total_amount",
    "table_row_counts": None,
    "sales_kpis": "total_revenue",
    "customer_churn": None,
    "top_spenders": "total_spent",
    "revenue_growth": "monthly_revenue",
    "first_orders": "total_order_value",
}


def run_analysis(
    warehouse: Warehouse, source: Shop, as_of: date | None, database: str
) -> None:
    """Load the three tables, write the six reports, and register the tables and view in `database`.

    Orders with an unknown customer or product are quarantined in `rejected_orders`. All outputs are
    published in one release. If `as_of` is None, reports use the run date and the view uses the query date.
    """
    with warehouse.publishing() as draft:
        start_over(draft, {CUSTOMERS: source.customers, PRODUCTS: source.products})
        joined_df = join_dimensions(
            source.orders, *(draft.read(parent.name) for parent in ORDERS.parents)
        )
        joined_df = joined_df.select(*ORDERS.columns, *_KNOWN_KEY_FLAGS)
        reject_partition = when(
            ~(col("known_customer") & col("known_product")), REJECTED_ORDERS
        )
        tagged_df = joined_df.withColumn(SUBFOLDER, reject_partition.otherwise("all"))
        draft.replace(
            ORDERS.name,
            (
                tagged_df
                if is_broadcastable(source.orders)
                else by_month(joined_df, reject_partition)
            ),
        )
        draft.split_off(ORDERS.name, REJECTED_ORDERS, own_columns=_KNOWN_KEY_FLAGS)
        forget_history(draft, [ORDERS])
        write_reports(draft, as_of)
        register_shop_tables(draft, database, as_of)


def write_reports(draft: Draft, as_of: date | None) -> None:
    """Overwrite the six standard reports. The two customer reports share a single scan of the orders."""
    shop = draft.read_shop()
    draft.replace_all(
        {
            _ACTIVITY_TABLE: compute_customer_activity(
                shop.customers.select("customer_id", "customer_name", "email"),
                shop.orders,
            ),
            "table_row_counts": sales.count_table_rows(shop),
            "sales_kpis": sales.sales_kpis(shop.orders),
            "revenue_growth": sales.revenue_growth(shop.orders),
            "first_orders": sales.first_orders(shop.orders, shop.customers),
        }
    )
    activity = draft.read(_ACTIVITY_TABLE)
    draft.drop(_ACTIVITY_TABLE)
    draft.replace_all(
        {
            "customer_churn": churn.build_churn_report(activity, as_of),
            "top_spenders": spending.build_top_spenders_report(
                activity, shop.customers
            ),
        }
    )


def control_totals(release: Release, database: str) -> DataFrame:
    """Return the row count and total amount of each published output of `run_analysis`."""

    def summarize_output(name: str, df: DataFrame, amount_col: str | None) -> DataFrame:
        amount = total(amount_col) if amount_col else lit(None).cast(MONEY_TYPE)
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            amount.alias("amount"),
        )

    view_df = release.spark.table(catalog.qualify_name(database, MART_VIEW))
    table_totals = (
        summarize_output(name, release.read(name), amount_col)
        for name, amount_col in _CONTROL_COLUMNS.items()
    )
    return union_all(
        [*table_totals, summarize_output(MART_VIEW, view_df, "order_total_value")]
    )
