"""Queries for the dashboard view, datasets and export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.dashboard import (
    MART_EXPORT,
    MART_VIEW,
    export_mart,
    register_shop_tables,
    publish_mart,
    read_dashboard,
    refresh_dashboard,
)
from tillbook.operators import dashboard, filters
from tillbook.queries import sql_parts as sql
from tillbook.queries.defaults import AS_OF, open_warehouse
from tillbook.schema import CUSTOMERS, ORDERS
from tillbook.sources import catalog
from tillbook.sources.folders import Folder
from tillbook.sources.inputs import Inputs


def customer_order_view(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = AS_OF,
    database: str = "shop_inputs",
    name: str = MART_VIEW,
) -> DataFrame:
    """Publish the consolidated customer, order and churn view over the input tables, and return its rows."""
    inputs = Inputs(spark, Folder(spark, folder).path)
    if inputs.warehouse:
        with inputs.warehouse.publishing() as draft:
            register_shop_tables(draft, database, as_of, name)
        return spark.table(catalog.qualify_name(database, name))
    catalog.create_database(
        spark, database, f"{open_warehouse(spark, output).root}/database"
    )
    for spec in (CUSTOMERS, ORDERS):
        catalog.register_table(spark, database, spec, inputs.path(spec))
    return spark.table(publish_mart(spark, database, as_of, name))


CUSTOMER_ORDER_VIEW_SQL = f"""
SELECT customer_id, customer_name, email, country, registration_date,
       order_id, order_date, product_id, quantity, total_amount AS order_total_value,
       last_order_date, days_since_last_order, {sql.status("days_since_last_order")} AS churn_status
FROM {sql.ACTIVITY} LEFT JOIN shop_orders USING (customer_id)
"""

_EXTRACT_COLUMNS = (
    "customer_id",
    "order_id",
    "customer_name",
    "email",
    "country",
    "order_date",
    "order_total_value",
    "churn_status",
)


def customer_order_extract(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export the dashboard view as text files partitioned by churn status, and read them back."""
    inputs = Inputs(spark, folder)
    warehouse = open_warehouse(spark, output)
    export_mart(warehouse, inputs.customers, inputs.orders, as_of)
    return warehouse.read(MART_EXPORT).select(*_EXTRACT_COLUMNS)


CUSTOMER_ORDER_EXTRACT_SQL = (
    f"SELECT {', '.join(_EXTRACT_COLUMNS)} FROM ({CUSTOMER_ORDER_VIEW_SQL})"
)


def dashboard_refresh(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Refresh the overview, country, status, month and product datasets together, and read them back."""
    inputs = Inputs(spark, folder)
    warehouse = open_warehouse(spark, output)
    refresh_dashboard(warehouse, inputs.customers, inputs.orders, as_of)
    return read_dashboard(warehouse.current())


DASHBOARD_REFRESH_SQL = f"""
SELECT dataset, slice_label, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
       sum(order_total_value) AS revenue
FROM (
    SELECT *, unnest(['overview', 'country', 'status', 'month', 'product']) AS dataset,
           unnest([NULL, country, churn_status, {sql.MONTH}, product_id::VARCHAR]) AS slice_label
    FROM ({CUSTOMER_ORDER_VIEW_SQL})
    UNION ALL BY NAME SELECT 'overview' AS dataset
)
WHERE order_id IS NOT NULL OR dataset NOT IN ('month', 'product')
GROUP BY ALL
"""


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers, orders, revenue, average order value and revenue share by country."""
    inputs = Inputs(spark, folder)
    return dashboard.compute_regional_performance(inputs.customers, inputs.orders)


REGIONAL_PERFORMANCE_SQL = f"""
SELECT country, count(*) AS customers, count(total_spent) AS buyers, sum(total_orders)::BIGINT AS orders,
       sum(total_spent) AS revenue, {sql.ratio_sql("revenue", "orders")} AS avg_order_value,
       {sql.ratio_sql("100 * revenue", "sum(revenue) OVER ()")} AS revenue_share_pct
FROM {sql.ACTIVITY} GROUP BY country
"""


def revenue_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly orders, revenue and growth by country."""
    inputs = Inputs(spark, folder)
    return dashboard.compute_revenue_trend_by_country(inputs.customers, inputs.orders)


REVENUE_TREND_BY_COUNTRY_SQL = f"""
SELECT *, {sql.growth_columns_sql("PARTITION BY country ORDER BY month_year")}
FROM (
    SELECT country, {sql.MONTH} AS month_year, count(*) AS orders, sum(total_amount) AS monthly_revenue
    FROM {sql.KNOWN_ORDERS} GROUP BY ALL
)
"""


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, buyers, units and revenue by product, including products with no sales."""
    inputs = Inputs(spark, folder)
    return dashboard.compute_product_performance(
        inputs.products, inputs.orders, inputs.customers
    )


PRODUCT_PERFORMANCE_SQL = f"""
SELECT product_id, product_name, category, count(order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue
FROM shop_products LEFT JOIN {sql.KNOWN_ORDERS} USING (product_id) GROUP BY ALL
"""


def churn_segments(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Summarise customers, orders and revenue by country and churn status (Active, At Risk or Churned)."""
    inputs = Inputs(spark, folder)
    return dashboard.summarise_churn_segments(inputs.customers, inputs.orders, as_of)


CHURN_SEGMENTS_SQL = f"""
SELECT country, {sql.status("days_since_last_order")} AS churn_status, count(*) AS customers,
       count(*) FILTER (total_orders = 0) AS never_ordered,
       {sql.ratio_sql("100 * customers", "sum(customers) OVER (PARTITION BY country)")} AS customer_share_pct,
       sum(total_orders)::BIGINT AS orders, sum(total_spent) AS revenue
FROM {sql.ACTIVITY} GROUP BY country, churn_status
"""


def filtered_kpis(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return order volume, buyers, revenue and average order value for each saved cross-filter."""
    inputs = Inputs(spark, folder)
    return filters.compute_filtered_kpis(
        inputs.dashboard_filters, inputs.customers, inputs.orders, as_of
    )


_FILTERED_ORDERS = f"""(
    SELECT filter_id, v.* FROM dashboard_filters f JOIN ({CUSTOMER_ORDER_VIEW_SQL}) v
       ON order_id IS NOT NULL
      AND (countries IS NULL OR list_contains(countries, country))
      AND (statuses IS NULL OR list_contains(statuses, churn_status))
      AND (f.product_id IS NULL OR f.product_id = v.product_id)
      AND (date_from IS NULL OR date_from <= order_date)
      AND (date_to IS NULL OR order_date <= date_to)
)"""

FILTERED_KPIS_SQL = f"""
SELECT filter_id, count(order_id) AS total_orders, count(DISTINCT customer_id) AS buyers,
       sum(order_total_value) AS total_revenue, {sql.ratio_sql("total_revenue", "total_orders")} AS avg_order_value
FROM dashboard_filters LEFT JOIN {_FILTERED_ORDERS} USING (filter_id) GROUP BY filter_id
"""


def filtered_revenue_trend(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the monthly revenue trend for each saved cross-filter."""
    inputs = Inputs(spark, folder)
    return filters.compute_filtered_revenue_trend(
        inputs.dashboard_filters, inputs.customers, inputs.orders, as_of
    )


FILTERED_REVENUE_TREND_SQL = f"""
SELECT *, {sql.growth_columns_sql("PARTITION BY filter_id ORDER BY month_year")}
FROM (
    SELECT filter_id, {sql.MONTH} AS month_year, count(*) AS orders, sum(order_total_value) AS monthly_revenue
    FROM {_FILTERED_ORDERS} GROUP BY ALL
)
"""


def filtered_top_products(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten products by revenue for each saved cross-filter."""
    inputs = Inputs(spark, folder)
    return filters.get_filtered_top_products(
        inputs.dashboard_filters, inputs.customers, inputs.orders, as_of
    )


FILTERED_TOP_PRODUCTS_SQL = f"""
SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY sum(order_total_value) DESC, product_id) AS product_rank,
       product_id, sum(quantity)::BIGINT AS units, sum(order_total_value) AS revenue
FROM {_FILTERED_ORDERS} GROUP BY filter_id, product_id
QUALIFY product_rank <= 10
"""


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, distinct buyers and revenue by month, country and category, with all subtotals."""
    inputs = Inputs(spark, folder)
    return dashboard.build_revenue_cube(
        inputs.customers, inputs.orders, inputs.products
    )


REVENUE_CUBE_SQL = f"""
SELECT grouping(month_year) = 0 AS by_month, grouping(country) = 0 AS by_country,
       grouping(category) = 0 AS by_category, month_year, country, category,
       count(*) AS orders, count(DISTINCT customer_id) AS buyers, sum(total_amount) AS revenue
FROM (SELECT *, {sql.MONTH} AS month_year FROM {sql.KNOWN_ORDERS}) LEFT JOIN shop_products USING (product_id)
GROUP BY CUBE (month_year, country, category)
HAVING orders > 0
"""


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each country and year."""
    inputs = Inputs(spark, folder)
    return dashboard.top_products_by_country(
        inputs.customers, inputs.orders, inputs.products
    )


TOP_PRODUCTS_BY_COUNTRY_SQL = f"""
SELECT country, order_year,
       row_number() OVER (PARTITION BY country, order_year ORDER BY revenue DESC, product_id) AS product_rank,
       product_id, product_name, units, revenue
FROM (
    SELECT country, year(order_date) AS order_year, product_id, product_name,
           sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue
    FROM {sql.KNOWN_ORDERS} JOIN shop_products USING (product_id) GROUP BY ALL
)
QUALIFY product_rank <= 10
"""


def order_preview_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 100 orders per country for dashboard previews."""
    inputs = Inputs(spark, folder)
    return dashboard.sample_orders_by_country(inputs.orders, inputs.customers)
