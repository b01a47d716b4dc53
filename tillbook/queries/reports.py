"""Sales and revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import revenue, sales
from tillbook.queries import sql_parts as sql
from tillbook.sources.inputs import Inputs


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return total orders, total revenue and average order value."""
    return sales.sales_kpis(Inputs(spark, folder).orders)


SALES_KPIS_SQL = f"""
SELECT count(DISTINCT order_id) AS total_orders, sum(total_amount) AS total_revenue,
       {sql.ratio_sql("sum(total_amount)", "count(DISTINCT order_id)")} AS average_order_value_aov,
       {sql.ratio_sql("sum(total_amount)", "count(*)")} AS avg_amount_per_row
FROM shop_orders
"""


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each of the three stored tables."""
    return sales.count_table_rows(Inputs(spark, folder).shop)


TABLE_ROW_COUNTS_SQL = """
FROM (VALUES ('Customers', (SELECT count(*) FROM shop_customers)),
             ('Products', (SELECT count(*) FROM shop_products)),
             ('Orders', (SELECT count(*) FROM shop_orders))) AS counts(table_name, row_count)
"""


def first_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten earliest orders, with customer name and order value."""
    inputs = Inputs(spark, folder)
    return sales.first_orders(inputs.orders, inputs.customers)


FIRST_ORDERS_SQL = """
SELECT order_id, order_date, customer_id, customer_name, product_id, quantity,
       total_amount AS total_order_value
FROM shop_orders JOIN shop_customers USING (customer_id)
ORDER BY order_date, order_id LIMIT 10
"""


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and revenue for each month that has orders."""
    return sales.compute_monthly_revenue(Inputs(spark, folder).orders)


MONTHLY_REVENUE_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS revenue_month, {sql.MONTH} AS month_year,
       count(*) AS orders, sum(total_amount) AS monthly_revenue
FROM shop_orders GROUP BY ALL
"""


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with month-over-month growth and a trend label."""
    return sales.revenue_growth(Inputs(spark, folder).orders)


REVENUE_GROWTH_SQL = f"""
SELECT month_year, monthly_revenue, {sql.growth_columns_sql("ORDER BY month_year")} FROM ({MONTHLY_REVENUE_SQL})
"""


def daily_rolling_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily orders and revenue with rolling revenue and distinct buyers, including days with no orders."""
    return sales.compute_daily_rolling_kpis(Inputs(spark, folder).orders)


DAILY_ROLLING_KPIS_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM shop_orders
)
SELECT calendar_date,
       count(*) FILTER (order_date = calendar_date) AS orders,
       coalesce(sum(total_amount) FILTER (order_date = calendar_date), 0) AS revenue,
       coalesce(sum(total_amount) FILTER (order_date > calendar_date - 30), 0) AS revenue_30d,
       count(DISTINCT customer_id) FILTER (order_date > calendar_date - 30) AS buyers_30d,
       count(DISTINCT customer_id) AS buyers_90d
FROM calendar LEFT JOIN shop_orders ON order_date BETWEEN calendar_date - 89 AND calendar_date
GROUP BY calendar_date
"""


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's revenue change by new, returning, continuing and lost customers."""
    return revenue.compute_revenue_bridge(Inputs(spark, folder).orders)


REVENUE_BRIDGE_SQL = """
WITH spends AS (
    SELECT customer_id, date_trunc('month', order_date) AS month, sum(total_amount) AS spend
    FROM shop_orders GROUP BY ALL
),
previous AS (SELECT customer_id, month + INTERVAL 1 MONTH AS month, spend AS last_spend FROM spends),
debuts AS (SELECT customer_id, min(month) AS debut FROM spends GROUP BY ALL),
moves AS (FROM spends FULL JOIN previous USING (customer_id, month) JOIN debuts USING (customer_id)),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM spends)
SELECT strftime(month, '%Y-%m') AS month_year,
       coalesce(sum(spend), 0) AS revenue,
       coalesce(sum(spend) FILTER (debut = month), 0) AS new_revenue,
       coalesce(sum(spend) FILTER (debut < month AND last_spend IS NULL), 0) AS returning_revenue,
       coalesce(sum(spend - last_spend), 0) AS continuing_change,
       coalesce(sum(last_spend) FILTER (spend IS NULL), 0) AS lost_revenue
FROM calendar LEFT JOIN moves USING (month)
GROUP BY month
"""


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late-arriving orders changed each month's revenue after month-end close."""
    return revenue.compute_revenue_restatement(Inputs(spark, folder).orders)


REVENUE_RESTATEMENT_SQL = f"""
SELECT {sql.MONTH} AS month_year,
       sum(if(late, 0, total_amount)) AS revenue_at_close, sum(if(late, total_amount, 0)) AS late_revenue,
       sum(total_amount) AS final_revenue, count(*) FILTER (late) AS late_orders,
       max(created_at::DATE - last_day(order_date)) FILTER (late) AS max_days_late
FROM (SELECT *, strftime(created_at, '%Y-%m') > {sql.MONTH} AS late FROM shop_orders)
GROUP BY ALL
"""


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly revenue against dashboard revenue and revenue at current prices."""
    inputs = Inputs(spark, folder)
    return revenue.reconcile_revenue(inputs.orders, inputs.customers, inputs.products)


REVENUE_RECONCILIATION_SQL = f"""
SELECT {sql.MONTH} AS month_year, count(*) AS orders, sum(total_amount) AS revenue,
       sum(if(email IS NULL, 0, total_amount)) AS view_revenue,
       sum(if(email IS NULL, total_amount, 0)) AS unknown_customer_revenue,
       sum(if(price IS NULL, total_amount, 0)) AS unknown_product_revenue,
       coalesce(sum(quantity * price::DECIMAL(20,2)), 0) AS list_revenue,
       coalesce(sum(total_amount - quantity * price::DECIMAL(20,2)), 0) AS price_gap
FROM shop_orders LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products USING (product_id)
GROUP BY ALL
"""


def category_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue by category, with year-over-year growth and year-to-date totals."""
    inputs = Inputs(spark, folder)
    return revenue.compute_category_year_over_year(inputs.orders, inputs.products)


CATEGORY_YEAR_OVER_YEAR_SQL = f"""
WITH monthly AS (
    SELECT category, date_trunc('month', order_date) AS month, sum(total_amount) AS revenue
    FROM shop_orders LEFT JOIN shop_products USING (product_id) GROUP BY ALL
)
SELECT m.category, strftime(m.month, '%Y-%m') AS month_year, m.revenue,
       sum(m.revenue) OVER (PARTITION BY m.category, year(m.month) ORDER BY m.month) AS year_to_date_revenue,
       p.revenue AS prior_year_revenue,
       {sql.ratio_sql("100 * (m.revenue - p.revenue)", "p.revenue")} AS yoy_growth_percentage
FROM monthly m
LEFT JOIN monthly p ON p.category IS NOT DISTINCT FROM m.category AND p.month + INTERVAL 1 YEAR = m.month
"""
