"""Structured Streaming job entry points.

Each job processes the available files and stops, or keeps running if `every` sets a trigger interval,
such as '1 minute'. When restarted with the same `output`, it resumes and reads only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import sql_parts as sql
from tillbook.queries.defaults import AS_OF, open_warehouse
from tillbook.queries.feeds import ORDER_LINES
from tillbook.queries.reports import REVENUE_GROWTH_SQL
from tillbook.schema import CUSTOMERS, ORDER_FEED, ORDERS
from tillbook.sources.inputs import Inputs
from tillbook.streaming.customers import (
    LIVE_DATABASE,
    ChurnAlerts,
    ChurnStatus,
    SignupConversion,
)
from tillbook.streaming.intake import FeedHealth, OrderIntake
from tillbook.streaming.sales import DailySales, RevenueGrowth, TrendingProducts


def stream_order_intake(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming order lines, enrich them with country and category, and write each exactly once."""
    inputs = Inputs(spark, folder)
    return OrderIntake(open_warehouse(spark, output), inputs).run(
        inputs.stream(ORDER_FEED), every
    )


STREAM_ORDER_INTAKE_SQL = f"""
SELECT line_id, order_id, customer_id, product_id, order_date, quantity, total_amount, country, category,
       received_at::DATE - order_date AS days_late
FROM {ORDER_LINES} JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
WHERE fault IS NULL
"""


def stream_feed_health(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the order feed by hour for redeliveries, missing values and unknown customers or products."""
    inputs = Inputs(spark, folder)
    return FeedHealth(open_warehouse(spark, output), inputs).run(
        inputs.stream(ORDER_FEED), every
    )


STREAM_FEED_HEALTH_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT line_id) AS line_count,
       count(DISTINCT line_id) FILTER (
           order_id || customer_id || product_id || order_date || quantity || total_amount IS NULL
       ) AS missing_lines,
       count(DISTINCT line_id) FILTER (
           customer_id IS NOT NULL AND NOT {sql.KNOWN_CUSTOMER}
       ) AS unknown_customer_lines,
       count(DISTINCT line_id) FILTER (
           product_id IS NOT NULL AND NOT {sql.KNOWN_PRODUCT}
       ) AS unknown_product_lines
FROM order_feed GROUP BY hour_start
"""


def stream_sales_kpis(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily order volume, revenue and average order value by country."""
    inputs = Inputs(spark, folder)
    return DailySales(open_warehouse(spark, output), inputs).run(
        inputs.stream(ORDERS), every
    )


STREAM_SALES_KPIS_SQL = f"""
SELECT country, order_date, count(*) AS total_orders, sum(total_amount) AS total_revenue,
       {sql.ratio_sql("total_revenue", "total_orders")} AS avg_order_value
FROM {sql.KNOWN_ORDERS} GROUP BY country, order_date
"""


def stream_revenue_growth(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update monthly revenue and growth, restating earlier months when late orders arrive."""
    return RevenueGrowth(open_warehouse(spark, output)).run(
        Inputs(spark, folder).stream(ORDERS), every
    )


STREAM_REVENUE_GROWTH_SQL = REVENUE_GROWTH_SQL


def stream_trending_products(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top ten products by revenue for each seven-day sliding window."""
    return TrendingProducts(open_warehouse(spark, output)).run(
        Inputs(spark, folder).stream(ORDERS), every
    )


STREAM_TRENDING_PRODUCTS_SQL = """
SELECT period_end,
       row_number() OVER (PARTITION BY period_end ORDER BY sum(total_amount) DESC, product_id) AS product_rank,
       product_id, count(*) AS orders, sum(total_amount) AS revenue
FROM (SELECT *, order_date + unnest(range(7))::INTEGER AS period_end FROM shop_orders)
GROUP BY period_end, product_id
QUALIFY product_rank <= 10
"""


def stream_churn_status(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    as_of: date | None = AS_OF,
    database: str = LIVE_DATABASE,
) -> DataFrame:
    """Maintain each customer's order count, spend, last order date and churn status in the `customer_status` view."""
    inputs = Inputs(spark, folder)
    events_df = ChurnStatus.arrivals(inputs.stream(CUSTOMERS), inputs.stream(ORDERS))
    return ChurnStatus(open_warehouse(spark, output), as_of, database=database).run(
        events_df, every
    )


STREAM_CHURN_STATUS_SQL = f"""
SELECT customer_id, total_orders, total_spent, last_order_date,
       {sql.status("days_since_last_order")} AS churn_status
FROM {sql.ACTIVITY}
"""


def stream_churn_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    as_of: date | None = AS_OF,
    database: str = LIVE_DATABASE,
) -> DataFrame:
    """Emit an alert to the `churn_alerts` view on the day a customer becomes At Risk, churns or reactivates."""
    job = ChurnAlerts(open_warehouse(spark, output), as_of, database=database)
    return job.run(Inputs(spark, folder).stream(ORDERS), every)


STREAM_CHURN_ALERTS_SQL = f"""
WITH turning_days AS (
    SELECT DISTINCT customer_id, order_date + unnest([0, 31, 91]) AS alert_date FROM shop_orders
),
statuses AS (
    SELECT d.*, {sql.status("alert_date - order_date")} AS status
    FROM turning_days d ASOF JOIN shop_orders o ON d.customer_id = o.customer_id AND alert_date >= order_date
    WHERE alert_date <= {sql.TODAY}
)
SELECT customer_id, alert_date,
       lag(status) OVER (PARTITION BY customer_id ORDER BY alert_date) AS from_status, status AS to_status
FROM statuses QUALIFY from_status <> to_status
"""


def stream_signup_conversion(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    database: str = LIVE_DATABASE,
) -> DataFrame:
    """Track which new customers order within 30 days of registering, in the `signup_conversion` view."""
    inputs = Inputs(spark, folder)
    events_df = SignupConversion.arrivals(
        inputs.stream(CUSTOMERS), inputs.stream(ORDERS)
    )
    return SignupConversion(open_warehouse(spark, output), database=database).run(
        events_df, every
    )


STREAM_SIGNUP_CONVERSION_SQL = """
SELECT c.customer_id, registration_date, count(order_id) AS orders, sum(total_amount) AS revenue,
       first(order_id ORDER BY order_date, order_id) AS first_order_id
FROM shop_customers c LEFT JOIN shop_orders o
  ON c.customer_id = o.customer_id AND order_date BETWEEN registration_date AND registration_date + 30
GROUP BY ALL
"""
