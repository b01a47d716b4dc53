"""Churn reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.jobs.churn_state import (
    CHURN_CHANGES,
    get_churn_state_date,
    rebuild_churn_state,
    refresh_churn_state,
)
from tillbook.operators import churn
from tillbook.queries import sql_parts as sql
from tillbook.queries.defaults import AS_OF, open_warehouse
from tillbook.sources.inputs import Inputs


def customer_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest order date."""
    inputs = Inputs(spark, folder)
    return churn.get_customer_last_order(inputs.customers, inputs.orders)


CUSTOMER_LAST_ORDER_SQL = f"SELECT customer_id, last_order_date FROM {sql.ACTIVITY}"


def customer_churn(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Classify each customer as Active, At Risk or Churned by days since their last order."""
    inputs = Inputs(spark, folder)
    return churn.customer_churn(inputs.customers, inputs.orders, as_of)


CUSTOMER_CHURN_SQL = f"""
SELECT customer_id, customer_name, email, last_order_date, days_since_last_order,
       {sql.status("coalesce(days_since_last_order, 0)")} AS customer_status
FROM {sql.ACTIVITY}
"""


def customer_active_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise each customer's orders into active periods to show churn and reactivation."""
    return churn.compute_active_spells(Inputs(spark, folder).orders)


CUSTOMER_ACTIVE_SPELLS_SQL = """
WITH paused AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS pause
    FROM shop_orders
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 90) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell_number
    FROM paused
)
SELECT customer_id, spell_number, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS orders, sum(total_amount) AS revenue,
       first_order_date - lag(last_order_date) OVER (PARTITION BY customer_id ORDER BY spell_number) AS days_away
FROM numbered GROUP BY customer_id, spell_number
"""


def churn_transitions(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count customer status transitions between consecutive month ends."""
    inputs = Inputs(spark, folder)
    return churn.count_churn_transitions(inputs.customers, inputs.orders, as_of)


_MOVES = f"""(
    WITH month_ends AS (
        SELECT customer_id, country, last_day(unnest(
            generate_series(date_trunc('month', registration_date), {sql.TODAY}, INTERVAL 1 MONTH)
        )) AS month_end
        FROM shop_customers
    )
    SELECT country, month_end, {sql.status("month_end - order_date")} AS to_status,
           lag(to_status, 1, 'New') OVER (PARTITION BY m.customer_id ORDER BY month_end) AS from_status
    FROM month_ends m ASOF LEFT JOIN shop_orders o ON m.customer_id = o.customer_id AND month_end >= order_date
)"""

CHURN_TRANSITIONS_SQL = f"""
SELECT month_end, from_status, to_status, count(*) AS customers FROM {_MOVES} GROUP BY ALL
"""


def churn_outlook(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Forecast twelve months of customer counts by country and status from the past year's transition rates."""
    inputs = Inputs(spark, folder)
    return churn.forecast_churn(inputs.customers, inputs.orders, as_of)


CHURN_OUTLOOK_SQL = f"""
WITH RECURSIVE moves AS {_MOVES},
today AS (
    SELECT country, churn_status, count(*) FILTER (to_status = churn_status) AS customers
    FROM (SELECT *, unnest(['Active', 'At Risk', 'Churned']) AS churn_status FROM moves)
    WHERE month_end = {sql.TODAY} GROUP BY ALL
),
rates AS (
    SELECT t.country, churn_status, target,
           coalesce(avg((to_status = target)::INT), (churn_status = target)::INT) AS rate
    FROM (SELECT *, unnest(['Active', 'At Risk', 'Churned']) AS target FROM today) t
    LEFT JOIN (FROM moves WHERE month_end > {sql.TODAY} - INTERVAL 1 YEAR) m
           ON m.country IS NOT DISTINCT FROM t.country AND from_status = churn_status
    GROUP BY t.country, churn_status, target
),
outlook AS (
    SELECT country, 0 AS months_ahead, churn_status, customers::DOUBLE AS expected_customers FROM today
    UNION ALL
    SELECT o.country, months_ahead + 1, target, sum(expected_customers * rate)
    FROM outlook o JOIN rates r ON r.country IS NOT DISTINCT FROM o.country AND r.churn_status = o.churn_status
    WHERE months_ahead < 12 GROUP BY ALL
)
FROM outlook WHERE months_ahead > 0
"""


def churn_incremental_refresh(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally update last month's churn state with new orders and return the customers that changed.

    Historical orders are read only if `output` has no state yet. Older state is caught up on any missed months.
    """
    inputs = Inputs(spark, folder)
    warehouse = open_warehouse(spark, output)
    last_month_end = as_of.replace(day=1) - timedelta(days=1)
    state_date = get_churn_state_date(warehouse.current())
    # State saved before month end is missing orders from later that day, so its whole month is reprocessed.
    start_date = (min(state_date or as_of, last_month_end) + timedelta(days=1)).replace(
        day=1
    )
    is_new_order = col("created_at") >= lit(start_date).cast("timestamp_ntz")
    if state_date is None:
        historical_orders_df = inputs.orders.filter(
            col("created_at").isNull() | ~is_new_order
        )
        rebuild_churn_state(
            warehouse, inputs.customers, historical_orders_df, last_month_end
        )
    refresh_churn_state(
        warehouse, inputs.customers, inputs.orders.filter(is_new_order), as_of
    )
    return warehouse.read(CHURN_CHANGES)


CHURN_INCREMENTAL_REFRESH_SQL = f"""
SELECT customer_id,
       max(order_date) FILTER (o.created_at IS NULL OR o.created_at < '2025-12-01') AS old_last_order_date,
       max(order_date) AS new_last_order_date,
       {sql.status("DATE '2025-11-30' - old_last_order_date")} AS old_status,
       {sql.status(f"{sql.TODAY} - new_last_order_date")} AS new_status
FROM shop_customers LEFT JOIN shop_orders o USING (customer_id)
GROUP BY customer_id
HAVING old_last_order_date IS DISTINCT FROM new_last_order_date OR old_status <> new_status
"""
