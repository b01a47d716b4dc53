"""Denormalised customer, order and churn mart for the dashboard.

The mart is defined in SQL because a catalog view stores its query text and reflects later changes to
its source tables, whereas a view created from a DataFrame is pinned to the files present at creation.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.dates import today_sql
from tillbook.functions.status import DEFAULT_CHURN_POLICY, ChurnPolicy
from tillbook.plans.joins import SALT, Salting


def build_customer_order_mart(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date | None,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> DataFrame:
    """Left join customers to their orders and add recency and churn status.

    The result has one row per order with a matching customer, plus one per customer without orders.
    """
    query = build_mart_sql(
        "{customers}", "{orders}", detect_hot_customers(orders), as_of, policy
    )
    return customers.sparkSession.sql(query, customers=customers, orders=orders)


def detect_hot_customers(orders: DataFrame) -> Salting:
    return Salting.probed(orders, ["customer_id"], spread="order_id")


def build_mart_sql(
    customers: str,
    orders: str,
    salting: Salting,
    as_of: date | None,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> str:
    """Build the mart query for the given table names. If `as_of` is None, the date is evaluated at query time.

    `salting` distributes the orders of hot customer keys across tasks. A stale hot key list affects
    only performance, never the result.
    """
    return f"""
        SELECT
            customer_id, customer_name, email, country, registration_date,
            order_id, order_date, product_id, quantity, total_amount AS order_total_value,
            last_order_date, idle_days AS days_since_last_order,
            {policy.status_sql("idle_days")} AS churn_status
        FROM (
            SELECT *, datediff({today_sql(as_of)}, last_order_date) AS idle_days, {salting.every_salt()}
            FROM {customers}
            LEFT JOIN (SELECT customer_id, max(order_date) AS last_order_date FROM {orders} GROUP BY ALL)
            USING (customer_id)
        )
        LEFT JOIN (SELECT *, {salting.one_salt()} FROM {orders}) USING (customer_id, {SALT})
        WHERE order_id IS NOT NULL OR (last_order_date IS NULL AND {SALT} = 0)
    """
