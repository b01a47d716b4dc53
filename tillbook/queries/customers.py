"""Customer value, cohort and duplicate account reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cohorts, duplicates, spending
from tillbook.queries import sql_parts as sql
from tillbook.queries.defaults import AS_OF
from tillbook.sources.inputs import Inputs


def customer_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count, total spend and average order value."""
    inputs = Inputs(spark, folder)
    return spending.compute_customer_spending(inputs.customers, inputs.orders)


CUSTOMER_SPENDING_SQL = f"""
SELECT customer_id, customer_name, email, total_orders, total_spent,
       {sql.ratio_sql("total_spent", "total_orders")} AS avg_order_value
FROM {sql.ACTIVITY}
"""


def spending_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count, total spend, overall spending rank and percentile."""
    return spending.add_spending_rank(customer_spending(spark, folder))


SPENDING_RANK_SQL = f"""
SELECT *, dense_rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS spending_rank,
       {sql.ratio_sql("100 * spending_rank", "count(*) OVER ()")} AS percentile
FROM ({CUSTOMER_SPENDING_SQL})
"""


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5% of customers by total spend."""
    inputs = Inputs(spark, folder)
    return spending.get_top_spenders(inputs.customers, inputs.orders)


TOP_SPENDERS_SQL = f"""
SELECT * EXCLUDE (percentile), 'Top 5%' AS segment FROM ({SPENDING_RANK_SQL}) WHERE percentile <= 5
"""


def top_spenders_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5% of customers by total spend within each country."""
    inputs = Inputs(spark, folder)
    return spending.get_top_spenders_by_country(inputs.customers, inputs.orders)


TOP_SPENDERS_BY_COUNTRY_SQL = f"""
SELECT customer_id, country, total_spent,
       dense_rank() OVER (PARTITION BY country ORDER BY total_spent DESC NULLS LAST) AS country_rank,
       {sql.ratio_sql("100 * country_rank", "count(*) OVER (PARTITION BY country)")} AS percentile
FROM {sql.ACTIVITY}
QUALIFY percentile <= 5
"""


def lapsing_top_spenders(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return at-risk or churned top spenders and their top product by spend, for a win-back campaign."""
    inputs = Inputs(spark, folder)
    return spending.get_lapsing_top_spenders(inputs.customers, inputs.orders, as_of)


LAPSING_TOP_SPENDERS_SQL = f"""
WITH favourites AS (
    SELECT customer_id, first(product_id ORDER BY spend DESC, product_id) AS top_product_id
    FROM (SELECT customer_id, product_id, sum(total_amount) AS spend FROM shop_orders GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_id, a.email, a.total_spent, spending_rank, days_since_last_order,
       {sql.status("days_since_last_order")} AS churn_status, top_product_id
FROM ({TOP_SPENDERS_SQL}) JOIN {sql.ACTIVITY} a USING (customer_id) JOIN favourites USING (customer_id)
WHERE days_since_last_order > 30
"""


def customer_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    inputs = Inputs(spark, folder)
    return spending.compute_rfm_scores(inputs.customers, inputs.orders, as_of)


CUSTOMER_RFM_SCORES_SQL = f"""
SELECT customer_id, days_since_last_order, total_orders, total_spent,
       1 + 5 * (rank() OVER (ORDER BY days_since_last_order DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS monetary_score
FROM {sql.ACTIVITY} WHERE total_orders > 0
"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention and revenue for each registration-month cohort."""
    inputs = Inputs(spark, folder)
    return cohorts.compute_cohort_retention(inputs.customers, inputs.orders)


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT customer_id, registration_date, strftime(registration_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_customers
)
SELECT cohort_month, date_diff('month', registration_date, order_date) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers, sum(total_amount) AS revenue,
       {sql.ratio_sql("100 * buyers", "cohort_size")} AS retention_pct
FROM members JOIN shop_orders USING (customer_id)
WHERE order_date >= registration_date
GROUP BY cohort_month, months_since, cohort_size
"""


def first_order_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute conversion counts and time to first order by country and registration month."""
    inputs = Inputs(spark, folder)
    return cohorts.compute_first_order_conversion(inputs.customers, inputs.orders)


FIRST_ORDER_CONVERSION_SQL = """
WITH delays AS (
    SELECT customer_id, country, strftime(registration_date, '%Y-%m') AS registration_month,
           min(order_date - registration_date) FILTER (order_date >= registration_date) AS delay
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY ALL
)
SELECT country, registration_month, count(*) AS customers, count(delay) AS buyers,
       count(*) FILTER (delay <= 30) AS buyers_within_30_days, quantile_disc(delay, 0.5) AS median_delay_days
FROM delays GROUP BY ALL
"""


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's orders with their sequence number, days since the previous order and running spend."""
    return cohorts.compute_order_sequence(Inputs(spark, folder).orders)


CUSTOMER_ORDER_SEQUENCE_SQL = """
SELECT order_id, customer_id, order_date, row_number() OVER history AS order_number,
       order_date - lag(order_date) OVER history AS days_since_previous,
       sum(total_amount) OVER history AS running_spend
FROM shop_orders WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that belong to the same person (entity resolution) and compute each group's total spend."""
    inputs = Inputs(spark, folder)
    return duplicates.group_duplicate_customers(inputs.customers, inputs.orders)


DUPLICATE_CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE accounts AS (
    SELECT *, strpos(email, '+') AS plus, strpos(email, '@') AS at_sign,
           {sql.normalise_text_sql("if(plus BETWEEN 1 AND at_sign, email[:plus - 1] || email[at_sign:], email)")} AS mailbox
    FROM shop_customers
),
links AS (
    SELECT a.customer_id, b.customer_id AS other FROM accounts a JOIN accounts b USING (mailbox)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b USING (customer_name, registration_date, country)
),
reached AS (
    FROM links UNION SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.customer_id = r.other
)
SELECT customer_id, group_id, group_size, sum(total_spent) OVER (PARTITION BY group_id) AS group_spend
FROM (SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL)
JOIN {sql.ACTIVITY} USING (customer_id)
"""
