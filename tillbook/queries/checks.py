"""Data quality checks for the stored tables and incoming feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.tables import release_if_sound
from tillbook.operators import duplicates, quality
from tillbook.queries import sql_parts as sql
from tillbook.queries.defaults import open_warehouse
from tillbook.schema import CUSTOMER_FEED, ORDER_FEED
from tillbook.sources.inputs import Inputs

_log = logging.getLogger(__name__)


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each batch's row count with the expected count in its load manifest."""
    inputs = Inputs(spark, folder)
    return quality.check_batch_counts(inputs.load_manifests, inputs.feeds)


CHECK_ROW_COUNTS_SQL = """
WITH lines AS (
    SELECT batch_id, 'Customers' AS table_name, line_id FROM customer_feed
    UNION SELECT batch_id, 'Products', line_id FROM product_feed
    UNION SELECT batch_id, 'Orders', line_id FROM order_feed
)
SELECT batch_id, table_name, max(expected_rows) AS expected_rows, count(DISTINCT line_id) AS actual_rows,
       max(expected_rows) IS NOT DISTINCT FROM count(DISTINCT line_id) AS passed
FROM lines FULL JOIN load_manifests USING (batch_id, table_name) GROUP BY ALL
"""


def check_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders dated before the customer's registration date."""
    inputs = Inputs(spark, folder)
    return quality.check_order_dates(inputs.orders, inputs.customers)


CHECK_ORDER_DATES_SQL = f"""
SELECT order_id, customer_id, order_date, registration_date, registration_date - order_date AS days_early
FROM {sql.KNOWN_ORDERS} WHERE days_early > 0
"""


def check_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose total does not equal quantity times product price."""
    inputs = Inputs(spark, folder)
    return quality.check_order_totals(inputs.orders, inputs.products)


CHECK_ORDER_TOTALS_SQL = """
SELECT order_id, product_id, quantity, price, total_amount,
       quantity * price::DECIMAL(20,2) AS expected_total, total_amount - expected_total AS difference
FROM shop_orders JOIN shop_products USING (product_id) WHERE difference <> 0
"""


def check_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find order keys that would be null or duplicated if the feed were appended to the stored orders."""
    inputs = Inputs(spark, folder)
    return quality.check_incoming_order_keys(inputs.read(ORDER_FEED), inputs.orders)


CHECK_ORDER_KEYS_SQL = """
SELECT f.order_id, count(DISTINCT o.order_id) AS stored_rows, count(DISTINCT line_id) AS feed_lines,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM order_feed f LEFT JOIN shop_orders o ON f.order_id = o.order_id
GROUP BY f.order_id HAVING f.order_id IS NULL OR stored_rows + feed_lines > 1
"""


def check_unique_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate emails across stored and incoming customers, ignoring case and accents."""
    inputs = Inputs(spark, folder)
    return quality.check_incoming_emails(inputs.read(CUSTOMER_FEED), inputs.customers)


CHECK_UNIQUE_EMAILS_SQL = f"""
SELECT min(address) AS email, count(DISTINCT address) AS spellings,
       count(customer_id) AS stored_rows, count(line_id) AS feed_lines,
       min(customer_id) AS first_customer_id, min(line_id) AS first_line_id
FROM (
    SELECT email AS address, customer_id FROM shop_customers
    UNION BY NAME SELECT email AS address, line_id FROM customer_feed WHERE email IS NOT NULL
)
GROUP BY {sql.normalise_text_sql("address")} HAVING count(*) > 1
"""


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing required values in the three feeds."""
    return quality.check_feed_values_present(Inputs(spark, folder).feeds)


_FEED_VALUES = " UNION ".join(f"""
    SELECT '{feed}' AS feed, line_id, batch_id, column_name, raw_value
    FROM (SELECT line_id, batch_id, COLUMNS(* EXCLUDE (line_id, batch_id, received_at))::VARCHAR FROM {feed})
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, batch_id))))
    """ for feed in ("customer_feed", "product_feed", "order_feed"))

CHECK_REQUIRED_VALUES_SQL = f"""
SELECT feed, line_id, column_name, batch_id FROM ({_FEED_VALUES})
WHERE raw_value IS NULL AND column_name NOT IN ('country', 'category', 'stock_quantity')
"""


def check_value_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed values that exceed their column's length or are invalid for its date, integer or decimal type."""
    return quality.check_feed_values_fit(Inputs(spark, folder).feeds)


CHECK_VALUE_TYPES_SQL = f"""
SELECT feed, line_id, column_name,
       CASE WHEN column_name IN ('customer_name', 'email', 'category') AND length(raw_value) > 100
              OR column_name = 'country' AND length(raw_value) > 50
              OR column_name = 'product_name' AND length(raw_value) > 150 THEN 'length'
            WHEN column_name LIKE '%date' AND NOT {sql.is_date("raw_value")} THEN 'date'
            WHEN column_name = 'stock_quantity' AND raw_value = '' THEN NULL
            WHEN column_name LIKE '%quantity' AND NOT {sql.is_integer("raw_value")} THEN 'integer'
            WHEN column_name IN ('price', 'total_amount') AND NOT {sql.is_amount("raw_value")} THEN 'decimal'
       END AS problem,
       raw_value
FROM ({_FEED_VALUES}) WHERE raw_value IS NOT NULL AND problem IS NOT NULL
"""


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored and incoming orders that reference a nonexistent customer or product."""
    inputs = Inputs(spark, folder)
    return quality.check_order_parents(inputs.shop, inputs.read(ORDER_FEED))


CHECK_FOREIGN_KEYS_SQL = f"""
WITH named AS (
    SELECT 'shop_orders' AS source_table, order_id AS row_id, customer_id, product_id FROM shop_orders
    UNION SELECT 'order_feed', line_id, customer_id, product_id FROM order_feed
)
SELECT source_table, row_id, 'customer_id' AS column_name, customer_id AS missing_id
FROM named WHERE customer_id IS NOT NULL AND NOT {sql.KNOWN_CUSTOMER}
UNION ALL
SELECT source_table, row_id, 'product_id', product_id
FROM named WHERE product_id IS NOT NULL AND NOT {sql.KNOWN_PRODUCT}
"""


def duplicate_order_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate orders submitted under different keys, which inflate revenue."""
    return duplicates.find_duplicate_submissions(Inputs(spark, folder).orders)


_ALIKE = "PARTITION BY customer_id, product_id, order_date, quantity, total_amount ORDER BY created_at, order_id"

DUPLICATE_ORDER_SUBMISSIONS_SQL = f"""
SELECT order_id, last_value(if(is_repeat, NULL, order_id) IGNORE NULLS) OVER ({_ALIKE}) AS original_order_id,
       customer_id, total_amount
FROM (
    SELECT *, created_at <= lag(created_at) OVER ({_ALIKE}) + INTERVAL 60 SECONDS AS is_repeat
    FROM shop_orders WHERE created_at IS NOT NULL
)
QUALIFY is_repeat
"""


def quality_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all integrity checks on the stored tables, and publish the tables to `output` only if all checks pass."""
    result = release_if_sound(open_warehouse(spark, output), Inputs(spark, folder).shop)
    if not result.released:
        _log.warning(
            "The tables were not released. Failed checks: %s",
            ", ".join(result.failed_checks),
        )
    return result.report


QUALITY_GATE_SQL = f"""
WITH tallies(check_name, violations) AS (
    SELECT 'repeated_key', count(*) - count(DISTINCT customer_id) FROM shop_customers
    UNION ALL SELECT 'repeated_key', count(*) - count(DISTINCT product_id) FROM shop_products
    UNION ALL SELECT 'repeated_key', count(*) - count(DISTINCT order_id) FROM shop_orders
    UNION ALL SELECT 'missing_value', count(*) FROM shop_customers
        WHERE customer_id || customer_name || email || registration_date IS NULL
    UNION ALL SELECT 'missing_value', count(*) FROM shop_products
        WHERE product_id || product_name || price IS NULL
    UNION ALL SELECT 'missing_value', count(*) FROM shop_orders
        WHERE order_id || customer_id || product_id || order_date || quantity || total_amount IS NULL
    UNION ALL SELECT 'repeated_email', count(email) - count(DISTINCT {sql.normalise_text_sql("email")}) FROM shop_customers
    UNION ALL SELECT 'too_long', count(*) FROM shop_customers
        WHERE length(customer_name) > 100 OR length(email) > 100 OR length(country) > 50
    UNION ALL SELECT 'too_long', count(*) FROM shop_products
        WHERE length(product_name) > 150 OR length(category) > 100
    UNION ALL SELECT 'unknown_customer', count(*) FROM shop_orders WHERE NOT {sql.KNOWN_CUSTOMER}
    UNION ALL SELECT 'unknown_product', count(*) FROM shop_orders WHERE NOT {sql.KNOWN_PRODUCT}
    UNION ALL SELECT 'order_before_registration', count(*) FROM ({CHECK_ORDER_DATES_SQL})
    UNION ALL SELECT 'wrong_total', count(*) FROM ({CHECK_ORDER_TOTALS_SQL})
)
SELECT check_name, sum(violations)::BIGINT AS violations, sum(violations) = 0 AS passed FROM tallies GROUP BY ALL
"""
