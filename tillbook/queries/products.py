"""Product reports and market basket analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, flow, products
from tillbook.queries import sql_parts as sql
from tillbook.queries.defaults import AS_OF
from tillbook.sources.inputs import Inputs


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each product as A, B or C by cumulative revenue share."""
    inputs = Inputs(spark, folder)
    return products.assign_abc_classes(inputs.products, inputs.orders)


PRODUCT_ABC_CLASSES_SQL = """
WITH revenues AS (
    SELECT product_id, coalesce(sum(total_amount), 0) AS revenue
    FROM shop_products LEFT JOIN shop_orders USING (product_id) GROUP BY ALL
)
SELECT product_id, revenue,
       if(revenue > 0, sum(revenue) OVER (ORDER BY revenue DESC, product_id), NULL) AS cumulative_revenue,
       CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(greatest(revenue, 0)) OVER () THEN 'A'
            WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(greatest(revenue, 0)) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM revenues
"""


def stock_cover(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each product's stock value and days of cover at its recent sales rate."""
    inputs = Inputs(spark, folder)
    return products.stock_cover(inputs.products, inputs.orders, as_of)


STOCK_COVER_SQL = f"""
SELECT product_id, stock_quantity, stock_quantity * price::DECIMAL(20,2) AS stock_value,
       coalesce(sum(quantity) FILTER (order_date > {sql.TODAY} - 90), 0)::BIGINT AS units_90d,
       CASE WHEN stock_quantity IS NOT NULL AND units_90d > 0
            THEN 90 * greatest(stock_quantity, 0)::BIGINT // units_90d END AS days_of_cover,
       max(order_date) FILTER (quantity > 0) AS last_sold_date
FROM shop_products LEFT JOIN (FROM shop_orders WHERE order_date <= {sql.TODAY}) USING (product_id)
GROUP BY product_id, stock_quantity, price
"""


def implied_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each product's price history from the unit prices paid in its orders."""
    return products.infer_price_history(Inputs(spark, folder).orders)


IMPLIED_PRICE_HISTORY_SQL = f"""
WITH paid AS (
    SELECT product_id, order_date, {sql.ratio_sql("total_amount", "quantity")} AS price, count(*) AS orders
    FROM shop_orders WHERE quantity > 0 AND total_amount > 0 GROUP BY ALL
),
daily AS (
    SELECT product_id, order_date, first(price ORDER BY orders DESC, price) AS unit_price FROM paid GROUP BY ALL
),
starts AS (
    FROM daily
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date)
),
periods AS (
    SELECT product_id, order_date AS valid_from,
           lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) - 1 AS valid_to, unit_price
    FROM starts
)
SELECT periods.*, sum(orders)::BIGINT AS orders
FROM paid ASOF JOIN periods ON paid.product_id = periods.product_id AND order_date >= valid_from
GROUP BY ALL
"""


def price_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculate order totals as quantity times current price, excluding orders with no matching product."""
    inputs = Inputs(spark, folder)
    return products.reprice_orders(inputs.orders, inputs.products)


PRICE_ORDERS_SQL = """
SELECT *, total_amount IS DISTINCT FROM previous_total AS changed
FROM (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           try_cast(quantity * price::DECIMAL(20,2) AS DECIMAL(10,2)) AS total_amount,
           o.total_amount AS previous_total
    FROM shop_orders o JOIN shop_products USING (product_id)
)
"""


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs frequently bought by the same customers, with support and lift."""
    return baskets.find_frequent_pairs(Inputs(spark, folder).orders)


_ALL_BUYERS = "(SELECT count(DISTINCT customer_id) FROM shop_orders)"

PRODUCT_PAIRS_SQL = f"""
WITH purchases AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM shop_orders GROUP BY customer_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b, count(*) * {_ALL_BUYERS} / (a.buyers * b.buyers) AS lift
FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, buyers_a, buyers_b
HAVING shared_buyers >= greatest(5, 0.001 * {_ALL_BUYERS})
"""


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of three or more products, treating each customer's purchases as one basket."""
    return baskets.find_frequent_itemsets(Inputs(spark, folder).orders)


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE purchases AS (SELECT DISTINCT customer_id, product_id FROM shop_orders),
held AS (
    SELECT DISTINCT customer_id, []::BIGINT[] AS members, 0::BIGINT AS buyers FROM purchases
    UNION ALL
    SELECT customer_id, list_append(members, product_id), count(*) OVER same_set
    FROM held JOIN purchases USING (customer_id)
    WHERE len(members) = 0 OR product_id > members[-1]
    WINDOW same_set AS (PARTITION BY members, product_id)
    QUALIFY count(*) OVER same_set >= greatest(10, 0.003 * {_ALL_BUYERS})
)
SELECT DISTINCT array_to_string(members, ',') AS product_ids, len(members) AS set_size, buyers
FROM held WHERE len(members) >= 3
"""


def product_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute product PageRank over the graph of customers' consecutive purchases."""
    return flow.compute_product_pagerank(Inputs(spark, folder).orders)


PRODUCT_FLOW_RANK_SQL = """
WITH RECURSIVE steps AS (
    SELECT lag(product_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS source, product_id
    FROM shop_orders QUALIFY source <> product_id
),
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY source) AS share FROM steps),
ranks AS (
    SELECT 0 AS iteration, product_id, product_id NOT IN (SELECT source FROM steps) AS dead_end,
           1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT product_id FROM shop_orders)
    UNION ALL
    SELECT iteration + 1, product_id, dead_end,
           (0.15 + 0.85 * sum(if(dead_end, score, 0)) OVER ()) / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM ranks LEFT JOIN (
        SELECT s.product_id, sum(score * share) AS received
        FROM shares s JOIN ranks r ON r.product_id = s.source GROUP BY ALL
    ) USING (product_id)
    WHERE iteration < 20
)
SELECT product_id, score, count(source) AS incoming_weight
FROM ranks LEFT JOIN steps USING (product_id) WHERE iteration = 20 GROUP BY ALL
"""
