"""Jobs that load, generate or copy whole tables."""

from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.functions.columns import union_all
from tillbook.jobs.analysis import control_totals, run_analysis
from tillbook.jobs.database import copy_shop, load_constrained, quarantine_of
from tillbook.jobs.reload import load_synthetic_shop, reload_shop
from tillbook.jobs.star import build_star, flatten_star
from tillbook.jobs.update import list_outputs, run_update
from tillbook.operators import generate
from tillbook.operators.parents import inner_join_dimensions
from tillbook.queries import sql_parts as sql
from tillbook.queries.churn import CUSTOMER_CHURN_SQL
from tillbook.queries.customers import TOP_SPENDERS_SQL
from tillbook.queries.dashboard import CUSTOMER_ORDER_VIEW_SQL
from tillbook.queries.defaults import AS_OF, FEEDS_AS_OF, open_warehouse
from tillbook.queries.feeds import (
    CUSTOMER_FEED_LOAD_SQL,
    ORDER_FEED_LOAD_SQL,
    PRODUCT_DELETE_RESTRICT_SQL,
    PRODUCT_FEED_LOAD_SQL,
)
from tillbook.queries.reports import (
    FIRST_ORDERS_SQL,
    REVENUE_GROWTH_SQL,
    SALES_KPIS_SQL,
    TABLE_ROW_COUNTS_SQL,
)
from tillbook.schema import CUSTOMERS, ORDERS, PRODUCTS, TABLES
from tillbook.sources.inputs import Inputs
from tillbook.sources.jdbc import Database, embedded_database
from tillbook.sources.layout import OrderLayout, write_order_layout


def shop_analysis_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = AS_OF,
    database: str = "shop",
) -> DataFrame:
    """Build the shop database, write all six reports and publish the view; return their control totals."""
    warehouse = open_warehouse(spark, output)
    run_analysis(warehouse, Inputs(spark, folder).shop, as_of, database)
    return control_totals(warehouse.current(), database)


SHOP_ANALYSIS_RUN_SQL = f"""
WITH vetted AS (SELECT *, {sql.KNOWN_CUSTOMER} AND {sql.KNOWN_PRODUCT} AS sound FROM shop_orders)
SELECT 'rejected_orders' AS output_name, count(*) AS row_count, sum(total_amount) AS amount
FROM vetted WHERE NOT sound
UNION ALL (
    WITH shop_orders AS (FROM vetted WHERE sound)
    SELECT 'table_row_counts', count(*), NULL FROM ({TABLE_ROW_COUNTS_SQL})
    UNION ALL SELECT 'sales_kpis', count(*), sum(total_revenue) FROM ({SALES_KPIS_SQL})
    UNION ALL SELECT 'customer_churn', count(*), NULL FROM ({CUSTOMER_CHURN_SQL})
    UNION ALL SELECT 'top_spenders', count(*), sum(total_spent) FROM ({TOP_SPENDERS_SQL})
    UNION ALL SELECT 'revenue_growth', count(*), sum(monthly_revenue) FROM ({REVENUE_GROWTH_SQL})
    UNION ALL SELECT 'first_orders', count(*), sum(total_order_value) FROM ({FIRST_ORDERS_SQL})
    UNION ALL SELECT 'customer_order_view', count(*), sum(order_total_value) FROM ({CUSTOMER_ORDER_VIEW_SQL})
)
"""


def shop_update_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = FEEDS_AS_OF,
    database: str = "shop",
    customers: int | None = None,
    products: int | None = None,
    orders: int | None = None,
) -> DataFrame:
    """Load the feeds and apply the delete requests; return the six updated reports and a summary of the view.

    Updates the shop tables in `output`. If they do not exist yet, they are generated with the given row
    counts, or initialised from the input tables when no counts are given.
    """
    inputs = Inputs(spark, folder)
    warehouse = open_warehouse(spark, output)
    if {customers, products, orders} != {
        None
    } and ORDERS.name not in warehouse.current():
        load_synthetic_shop(
            warehouse,
            as_of or date.today(),
            *_sizes(inputs, customers, products, orders),
        )
    run_update(warehouse, inputs, as_of, database)
    return list_outputs(warehouse.current(), database)


def _build_sql_after_steps(steps: list[tuple[str, str]], statement: str) -> str:
    """Wrap `statement` in nested CTEs so that each step's query shadows its table, in step order."""
    for table, step_sql in reversed(steps):
        statement = f"WITH {table} AS MATERIALIZED ({step_sql}) FROM ({statement})"
    return statement


def _build_load_step(table: str, outcomes_sql: str) -> tuple[str, str]:
    loaded_rows_sql = f"SELECT * EXCLUDE (line_id, outcome) FROM ({outcomes_sql}) WHERE outcome = 'loaded'"
    return table, f"FROM {table} UNION ALL BY NAME {loaded_rows_sql}"


_ERASED = "(FROM customer_deletes SEMI JOIN shop_customers USING (customer_id))"
_DISCONTINUED = f"(FROM ({PRODUCT_DELETE_RESTRICT_SQL}) WHERE outcome = 'deleted')"

SHOP_UPDATE_RUN_SQL = _build_sql_after_steps(
    [
        _build_load_step("shop_customers", CUSTOMER_FEED_LOAD_SQL),
        _build_load_step("shop_products", PRODUCT_FEED_LOAD_SQL),
        _build_load_step("shop_orders", ORDER_FEED_LOAD_SQL),
        ("shop_orders", f"FROM shop_orders ANTI JOIN {_ERASED} USING (customer_id)"),
        (
            "shop_customers",
            "FROM shop_customers ANTI JOIN customer_deletes USING (customer_id)",
        ),
        (
            "shop_products",
            f"FROM shop_products ANTI JOIN {_DISCONTINUED} USING (product_id)",
        ),
    ],
    f"""
    SELECT 'sales_kpis' AS output_name, 'all' AS row_key, total_orders AS figure, total_revenue AS amount,
           NULL::VARCHAR AS label
    FROM ({SALES_KPIS_SQL})
    UNION ALL SELECT 'table_row_counts', table_name, row_count, NULL, NULL FROM ({TABLE_ROW_COUNTS_SQL})
    UNION ALL SELECT 'customer_churn', customer_id::VARCHAR, days_since_last_order, NULL, customer_status
    FROM ({CUSTOMER_CHURN_SQL})
    UNION ALL SELECT 'top_spenders', customer_id::VARCHAR, spending_rank, total_spent, email FROM ({TOP_SPENDERS_SQL})
    UNION ALL SELECT 'revenue_growth', month_year, NULL, monthly_revenue, trend FROM ({REVENUE_GROWTH_SQL})
    UNION ALL SELECT 'first_orders', order_id::VARCHAR, quantity, total_order_value, customer_name
    FROM ({FIRST_ORDERS_SQL})
    UNION ALL SELECT 'customer_order_view', churn_status, count(*), sum(order_total_value), NULL
    FROM ({CUSTOMER_ORDER_VIEW_SQL}) GROUP BY churn_status
    """.replace(sql.TODAY, f"DATE '{FEEDS_AS_OF}'"),
)


def star_schema_build(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the order fact table with customer, product and date dimensions; return the denormalised rows."""
    warehouse = open_warehouse(spark, output)
    build_star(warehouse, Inputs(spark, folder).shop, as_of)
    return flatten_star(warehouse.current()).select(
        *(
            "order_id",
            "customer_id",
            "product_id",
            "calendar_date",
            "quantity",
            "total_amount",
        ),
        *(
            "customer_known",
            "country",
            "churn_status",
            "product_known",
            "product_name",
            "category",
            "month_year",
        ),
    )


STAR_SCHEMA_BUILD_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM shop_orders
)
SELECT order_id, customer_id, product_id, order_date AS calendar_date, quantity, total_amount,
       if(customer_id IS NULL, NULL, email IS NOT NULL) AS customer_known, country,
       if(email IS NULL, NULL, {sql.status("days_since_last_order")}) AS churn_status,
       if(product_id IS NULL, NULL, product_name IS NOT NULL) AS product_known, product_name, category,
       {sql.MONTH} AS month_year
FROM shop_orders
FULL JOIN {sql.ACTIVITY} USING (customer_id)
FULL JOIN shop_products USING (product_id)
FULL JOIN days USING (order_date)
"""


def shop_reload(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replace the three tables from a full extract with keys restarting at 1; return the loaded orders."""
    warehouse = open_warehouse(spark, output)
    reload_shop(warehouse, Inputs(spark, folder).shop)
    return warehouse.read(ORDERS.name).select(
        "order_id", "source_order_id", *ORDERS.value_columns
    )


SHOP_RELOAD_SQL = """
SELECT row_number() OVER (ORDER BY o.order_id) AS order_id, o.order_id AS source_order_id,
       c.new_key AS customer_id, p.new_key AS product_id, order_date, quantity, total_amount
FROM shop_orders o
JOIN (SELECT *, row_number() OVER (ORDER BY customer_id) AS new_key FROM shop_customers) c USING (customer_id)
JOIN (SELECT *, row_number() OVER (ORDER BY product_id) AS new_key FROM shop_products) p USING (product_id)
WHERE order_date >= registration_date AND total_amount = quantity * price::DECIMAL(20,2)
"""


def synthetic_shop_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = AS_OF,
    seed: int = generate.DEFAULT_SEED,
    customers: int | None = None,
    products: int | None = None,
    orders: int | None = None,
) -> DataFrame:
    """Generate, load and verify synthetic shop tables; return the orders joined to customers and products.

    Each row count defaults to that of the input table. If all three counts are given, no input is read.
    """
    warehouse = open_warehouse(spark, output)
    load_synthetic_shop(
        warehouse,
        as_of,
        *_sizes(Inputs(spark, folder), customers, products, orders),
        seed,
    )
    shop = warehouse.current().read_shop()
    orders = inner_join_dimensions(
        shop.orders,
        shop.customers,
        shop.products,
        CUSTOMERS.value_columns,
        PRODUCTS.value_columns,
    )
    return orders.select(
        "order_id",
        *ORDERS.value_columns,
        *CUSTOMERS.value_columns,
        *PRODUCTS.value_columns,
    )


def generate_orders(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    orders_per_customer: int = 5,
    seed: int = generate.DEFAULT_SEED,
) -> DataFrame:
    """Generate valid test orders for the stored customers and products."""
    inputs = Inputs(spark, folder)
    order_count = orders_per_customer * inputs.customers.count()
    return generate.generate_orders(
        inputs.customers, inputs.products, order_count, as_of, seed
    )


# Per-table mapping from source columns to the common output schema of `database_round_trip`.
_LISTED_AS = {
    CUSTOMERS: {
        "customer_name": "row_name",
        "country": "row_group",
        "registration_date": "row_date",
    },
    PRODUCTS: {
        "product_name": "row_name",
        "category": "row_group",
        "stock_quantity": "quantity",
        "price": "amount",
    },
    ORDERS: {"order_date": "row_date", "total_amount": "amount"},
}


def database_round_trip(
    spark: SparkSession, folder: str, jdbc_url: str | None = None
) -> DataFrame:
    """Copy the three tables into a relational database and read their rows back.

    Without `jdbc_url` an in-process database is used, which works in a local session only.
    """
    with _open_database(spark, jdbc_url) as database:
        copied_tables = copy_shop(Inputs(spark, folder).shop, database)
    combined_df = union_all(
        df.withColumnsRenamed({spec.key: "row_id", **_LISTED_AS[spec]}).withColumn(
            "table_name", lit(spec.label)
        )
        for spec, df in copied_tables.by_spec().items()
    )
    return combined_df.select(
        "table_name",
        "row_id",
        "row_name",
        "row_group",
        "row_date",
        "quantity",
        "amount",
        "created_at",
    )


DATABASE_ROUND_TRIP_SQL = """
SELECT 'Products' AS table_name, product_id AS row_id, product_name AS row_name, category AS row_group,
       NULL::DATE AS row_date, stock_quantity AS quantity, price AS amount, created_at
FROM shop_products
UNION ALL
SELECT 'Customers', customer_id, customer_name, country, registration_date, NULL, NULL, created_at
FROM shop_customers
UNION ALL
SELECT 'Orders', order_id, NULL, NULL, order_date, quantity, total_amount, created_at FROM shop_orders
"""


# Per-table mapping from source columns to the common output schema of `database_constrained_load`.
_SHOWN_AS = {
    CUSTOMERS: {"email": "row_text", "registration_date": "row_date"},
    PRODUCTS: {"product_name": "row_text", "price": "amount"},
    ORDERS: {"order_date": "row_date", "total_amount": "amount"},
}


def database_constrained_load(
    spark: SparkSession,
    folder: str,
    jdbc_url: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Reload a database, preserving its primary keys, foreign keys and indexes; return each row's load outcome.

    Rejected rows are quarantined in `output`. Without `jdbc_url` an in-process database is used, which works
    in a local session only.
    """
    warehouse = open_warehouse(spark, output)
    with _open_database(spark, jdbc_url) as database:
        loaded_tables = load_constrained(
            Inputs(spark, folder).shop, database, warehouse
        )
    combined_df = union_all(
        df.withColumnsRenamed({spec.key: "row_id", **_SHOWN_AS[spec]}).withColumn(
            "table_name", lit(spec.label)
        )
        for spec, loaded_df in loaded_tables.by_spec().items()
        for df in (
            loaded_df.withColumn("outcome", lit("loaded")),
            warehouse.read(quarantine_of(spec)).select(spec.key, "outcome"),
        )
    )
    return combined_df.select(
        "table_name", "row_id", "outcome", "row_text", "row_date", "amount"
    )


DATABASE_CONSTRAINED_LOAD_SQL = f"""
WITH customers AS (
    SELECT *, CASE WHEN too_long THEN 'too_long'
                   WHEN customer_id > min(customer_id) OVER (PARTITION BY too_long, {sql.normalise_text_sql("email")})
                   THEN 'duplicate' ELSE 'loaded' END AS outcome
    FROM (
        SELECT *, length(customer_name) > 100 OR length(email) > 100 OR length(coalesce(country, '')) > 50 AS too_long
        FROM shop_customers
    )
),
products AS (
    SELECT *, if(length(product_name) > 150 OR length(category) > 100, 'too_long', 'loaded') AS outcome
    FROM shop_products
),
vetted (table_name, row_id, outcome, row_text, row_date, amount) AS (
    SELECT 'Customers', customer_id, outcome, email, registration_date, NULL::DECIMAL(10,2) FROM customers
    UNION ALL SELECT 'Products', product_id, outcome, product_name, NULL, price FROM products
    UNION ALL
    SELECT 'Orders', order_id,
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE outcome = 'loaded') THEN 'no_customer'
                WHEN product_id NOT IN (SELECT product_id FROM products WHERE outcome = 'loaded') THEN 'no_product'
                ELSE 'loaded' END,
           NULL, order_date, total_amount
    FROM shop_orders
)
FROM vetted WHERE outcome = 'loaded'
UNION ALL BY NAME SELECT table_name, row_id, outcome FROM vetted WHERE outcome <> 'loaded'
"""


def orders_layout_lookup(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_day: date = date(2025, 11, 24),
    last_day: date = date(2025, 12, 7),
) -> DataFrame:
    """Write orders in a lookup-optimised layout, then query them by date range and by delete request keys."""
    inputs = Inputs(spark, folder)
    warehouse = open_warehouse(spark, output)
    write_order_layout(warehouse, inputs.orders)
    layout = OrderLayout(warehouse)
    lookups = {
        "date": layout.between(first_day, last_day),
        "customer": layout.matching(inputs.customer_deletes, "customer_id"),
        "product": layout.matching(inputs.product_deletes, "product_id"),
    }
    return union_all(
        matched_df.select(lit(name).alias("lookup"), "order_id", *ORDERS.value_columns)
        for name, matched_df in lookups.items()
    )


ORDERS_LAYOUT_LOOKUP_SQL = """
WITH stored AS (SELECT * EXCLUDE (created_at) FROM shop_orders)
SELECT 'date' AS lookup, * FROM stored WHERE order_date BETWEEN '2025-11-24' AND '2025-12-07'
UNION ALL SELECT 'customer', * FROM stored SEMI JOIN customer_deletes USING (customer_id)
UNION ALL SELECT 'product', * FROM stored SEMI JOIN product_deletes USING (product_id)
"""


def _sizes(inputs: Inputs, *requested_sizes: int | None) -> list[int]:
    return [
        inputs.read(spec).count() if size is None else size
        for spec, size in zip(TABLES, requested_sizes)
    ]


def _open_database(
    spark: SparkSession, jdbc_url: str | None
) -> AbstractContextManager[Database]:
    return (
        nullcontext(Database(spark, jdbc_url)) if jdbc_url else embedded_database(spark)
    )
