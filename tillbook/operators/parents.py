"""Joins from orders to the customer and product dimensions, and per-customer aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.functions.dates import days_since
from tillbook.functions.money import total
from tillbook.plans.joins import Salting, skew_safe_join
from tillbook.plans.probing import is_broadcastable


def join_customers(orders: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Inner join orders to customers, adding the given customer columns."""
    return skew_safe_join(
        orders, customers.select("customer_id", *columns), "customer_id"
    )


def join_products(
    orders: DataFrame, products: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join orders to products, adding the given product columns. Pass `how="left"` to keep unmatched orders."""
    return skew_safe_join(
        orders, products.select("product_id", *columns), "product_id", how
    )


def join_dimensions(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_columns: Sequence[str] = (),
    product_columns: Sequence[str] = (),
    *,
    spread: str = "order_id",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Left join orders to both dimensions, adding the given columns and `known_customer` and `known_product` flags."""
    customers = customers.select(
        "customer_id", *customer_columns, lit(True).alias("known_customer")
    )
    products = products.select(
        "product_id", *product_columns, lit(True).alias("known_product")
    )
    customer_salting = product_salting = Salting(spread)
    if not (is_broadcastable(customers) and is_broadcastable(products)):
        probe_df = orders if skew_of is None else skew_of
        customer_salting, product_salting = Salting.probed_together(
            probe_df, [["customer_id"], ["product_id"]], spread
        )
    # Join the dimension with fewer string columns first, since its columns go through the second join's shuffle.
    joined = orders
    dims = [
        (customers, "customer_id", customer_salting),
        (products, "product_id", product_salting),
    ]
    for dim_df, join_key, salting in sorted(
        dims, key=lambda dim: _count_string_columns(dim[0])
    ):
        joined = salting.join(joined, dim_df, [join_key], "left")
    columns = dict.fromkeys(
        [
            "product_id",
            "customer_id",
            *orders.columns,
            *customers.columns,
            *products.columns,
        ]
    )
    joined = joined.select(*columns)
    return joined.withColumns(
        {flag: col(flag).isNotNull() for flag in ("known_customer", "known_product")}
    )


def inner_join_dimensions(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_columns: Sequence[str] = (),
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Inner join orders to customers and products, adding the given columns from each."""
    joined = join_dimensions(
        orders, customers, products, customer_columns, product_columns
    )
    return joined.filter("known_customer AND known_product").drop(
        "known_customer", "known_product"
    )


def compute_customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer ID into `total_orders`, `total_spent` and `last_order_date`."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        total("total_amount").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    )


def compute_customer_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add order totals to every customer.

    Customers without orders get an order count of 0 and a null spend and last order date.
    Orders are aggregated to one row per customer first, so hot keys cannot skew the join.
    """
    return customers.join(
        compute_customer_totals(orders), "customer_id", "left"
    ).fillna({"total_orders": 0})


def build_buyer_profiles(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return recency, order count and spend for each known customer with at least one order."""
    return (
        compute_customer_totals(orders)
        .join(customers, "customer_id", "left_semi")
        .select(
            "customer_id",
            days_since("last_order_date", as_of).alias("days_since_last_order"),
            "total_orders",
            "total_spent",
        )
    )


def _count_string_columns(df: DataFrame) -> int:
    return sum(dtype == "string" for _, dtype in df.dtypes)
