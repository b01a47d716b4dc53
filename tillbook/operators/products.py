"""Product ranking, inventory and pricing analytics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tillbook.functions.dates import days_since
from tillbook.functions.money import MONEY_TYPE, list_total, coalesce_zero, ratio, total
from tillbook.operators.parents import join_products
from tillbook.plans.ordering import add_running_sums_and_lags
from tillbook.plans.staging import stage
from tillbook.schema import AMOUNT_TYPE


def rank_top_products(sales: DataFrame, by: Sequence[str], top_n: int) -> DataFrame:
    """Return the `top_n` rows by `revenue` per group, with a `product_rank`. Ties are broken by lowest product ID.

    Spark applies the rank limit in each task before the shuffle, so no group is shuffled in full.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc("revenue"), "product_id")
    return sales.withColumn("product_rank", row_number().over(rank_window)).filter(
        col("product_rank") <= top_n
    )


def assign_abc_classes(
    products: DataFrame, orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class based on the share of total positive revenue from higher-ranked products.

    Products without positive revenue get class C and a null cumulative revenue.
    """
    sales = orders.groupBy("product_id").agg(total("total_amount").alias("revenue"))
    product_revenue = stage(
        products.join(sales, "product_id", "left").select(
            "product_id", coalesce_zero("revenue").alias("revenue")
        )
    )
    revenue = col("revenue")
    has_positive_revenue = col("revenue") > 0
    ranked = add_running_sums_and_lags(
        product_revenue, [-revenue, "product_id"], sums={"so_far": revenue}
    ).select(
        "product_id",
        "revenue",
        when(has_positive_revenue, col("so_far"))
        .cast(MONEY_TYPE)
        .alias("cumulative_revenue"),
        product_revenue.filter(has_positive_revenue)
        .agg(total("revenue"))
        .scalar()
        .alias("all_revenue"),
    )
    scaled_preceding_revenue = 100 * (col("cumulative_revenue") - revenue)
    abc_class = (
        when(scaled_preceding_revenue < a_percent * col("all_revenue"), "A")
        .when(scaled_preceding_revenue < b_percent * col("all_revenue"), "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class).drop("all_revenue")


def stock_cover(
    products: DataFrame, orders: DataFrame, as_of: date, lookback_days: int = 90
) -> DataFrame:
    """Compute each product's stock value and days of cover, using its sales rate over the last `lookback_days`."""
    units_column = f"units_{lookback_days}d"
    sales = (
        orders.filter(col("order_date") <= as_of)
        .groupBy("product_id")
        .agg(
            F.sum(
                when(days_since("order_date", as_of) < lookback_days, col("quantity"))
            ).alias(units_column),
            F.max(when(col("quantity") > 0, col("order_date"))).alias("last_sold_date"),
        )
    )
    stock = col("stock_quantity")
    on_hand = when(stock < 0, 0).otherwise(stock).cast("long")
    cover_days = call_function(
        "div", lookback_days * on_hand, when(col(units_column) > 0, col(units_column))
    )
    return (
        products.join(sales, "product_id", "left")
        .fillna({units_column: 0})
        .select(
            "product_id",
            stock,
            (stock * col("price")).cast(MONEY_TYPE).alias("stock_value"),
            units_column,
            cover_days.alias("days_of_cover"),
            "last_sold_date",
        )
    )


def infer_price_history(orders: DataFrame) -> DataFrame:
    """Infer each product's price validity periods from the most frequent unit price on each order date."""
    daily_prices = (
        orders.filter("quantity > 0 AND total_amount > 0")
        .groupBy(
            "product_id",
            "order_date",
            ratio("total_amount", "quantity").cast(AMOUNT_TYPE).alias("unit_price"),
        )
        .agg(count("*").alias("orders"))
        .groupBy("product_id", "order_date")
        .agg(
            min_by("unit_price", struct(-col("orders"), "unit_price")).alias(
                "unit_price"
            ),
            F.sum("orders").alias("orders"),
        )
    )
    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("order_date")
    periods = (
        daily_prices.withColumn(
            "repriced", col("unit_price") != lag("unit_price").over(date_window)
        )
        .withColumn("period", count_if("repriced").over(date_window))
        .groupBy("product_id", "period", "unit_price")
        .agg(F.min("order_date").alias("valid_from"), F.sum("orders").alias("orders"))
    )
    valid_to = date_sub(
        lead("valid_from").over(product_window.orderBy("valid_from")), 1
    )
    return periods.select(
        "product_id", "valid_from", valid_to.alias("valid_to"), "unit_price", "orders"
    )


def reprice_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Recalculate order totals at current prices, dropping orders with no matching product.

    Totals that overflow the amount type become null.
    """
    new_total = list_total().try_cast(AMOUNT_TYPE)
    return join_products(orders, products, "price").select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        new_total.alias("total_amount"),
        col("total_amount").alias("previous_total"),
        coalesce(new_total != col("total_amount"), lit(True)).alias("changed"),
    )
