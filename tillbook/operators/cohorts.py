"""Cohort analysis: retention, first-order conversion and order sequences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit, when

from tillbook.functions.dates import format_month, month_start, calendar_months_between
from tillbook.functions.money import MONEY_TYPE, percent, total
from tillbook.operators.parents import join_customers
from tillbook.plans.ordering import add_running_sums_and_lags


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute buyers, revenue and retention by registration month and months since registration."""
    cohort = month_start("registration_date").alias("cohort")
    cohort_sizes = customers.groupBy(cohort).agg(count("*").alias("cohort_size"))
    activity = (
        _filter_orders_since_registration(orders, customers)
        .groupBy(
            cohort,
            calendar_months_between("registration_date", "order_date").alias(
                "months_since"
            ),
        )
        .agg(
            count_distinct("customer_id").alias("buyers"),
            total("total_amount").alias("revenue"),
        )
    )
    return activity.join(cohort_sizes, "cohort").select(
        format_month("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "buyers",
        "revenue",
        percent("buyers", "cohort_size").alias("retention_pct"),
    )


def compute_first_order_conversion(
    customers: DataFrame, orders: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute conversion counts and the median delay to first order by country and registration month.

    The median is exact and uses the lower middle value for an even count. It is computed from a histogram
    of delays, whose size is bounded by the date range regardless of the number of customers.
    """
    delays = (
        _filter_orders_since_registration(orders, customers)
        .groupBy("customer_id")
        .agg(F.min(datediff("order_date", "registration_date")).alias("delay"))
    )
    histogram = (
        customers.join(delays, "customer_id", "left")
        .groupBy(
            "country",
            month_start("registration_date").alias("registration_month"),
            "delay",
        )
        .agg(count("*").alias("customers"), count("delay").alias("buyers"))
    )
    cohort_window = Window.partitionBy("country", "registration_month")
    reaches_median = 2 * F.sum("buyers").over(cohort_window.orderBy("delay")) >= F.sum(
        "buyers"
    ).over(cohort_window)
    early_buyers = when(col("delay") <= within_days, col("buyers")).otherwise(0)
    return (
        histogram.withColumn("upper_half_delay", when(reaches_median, col("delay")))
        .groupBy("country", "registration_month")
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("buyers").alias("buyers"),
            F.sum(early_buyers).alias(f"buyers_within_{within_days}_days"),
            F.min("upper_half_delay").alias("median_delay_days"),
        )
        .withColumn("registration_month", format_month("registration_month"))
    )


def compute_order_sequence(orders: DataFrame) -> DataFrame:
    """Compute each order's sequence number, days since the previous order and running spend per customer."""
    history = add_running_sums_and_lags(
        orders.select("order_id", "customer_id", "order_date", "total_amount"),
        ["order_date", "order_id"],
        partition_by=["customer_id"],
        sums={"order_number": lit(1), "running_spend": "total_amount"},
        lags={"previous_date": "order_date"},
    )
    return history.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_number",
        datediff("order_date", "previous_date").alias("days_since_previous"),
        col("running_spend").cast(MONEY_TYPE),
    )


def _filter_orders_since_registration(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    return join_customers(orders, customers, "registration_date").filter(
        "order_date >= registration_date"
    )
