"""Sales KPIs and trends over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tillbook.functions.columns import union_all
from tillbook.functions.dates import format_month, month_start
from tillbook.functions.money import coalesce_zero, percent, ratio, total
from tillbook.operators.parents import join_customers
from tillbook.plans.probing import is_broadcastable
from tillbook.plans.staging import stage_and_count
from tillbook.schema import Shop

GROWTH_COLUMNS = (
    "monthly_revenue",
    "previous_month_revenue",
    "mom_growth_percentage",
    "trend",
)


def sales_kpis(orders: DataFrame, *, one_row_per_order: bool = True) -> DataFrame:
    """Return a single row with the order count, total revenue, and average revenue per order and per row.

    The two averages differ only when an order spans multiple rows. Pass `one_row_per_order=False` for
    such input. This uses a distinct count, which adds a shuffle that is unnecessary when `order_id` is unique.
    """
    order_count = (
        F.count("order_id") if one_row_per_order else count_distinct("order_id")
    )
    totals = orders.agg(
        order_count.alias("total_orders"),
        total("total_amount").alias("total_revenue"),
        F.count("total_amount").alias("amounts"),
    )
    return totals.select(
        "total_orders",
        "total_revenue",
        ratio("total_revenue", "total_orders").alias("average_order_value_aov"),
        ratio("total_revenue", "amounts").alias("avg_amount_per_row"),
    )


def count_table_rows(shop: Shop) -> DataFrame:
    """Return the label and row count of each table."""
    return union_all(
        df.agg(lit(spec.label).alias("table_name"), F.count("*").alias("row_count"))
        for spec, df in shop.by_spec().items()
    )


def first_orders(orders: DataFrame, customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the first `count` orders of known customers by date and order ID, with the customer name.

    If `customers` is too large to broadcast, only the earliest few orders are joined first to avoid
    shuffling all orders. Falls back to joining all orders if too few of those match a customer.
    """

    def take_earliest(df: DataFrame, limit: int) -> DataFrame:
        return df.orderBy("order_date", "order_id").limit(limit)

    def build_report(joined: DataFrame) -> DataFrame:
        columns = (
            "order_id",
            "order_date",
            "customer_id",
            "customer_name",
            "product_id",
            "quantity",
        )
        return take_earliest(
            joined.select(*columns, col("total_amount").alias("total_order_value")),
            count,
        )

    if not is_broadcastable(customers):
        earliest = broadcast(take_earliest(orders, 10 * count))
        joined, num_rows = stage_and_count(
            customers.select("customer_id", "customer_name").join(
                earliest, "customer_id"
            )
        )
        if num_rows >= count:
            return build_report(joined)
    return build_report(join_customers(orders, customers, "customer_name"))


def compute_monthly_revenue(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate order count and revenue by calendar month and the `by` columns, omitting months without orders."""
    return (
        orders.groupBy(*by, month_start("order_date").alias("revenue_month"))
        .agg(
            F.count("*").alias("orders"), total("total_amount").alias("monthly_revenue")
        )
        .withColumn("month_year", format_month("revenue_month"))
        .select(*by, "revenue_month", "month_year", "orders", "monthly_revenue")
    )


def with_growth(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add month-over-month growth and trend columns to the output of `compute_monthly_revenue`.

    Each month is compared with the most recent earlier month that has orders. The trend uses the sign
    of the unrounded relative change, so a flat month and a month after zero revenue are both labelled
    'Decline', and negative revenue in the previous month inverts the sign.
    """
    revenue = col("monthly_revenue")
    previous = col("previous_month_revenue")
    is_growth = ((previous > 0) & (revenue > previous)) | (
        (previous < 0) & (revenue < previous)
    )
    month_window = Window.partitionBy(*by).orderBy("revenue_month")
    return monthly.withColumn(
        "previous_month_revenue", lag(revenue).over(month_window)
    ).withColumns(
        {
            "mom_growth_percentage": percent(revenue - previous, previous),
            "trend": when(previous.isNull(), "First Month")
            .when(is_growth, "Growth")
            .otherwise("Decline"),
        }
    )


def build_growth_report(monthly: DataFrame) -> DataFrame:
    """Build the growth and trend report from the output of `compute_monthly_revenue`, sorted by month."""
    return (
        with_growth(monthly)
        .orderBy("revenue_month")
        .select("month_year", *GROWTH_COLUMNS)
    )


def revenue_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue with month-over-month growth and a trend label, sorted by month."""
    return build_growth_report(compute_monthly_revenue(orders))


def compute_daily_rolling_kpis(
    orders: DataFrame,
    revenue_window_days: int = 30,
    buyer_window_days: Sequence[int] = (30, 90),
) -> DataFrame:
    """Compute orders, revenue, rolling revenue and exact rolling distinct buyers for every calendar day.

    Distinct counts are not additive across days, but their deltas are. A customer enters the rolling
    count on ordering after a gap longer than the window, and leaves it when their latest order falls
    out of the window. This needs at most two events per customer and order date, instead of one row
    for each day in the window.
    """
    customer_daily = orders.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("orders"), total("total_amount").alias("revenue")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    with_gaps = customer_daily.withColumns(
        {
            "pause_before": datediff(
                "order_date", lag("order_date").over(customer_window)
            ),
            "pause_after": datediff(
                lead("order_date").over(customer_window), "order_date"
            ),
        }
    )
    daily = with_gaps.groupBy("order_date").agg(
        F.sum("orders").alias("orders"),
        total("revenue").alias("revenue"),
        *(
            count_if(col(gap_column).isNull() | (col(gap_column) > days)).alias(
                f"{event}_{days}"
            )
            for days in buyer_window_days
            for event, gap_column in (
                ("entering", "pause_before"),
                ("leaving", "pause_after"),
            )
        ),
    )

    # The data is now one row per day, so the unpartitioned windows below stay small.
    next_order_date = lead("order_date").over(Window.orderBy("order_date"))
    gap_filled = (
        daily.withColumn(
            "quiet_until", coalesce(date_sub(next_order_date, 1), "order_date")
        )
        .withColumn("calendar_date", explode(sequence("order_date", "quiet_until")))
        .withColumns(
            {
                name: when(
                    col("calendar_date") == col("order_date"), col(name)
                ).otherwise(0)
                for name in daily.drop("order_date").columns
            }
        )
    )
    date_window = Window.orderBy("calendar_date")
    rolling_revenue = F.sum("revenue").over(
        date_window.rowsBetween(1 - revenue_window_days, 0)
    )

    def running_sum(name: str, lag_days: int) -> Column:
        frame = date_window.rowsBetween(Window.unboundedPreceding, -lag_days)
        return coalesce(F.sum(name).over(frame), lit(0))

    return gap_filled.select(
        "calendar_date",
        "orders",
        "revenue",
        coalesce_zero(rolling_revenue).alias(f"revenue_{revenue_window_days}d"),
        *(
            (
                running_sum(f"entering_{days}", 0)
                - running_sum(f"leaving_{days}", days)
            ).alias(f"buyers_{days}d")
            for days in buyer_window_days
        ),
    )
