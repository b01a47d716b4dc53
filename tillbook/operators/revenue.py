"""Monthly revenue bridge, restatement, reconciliation and year-over-year reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lag,
    last_day,
    lead,
    when,
)

from tillbook.functions.dates import format_month, month_start, month_sequence
from tillbook.functions.money import (
    MONEY_TYPE,
    list_total,
    coalesce_zero,
    percent,
    total,
    sum_if,
)
from tillbook.operators.parents import join_dimensions, join_products
from tillbook.operators.sales import compute_monthly_revenue


def compute_revenue_bridge(orders: DataFrame) -> DataFrame:
    """Break down each month's revenue change by new, returning, continuing and lost customers.

    The result has one row for every month from the first order to the last, and satisfies
    `revenue = previous revenue + new + returning + continuing change - lost`.
    """
    customer_spend = orders.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(total("total_amount").alias("spend"))
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    with_previous = customer_spend.withColumns(
        {
            "last_seen": lag("month").over(customer_window),
            "last_spend": lag("spend").over(customer_window),
        }
    )
    is_continuing = add_months("last_seen", 1) == col("month")
    monthly = with_previous.groupBy("month").agg(
        total("spend").alias("revenue"),
        sum_if(col("last_seen").isNull(), "spend").alias("new_revenue"),
        sum_if(~is_continuing, "spend").alias("returning_revenue"),
        sum_if(is_continuing, col("spend") - col("last_spend")).alias(
            "continuing_change"
        ),
        sum_if(is_continuing, "last_spend").alias("retained"),
    )

    next_month = lead("month").over(Window.orderBy("month"))
    gap_filled = (
        monthly.withColumn("quiet_until", coalesce(add_months(next_month, -1), "month"))
        .withColumn("calendar_month", explode(month_sequence("month", "quiet_until")))
        .withColumns(
            {
                name: coalesce_zero(
                    when(col("calendar_month") == col("month"), col(name))
                )
                for name in monthly.drop("month").columns
            }
        )
    )
    # Lost revenue is the previous month's revenue from customers who did not order this month.
    lost_revenue = lag("revenue").over(Window.orderBy("calendar_month")) - col(
        "retained"
    )
    return gap_filled.select(
        format_month("calendar_month").alias("month_year"),
        "revenue",
        "new_revenue",
        "returning_revenue",
        "continuing_change",
        coalesce_zero(lost_revenue).alias("lost_revenue"),
    )


def compute_revenue_restatement(orders: DataFrame) -> DataFrame:
    """Compute each month's revenue at month-end close and the adjustment from late-arriving orders."""
    days_after_close = datediff(col("created_at").cast("date"), last_day("order_date"))
    is_late = col("days_late").isNotNull()
    return (
        orders.withColumn("days_late", when(days_after_close > 0, days_after_close))
        .groupBy(month_start("order_date").alias("month_year"))
        .agg(
            sum_if(~is_late, "total_amount").alias("revenue_at_close"),
            sum_if(is_late, "total_amount").alias("late_revenue"),
            total("total_amount").alias("final_revenue"),
            count("days_late").alias("late_orders"),
            F.max("days_late").alias("max_days_late"),
        )
        .withColumn("month_year", format_month("month_year"))
    )


def reconcile_revenue(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile monthly revenue with the dashboard figure and with revenue at current prices.

    `revenue = view_revenue + unknown_customer_revenue = list_revenue + price_gap + unknown_product_revenue`.
    """
    known_customer = col("known_customer")
    known_product = col("known_product")
    return (
        join_dimensions(orders, customers, products, product_columns=["price"])
        .groupBy(month_start("order_date").alias("month_year"))
        .agg(
            count("*").alias("orders"),
            total("total_amount").alias("revenue"),
            sum_if(known_customer, "total_amount").alias("view_revenue"),
            sum_if(~known_customer, "total_amount").alias("unknown_customer_revenue"),
            sum_if(~known_product, "total_amount").alias("unknown_product_revenue"),
            sum_if(known_product, list_total()).alias("list_revenue"),
        )
        .withColumns(
            {
                "month_year": format_month("month_year"),
                "price_gap": expr(
                    "revenue - unknown_product_revenue - list_revenue"
                ).cast(MONEY_TYPE),
            }
        )
    )


def compute_category_year_over_year(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly revenue, year-over-year growth and year-to-date revenue per category.

    Orders with no matching product are grouped under the null category.
    """
    monthly = compute_monthly_revenue(
        join_products(orders, products, "category", how="left"), by=["category"]
    )
    year = F.year("revenue_month")
    month = F.month("revenue_month")
    revenue = col("monthly_revenue")
    ytd_window = Window.partitionBy("category", year).orderBy(month)
    prior_year_window = (
        Window.partitionBy("category", month).orderBy(year).rangeBetween(-1, -1)
    )
    with_prior_year = monthly.select(
        "category",
        "month_year",
        revenue.alias("revenue"),
        F.sum(revenue).over(ytd_window).cast(MONEY_TYPE).alias("year_to_date_revenue"),
        F.max(revenue).over(prior_year_window).alias("prior_year_revenue"),
    )
    yoy_change = col("revenue") - col("prior_year_revenue")
    return with_prior_year.withColumn(
        "yoy_growth_percentage", percent(yoy_change, "prior_year_revenue")
    )
