"""Dashboard metrics for saved cross-filters.

A filter selects `countries`, `statuses`, a `product_id`, and the date range `date_from` to `date_to`. A
null field matches everything and an empty list matches nothing.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    ifnull,
    isnull,
    lit,
)

from tillbook.functions.money import from_cents, ratio, to_cents
from tillbook.functions.status import DEFAULT_CHURN_POLICY, STATUSES, ChurnPolicy
from tillbook.operators.churn import compute_customer_statuses
from tillbook.operators.parents import join_customers
from tillbook.operators.products import rank_top_products
from tillbook.operators.sales import compute_monthly_revenue, with_growth
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.staging import stage


def apply_order_filters(
    filters: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> DataFrame:
    """Return each order from a known customer once per matching `filter_id`, with `country` and `churn_status`.

    Churn status is computed from all of a customer's orders, regardless of the filter. Filters are exploded
    into (status, country) join keys, and each buyer gets up to two keys: their country and a wildcard. An
    order therefore joins only to filters that match its buyer, before the product and date predicates apply.
    """
    country_keys = {
        "any_country": isnull("chosen_country"),
        "chosen_country": ifnull("chosen_country", lit("")),
    }
    statuses = array_distinct(coalesce("statuses", lit(list(STATUSES))))
    countries = coalesce(array_distinct(array_compact("countries")), array(lit(None)))
    exploded_filters = (
        filters.withColumn("churn_status", explode(statuses))
        .withColumn("chosen_country", explode(countries))
        .withColumns({**country_keys, "chosen_product": col("product_id")})
        .select(
            "filter_id",
            "chosen_product",
            "date_from",
            "date_to",
            "churn_status",
            *country_keys
        )
    )

    buyers = compute_customer_statuses(customers, orders, as_of, policy).filter(
        "total_orders > 0"
    )
    keyed_buyers = (
        stage(buyers.select("customer_id", "country", "churn_status"))
        .withColumn(
            "chosen_country",
            explode(expr("IF(country IS NULL, array(NULL), array(country, NULL))")),
        )
        .withColumns(country_keys)
    )
    keyed_orders = join_customers(
        orders, keyed_buyers, "country", "churn_status", *country_keys
    )
    return (
        skew_safe_join(keyed_orders, exploded_filters, ["churn_status", *country_keys])
        .filter("chosen_product IS NULL OR chosen_product = product_id")
        .filter(
            "order_date BETWEEN coalesce(date_from, order_date) AND coalesce(date_to, order_date)"
        )
        .select("filter_id", *orders.columns, "country", "churn_status")
    )


def compute_filtered_kpis(
    filters: DataFrame, customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute orders, buyers, revenue and average order value per filter, including filters with no matches."""
    totals = (
        apply_order_filters(
            filters,
            customers,
            orders.withColumn("cents", to_cents("total_amount")),
            as_of,
        )
        .groupBy("filter_id")
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("buyers"),
            from_cents(F.sum("cents")).alias("total_revenue"),
        )
    )
    return (
        filters.select("filter_id")
        .join(totals, "filter_id", "left")
        .fillna(0, ["total_orders", "buyers"])
        .withColumn("avg_order_value", ratio("total_revenue", "total_orders"))
    )


def compute_filtered_revenue_trend(
    filters: DataFrame, customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly orders, revenue and growth for each filter."""
    monthly = compute_monthly_revenue(
        apply_order_filters(filters, customers, orders, as_of), by=["filter_id"]
    )
    return with_growth(monthly, by=["filter_id"]).drop("revenue_month")


def get_filtered_top_products(
    filters: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    top_n: int = 10,
) -> DataFrame:
    """Return the top products by revenue for each filter, including ids missing from the products table."""
    sales = (
        apply_order_filters(
            filters,
            customers,
            orders.withColumn("cents", to_cents("total_amount")),
            as_of,
        )
        .groupBy("filter_id", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("cents").alias("revenue"))
    )
    return rank_top_products(sales, ["filter_id"], top_n).select(
        "filter_id",
        "product_rank",
        "product_id",
        "units",
        from_cents("revenue").alias("revenue"),
    )
