"""Dashboard datasets.

Orders from unknown customers are excluded for consistency with the mart. The datasets read the source
tables directly, because using the mart would copy customer columns onto every order only to drop them.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    struct,
    when,
    year,
)

from tillbook.functions.dates import format_month, month_start
from tillbook.functions.draws import RandomSampler
from tillbook.functions.money import from_cents, percent, ratio, to_cents, total
from tillbook.functions.status import DEFAULT_CHURN_POLICY, ChurnPolicy
from tillbook.operators.churn import compute_customer_statuses
from tillbook.operators.parents import (
    compute_customer_activity,
    join_customers,
    inner_join_dimensions,
    join_products,
)
from tillbook.operators.products import rank_top_products
from tillbook.operators.sales import compute_monthly_revenue, with_growth
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.probing import estimate_partition_count
from tillbook.plans.staging import stage

DATASETS = ("overview", "country", "status", "month", "product")


def compute_regional_performance(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute customers, buyers, orders, revenue, average order value and revenue share by country."""
    country_totals = (
        compute_customer_activity(customers, orders)
        .groupBy("country")
        .agg(
            count("*").alias("customers"),
            count("last_order_date").alias("buyers"),
            F.sum("total_orders").alias("orders"),
            total("total_spent").alias("revenue"),
        )
    )
    return country_totals.withColumns(
        {
            "avg_order_value": ratio("revenue", "orders"),
            "revenue_share_pct": percent(
                "revenue", F.sum("revenue").over(Window.partitionBy())
            ),
        }
    )


def compute_revenue_trend_by_country(
    customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute monthly orders, revenue and month-over-month growth by country."""
    monthly = compute_monthly_revenue(
        join_customers(orders, customers, "country"), by=["country"]
    )
    return with_growth(monthly, by=["country"]).drop("revenue_month")


def compute_product_performance(
    products: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute orders, distinct buyers, units and revenue for every product, including unsold products."""
    sales = (
        join_customers(orders, customers)
        .groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("quantity").alias("units"),
            total("total_amount").alias("revenue"),
        )
    )
    catalogue = products.select("product_id", "product_name", "category")
    return catalogue.join(sales, "product_id", "left").fillna(0, ["orders", "buyers"])


def summarise_churn_segments(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> DataFrame:
    """Summarise customer counts, lifetime orders and lifetime revenue by country and churn status."""
    segments = (
        compute_customer_statuses(customers, orders, as_of, policy)
        .groupBy("country", "churn_status")
        .agg(
            count("*").alias("customers"),
            count_if(col("total_orders") == 0).alias("never_ordered"),
            F.sum("total_orders").alias("orders"),
            total("total_spent").alias("revenue"),
        )
    )
    share = percent("customers", F.sum("customers").over(Window.partitionBy("country")))
    return segments.withColumn("customer_share_pct", share).select(
        "country",
        "churn_status",
        "customers",
        "never_ordered",
        "customer_share_pct",
        "orders",
        "revenue",
    )


def build_revenue_cube(
    customers: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute orders, exact distinct buyers and revenue for all eight grouping sets of month, country and category.

    Each customer has one country, so buyer counts are additive across countries. Only the four grouping
    sets of month and category are therefore aggregated per customer, reusing the partitioning of the
    customer join. The partition count scales with order volume to keep partition sizes bounded.
    """
    sum_aggs = F.sum("orders").alias("orders"), F.sum("cents").alias("cents")
    grain_columns = ["customer_id", "month", "category"]
    num_partitions = estimate_partition_count(orders, copies=4)
    cells = (
        join_products(orders, products, "category", how="left")
        .withColumn("month", month_start("order_date"))
        .repartition(num_partitions, *grain_columns)
        .groupBy(*grain_columns)
        .agg(count("*").alias("orders"), F.sum(to_cents("total_amount")).alias("cents"))
        .repartition(num_partitions, "customer_id")
        .join(customers.select("customer_id", "country"), "customer_id")
    )
    group_keys = ["by_month", "by_category", "month", "country", "category"]
    per_customer = _add_subtotal_rows(
        _add_subtotal_rows(cells, "month"), "category"
    ).groupBy("customer_id", *group_keys)
    per_country = (
        per_customer.agg(*sum_aggs)
        .groupBy(*group_keys)
        .agg(count("*").alias("buyers"), *sum_aggs)
    )
    cube = _add_subtotal_rows(per_country, "country").groupBy("by_country", *group_keys)
    return cube.agg(F.sum("buyers").alias("buyers"), *sum_aggs).select(
        "by_month",
        "by_country",
        "by_category",
        format_month("month").alias("month_year"),
        "country",
        "category",
        "orders",
        "buyers",
        from_cents("cents").alias("revenue"),
    )


def top_products_by_country(
    customers: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue for each country and year."""
    sales = (
        inner_join_dimensions(orders, customers, products, customer_columns=["country"])
        .groupBy("country", year("order_date").alias("order_year"), "product_id")
        .agg(F.sum("quantity").alias("units"), total("total_amount").alias("revenue"))
    )
    return (
        rank_top_products(sales, ["country", "order_year"], top_n)
        .join(products, "product_id")
        .select(
            "country",
            "order_year",
            "product_rank",
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
    )


def sample_orders_by_country(
    orders: DataFrame, customers: DataFrame, per_country: int = 100, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of each country's orders, independent of row order and partitioning.

    Selects the orders with the lowest seeded hashes. Only hashes below a threshold are sorted, and the
    threshold is high enough that the probability of keeping too few rows is below 1e-40.
    """
    # Nulls compare equal inside a struct, which makes the join on country null-safe.
    stratum = struct("country").alias("stratum")
    counts = (
        compute_customer_activity(customers, orders)
        .groupBy(stratum)
        .agg(F.sum("total_orders").alias("country_orders"))
    )
    with_counts = skew_safe_join(
        customers.select("*", stratum), stage(counts), "stratum", spread="customer_id"
    )

    sample_key = RandomSampler(seed, "order_id").fraction("preview")
    country_window = Window.partitionBy("country")
    return (
        join_customers(orders, with_counts, "country", "country_orders")
        .filter(sample_key * col("country_orders") <= 3 * per_country + 100)
        .withColumn(
            "draw", row_number().over(country_window.orderBy(sample_key, "order_id"))
        )
        .filter(col("draw") <= per_country)
        .withColumn("slot", row_number().over(country_window.orderBy("order_id")))
        .select(
            "country",
            "slot",
            "country_orders",
            "order_id",
            "customer_id",
            "order_date",
            "total_amount",
        )
    )


def build_dashboard_datasets(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> dict[str, DataFrame]:
    """Build the overview and its four breakdowns, each with the schema (slice_label, customers, orders, revenue)."""
    segments = stage(summarise_churn_segments(customers, orders, as_of, policy))
    segment_aggs = (
        coalesce(F.sum("customers"), lit(0)).alias("customers"),
        coalesce(F.sum("orders"), lit(0)).alias("orders"),
        total("revenue").alias("revenue"),
    )
    matched_orders = join_customers(orders, customers)
    order_aggs = (
        count_distinct("customer_id").alias("customers"),
        count("*").alias("orders"),
        total("total_amount").alias("revenue"),
    )
    label = "slice_label"
    monthly_totals = matched_orders.groupBy(month_start("order_date").alias(label)).agg(
        *order_aggs
    )
    product_totals = matched_orders.groupBy(col("product_id").alias(label)).agg(
        *order_aggs
    )
    return {
        "overview": segments.agg(lit(None).cast("string").alias(label), *segment_aggs),
        "country": segments.groupBy(col("country").alias(label)).agg(*segment_aggs),
        "status": segments.groupBy(col("churn_status").alias(label)).agg(*segment_aggs),
        "month": monthly_totals.withColumn(label, format_month(label)),
        "product": product_totals.withColumn(label, col(label).cast("string")),
    }


def _add_subtotal_rows(df: DataFrame, dimension: str) -> DataFrame:
    """Add a copy of each row with `dimension` set to null. Unlike `cube`, this preserves the partitioning."""
    flag_column = f"by_{dimension}"
    exploded = df.withColumn(flag_column, explode(lit([True, False])))
    return exploded.withColumn(dimension, when(col(flag_column), col(dimension)))
