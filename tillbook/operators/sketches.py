"""Approximate aggregations that use fixed-size sketches to avoid shuffling every customer or order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tillbook.functions.dates import format_month, month_start
from tillbook.operators.parents import (
    compute_customer_totals,
    join_customers,
    join_products,
)

# 2**14 entries give distinct counts a standard error of 0.8%, so a 5% error is six standard errors.
_LOG_SKETCH_ENTRIES = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Number of intermediate groups that per-task frequent-items sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def build_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the exact order count and a HyperLogLog sketch of buyers per country and month."""
    return (
        join_customers(orders, customers, "country")
        .groupBy("country", month_start("order_date").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _LOG_SKETCH_ENTRIES).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and estimated distinct buyers per country by month, year and 'all'.

    `sketches` is the output of `build_buyer_sketches`.
    """
    periods = array(format_month("month"), date_format("month", "yyyy"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_order_value_quantiles(
    orders: DataFrame,
    products: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate order value percentiles per category. Results are actual order amounts, not interpolated."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        join_products(orders, products, "category", how="left")
        .groupBy("category")
        .agg(
            count("*").alias("orders"),
            percentile_approx("total_amount", fractions, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "amounts")).alias(
        "percentile", "amount"
    )
    return quantiles.select("category", "orders", exploded).select(
        "category", "percentile", "orders", "amount"
    )


def estimate_top_spender_cutoff(
    customers: DataFrame, orders: DataFrame, top_percent: float = 5
) -> DataFrame:
    """Estimate the spend threshold for the top `top_percent` percent of buyers in each country."""
    cutoff = percentile_approx("total_spent", 1 - top_percent / 100, _QUANTILE_ACCURACY)
    return (
        compute_customer_totals(orders)
        .join(customers, "customer_id")
        .groupBy("country")
        .agg(count("*").alias("buyers"), cutoff.alias("cutoff_spend"))
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every customer and product with at least `min_share` of all orders, and none with less than half that.

    A single scan builds a frequent-items sketch per entity type, sized to keep the count error below a
    quarter of `min_share`. The filter threshold is midway between the two guaranteed bounds.
    """
    max_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    entities = ["customer", "product"]
    sketches = (
        expr(f"approx_top_k_accumulate({entity}_id, {max_tracked})").alias(entity)
        for entity in entities
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        orders.withColumn("merge_group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(count("*").alias("orders"), *sketches)
        .unpivot("orders", entities, "kind", "sketch")
        .groupBy("kind")
        .agg(F.sum("orders").alias("orders"), top_items.alias("leaders"))
        .select(
            "kind", "orders", inline("leaders").alias("entity_id", "estimated_orders")
        )
        .filter(col("estimated_orders") >= 0.75 * min_share * col("orders"))
        .drop("orders")
    )


def estimate_category_overlap(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the buyer intersection and union sizes for each category pair, using one theta sketch per category."""
    sketches = (
        join_products(orders, products.filter(col("category").isNotNull()), "category")
        .groupBy("category")
        .agg(theta_sketch_agg("customer_id", _LOG_SKETCH_ENTRIES).alias("sketch"))
    )
    # Pair each category only with those that sort after it, so each pair is generated exactly once.
    following_window = Window.orderBy("category_a").rowsBetween(
        1, Window.unboundedFollowing
    )
    pairs = (
        sketches.toDF("category_a", "sketch_a")
        .withColumn("later", collect_list("category_a").over(following_window))
        .select("category_a", "sketch_a", explode("later").alias("category_b"))
        .join(sketches.toDF("category_b", "sketch_b"), "category_b")
    )
    union = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _LOG_SKETCH_ENTRIES)
    )
    intersection = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return pairs.select(
        "category_a",
        "category_b",
        least(intersection, union).alias("shared_buyers"),
        union.alias("either_buyers"),
    )
