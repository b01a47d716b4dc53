"""Market basket analysis: frequent product pairs and itemsets.

A basket is the set of all products a customer has bought, restricted to products that meet the minimum
support. At most purchases / support products qualify, which bounds the basket size even for a customer
who has bought the whole catalogue.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
)

from tillbook.functions.columns import union_all
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.probing import get_shuffle_partitions
from tillbook.plans.staging import stage, stage_and_count

_MIN_BASKET_SIZE_LIMIT = 128


@dataclass(frozen=True)
class _Baskets:
    rows: DataFrame
    products: DataFrame
    customers: int
    support: int


def find_frequent_pairs(
    orders: DataFrame, min_buyers: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Return product pairs whose shared buyers meet both `min_buyers` and `min_share`, with their lift."""
    baskets = _build_baskets(orders, min_buyers, min_share)
    lift = (
        col("shared_buyers")
        * float(baskets.customers)
        / (col("buyers_a").cast("double") * col("buyers_b"))
    )
    return (
        _count_frequent_pairs(baskets, *_compute_basket_size_limit(baskets))
        .join(baskets.products.toDF("product_a", "buyers_a"), "product_a")
        .join(baskets.products.toDF("product_b", "buyers_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "shared_buyers",
            "buyers_a",
            "buyers_b",
            lift.alias("lift"),
        )
    )


def find_frequent_itemsets(
    orders: DataFrame, min_buyers: int = 10, min_share: float = 0.003
) -> DataFrame:
    """Return all itemsets of three or more products that meet the minimum support.

    Uses Apriori: each pass extends an itemset by one product that was a frequent suffix of the same
    prefix in the previous pass. A pass is a join and a partially aggregated count, so no task holds
    all buyers of a product, as it would under FP-growth. As with pairs, oversized baskets are never
    expanded into combinations; they are only checked against candidates from the other baskets.
    """
    baskets = _build_baskets(orders, min_buyers, min_share)
    size_limit, oversized_count = _compute_basket_size_limit(baskets)
    pairs = _count_frequent_pairs(baskets, size_limit, oversized_count)
    itemsets = stage(
        pairs.select(
            array("product_a").alias("start"), col("product_b").alias("ending")
        )
    )
    customer_prefixes = (
        baskets.rows.filter(size("items").between(3, size_limit))
        .select("customer_id", "items", explode("items").alias("item"))
        .select("customer_id", array("item").alias("start"), "items")
    )
    levels = []
    while True:
        customer_prefixes = stage(_extend_prefixes(customer_prefixes, itemsets))
        candidates = (
            customer_prefixes.select("start", explode("items").alias("ending"))
            .groupBy("start", "ending")
            .agg(F.count("*").alias("buyers"))
            .filter(col("buyers") + oversized_count >= baskets.support)
        )
        if oversized_count:
            candidates = _add_oversized_basket_counts(
                candidates, _explode_oversized_baskets(baskets, size_limit)
            )
        itemsets, itemset_count = stage_and_count(
            candidates.filter(col("buyers") >= baskets.support)
        )
        levels.append(itemsets)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if itemset_count < len(levels) + 3:
            break
    product_ids = array_append("start", col("ending"))
    return union_all(levels).select(
        array_join(product_ids.cast("array<string>"), ",").alias("product_ids"),
        size(product_ids).alias("set_size"),
        "buyers",
    )


def _build_baskets(orders: DataFrame, min_buyers: int, min_share: float) -> _Baskets:
    purchases = stage(orders.select("customer_id", "product_id").distinct())
    customer_count = purchases.select("customer_id").distinct().count()
    min_support = max(min_buyers, math.ceil(Fraction(str(min_share)) * customer_count))
    frequent_products = stage(
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .filter(col("buyers") >= min_support)
    )
    basket_rows = (
        skew_safe_join(
            purchases,
            frequent_products,
            "product_id",
            "left_semi",
            spread="customer_id",
        )
        # Baskets are small but explode into many rows, so prevent size-based partition coalescing.
        .repartition(get_shuffle_partitions(orders), "customer_id")
        .groupBy("customer_id")
        .agg(sort_array(collect_list("product_id")).alias("items"))
        .filter(size("items") >= 2)
    )
    return _Baskets(stage(basket_rows), frequent_products, customer_count, min_support)


def _count_frequent_pairs(
    baskets: _Baskets, size_limit: int, oversized_count: int
) -> DataFrame:
    """Return exact (product_a, product_b, shared_buyers) counts without enumerating pairs in oversized baskets.

    The number of oversized baskets is below the minimum support, so every frequent pair also occurs in a
    regular basket. Oversized baskets are only checked for candidate pairs that can still meet the support.
    """
    candidates = (
        baskets.rows.filter(size("items") <= size_limit)
        .select("items", posexplode("items").alias("position", "product_a"))
        .select("product_a", explode(_items_after_position()).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("shared_buyers"))
        .filter(col("shared_buyers") + oversized_count >= baskets.support)
    )
    if not oversized_count:
        return candidates
    oversized_items = _explode_oversized_baskets(baskets, size_limit)
    matches = (
        candidates.join(oversized_items.toDF("customer_id", "product_a"), "product_a")
        .join(
            oversized_items.toDF("customer_id", "product_b"),
            ["customer_id", "product_b"],
            "left_semi",
        )
        .select("product_a", "product_b", lit(1).alias("shared_buyers"))
    )
    return (
        candidates.unionByName(matches)
        .groupBy("product_a", "product_b")
        .agg(F.sum("shared_buyers").alias("shared_buyers"))
        .filter(col("shared_buyers") >= baskets.support)
    )


def _explode_oversized_baskets(baskets: _Baskets, size_limit: int) -> DataFrame:
    return baskets.rows.filter(size("items") > size_limit).select(
        "customer_id", explode("items").alias("item")
    )


def _add_oversized_basket_counts(
    candidates: DataFrame, oversized_items: DataFrame
) -> DataFrame:
    """Increase each candidate's `buyers` by the number of oversized baskets that contain the whole itemset."""
    matches = (
        candidates.join(oversized_items.toDF("customer_id", "ending"), "ending")
        .withColumn("item", explode("start"))
        .join(oversized_items, ["customer_id", "item"], "left_semi")
        .groupBy("start", "ending", "customer_id")
        .count()
        .filter(col("count") == size("start"))
        .select("start", "ending", lit(1).alias("buyers"))
    )
    return (
        candidates.unionByName(matches)
        .groupBy("start", "ending")
        .agg(F.sum("buyers").alias("buyers"))
    )


def _compute_basket_size_limit(baskets: _Baskets) -> tuple[int, int]:
    """Return the basket size limit and the number of baskets that exceed it.

    The limit is the smallest power of two, at least `_MIN_BASKET_SIZE_LIMIT`, that keeps the number of
    oversized baskets below the minimum support.
    """
    size_bucket = F.pow(2, ceil(log2(size("items")))).cast("long").alias("up_to")
    baskets_by_size = baskets.rows.filter(
        size("items") > _MIN_BASKET_SIZE_LIMIT
    ).groupBy(size_bucket)
    oversized_count = 0
    for upper_bound, count in sorted(baskets_by_size.count().collect(), reverse=True):
        if oversized_count + count >= baskets.support:
            return upper_bound, oversized_count
        oversized_count += count
    return _MIN_BASKET_SIZE_LIMIT, oversized_count


def _extend_prefixes(
    customer_prefixes: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Extend each customer's prefix (`start`) by each frequent suffix, keeping the later suffixes as `items`."""
    suffixes = frequent_itemsets.groupBy("start").agg(
        collect_list("ending").alias("endings")
    )
    return (
        skew_safe_join(
            customer_prefixes,
            suffixes.filter(size("endings") >= 2),
            "start",
            spread="customer_id",
        )
        .withColumn("items", array_intersect("items", "endings"))
        .select(
            "customer_id",
            "start",
            "items",
            posexplode("items").alias("position", "item"),
        )
        .filter(col("position") + 1 < size("items"))
        .select(
            "customer_id",
            array_append("start", col("item")).alias("start"),
            _items_after_position().alias("items"),
        )
    )


def _items_after_position() -> Column:
    return F.slice("items", col("position") + 2, size("items"))
