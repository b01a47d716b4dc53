"""Top-N product recommendations for each buyer.

A product's score is the maximum of two signals, each expressed as an expected number of purchases:

* transitions: how often customers bought it directly before or after this buyer's latest product;
* popularity within the buyer's most-purchased category (the `shelf` column). If that category has too
  few products left to recommend, shop-wide popularity is used instead.

Both signals are computed from all purchases, and each yields a ranked list of products. If a buyer has
bought n products from a list, its first n + 10 entries contain the ten best unpurchased ones. Scanning
to that depth finds the exact top ten without scoring every buyer-product pair.

A typical buyer is processed as one row, with arrays of their purchases and the top entries of both lists.
Only accounts with too many products for that are exploded into one row per product and rank.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.functions.columns import union_all
from tillbook.operators.flow import build_purchase_edges
from tillbook.operators.parents import inner_join_dimensions
from tillbook.plans.joins import skew_safe_join, prefilter_by_keys
from tillbook.plans.ordering import add_row_number
from tillbook.plans.probing import get_shuffle_partitions
from tillbook.plans.staging import stage

# Most edges occur once, by chance. Discounting each count and smoothing products with few edges
# ranks those low without dropping them.
_LINK_DISCOUNT = 0.9
_PRIOR_LINKS = 20
_WHOLE_SHOP = "shop"
_PLACES_PER_BLOCK = 10_000
_PRODUCTS_IN_ONE_ROW = 100


def recommend_products(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
    count: int = 10,
) -> DataFrame:
    """Return each buyer's top `count` products among those that only other buyers had purchased by `cutoff`."""
    enriched = inner_join_dimensions(
        orders.filter(col("order_date") <= cutoff),
        customers,
        products,
        [],
        ["category"],
    )
    category_key = concat_ws(":", lit("category"), "category").alias("shelf")
    history = stage(
        enriched.select(
            "order_id", "order_date", "customer_id", "product_id", category_key
        )
    )
    purchases = stage(history.select("customer_id", "product_id", "shelf").distinct())
    neighbours, edge_totals = _rank_product_neighbours(history)
    popularity, category_sizes = _rank_popular_products(purchases)
    latest_product = max_by("product_id", struct("order_date", "order_id")).alias(
        "latest"
    )
    buyers = stage(
        _get_buyer_category_counts(purchases, category_sizes, count).join(
            history.groupBy("customer_id").agg(latest_product), "customer_id"
        )
    )

    is_small_buyer = col("bought_in_all") <= _PRODUCTS_IN_ONE_ROW
    large_buyers = stage(
        skew_safe_join(
            buyers.filter(~is_small_buyer),
            edge_totals,
            "latest",
            "left",
            spread="customer_id",
        )
    )
    small_buyer_purchases, large_buyer_purchases = (
        skew_safe_join(
            purchases,
            large_buyers.select("customer_id"),
            "customer_id",
            how,
            spread="product_id",
        )
        for how in ("left_anti", "left_semi")
    )
    baskets = small_buyer_purchases.groupBy("customer_id").agg(
        collect_list("product_id").alias("basket")
    )
    return union_all(
        [
            _select_top_n_with_arrays(
                buyers.filter(is_small_buyer),
                baskets,
                neighbours,
                edge_totals,
                popularity,
                count,
            ),
            _select_top_n_with_aggregation(
                large_buyers, large_buyer_purchases, neighbours, popularity, count
            ),
        ]
    )


def _select_top_n_with_arrays(
    buyers: DataFrame,
    baskets: DataFrame,
    neighbours: DataFrame,
    edge_totals: DataFrame,
    popularity: DataFrame,
    count: int,
) -> DataFrame:
    def collect_top_entries(
        rankings: DataFrame, key: str, metric: str, alias: str
    ) -> DataFrame:
        entries = sort_array(collect_list(struct("place", "product_id", metric))).alias(
            alias
        )
        return (
            rankings.filter(col("place") <= _PRODUCTS_IN_ONE_ROW + count)
            .groupBy(key)
            .agg(entries)
        )

    def to_sort_key(entry: Column, score: Column) -> Column:
        return struct(
            (-score).alias("best_first"), entry["product_id"].alias("product_id")
        )

    top_neighbours = collect_top_entries(neighbours, "latest", "weight", "habits").join(
        edge_totals, "latest"
    )
    top_popular = stage(collect_top_entries(popularity, "shelf", "share", "offers"))
    joined = buyers.join(baskets, "customer_id")
    for rankings, key in (top_neighbours, "latest"), (top_popular, "shelf"):
        joined = skew_safe_join(
            joined, rankings, key, "left", spread="customer_id", skew_of=buyers
        )

    transition_candidates = transform(
        F.slice(
            coalesce("habits", array()), 1, (col("bought_in_all") + count).cast("int")
        ),
        lambda entry: to_sort_key(entry, _transition_score(entry["weight"])),
    )
    popularity_candidates = transform(
        F.slice("offers", 1, (col("bought") + count).cast("int")),
        lambda entry: to_sort_key(entry, _popularity_score(entry["share"])),
    )
    # `array_except` also deduplicates, keeping each product's first (highest-scoring) entry.
    unpurchased = array_except(
        sort_array(concat(transition_candidates, popularity_candidates))["product_id"],
        "basket",
    )
    return joined.select(
        "customer_id", posexplode(F.slice(unpurchased, 1, count))
    ).select(
        "customer_id",
        (col("pos") + 1).alias("recommendation_rank"),
        col("col").alias("product_id"),
    )


def _select_top_n_with_aggregation(
    buyers: DataFrame,
    purchases: DataFrame,
    neighbours: DataFrame,
    popularity: DataFrame,
    count: int,
) -> DataFrame:
    def get_candidates(
        rankings: DataFrame, key: str, purchase_count_column: str
    ) -> DataFrame:
        ranks = _explode_ranks(buyers, col(purchase_count_column) + count)
        return skew_safe_join(
            ranks,
            prefilter_by_keys(rankings, buyers, key),
            [key, "place"],
            spread="customer_id",
        )

    group_keys = ["customer_id", "product_id"]
    signals = [
        get_candidates(neighbours, "latest", "bought_in_all").select(
            *group_keys, _transition_score(col("weight")).alias("score")
        ),
        get_candidates(popularity, "shelf", "bought").select(
            *group_keys, _popularity_score(col("share")).alias("score")
        ),
        purchases.select(*group_keys, lit(True).alias("owned")),
    ]
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        union_all(signals)
        .groupBy(*group_keys)
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(col("owned").isNull())
        .select(
            "customer_id",
            row_number().over(rank_window).alias("recommendation_rank"),
            "product_id",
        )
        .filter(col("recommendation_rank") <= count)
    )


def _rank_product_neighbours(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each `latest` product's neighbours with their rank (`place`), and its total edge weight (`all_weight`)."""
    both_directions = expr(
        "stack(2, source, target, target, source) AS (latest, product_id)"
    )
    edges = stage(
        build_purchase_edges(history)
        .select(both_directions, "weight")
        .groupBy("latest", "product_id")
        .agg(F.sum("weight").alias("weight"))
    )
    ranked = add_row_number(
        edges, "place", [-col("weight"), "product_id"], partition_by=["latest"]
    )
    return stage(ranked), stage(
        edges.groupBy("latest").agg(F.sum("weight").alias("all_weight"))
    )


def _rank_popular_products(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each product's rank (`place`) and purchase `share`, per category and shop-wide, and the group sizes."""
    buyer_counts = stage(
        purchases.groupBy("product_id", "shelf")
        .agg(F.count("*").alias("buyers"))
        .withColumn("shelf", explode(array("shelf", lit(_WHOLE_SHOP))))
    )
    category_sizes = stage(
        buyer_counts.groupBy("shelf").agg(
            F.count("*").alias("products"), F.sum("buyers").alias("purchases")
        )
    )
    ranked = add_row_number(
        buyer_counts, "place", [-col("buyers"), "product_id"], partition_by=["shelf"]
    )
    popularity = skew_safe_join(
        ranked, category_sizes, "shelf", spread="product_id", skew_of=buyer_counts
    ).select(
        "shelf",
        "place",
        "product_id",
        (col("buyers") / col("purchases")).alias("share"),
    )
    return stage(popularity), category_sizes


def _explode_ranks(buyers: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each buyer into one row per rank (`place`) from 1 to `max_rank`."""
    # Generate ranks in blocks and repartition them so that a very large account does not skew a single task.
    return (
        buyers.withColumn(
            "block", explode(sequence(lit(1), max_rank, lit(_PLACES_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(buyers), "customer_id", "block")
        .withColumn(
            "place",
            explode(
                sequence("block", least(col("block") + _PLACES_PER_BLOCK - 1, max_rank))
            ),
        )
    )


def _get_buyer_category_counts(
    purchases: DataFrame, category_sizes: DataFrame, count: int
) -> DataFrame:
    """Return each buyer's category (`shelf`) and product counts within it (`bought`) and overall (`bought_in_all`)."""
    top_categories = (
        purchases.groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("bought"))
        .groupBy("customer_id")
        .agg(
            F.max(struct("bought", "shelf")).alias("favourite"),
            F.sum("bought").alias("bought_in_all"),
        )
        .select("customer_id", "favourite.*", "bought_in_all")
    )
    needs_fallback = col("products") - col("bought") < count
    return skew_safe_join(
        top_categories, category_sizes, "shelf", spread="customer_id", skew_of=purchases
    ).select(
        "customer_id",
        when(needs_fallback, _WHOLE_SHOP).otherwise(col("shelf")).alias("shelf"),
        when(needs_fallback, col("bought_in_all"))
        .otherwise(col("bought"))
        .alias("bought"),
        "bought_in_all",
    )


def _transition_score(weight: Column) -> Column:
    return _to_fixed_point(
        (weight - _LINK_DISCOUNT) / (col("all_weight") + _PRIOR_LINKS)
    )


def _popularity_score(share: Column) -> Column:
    return _to_fixed_point(col("bought") * share)


def _to_fixed_point(score: Column) -> Column:
    """Convert a score to a fixed-point integer so sums and ties do not depend on evaluation order."""
    return (score * 1e9).cast("long")
