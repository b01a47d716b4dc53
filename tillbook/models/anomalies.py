"""Anomaly scores for orders, relative to other orders for the same customer and for the same product."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    datediff,
    element_at,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
)

from tillbook.functions.money import list_total
from tillbook.operators.parents import join_dimensions
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.staging import stage

ASPECTS = ("quantity", "amount", "price", "timing")

_PEER_KEYS = ("customer_id", "product_id")
# Weight of the shop-wide prior, as a pseudo-count of orders for the customer or product.
_PRIOR_ORDERS = 10
# Variance floor that keeps small deviations from scoring high when peer orders are nearly identical.
_MIN_VARIANCE = 0.01


def score_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each order with a score per aspect, their Euclidean norm `anomaly_score`, and its `main_aspect`.

    The aspects are quantity, amount, amount relative to list price, and timing (how far the order
    date is from `created_at`, or how far it precedes the customer's registration). Each score is the
    root mean square of two z-scores: one against the customer's other orders and one against the
    product's. Review orders in descending `anomaly_score` order.
    """
    enriched = join_dimensions(
        orders, customers, products, ["registration_date"], ["price"]
    )
    features = stage(enriched.select("order_id", *_PEER_KEYS, *_log_scaled_aspects()))
    global_stats = features.agg(*_moment_aggregates("shop")).first()

    with_stats = features
    for key in _PEER_KEYS:
        with_stats = skew_safe_join(
            with_stats,
            features.groupBy(key).agg(*_moment_aggregates(key)),
            key,
            skew_of=features,
        )
    scores = {
        f"{aspect}_score": sqrt(
            sum(_squared_z_score(aspect, key, global_stats) for key in _PEER_KEYS) / 2
        )
        for aspect in ASPECTS
    }
    scored = with_stats.withColumns(scores).select("order_id", *_PEER_KEYS, *scores)
    max_score_position = array_position(array(*scores), greatest(*scores)).cast("int")
    return scored.withColumns(
        {
            "anomaly_score": sqrt(sum(col(name) ** 2 for name in scores)),
            "main_aspect": element_at(lit(list(ASPECTS)), max_score_position),
        }
    )


def _log_scaled_aspects() -> list[Column]:
    """Return the aspect columns on a signed log scale, so that both refunds and bulk orders show up as outliers."""

    def signed_log(value: Column) -> Column:
        return signum(value) * log1p(F.abs(value.cast("double")))

    amount = signed_log(col("total_amount"))
    creation_gap_days = F.abs(datediff(col("created_at").cast("date"), "order_date"))
    max_gap_days = greatest(
        creation_gap_days, datediff("registration_date", "order_date"), lit(0)
    )
    return [
        signed_log(col("quantity")).alias("quantity"),
        amount.alias("amount"),
        coalesce(amount - signed_log(list_total()), lit(0.0)).alias("price"),
        signed_log(max_gap_days).alias("timing"),
    ]


def _moment_aggregates(prefix: str) -> list[Column]:
    return [
        count("*").alias(f"{prefix}_orders"),
        *(F.sum(aspect).alias(f"{prefix}_{aspect}_sum") for aspect in ASPECTS),
        *(
            F.sum(col(aspect) ** 2).alias(f"{prefix}_{aspect}_squares")
            for aspect in ASPECTS
        ),
    ]


def _squared_z_score(aspect: str, peer_key: str, global_stats: Row) -> Column:
    """Return the squared z-score within the `peer_key` group, leaving the order out so outliers are not masked."""

    def peer_mean(moment: str, own_value: Column) -> Column:
        prior = (global_stats[f"shop_{aspect}_{moment}"] or 0.0) / max(
            global_stats.shop_orders, 1
        )
        peer_sum = col(f"{peer_key}_{aspect}_{moment}") - own_value
        return (peer_sum + _PRIOR_ORDERS * prior) / (
            col(f"{peer_key}_orders") - 1 + _PRIOR_ORDERS
        )

    value = col(aspect)
    mean = peer_mean("sum", value)
    variance = peer_mean("squares", value**2) - mean**2
    return (value - mean) ** 2 / greatest(variance, lit(_MIN_VARIANCE))
