"""Customer spending ranks, top spenders and RFM scores."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    min_by,
    struct,
    when,
)

from tillbook.functions.dates import days_since
from tillbook.functions.money import MONEY_TYPE, percent, ratio, total
from tillbook.functions.status import ACTIVE, DEFAULT_CHURN_POLICY, ChurnPolicy
from tillbook.operators.parents import (
    build_buyer_profiles,
    compute_customer_activity,
    join_customers,
)
from tillbook.plans.ordering import add_running_sums_and_lags, add_dense_rank
from tillbook.plans.staging import stage

_SPEND_UPPER_BOUND = Decimal(10**18)


def compute_customer_spending(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, spend and average order value (0, null and null without orders)."""
    return compute_customer_activity(customers, orders).select(*_spending_columns())


def add_spending_rank(
    spending: DataFrame, by: Sequence[str] = (), top_percent: float | None = None
) -> DataFrame:
    """Add `spending_rank` and `percentile` within each `by` group. Expects one row per customer.

    Uses a dense rank by descending `total_spent`, with customers without orders tied for last.
    The percentile is 100 * rank / customer count, rounded to 2 decimal places. If `top_percent` is
    given, only rows at or below that percentile are returned.
    """
    return _rank_by_spend(stage(spending), by, top_percent)


def get_top_spenders(
    customers: DataFrame, orders: DataFrame, top_percent: float = 5
) -> DataFrame:
    """Return customers whose percentile is at most `top_percent`, sorted by descending spend.

    Tied customers are included or excluded together, so the result can exceed that share of customers.
    """
    spending = stage(
        compute_customer_activity(customers.select("customer_id"), orders).drop(
            "last_order_date"
        )
    )
    return build_top_spenders_report(spending, customers, top_percent)


def build_top_spenders_report(
    activity: DataFrame, customers: DataFrame, top_percent: float = 5
) -> DataFrame:
    """Build the `get_top_spenders` report from materialised `compute_customer_activity` output.

    Only numeric columns go through the ranking; names and emails are joined after filtering.
    """
    return (
        _rank_by_spend(
            activity.select("customer_id", "total_orders", "total_spent"),
            (),
            top_percent,
        )
        .join(customers.select("customer_id", "customer_name", "email"), "customer_id")
        .select(
            *_spending_columns(),
            "spending_rank",
            lit(f"Top {top_percent:g}%").alias("segment"),
        )
        .orderBy(desc_nulls_last("total_spent"), "customer_id")
    )


def get_top_spenders_by_country(
    customers: DataFrame, orders: DataFrame, top_percent: float = 5
) -> DataFrame:
    """Return the top spenders in each country, ranked within that country."""
    spending = compute_customer_activity(customers, orders).select(
        "customer_id", "country", "total_spent"
    )
    return add_spending_rank(spending, ["country"], top_percent).withColumnRenamed(
        "spending_rank", "country_rank"
    )


def get_lapsing_top_spenders(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    top_percent: float = 5,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> DataFrame:
    """Return at-risk or churned top spenders, each with the product they spent the most on."""
    spending = compute_customer_activity(customers, orders).select(
        "customer_id", "email", "total_spent", "last_order_date"
    )
    days_inactive = days_since("last_order_date", as_of)
    lapsing = stage(
        add_spending_rank(spending, top_percent=top_percent)
        .withColumns(
            {
                "days_since_last_order": days_inactive,
                "churn_status": policy.status(days_inactive),
            }
        )
        .filter(days_inactive.isNotNull() & (col("churn_status") != ACTIVE))
        .drop("percentile", "last_order_date")
    )
    top_products = (
        join_customers(orders, lapsing)
        .groupBy("customer_id", "product_id")
        .agg(total("total_amount").alias("spend"))
        .groupBy("customer_id")
        .agg(
            min_by("product_id", struct(-col("spend"), "product_id")).alias(
                "top_product_id"
            )
        )
    )
    return lapsing.join(top_products, "customer_id")


def compute_rfm_scores(
    customers: DataFrame, orders: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score each buyer from 1 to `num_buckets` on recency, frequency and monetary value.

    A score is 1 + floor(num_buckets * the fraction of buyers with a strictly worse value). Scores are
    monotonic in the value, so only each score's exact lower bound is collected and applied to the buyers.
    """
    buyers = stage(build_buyer_profiles(customers, orders, as_of))
    metrics = {
        "recency_score": -col("days_since_last_order"),
        "frequency_score": col("total_orders"),
        "monetary_score": col("total_spent"),
    }
    histogram = (
        buyers.select(
            *(metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(count("*").alias("equal"))
    )
    cumulative = add_running_sums_and_lags(
        histogram, ["merit"], partition_by=["measure"], sums={"no_better": "equal"}
    )
    num_below = col("no_better") - col("equal")
    score = (
        call_function("div", num_buckets * num_below, buyers.agg(count("*")).scalar())
        + 1
    )
    thresholds = (
        cumulative.withColumn("score", score)
        .groupBy("measure", "score")
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        eligible_scores = (
            when(metrics[name] >= row.merit, row.score)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *eligible_scores))

    return buyers.withColumns({name: build_score_column(name) for name in metrics})


def _rank_by_spend(
    staged_spending: DataFrame, by: Sequence[str], top_percent: float | None
) -> DataFrame:
    sort_key = coalesce(-col("total_spent"), lit(_SPEND_UPPER_BOUND))
    # Allow for rounding: a rank just past the cutoff qualifies if its percentile, to 2 decimal places, is within it.
    max_share = None if top_percent is None else (top_percent + 0.01) / 100
    ranked = (
        add_dense_rank(
            staged_spending,
            sort_key,
            "customer_id",
            partition_by=by,
            max_share=max_share,
        )
        .withColumn("percentile", percent("dense_rank", "group_size"))
        .withColumnRenamed("dense_rank", "spending_rank")
        .drop("group_size")
    )
    return (
        ranked
        if top_percent is None
        else ranked.filter(col("percentile") <= Decimal(str(top_percent)))
    )


def _spending_columns() -> list[Column | str]:
    avg_order_value = ratio("total_spent", "total_orders").alias("avg_order_value")
    return [
        "customer_id",
        "customer_name",
        "email",
        "total_orders",
        "total_spent",
        avg_order_value,
    ]
