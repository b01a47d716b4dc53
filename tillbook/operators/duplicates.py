"""Detection of duplicate orders and customers stored under different keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, last, struct, when, xxhash64

from tillbook.functions.dates import epoch_seconds
from tillbook.functions.money import total
from tillbook.functions.text import fold, without_tag
from tillbook.operators.parents import compute_customer_activity
from tillbook.plans.components import connected_components
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.staging import stage
from tillbook.schema import ORDERS


def find_duplicate_submissions(
    orders: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find orders created at most `within_seconds` after an otherwise identical order.

    Each duplicate is mapped to the first order in its chain. Timestamps are bucketed by `within_seconds`:
    all but the first order in a bucket are duplicates, and so is the first if it is within the threshold of
    the previous bucket's last order. Only bucket aggregates are sorted, so a retry storm of any size is
    never concentrated in a single task.
    """
    dedup_keys = ORDERS.value_columns
    hashed_orders = orders.filter(col("created_at").isNotNull()).withColumn(
        "fingerprint", xxhash64(*dedup_keys)
    )
    # Nearly all orders are unique, and counting 8-byte fingerprints filters them out cheaply.
    duplicate_hashes = (
        hashed_orders.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    candidates = stage(
        skew_safe_join(hashed_orders, duplicate_hashes, "fingerprint", "left_semi")
        .select("order_id", *dedup_keys, epoch_seconds("created_at").alias("second"))
        .withColumn("slot", floor(col("second") / within_seconds))
    )

    buckets = candidates.groupBy(*dedup_keys, "slot").agg(
        F.min(struct("second", "order_id")).alias("opening"),
        F.max("second").alias("closing"),
    )
    window = Window.partitionBy(*dedup_keys).orderBy("slot")
    gap_seconds = col("opening.second") - lag("closing").over(window)
    chains = buckets.withColumn(
        "chain_start",
        when(
            gap_seconds.isNull() | (gap_seconds > within_seconds),
            col("opening.order_id"),
        ),
    ).select(
        *dedup_keys,
        "slot",
        last("chain_start", ignorenulls=True).over(window).alias("original_order_id")
    )
    return (
        skew_safe_join(candidates, chains, [*dedup_keys, "slot"])
        .filter("order_id <> original_order_id")
        .select("order_id", "original_order_id", "customer_id", "total_amount")
    )


def group_duplicate_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Group accounts that belong to the same person, with each group's lowest id, size and combined spend.

    Accounts match on email, ignoring case, accents and a '+tag', or on identical name, registration
    date and country. Each group is a connected component of the resulting match graph.
    """
    profile_key = struct("customer_name", "registration_date", "country")
    edges = _build_identity_edges(customers, fold(without_tag("email"))).union(
        _build_identity_edges(customers.filter(col("country").isNotNull()), profile_key)
    )
    components = connected_components(edges).toDF("customer_id", "component")
    accounts = stage(
        compute_customer_activity(customers, orders)
        .join(components, "customer_id", "left")
        .select("customer_id", "component", "total_spent")
    )
    matched = accounts.filter(col("component").isNotNull())
    groups = matched.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        total("total_spent").alias("group_spend"),
    )
    grouped = skew_safe_join(
        matched.drop("total_spent"), groups, "component", spread="customer_id"
    ).drop("component")
    singletons = accounts.filter(col("component").isNull()).selectExpr(
        "customer_id",
        "customer_id AS group_id",
        "1L AS group_size",
        "total_spent AS group_spend",
    )
    return grouped.unionByName(singletons)


def _build_identity_edges(customers: DataFrame, match_key: Column) -> DataFrame:
    """Link accounts that share a `match_key` to their lowest id, giving n edges for n accounts instead of n^2."""
    keyed_accounts = customers.select(
        col("customer_id").alias("node"), match_key.alias("identity")
    )
    duplicate_keys = (
        keyed_accounts.groupBy("identity")
        .agg(F.min("node").alias("neighbour"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    return skew_safe_join(
        keyed_accounts, duplicate_keys, "identity", spread="node"
    ).select("node", "neighbour")
