"""Star schema for the dashboard: one fact row per order, each matching exactly one row in every dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tillbook.functions.columns import union_all
from tillbook.functions.dates import days_since, format_month
from tillbook.functions.status import DEFAULT_CHURN_POLICY
from tillbook.jobs.tables import ChecksFailed
from tillbook.plans.joins import Salting
from tillbook.schema import ORDERS, Shop
from tillbook.sources.warehouse import Release, Warehouse

FACT_TABLE = "fact_orders"

# Maps each dimension to its join key in the fact table.
DIMENSION_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_dates": "calendar_date",
}


def star_tables(shop: Shop, as_of: date | None) -> dict[str, DataFrame]:
    """Return the four tables by name. IDs found only in orders get a placeholder row with `*_known` false."""
    customers, products, orders = shop
    last_orders = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    status = when(
        col("customer_known"),
        DEFAULT_CHURN_POLICY.status(days_since("last_order_date", as_of)),
    )
    date_range_df = orders.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    return {
        FACT_TABLE: orders.select("order_id", *ORDERS.value_columns).withColumnRenamed(
            "order_date", "calendar_date"
        ),
        "dim_customers": customers.withColumn("customer_known", lit(True))
        .join(last_orders, "customer_id", "full")
        .withColumn("churn_status", status)
        .fillna({"customer_known": False}),
        "dim_products": products.withColumn("product_known", lit(True))
        .join(orders.select("product_id").distinct(), "product_id", "full")
        .fillna({"product_known": False}),
        "dim_dates": date_range_df.select(
            explode("days").alias("calendar_date")
        ).withColumn("month_year", format_month("calendar_date")),
    }


def build_star(warehouse: Warehouse, shop: Shop, as_of: date | None) -> None:
    """Atomically overwrite the four tables, or raise `ChecksFailed` if a join would drop or duplicate fact rows."""
    with warehouse.publishing() as draft:
        draft.replace_all(star_tables(shop, as_of))
        mismatches = union_all(
            union_all(
                [
                    draft.read(FACT_TABLE).select(key),
                    draft.read(name).select(key, lit(True).alias("listed")),
                ]
            )
            .groupBy(key)
            .agg(count("listed").alias("rows"))
            .filter("rows != 1")
            .select(lit(f"{name}_match").alias("check_name"))
            for name, key in DIMENSION_KEYS.items()
        )
        if failed_checks := [row.check_name for row in mismatches.distinct().collect()]:
            raise ChecksFailed(failed_checks)


def flatten_star(release: Release) -> DataFrame:
    """Join the fact table to its three dimensions and append any unreferenced dimension rows."""
    joined_df = fact_df = release.read(FACT_TABLE)
    saltings = Salting.probed_together(
        fact_df, [[key] for key in DIMENSION_KEYS.values()], spread="order_id"
    )
    unmatched_dfs = []
    for (name, key), salting in zip(DIMENSION_KEYS.items(), saltings):
        dim_df = release.read(name).drop("created_at")
        joined_df = salting.join(joined_df, dim_df, [key])
        unmatched_dfs.append(
            dim_df.join(fact_df.select(key).distinct(), key, "left_anti")
        )
    return union_all([joined_df, *unmatched_dfs])
