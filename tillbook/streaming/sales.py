"""Streaming jobs that maintain sales metrics from the order stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, date_add, date_sub, explode, sequence

from tillbook.functions.money import from_cents, ratio, to_cents, total
from tillbook.operators.parents import join_customers
from tillbook.operators.products import rank_top_products
from tillbook.operators.sales import build_growth_report, compute_monthly_revenue
from tillbook.plans.probing import estimate_partition_count
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Draft, Release, Warehouse
from tillbook.streaming.live import StreamingJob
from tillbook.streaming.tables import AggregatingTable


class DailySales(StreamingJob):
    """Computes order count, revenue and average order value per country and order date for known customers.

    Customers from `inputs` are joined in each micro-batch. A stream-static join would neither pick up
    customers added after the query started nor handle skew from high-volume accounts.
    """

    DAYS = AggregatingTable(
        "daily_sales",
        ["country", "order_date"],
        {"total_orders": F.sum, "total_revenue": total},
        small=True,
    )

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        super().__init__(warehouse)
        self._inputs = inputs

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("order_id", "customer_id", "order_date", "total_amount")

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        sales = (
            join_customers(batch, self._inputs.customers, "country")
            .groupBy("country", "order_date")
            .agg(
                F.count("*").alias("total_orders"),
                total("total_amount").alias("total_revenue"),
            )
        )
        self.DAYS.add(draft, sales)

    def result(self, release: Release) -> DataFrame:
        return self.DAYS.read(release).withColumn(
            "avg_order_value", ratio("total_revenue", "total_orders")
        )


class RevenueGrowth(StreamingJob):
    """Computes monthly revenue and growth. State is one row per month, so each batch overwrites the full report."""

    output_mode = "complete"
    REPORT = "revenue_growth"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_monthly_revenue(stream)

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        draft.replace(self.REPORT, build_growth_report(batch))

    def result(self, release: Release) -> DataFrame:
        return release.read(self.REPORT)


class TrendingProducts(StreamingJob):
    """Ranks the top products by revenue in each sliding window of `days` days, keyed by the window's end date.

    Each micro-batch updates the daily sales per product and re-ranks only the affected windows.
    """

    SALES = AggregatingTable(
        "daily_product_sales",
        ["order_date", "product_id"],
        {"orders": F.sum, "cents": F.sum},
    )
    LEADERBOARD = "trending_products"

    def __init__(self, warehouse: Warehouse, days: int = 7, count: int = 10):
        super().__init__(warehouse)
        self._reach = days - 1
        self._count = count

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("order_date", "product_id", "total_amount")

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        batch_sales = batch.groupBy("order_date", "product_id").agg(
            F.count("*").alias("orders"), F.sum(to_cents("total_amount")).alias("cents")
        )
        self.SALES.add(draft, batch_sales)

        period_end = explode(
            sequence("order_date", date_add("order_date", self._reach))
        ).alias("period_end")
        # Safe to broadcast: the row count is bounded by the date range, regardless of batch size.
        affected_periods = broadcast(
            batch.select("order_date").distinct().select(period_end)
        )
        date_range = sequence(
            date_sub("order_date", self._reach), date_add("order_date", self._reach)
        )
        required_dates = (
            batch.select("order_date")
            .distinct()
            .select(explode(date_range))
            .distinct()
            .collect()
        )
        date_literals = ", ".join(f"DATE '{day}'" for (day,) in required_dates)
        daily_sales = draft.read(self.SALES.name).filter(
            f"order_date IN ({date_literals or 'NULL'})"
        )
        period_sales = (
            # Repartition before exploding into windows. With 7-day windows, this shuffles a seventh of the rows.
            daily_sales.repartition(
                estimate_partition_count(daily_sales, copies=self._reach + 1),
                "product_id",
            )
            .select(period_end, "product_id", "orders", "cents")
            .join(affected_periods, "period_end", "left_semi")
            .groupBy("period_end", "product_id")
            .agg(F.sum("orders").alias("orders"), F.sum("cents").alias("revenue"))
        )
        rankings = rank_top_products(period_sales, ["period_end"], self._count).select(
            "period_end",
            "product_rank",
            "product_id",
            "orders",
            from_cents("revenue").alias("revenue"),
        )
        if self.LEADERBOARD in draft:
            rankings = rankings.unionByName(
                draft.read(self.LEADERBOARD).join(
                    affected_periods, "period_end", "left_anti"
                )
            )
        draft.replace(self.LEADERBOARD, rankings)

    def result(self, release: Release) -> DataFrame:
        return release.read(self.LEADERBOARD)
