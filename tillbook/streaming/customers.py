"""Streaming jobs that maintain per-customer metrics from the order stream.

Each micro-batch writes rows only for the affected customers. Each job registers a view over its tables
in the Spark catalog, so SQL readers see one current row per key while the stream is running.
"""

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    lit,
    sort_array,
    struct,
)

from tillbook.functions.columns import union_all
from tillbook.functions.dates import today_sql
from tillbook.functions.money import MONEY_TYPE, total
from tillbook.functions.status import DEFAULT_CHURN_POLICY, ChurnPolicy
from tillbook.operators.churn import derive_status_changes
from tillbook.plans.joins import prefilter_by_keys
from tillbook.sources.catalog import qualify_name
from tillbook.sources.warehouse import Draft, Release, Warehouse
from tillbook.streaming.live import StreamingJob, cached
from tillbook.streaming.tables import AggregatingTable, AppendOnlyTable, latest

LIVE_DATABASE = "shop_live"


class _StreamingViewJob(StreamingJob):
    """Base class for jobs that publish their result as `view` in `database`."""

    view: str
    tables: tuple[AppendOnlyTable, ...]

    def __init__(self, warehouse: Warehouse, database: str):
        super().__init__(warehouse)
        self._database = database

    @abstractmethod
    def store(self, batch: DataFrame, draft: Draft) -> None:
        """Write the micro-batch's changes to `tables`."""

    @abstractmethod
    def definition(self) -> str:
        """Return the view's SQL template, with a `{table_name}` placeholder for each of `tables`."""

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        self.store(batch, draft)
        qualified_names = {
            table.name: qualify_name(self._database, table.name)
            for table in self.tables
        }
        draft.expose(
            self._database,
            qualified_names,
            {self.view: self.definition().format(**qualified_names)},
        )

    def result(self, release: Release) -> DataFrame:
        return release.spark.sql(
            self.definition(),
            **{table.name: release.read(table.name) for table in self.tables},
        )


class ChurnStatus(_StreamingViewJob):
    """Tracks each customer's order count, spend, last order date and churn status from the `arrivals` stream.

    Status can change without new data, so it is computed at query time for `as_of` (default: the current date).
    """

    output_mode = "update"
    TOTALS = AggregatingTable(
        "customer_totals",
        ["customer_id"],
        dict.fromkeys(
            ("known", "total_orders", "total_spent", "last_order_date"), latest
        ),
    )
    view, tables = "customer_status", (TOTALS,)

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: date | None = None,
        policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
        database: str = LIVE_DATABASE,
    ):
        super().__init__(warehouse, database)
        self._as_of = as_of
        self._policy = policy

    @staticmethod
    def arrivals(customers: DataFrame, orders: DataFrame) -> DataFrame:
        """Union both streams. Orders are counted immediately but only appear once their customer record arrives."""
        return union_all(
            [customers.select("customer_id", lit(True).alias("known")), orders]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("customer_id").agg(
            (count("known") > 0).alias("known"),
            count("order_id").alias("total_orders"),
            total("total_amount").alias("total_spent"),
            F.max("order_date").alias("last_order_date"),
        )

    def store(self, batch: DataFrame, draft: Draft) -> None:
        self.TOTALS.add(draft, batch)

    def definition(self) -> str:
        status_sql = self._policy.status_sql(
            f"datediff({today_sql(self._as_of)}, max(last_order_date))"
        )
        return f"""
            SELECT customer_id, max(total_orders) AS total_orders, max_by(total_spent, release) AS total_spent,
                max(last_order_date) AS last_order_date, {status_sql} AS churn_status
            FROM {{customer_totals}} WHERE known GROUP BY customer_id
        """


class ChurnAlerts(_StreamingViewJob):
    """Emits an alert for each date on which a customer becomes at risk, churns or reactivates.

    State is each customer's set of order dates, so it is bounded by the number of calendar days. A new order
    replaces all of the customer's alerts, retracting any it invalidates. Future alerts are precomputed assuming
    no further orders and become visible once `as_of` (default: the current date) reaches their alert date.
    """

    output_mode = "update"
    ALERTS = AggregatingTable("alerts_by_customer", ["customer_id"], {"alerts": latest})
    view, tables = "churn_alerts", (ALERTS,)

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: date | None = None,
        policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
        database: str = LIVE_DATABASE,
    ):
        super().__init__(warehouse, database)
        self._as_of = as_of
        self._policy = policy

    def prepare(self, stream: DataFrame) -> DataFrame:
        history = stream.groupBy("customer_id").agg(
            sort_array(collect_set("order_date")).alias("days")
        )
        return history.select(
            "customer_id",
            derive_status_changes(col("days"), self._policy).alias("alerts"),
        )

    def store(self, batch: DataFrame, draft: Draft) -> None:
        self.ALERTS.add(draft, batch)

    def definition(self) -> str:
        return f"""
            SELECT * FROM (
                SELECT customer_id, inline(alerts)
                FROM (SELECT customer_id, max_by(alerts, release) AS alerts FROM {{alerts_by_customer}} GROUP BY ALL)
            )
            WHERE alert_date <= {today_sql(self._as_of)}
        """


class SignupConversion(_StreamingViewJob):
    """Aggregates each customer's orders placed within `days` of registration, from the `arrivals` stream.

    Orders that arrive before their customer record are buffered as daily totals; the rest are processed immediately.
    A stream-stream join would keep every order in state indefinitely, because no watermark can safely evict it.
    """

    SIGNUPS = AppendOnlyTable("signups", ["customer_id"])
    EARLY_ORDERS = AggregatingTable(
        "signup_orders",
        ["customer_id"],
        {"orders": F.sum, "revenue": total, "first_order": F.min},
    )
    WAITING = "orders_awaiting_signup"
    view, tables = "signup_conversion", (SIGNUPS, EARLY_ORDERS)

    def __init__(
        self, warehouse: Warehouse, days: int = 30, database: str = LIVE_DATABASE
    ):
        super().__init__(warehouse, database)
        self._days = days

    @staticmethod
    def arrivals(customers: DataFrame, orders: DataFrame) -> DataFrame:
        """Union the customer and order streams so that a single checkpoint tracks both."""
        sales = orders.selectExpr(
            "customer_id",
            "order_date",
            "order_id",
            "1L AS orders",
            "total_amount AS revenue",
        )
        return union_all([customers.select("customer_id", "registration_date"), sales])

    def store(self, batch: DataFrame, draft: Draft) -> None:
        self.SIGNUPS.add(
            draft, batch.select("customer_id", "registration_date").dropna()
        )

        pending = batch.filter(col("order_id").isNotNull()).drop("registration_date")
        if self.WAITING in draft:
            pending = pending.unionByName(draft.read(self.WAITING))
        sum_exprs = F.sum("orders").alias("orders"), total("revenue").alias("revenue")
        daily_totals = pending.groupBy("customer_id", "order_date").agg(
            F.min("order_id").alias("order_id"), *sum_exprs
        )
        delay = datediff("order_date", "registration_date")
        signups = prefilter_by_keys(self.SIGNUPS.read(draft), pending, "customer_id")
        eligible = daily_totals.join(signups, "customer_id", "left").filter(
            delay.isNull() | delay.between(0, self._days)
        )
        with cached(eligible):
            first_order = F.min(struct("order_date", "order_id")).alias("first_order")
            conversions = (
                eligible.filter(delay.isNotNull())
                .groupBy("customer_id")
                .agg(*sum_exprs, first_order)
            )
            self.EARLY_ORDERS.add(draft, conversions)
            draft.replace(
                self.WAITING, eligible.filter(delay.isNull()).drop("registration_date")
            )

    def definition(self) -> str:
        return f"""
            SELECT customer_id, registration_date, coalesce(sum(orders), 0) AS orders,
                CAST(sum(revenue) AS {MONEY_TYPE}) AS revenue, min(first_order).order_id AS first_order_id
            FROM {{signups}} LEFT JOIN {{signup_orders}} USING (customer_id) GROUP BY customer_id, registration_date
        """
