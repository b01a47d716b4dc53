"""Streaming ingestion and data quality monitoring for the order feed.

A line may be redelivered at any time, so deduplication must retain every line ID indefinitely. The
published tables store these far more compactly than a state store. Deduplicating per batch also reduces
duplicates before the shuffle, which streaming `dropDuplicates` does not do.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from tillbook.functions.columns import union_all
from tillbook.functions.dates import hour_start
from tillbook.functions.parsing import any_missing
from tillbook.operators.feeds import accepted, rejected, screen_orders
from tillbook.operators.parents import join_dimensions
from tillbook.plans.joins import prefilter_by_keys
from tillbook.schema import ORDER_FEED
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Draft, Release, Warehouse
from tillbook.streaming.live import StreamingJob, cached
from tillbook.streaming.tables import AggregatingTable, AppendOnlyTable


class _OrderFeedJob(StreamingJob):
    """Base class for jobs that validate lines against the customers and products in `inputs` at processing time."""

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        super().__init__(warehouse)
        self._inputs = inputs

    @property
    def _parents(self) -> tuple[DataFrame, DataFrame]:
        return self._inputs.customers, self._inputs.products


class OrderIntake(_OrderFeedJob):
    """Deduplicates order lines, writes the valid ones typed and enriched, and quarantines the rest."""

    LANDED = AppendOnlyTable("order_lines", ["line_id"])
    QUARANTINE = AppendOnlyTable("order_lines_quarantine", ["line_id"])

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        new_lines = _deduplicate_batch(batch, draft, [self.LANDED, self.QUARANTINE])
        days_late = datediff(col("received_at").cast("date"), "order_date")
        with cached(
            screen_orders(
                new_lines, *self._parents, ["country"], ["category"], skew_of=batch
            )
        ) as validated:
            self.LANDED.add(
                draft,
                accepted(validated, ORDER_FEED).withColumn("days_late", days_late),
            )
            self.QUARANTINE.add(draft, rejected(validated, ORDER_FEED))

    def result(self, release: Release) -> DataFrame:
        return self.LANDED.read(release).drop("batch_id", "received_at")


class FeedHealth(_OrderFeedJob):
    """Counts deliveries, distinct lines, and lines with missing values or unknown keys per hour received."""

    COUNTS = (
        "deliveries",
        "line_count",
        "missing_lines",
        "unknown_customer_lines",
        "unknown_product_lines",
    )
    HOURS = AggregatingTable(
        "feed_health", ["hour_start"], dict.fromkeys(COUNTS, F.sum), small=True
    )
    SEEN = AppendOnlyTable("feed_health_lines", ["line_id"])

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        received_hour = hour_start("received_at").alias("hour_start")
        has_missing = any_missing(ORDER_FEED.fields).alias("missing")
        deliveries = batch.select(
            "line_id", received_hour, has_missing, "customer_id", "product_id"
        )
        new_lines = _deduplicate_batch(deliveries, draft, [self.SEEN])
        line_counts = (
            join_dimensions(
                new_lines, *self._parents, spread="line_id", skew_of=deliveries
            )
            .groupBy("hour_start")
            .agg(
                count("*").alias("line_count"),
                count_if("missing").alias("missing_lines"),
                (count("customer_id") - count_if("known_customer")).alias(
                    "unknown_customer_lines"
                ),
                (count("product_id") - count_if("known_product")).alias(
                    "unknown_product_lines"
                ),
            )
        )
        delivery_counts = deliveries.groupBy("hour_start").agg(
            count("*").alias("deliveries")
        )
        self.HOURS.add(
            draft, delivery_counts.join(line_counts, "hour_start", "left").fillna(0)
        )
        self.SEEN.add(draft, new_lines.select("line_id"))

    def result(self, release: Release) -> DataFrame:
        return self.HOURS.read(release)


def _deduplicate_batch(
    batch: DataFrame, draft: Draft, tables: Sequence[AppendOnlyTable]
) -> DataFrame:
    """Return the batch's distinct lines whose `line_id` is not already in any of `tables`."""
    distinct_lines = batch.distinct()
    if tables[0].name not in draft:
        return distinct_lines
    # Line IDs are mostly increasing, so this filter lets Parquet min/max statistics skip nearly all earlier rows.
    in_range = col("line_id").between(
        *batch.agg(F.min("line_id"), F.max("line_id")).first()
    )
    existing_ids = union_all(
        table.read(draft).select("line_id") for table in tables
    ).filter(in_range)
    return distinct_lines.join(
        prefilter_by_keys(existing_ids, batch, "line_id"), "line_id", "left_anti"
    )
