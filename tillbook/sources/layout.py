"""Copies of the orders table optimized for data skipping on date, customer and product lookups.

No single sort order suits all three, so there are two copies. One is partitioned by month and sorted by
customer within each partition; the other is sorted by product. Parquet min/max statistics then let scans
skip whole files, as well as any pages within a file that cannot contain a requested ID.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import month_start
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.ordering import add_running_sums_and_lags
from tillbook.plans.staging import stage
from tillbook.schema import ORDERS
from tillbook.sources.formats import FileFormat
from tillbook.sources.warehouse import Warehouse

BY_MONTH = "orders_by_month"
BY_PRODUCT = "orders_by_product"

_MONTH = "order_month"
_TABLE_BY_SORT_KEY = {"customer_id": BY_MONTH, "product_id": BY_PRODUCT}
_SMALL_PAGE_PARQUET = FileFormat(
    "parquet", write_options={"parquet.page.row.count.limit": 1_000}
)


def write_order_layout(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Overwrite both copies. Range partitioning includes `order_id` to spread hot keys across multiple files."""

    def cluster_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartitionByRange(*keys, "order_id").sortWithinPartitions(*keys)

    source_df = orders_df.select(*ORDERS.columns)
    with warehouse.publishing() as draft:
        by_month_df = cluster_by(
            source_df.withColumn(_MONTH, month_start("order_date")),
            _MONTH,
            "customer_id",
        )
        draft.replace(BY_MONTH, by_month_df, [_MONTH], _SMALL_PAGE_PARQUET)
        draft.replace(
            BY_PRODUCT,
            cluster_by(source_df, "product_id"),
            file_format=_SMALL_PAGE_PARQUET,
        )


class OrderLayout:
    """Order lookups against the clustered copies in the current release."""

    def __init__(self, warehouse: Warehouse):
        release = warehouse.current()
        self._copies = {name: release.read(name) for name in (BY_MONTH, BY_PRODUCT)}

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the orders dated from `start_date` to `end_date`, inclusive."""
        pruned_df = self._copies[BY_MONTH].filter(
            col(_MONTH).between(start_date.replace(day=1), end_date)
        )
        return pruned_df.filter(col("order_date").between(start_date, end_date)).select(
            *ORDERS.columns
        )

    def matching(
        self, lookup_df: DataFrame, key: str, max_ranges: int = 64
    ) -> DataFrame:
        """Return the orders whose `key` (customer or product ID) appears in `lookup_df`.

        At most `max_ranges` range predicates are pushed down to the scan, covering all IDs and split at
        the largest gaps between them. A semi join then keeps only the exact matches.
        """
        ids_df = stage(lookup_df.select(key).dropna().distinct())
        candidates_df = self._copies[_TABLE_BY_SORT_KEY[key]].filter(
            _in_ranges(key, _compute_covering_ranges(ids_df, key, max_ranges))
        )
        return skew_safe_join(candidates_df, ids_df, key, "left_semi").select(
            *ORDERS.columns
        )


def _compute_covering_ranges(
    ids_df: DataFrame, key: str, max_ranges: int
) -> list[tuple[int, int]]:
    lagged_df = add_running_sums_and_lags(ids_df, [key], lags={"previous": key})
    gap_size = col(key).cast("double") - col("previous")
    range_starts = sorted(
        lagged_df.orderBy(gap_size.desc_nulls_first(), key)
        .select(key, "previous")
        .take(max_ranges)
    )
    range_ends = [previous for _, previous in range_starts[1:]] + [
        ids_df.agg(F.max(key)).first()[0]
    ]
    return [(start, end) for (start, _), end in zip(range_starts, range_ends)]


def _in_ranges(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    return reduce(or_, (col(key).between(*bounds) for bounds in ranges), lit(False))
