"""Running sums, row numbers, lags and ranks over groups of any size.

A window function processes each group, or the whole table without `partitionBy`, in a single task. This
module range-partitions large groups into slices by sort key. Each slice is windowed separately, and a
summary with one row per slice supplies the carry-over from preceding slices. Slice assignment depends
only on a row's values, so it is deterministic when a partition is recomputed.

Sort order is ascending, and sort columns must not be null. The input is shuffled once but read three
times, so stage it first if it is expensive to compute.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    from_json,
    get,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.plans.probing import sample_distinct_rows, get_shuffle_partitions

_SLICES_PER_PARTITION = 4
_SAMPLE_ROWS_PER_SLICE = 10


def add_running_sums_and_lags(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    *,
    partition_by: Sequence[str] = (),
    sums: Mapping[str, ColumnOrName] | None = None,
    lags: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running `sums` (including the current row) and one-row `lags`, both keyed by output column name.

    `order_by` must be unique within each group, and the summed values must not be null.
    """
    sums, lags = sums or {}, lags or {}
    slices = _Slices(df, partition_by, order_by)
    summary_df = slices.cut_rows.groupBy(*slices.key).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(max_by(value, struct(*order_by)).alias(name) for name, value in lags.items()),
    )
    carry_exprs = {name: F.sum(name).over(slices.earlier) for name in sums}
    carry_exprs |= {name: lag(name).over(slices.in_order) for name in lags}

    slice_window = Window.partitionBy(*slices.key).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed_df = slices.rows.withColumns(
        {name: F.sum(value).over(running_window) for name, value in sums.items()}
        | {name: lag(value).over(slice_window) for name, value in lags.items()}
        | {"_opens_slice": row_number().over(slice_window) == 1}
    )
    carry_over = col("_carried")
    is_first_in_slice = col("_opens_slice")
    return (
        slices.with_carried(windowed_df, summary_df, carry_exprs)
        .withColumns(
            {name: col(name) + coalesce(carry_over[name], lit(0)) for name in sums}
            | {
                name: when(is_first_in_slice, carry_over[name]).otherwise(col(name))
                for name in lags
            }
        )
        .drop("_slice", "_opens_slice", "_carried")
    )


def add_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    *,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with consecutive 64-bit row numbers, starting at 1 in each group."""
    return add_running_sums_and_lags(
        df, order_by, partition_by=partition_by, sums={output_col: lit(1)}
    )


def add_dense_rank(
    df: DataFrame,
    rank_by: Column,
    row_key: str,
    *,
    partition_by: Sequence[str] = (),
    max_share: float | None = None,
) -> DataFrame:
    """Add each row's `dense_rank`, ordered by `rank_by`, and its group's `group_size`.

    Large runs of tied values are split by `row_key`. If `max_share` is set, only rows whose rank is at
    most that fraction of the group size are returned, and slices past the cutoff are pruned before the shuffle.
    """
    slices = _Slices(df, partition_by, [rank_by, row_key])
    is_last_slice = col("_slice") == col("last_slice")
    summary_df = (
        slices.cut_rows.groupBy(*partition_by, rank_by)
        .agg(
            F.min("_slice").alias("first_slice"),
            F.max("_slice").alias("last_slice"),
            count("*").alias("rows"),
        )
        .withColumn("_slice", explode(sequence("first_slice", "last_slice")))
        .groupBy(*slices.key)
        .agg(
            count_if(is_last_slice).alias("values"),
            F.sum(when(is_last_slice, col("rows"))).alias("rows"),
        )
    )
    carry_exprs = {
        "ranks": F.sum("values").over(slices.earlier),
        "size": F.sum("rows").over(slices.of_group),
    }
    sliced_df = slices.with_carried(slices.rows, summary_df, carry_exprs)
    rank_offset = col("_carried.ranks")
    group_size = col("_carried.size")
    if max_share is not None:
        sliced_df = sliced_df.filter(
            rank_offset.isNull() | (rank_offset < max_share * group_size)
        )

    slice_window = Window.partitionBy(*slices.key)
    ranked_df = sliced_df.withColumns(
        {
            "dense_rank": coalesce(rank_offset, lit(0))
            + dense_rank().over(slice_window.orderBy(rank_by)),
            "group_size": coalesce(group_size, count("*").over(slice_window)),
        }
    ).drop("_slice", "_carried")
    return (
        ranked_df
        if max_share is None
        else ranked_df.filter(col("dense_rank") <= max_share * col("group_size"))
    )


class _Slices:
    """Range-partitions large groups into slices.

    `rows` is the input with a `_slice` column; `cut_rows` is the subset in groups that span multiple slices.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[ColumnOrName],
    ):
        group_hash = xxhash64(lit(0), *partition_by)
        sort_keys = (
            as_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
        )
        keyed_df = df.withColumn(
            "_place", struct(group_hash.alias("group_hash"), *sort_keys)
        )
        bounds = _choose_slice_boundaries(keyed_df.select("_place.*"))

        self.rows = _assign_slices(keyed_df, bounds).drop("_place")
        self.cut_rows = self.rows.filter(
            group_hash.isin(sorted({bound.group_hash for bound in bounds}))
        )
        self.key = [*partition_by, "_slice"]
        self.of_group = Window.partitionBy(*partition_by)
        self.in_order = self.of_group.orderBy("_slice")
        self.earlier = self.in_order.rowsBetween(Window.unboundedPreceding, -1)

    def with_carried(
        self, df: DataFrame, summary_df: DataFrame, carry_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add a `_carried` struct of `carry_exprs` evaluated over `summary_df`; it is null for unsplit groups."""
        # Nulls compare equal inside a struct, which makes the join null-safe for null group keys.
        key = struct(*self.key).alias("_key")
        carry_over = struct(
            *(column.alias(name) for name, column in carry_exprs.items())
        ).alias("_carried")
        # Safe to broadcast: there are at most two summary rows per boundary, and the sample size caps the boundaries.
        return (
            df.select("*", key)
            .join(broadcast(summary_df.select(key, carry_over)), "_key", "left")
            .drop("_key")
        )


def _choose_slice_boundaries(sort_keys_df: DataFrame) -> list[Row]:
    """Pick evenly spaced boundaries from a sorted sample, skipping groups too small to need splitting."""
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(sort_keys_df)
    sample = sorted(
        sample_distinct_rows(sort_keys_df, num_slices * _SAMPLE_ROWS_PER_SLICE)
    )
    candidate_indices = range(
        _SAMPLE_ROWS_PER_SLICE, len(sample), _SAMPLE_ROWS_PER_SLICE
    )
    return [
        sample[index]
        for index in candidate_indices
        if sample[index].group_hash == sample[index - 1].group_hash
    ]


def _assign_slices(keyed_df: DataFrame, bounds: list[Row]) -> DataFrame:
    """Set `_slice` to the number of sorted `bounds` at or before each row's `_place`.

    Uses a binary search in generated code. Each step embeds only the boundaries it can compare against,
    so each boundary appears in the query plan once.
    """
    schema = ArrayType(keyed_df.schema["_place"].dataType)
    slice_id = col("_slice")
    sliced_df = keyed_df.withColumn("_slice", lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        stride = 2**power
        bounds_json = json.dumps(
            [row.asDict(recursive=True) for row in bounds[stride - 1 :: 2 * stride]],
            default=str,
        )
        go_right = get(
            from_json(lit(bounds_json), schema), shiftright(slice_id, power + 1)
        ) <= col("_place")
        sliced_df = sliced_df.withColumn(
            "_slice", when(go_right, slice_id + stride).otherwise(slice_id)
        )
    # The optimiser traces join keys back through projections, which would triple this expression's size at
    # each search step. It does not trace through generators, so explode acts as an optimisation barrier.
    return sliced_df.withColumn("_slice", explode(array(slice_id)))
