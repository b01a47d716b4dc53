"""Tiling of pairwise comparisons within a cell, so task size stays bounded regardless of cell size.

Members are rows of (cell, id, weight). A cell whose total weight exceeds the task capacity is hash-partitioned
into parts. Each pair of parts, including self-pairs, maps to exactly one tile, so no comparison is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.plans.joins import skew_safe_join
from tillbook.plans.staging import Stage

TILE_KEY = ["cell", "low_part", "high_part"]


def assign_parts(
    members: DataFrame, capacity: int, is_resolved: Column | None = None
) -> DataFrame:
    """Add each member's `part` and its cell's number of `parts`, limiting a part's weight to roughly `capacity`.

    When a cell must be split, members matching `is_resolved` get separate parts, numbered after its `open_parts`.
    """
    is_resolved = lit(False) if is_resolved is None else is_resolved

    def count_parts(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, least("weight", lit(capacity))).otherwise(0))
            / capacity
        )

    needs_split = count_parts(lit(True)) > 1
    part_counts = members.groupBy("cell").agg(
        when(needs_split, count_parts(~is_resolved)).otherwise(1).alias("open_parts"),
        when(needs_split, count_parts(~is_resolved) + count_parts(is_resolved))
        .otherwise(1)
        .alias("parts"),
    )
    member_hash = xxhash64("cell", "id")
    parts = col("parts")
    open_parts = col("open_parts")
    in_resolved_part = is_resolved & (parts > open_parts)
    part = when(
        in_resolved_part, open_parts + pmod(member_hash, parts - open_parts)
    ).otherwise(pmod(member_hash, open_parts))
    return skew_safe_join(members, part_counts, "cell", spread="id").withColumn(
        "part", part
    )


def replicate_to_tiles(members: DataFrame, capacity: int, stage_fn: Stage) -> DataFrame:
    """Assign each member a `part` and replicate it to every tile containing that part.

    Members with the same `label` need no comparison, so tiles holding only a cell's most frequent label are
    skipped. For a cell dominated by one duplicate cluster, the tile count grows linearly, not quadratically.
    """
    label_counts = members.groupBy("cell", "label").count()
    top_labels = label_counts.groupBy("cell").agg(
        max_by("label", struct("count", "label")).alias("commonest")
    )
    with_top_label = stage_fn(skew_safe_join(members, top_labels, "cell", spread="id"))
    partitioned = assign_parts(
        with_top_label, capacity, col("label") == col("commonest")
    ).filter("open_parts > 0")
    tile_count = when(col("part") < col("open_parts"), col("parts")).otherwise(
        col("open_parts")
    )
    return (
        partitioned.withColumn("partner", explode(sequence(lit(0), tile_count - 1)))
        .withColumns(
            {
                "low_part": least("part", "partner"),
                "high_part": greatest("part", "partner"),
            }
        )
        .drop("partner", "parts", "open_parts", "commonest")
    )
