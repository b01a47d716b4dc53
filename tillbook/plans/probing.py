"""Size estimates and bounded samples, used only to decide how to partition a DataFrame. They never affect results."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, min_by, pmod, xxhash64

MAX_PROBE_ROWS = 200_000
ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, copies: int = 1) -> int:
    """Estimate the partitions needed for about `ROWS_PER_TASK` rows per task after each row expands to `copies` rows.

    Spark sizes partitions from the shuffled data and cannot account for fan-out after the shuffle.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() * copies // ROWS_PER_TASK + 1,
    )


def get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`. Runs no job."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= get_broadcast_threshold(df)
    )


def sample_distinct_rows(df: DataFrame, size: int) -> list[Row]:
    """Collect a uniform sample of up to `size` distinct rows.

    Rows are hashed into `size` buckets, and the row with the lowest hash in each is kept. This takes a
    single pass with partial aggregation and, unlike `DataFrame.sample`, needs no row count up front.
    """
    hashed_df = df.withColumn("_draw", xxhash64(*df.columns))
    bucket = pmod("_draw", lit(min(size, MAX_PROBE_ROWS))).alias("_slot")
    agg_exprs = [min_by(name, "_draw").alias(name) for name in df.columns]
    return hashed_df.groupBy(bucket).agg(*agg_exprs).drop("_slot").collect()
