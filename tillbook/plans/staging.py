"""Materialise intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillbook.session import is_local
from tillbook.sources.folders import Folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir`. It is removed when the application ends."""
    folder = Folder(spark, _get_checkpoint_root(spark)) / f"tillbook-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder.path


def stage(df: DataFrame) -> DataFrame:
    """Materialise `df` as a Parquet table in a scratch folder and return a DataFrame that reads it.

    Like `checkpoint()`, this truncates the lineage. It also enables column pruning for downstream
    reads and gives Spark accurate size statistics for choosing a join strategy.
    """
    return _written(df, f"{create_scratch_folder(df.sparkSession)}/rows")


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage `df` and return it with the row count observed during the write."""
    return stage_and_observe(df, count("*"))


def stage_and_observe(
    df: DataFrame, metric: Column, stage_fn: Stage = stage
) -> tuple[DataFrame, Any]:
    """Return `stage_fn(df)` and the value of the aggregate `metric`, observed without an extra job."""
    observation = Observation()
    staged_df = stage_fn(df.observe(observation, metric.alias("value")))
    return staged_df, observation.get["value"]


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `stage` whose tables are deleted when the block exits.

    Within the block, Spark also cleans up each step's shuffle files as soon as its table is written, so
    a multi-step job only needs enough disk for its largest step. Any result read after the block exits
    must be materialised with `stage` inside it.
    """
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Folder(spark, _get_checkpoint_root(spark)).temporary_child() as folder:
            yield lambda df: _written(df, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, original_setting)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()
