"""Audit the integrity of WARC file replicas using Merkle trees.

Each file has one tree per replica and one for the manifest. A leaf hashes a record's byte range and the
digest of its stored bytes, and a final leaf covers any trailing bytes. An internal node hashes its
children in order. A file is intact if all of its roots match. Otherwise the audit descends level by
level, following only the mismatched branches.

Each stored byte is read once, in stripes. Only digests are shuffled, in groups no larger than the fan-out.
"""

import hashlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    greatest,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from tillbook.llm.warc import repartition_by_stripe, read_byte_ranges
from tillbook.plans.staging import Stage, stage, temporary_stages

MANIFEST = "manifest"

_NODE_KEY = ["file", "node"]


def audit_replicas(
    manifest: DataFrame, replicas: Mapping[str, str], fan_out: int = 16
) -> DataFrame:
    """Find the byte ranges where `replicas`, a mapping of name to directory, differ from `manifest`.

    Returns (replica, file, record, offset, length, page_id, problem, intact_in). `problem` is `altered`,
    `truncated`, `missing` (the file does not exist) or `appended` (bytes follow the last record).
    `intact_in` lists the replicas from which the range can be restored. Inserted bytes shift all later
    ranges in the file, so those are reported as altered too.

    Only files listed in the manifest are checked, so an empty manifest returns no rows. Manifest rows with
    a null file, record, offset or length are ignored, and rows for the same record are deduplicated.
    A null digest never matches.
    """
    if fan_out < 2 or MANIFEST in replicas:
        raise ValueError(
            f"The fan-out must be at least 2, and no replica may be called {MANIFEST}."
        )
    with temporary_stages(manifest.sparkSession) as stage_temp:
        expected = stage_temp(_get_expected_ranges(manifest))
        manifest_leaves = expected.select(
            lit(MANIFEST).alias("replica"), *_NODE_KEY, "offset", "length", "sha256"
        )
        leaves = manifest_leaves.unionByName(_read_replica_ranges(expected, replicas))
        leaf_digest = sha2(
            concat_ws(":", lit("leaf"), "offset", "length", "sha256"), 256
        )
        levels = build_merkle_levels(
            leaves.withColumn("digest", leaf_digest).drop("offset", "sha256"),
            fan_out,
            stage_temp,
        )
        return stage(
            _classify_mismatches(
                find_mismatched_leaves(levels, fan_out, stage_temp), expected
            )
        )


def build_merkle_levels(
    leaves: DataFrame, fan_out: int, stage_fn: Stage = stage
) -> list[DataFrame]:
    """Build Merkle trees over `leaves` (replica, file, node, digest) as one DataFrame per level, roots last."""
    levels = [stage_fn(leaves)]
    max_node = levels[0].agg(F.max("node")).first()[0] or 0
    child_digests = sort_array(collect_list(struct("node", "digest"))).digest
    digest = sha2(concat_ws(":", lit("node"), child_digests), 256).alias("digest")
    while max_node > 0:
        parents = (
            levels[-1].groupBy("replica", "file", _parent_node(fan_out)).agg(digest)
        )
        levels.append(stage_fn(parents.withColumnRenamed("parent", "node")))
        max_node //= fan_out
    return levels


def find_mismatched_leaves(
    levels: list[DataFrame], fan_out: int, stage_fn: Stage = stage
) -> DataFrame:
    """Traverse the trees from the roots and return every replica's version of each mismatched leaf."""
    frontier = levels[-1]
    for level in reversed(levels[:-1]):
        parents = stage_fn(_find_mismatched_nodes(frontier)).withColumnRenamed(
            "node", "parent"
        )
        frontier = (
            level.select("*", _parent_node(fan_out))
            .join(parents, ["file", "parent"], "left_semi")
            .drop("parent")
        )
    return levels[0].join(
        stage_fn(_find_mismatched_nodes(frontier)), _NODE_KEY, "left_semi"
    )


def _parent_node(fan_out: int) -> Column:
    return expr(f"node div {fan_out}").alias("parent")


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    return (
        nodes.groupBy(*_NODE_KEY)
        .agg((F.min("digest") != F.max("digest")).alias("differ"))
        .filter("differ")
        .select(_NODE_KEY)
    )


def _get_expected_ranges(manifest: DataFrame) -> DataFrame:
    """Return the manifest's record ranges plus an empty sentinel range at the end of each file."""
    valid_rows = manifest.dropna(subset=["file", "record", "offset", "length"])
    entry = F.max(struct("offset", "length", "sha256", "page_id")).alias("entry")
    records = (
        valid_rows.groupBy("file", col("record").alias("node"))
        .agg(entry)
        .select(*_NODE_KEY, "entry.*")
    )
    sentinels = records.groupBy("file").agg(
        (F.max("node") + 1).alias("node"),
        F.max(col("offset") + col("length")).alias("offset"),
        lit(0).alias("length"),
        lit(hashlib.sha256().hexdigest()).alias("sha256"),
    )
    return records.unionByName(sentinels, allowMissingColumns=True)


def _read_replica_ranges(expected: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Return the actual length and digest of each expected range in each replica.

    The sentinel range's length covers all trailing bytes. The length is null if the file is missing.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, directory in replicas.items():
                lengths, digests = [], []
                for expected_range, (data, file_size) in zip(
                    batch.to_pylist(), read_byte_ranges(batch, directory)
                ):
                    available = (
                        None
                        if file_size is None
                        else max(file_size - expected_range["offset"], 0)
                    )
                    lengths.append(
                        available
                        and min(available, expected_range["length"] or available)
                    )
                    digests.append(hashlib.sha256(data).hexdigest())
                actual = {
                    "replica": [replica] * len(batch),
                    "length": pa.array(lengths, "int64"),
                    "sha256": digests,
                }
                yield pa.record_batch(
                    {name: batch[name] for name in (*_NODE_KEY, "offset")} | actual
                )

    ranges = repartition_by_stripe(
        expected.select(
            "file", *(col(name).cast("long") for name in ("node", "offset", "length"))
        )
    )
    return ranges.mapInArrow(
        read_batches,
        "file string, node long, offset long, replica string, length long, sha256 string",
    )


def _classify_mismatches(
    mismatched_leaves: DataFrame, expected: DataFrame
) -> DataFrame:
    leaf_window = Window.partitionBy(*_NODE_KEY)
    is_manifest = col("replica") == MANIFEST
    actual_length = col("found")
    expected_length = col("length")
    problem = (
        when(expected_length == 0, when(actual_length > 0, "appended"))
        .when(actual_length.isNull(), "missing")
        .when(actual_length < expected_length, "truncated")
        .otherwise("altered")
    )
    return (
        mismatched_leaves.withColumnRenamed("length", "found")
        .withColumn(
            "intact",
            col("digest") == F.max(when(is_manifest, col("digest"))).over(leaf_window),
        )
        .withColumn(
            "intact_in",
            collect_list(when(col("intact") & ~is_manifest, col("replica"))).over(
                leaf_window
            ),
        )
        .join(expected, _NODE_KEY)
        .filter(~col("intact") & problem.isNotNull())
        .select(
            "replica",
            "file",
            col("node").alias("record"),
            "offset",
            greatest(expected_length, actual_length).alias("length"),
            "page_id",
            problem.alias("problem"),
            sort_array("intact_in").alias("intact_in"),
        )
    )
