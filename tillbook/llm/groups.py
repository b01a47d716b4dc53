"""Group exact duplicates and find the connected components formed by links between the groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillbook.plans.components import connected_components
from tillbook.plans.joins import skew_safe_join

LINKS_PER_TASK = 250_000


def group_exact_duplicates(members: DataFrame, *aggregations: Column) -> DataFrame:
    """Group `members` (id, digest) by digest, returning the minimum `id`, the number of `copies` and `aggregations`."""
    return (
        members.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies"), *aggregations)
    )


def assign_components(
    members: DataFrame, groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Join `members` to their exact-duplicate `groups` and add a `component_id` based on `links` between group ids.

    A member with a null digest belongs to no group and forms its own component.
    """
    component_fallback = {"component_id": coalesce("component_id", "id")}
    labelled = groups.join(find_connected_components(links), "id", "left").withColumns(
        component_fallback
    )
    return skew_safe_join(
        members, labelled.drop("id"), "digest", "left", spread="id"
    ).withColumns(component_fallback)


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (id, component_id) for each node in `links` (id, linked_id), labelled with the smallest reachable id.

    The graph is contracted with joins until at most `links_per_task` links remain, then resolved with union-find.
    """
    edges = links.select("id", "linked_id").toDF("node", "neighbour")
    labels = connected_components(edges, _run_union_find, links_per_task)
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return skew_safe_join(labels, component_ids, "component", spread="node").select(
        col("node").alias("id"), "component_id"
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of `left[i]` and `right[i]` for all i and return each element's root (its set's minimum)."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _run_union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = union_sets(np.arange(len(nodes)), *indices.reshape(endpoints.shape))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    return edges.coalesce(1).mapInArrow(label_components, "node long, component long")
