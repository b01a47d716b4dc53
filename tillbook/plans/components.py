"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the neighbour with the lowest hash. The graph shrinks by a
constant fraction per iteration regardless of its topology, so a chain of a million edges takes about
twenty iterations over progressively less data, whereas label propagation would take a million.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tillbook.plans.joins import skew_safe_join
from tillbook.plans.staging import stage, stage_and_count


def connected_components(
    input_edges: DataFrame,
    final_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Return (node, component) labels for an undirected (node, neighbour) edge list.

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded. If
    `final_solver` is given, it labels the contracted graph once at most `max_solver_edges` edges remain.
    """
    edges, num_edges = stage_and_count(_canonicalise_edges(input_edges))
    mappings = []
    while num_edges:
        if final_solver and num_edges <= max_solver_edges:
            mappings.append(stage(final_solver(edges)))
            break
        mappings.append(stage(_choose_merge_targets(edges, seed=len(mappings))))
        edges, num_edges = stage_and_count(
            _canonicalise_edges(_relabel_edges(edges, mappings[-1]))
        )
    if not mappings:
        return edges.toDF("node", "component")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.toDF("component", "merged_into")
        joined = skew_safe_join(
            mapping, parent_labels, "component", "left", spread="node"
        )
        labels = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put the lower node first in each edge, and deduplicate."""
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = explode(array("node", "neighbour"))
    candidates = edges.select("*", endpoints.alias("option")).select(
        endpoints.alias("node"), "option"
    )
    return candidates.groupBy("node").agg(
        min_by("option", xxhash64(lit(seed), "option")).alias("component")
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    partial = skew_safe_join(
        edges, mapping.toDF("node", "new_node"), "node", spread="neighbour"
    )
    mapped = skew_safe_join(
        partial,
        mapping.toDF("neighbour", "new_neighbour"),
        "neighbour",
        spread="node",
        skew_of=edges,
    )
    return mapped.select(
        col("new_node").alias("node"), col("new_neighbour").alias("neighbour")
    )
