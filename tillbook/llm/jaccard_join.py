"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single R-tree cannot span a cluster, so Spark first assigns the distinct sets to cells such that any
two similar sets share a cell:

- Pruning: a set with too many shingles unique to it cannot be similar to any other. A fixed slice of the
  hash range is enough to rule out most sets. The rest remain candidates.
- Prefix filtering: two similar sets must share a shingle in their prefixes (their rarest shingles). Sets
  that share a prefix shingle go to the cell keyed by their smallest id, so a group of near-duplicates
  occupies only a few cells.

Within each cell, a `CountTree` bounds the overlaps and the remaining pairs are verified on the full sets.
Tasks emit only links that merge two components. An oversized cell is first searched part by part. The
cross-part tiles then skip all pairs within its largest component, so the cost of a large group of
near-duplicates is linear in its size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tillbook.llm.count_tree import CountTree, meets_jaccard_threshold
from tillbook.llm.documents import select_document_columns
from tillbook.llm.groups import (
    find_connected_components,
    group_exact_duplicates,
    assign_components,
)
from tillbook.llm.tiles import TILE_KEY, assign_parts, replicate_to_tiles
from tillbook.llm.words import (
    Words,
    counts_to_offsets,
    slice_batches,
    enumerate_groups,
    window_hashes,
)
from tillbook.plans.joins import skew_safe_join, prefilter_by_keys
from tillbook.plans.probing import get_shuffle_partitions
from tillbook.plans.staging import Stage, stage, temporary_stages

# Fixed per-set weight in a tile, added to the shingle count because search cost also grows with the number of sets.
_BASE_SET_WEIGHT = 128


def find_jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shingles_per_part: int = 2**19,
) -> DataFrame:
    """Link documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id` with `n_shingles` (the size of its set) and `component_id` (the smallest id
    in its connected component). Text is split into words on ASCII whitespace, with A-Z lowercased. A text
    with fewer than `shingle_words` words forms a single shingle. Shingles are compared by 64-bit hash, and
    each task holds about twice `shingles_per_part` of them at a time.

    A text that is null or has no words has an empty set and is never linked. Rows with a null id are
    dropped. Rows that share an id are deduplicated, keeping one chosen by hash.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle at least one word."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = (
        select_document_columns(documents)
        .select(col("doc_id").alias("id"), "text")
        .dropna(subset="id")
    )
    with temporary_stages(documents.sparkSession) as stage_temp:
        sampled_sets = stage_temp(
            _build_shingle_sets(
                texts, shingle_words, share=min(1, 2 * (1 - exact_threshold))
            )
        )
        representative = F.max(struct("digest", "size")).alias("chosen")
        members = stage_temp(
            sampled_sets.groupBy("id").agg(representative).select("id", "chosen.*")
        )
        groups = stage_temp(
            group_exact_duplicates(members, F.max("size").alias("size"))
        )
        candidates = stage_temp(
            _prune_isolated_classes(sampled_sets, groups, exact_threshold)
        )
        full_sets = _build_shingle_sets(
            prefilter_by_keys(texts, candidates, "id").join(
                candidates, "id", "left_semi"
            ),
            shingle_words,
        )
        sets = stage_temp(
            full_sets.join(candidates, ["id", "digest"], "left_semi")
            .distinct()
            .drop("digest")
        )
        links = _find_similarity_links(
            stage_temp(_assign_cells(sets, exact_threshold, stage_temp)),
            sets,
            exact_threshold,
            shingles_per_part,
            stage_temp,
        )
        components = assign_components(members, groups.select("digest", "id"), links)
        return stage(
            components.select(
                col("id").alias("doc_id"),
                col("size").alias("n_shingles"),
                "component_id",
            )
        )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, share: Fraction = Fraction(1)
) -> DataFrame:
    """Return each set's `size`, `digest` (null if empty) and sorted `shingles` in the given `share` of the hash range."""
    max_hash = max(int(share * 2**64) - 1, 0) - 2**63

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = _build_sorted_shingles(
                Words.of(pc.ascii_lower(batch["text"])), shingle_words
            )
            sampled = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
            ]
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "digest": pa.array(digests, pa.binary()),
                    "size": [len(hashes) for hashes in sets],
                    "shingles": pa.ListArray.from_arrays(
                        counts_to_offsets(list(map(len, sampled))),
                        np.concatenate(sampled),
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches, "id long, digest binary, size long, shingles array<long>"
    )


def _build_sorted_shingles(words: Words, shingle_words: int) -> list[np.ndarray]:
    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    text_index, _ = enumerate_groups(words.counts)
    padded = np.zeros(len(text_index) + shingle_words * len(words.counts), np.uint64)
    padded[np.arange(len(text_index)) + shingle_words * text_index] = words.hashes()
    hashes = window_hashes(padded, shingle_words).view(np.int64)
    starts = words.bounds[:-1] + shingle_words * np.arange(len(words.counts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sets = []
    for start, count in zip(starts, counts):
        sorted_hashes = np.sort(hashes[start : start + count])
        is_first = np.ones(count, bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        sets.append(sorted_hashes[is_first])
    return sets


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's `size` shingles that can be missing from a similar set."""
    return expr(
        f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )


def _prune_isolated_classes(
    sampled_sets: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop groups that cannot reach `threshold` because too many of their sampled shingles occur in no other group."""
    distinct_sets = sampled_sets.join(groups, ["id", "digest"], "left_semi")
    by_shingle = distinct_sets.select(
        "id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_counts = (
        by_shingle.agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .filter("id = last")
        .groupBy("id")
        .count()
    )
    return (
        groups.join(unique_counts, "id", "left")
        .filter(zeroifnull("count") <= _max_missing_shingles(threshold))
        .select("id", "digest")
    )


def _assign_cells(sets: DataFrame, threshold: Fraction, stage_temp: Stage) -> DataFrame:
    """Return (cell, id, weight) rows, using prefix filtering so that similar sets share a cell."""
    tokens = sets.select("id", "size", explode("shingles").alias("shingle"))
    shared_tokens = skew_safe_join(
        tokens,
        tokens.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        spread="id",
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))
    sorted_sets = shared_tokens.groupBy("id", "size").agg(rarest_first.alias("shared"))
    # Shingles unique to a set are its rarest, so they fill the start of its prefix but can never match.
    prefix_length = (
        _max_missing_shingles(threshold) + 1 - (col("size") - size("shared"))
    )
    prefix = F.slice("shared.shingle", 1, greatest(prefix_length, lit(0)).cast("int"))
    prefixes = stage_temp(
        sorted_sets.select("id", "size", explode(prefix).alias("shingle"))
    )
    cells = (
        prefixes.groupBy("shingle")
        .agg(F.min("id").alias("cell"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    weight = (col("size") + _BASE_SET_WEIGHT).alias("weight")
    return (
        skew_safe_join(prefixes, cells, "shingle", spread="id")
        .select("cell", "id", weight)
        .distinct()
    )


def _find_similarity_links(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    capacity: int,
    stage_temp: Stage,
) -> DataFrame:
    """Return enough verified links (id, linked_id) to connect every pair of similar sets."""
    partitioned = stage_temp(assign_parts(members, capacity))
    oversized = partitioned.filter("parts > 1")
    # Split oversized cells a second way so that components found in separate parts get connected.
    rehashed = oversized.withColumn(
        "part", col("parts") + pmod(F.hash("cell", "id"), "parts")
    )
    intra_part_links = stage_temp(
        _search_tiles(
            partitioned.union(rehashed), ["cell", "part"], col("id"), sets, threshold
        )
    )
    if oversized.isEmpty():
        return intra_part_links

    with_components = oversized.join(
        find_connected_components(intra_part_links), "id", "left"
    )
    labelled = stage_temp(
        with_components.select(
            *members.columns, coalesce("component_id", "id").alias("label")
        )
    )
    tiled = replicate_to_tiles(labelled, capacity, stage_temp)
    return intra_part_links.union(
        stage_temp(_search_tiles(tiled, TILE_KEY, col("label"), sets, threshold))
    )


def _search_tiles(
    members: DataFrame,
    tile_key: list[str],
    label: Column,
    sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return verified links (id, linked_id) spanning each tile's components. Sets sharing a `label` count as connected."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, sizes, labels = (
            tile[name].to_numpy().copy() for name in ("id", "size", "label")
        )
        tokens = tile["shingles"].combine_chunks().flatten().to_numpy()
        tokens_by_set = np.split(tokens, counts_to_offsets(sizes)[1:-1])
        links = []
        for query, candidates in CountTree(tokens, sizes).candidates(threshold, labels):
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                overlap = len(
                    np.intersect1d(
                        tokens_by_set[query],
                        tokens_by_set[candidate],
                        assume_unique=True,
                    )
                )
                if meets_jaccard_threshold(
                    overlap, sizes[query] + sizes[candidate], threshold
                ):
                    links.append((ids[query], ids[candidate]))
                    labels[labels == labels[query]] = labels[candidate]
                    candidates = candidates[labels[candidates] != labels[query]]
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["id", "linked_id"]
        )

    tile_sets = members.select(*tile_key, "id", label.alias("label")).join(sets, "id")
    # Tiles are compute-heavy for their size, so repartition explicitly to stop AQE from coalescing partitions.
    tiles = tile_sets.repartition(get_shuffle_partitions(sets), *tile_key).groupBy(
        *tile_key
    )
    return tiles.applyInArrow(search_tile, "id long, linked_id long")
