"""Near-duplicate embeddings, by spherical k-means cells and blocked cosine products within them.

Equal vectors are first folded into one. Each distinct vector then goes to its few nearest cells, so
that two close vectors nearly always share one, and a pair counts only in the first cell that it
shares. A crowded cell is cut into tiles. A tile returns one row per linked vector, never its pairs.

The vectors within half the linking angle of a centroid form its core. By the triangle inequality they
all link with each other, so a huge group of near copies is counted instead of compared.

There are a few cells per square root of the vectors, which balances assigning against comparing.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    exists,
    explode,
    forall,
    lit,
    mode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.groups import group_exact_duplicates, union_sets, assign_components
from tillbook.llm.tiles import TILE_KEY, replicate_to_tiles
from tillbook.llm.words import enumerate_groups
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.probing import get_shuffle_partitions
from tillbook.plans.staging import Stage, stage, temporary_stages

_CELLS_PER_SQRT_N = 3
_SAMPLE_PER_CELL = 16
_ITERATIONS = 8
_PRODUCTS_PER_BLOCK = 2**20
# Centroids are unit vectors only to single precision.
_ROUNDING_MARGIN = 1e-5


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    probes: int = 6,
    sample_values: int = 2**24,
    part_values: int = 2**19,
) -> DataFrame:
    """Link the vectors (vec_id, embedding) found to have a cosine of at least `threshold` in double precision.

    Returns one row per `vec_id`: `n_links` to other vectors, `component_id`, the smallest id reachable by
    links, and `kept`, which is true for that one. No link is false. One is missed if the two vectors share
    none of their `probes` nearest cells. The centroids are fitted on at most `sample_values` numbers, and
    a task holds about twice `part_values` numbers at a time.

    A vector that is null, empty or zero or has a null or non-finite component links with nothing, and
    vectors of different lengths do not link. Rows without an id are left out. Of rows that share an id,
    one stands for all, chosen by hash.
    """
    vector = col("embedding").cast("array<double>")
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        _hash_vector(vector).alias("digest"),
        "embedding",
    )
    rows = rows.dropna(subset="id")
    with temporary_stages(embeddings.sparkSession) as hold:
        members = hold(rows.groupBy("id").agg(F.max("digest").alias("digest")))
        vectors = rows.dropna(subset="digest").drop("id").dropDuplicates(["digest"])
        classes = hold(group_exact_duplicates(members).join(vectors, "digest"))
        centroids = _deduplicate_centroids(
            _fit_centroids(classes, sample_values), threshold
        )
        placed = hold(
            _assign_cells(classes.drop("digest"), centroids, probes, threshold)
        )
        links = hold(
            _build_core_links(placed).union(
                _find_pairwise_links(placed, threshold, part_values, hold)
            )
        )
        linked = links.groupBy("id").agg(F.sum("linked_copies").alias("linked_copies"))
        grouped = assign_components(
            members, classes.drop("embedding").join(linked, "id", "left"), links
        )
        return stage(
            grouped.select(
                col("id").alias("vec_id"),
                (zeroifnull(col("copies") - 1) + zeroifnull("linked_copies")).alias(
                    "n_links"
                ),
                "component_id",
                (col("id") == col("component_id")).alias("kept"),
            )
        )


def spherical_k_means(points: np.ndarray, cells: int) -> np.ndarray:
    """Unit centroids for unit `points`, starting from the first of them. A cell that empties keeps its centroid."""
    centroids = points[:cells]
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalize_rows(sums), centroids
        )
    return centroids


def _hash_vector(vector: Column) -> Column:
    """128 bits for a vector that has a direction, else null. NaN compares as the greatest number."""
    usable = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    return when(
        usable, concat_ws(":", *(F.hex(xxhash64(lit(seed), vector)) for seed in (1, 2)))
    )


def _fit_centroids(classes: DataFrame, sample_values: int) -> np.ndarray:
    """Centroids of the commonest vector length."""
    count, width = classes.agg(
        F.count("*"), mode(F.size("embedding"), deterministic=True)
    ).first()
    if not count:
        return np.ones((1, 1), np.float32)
    cells = math.ceil(_CELLS_PER_SQRT_N * count**0.5)
    size = max(1, min(_SAMPLE_PER_CELL * cells, sample_values // width))
    drawn = (
        classes.filter(F.size("embedding") == width)
        .select("digest")
        .orderBy("digest")
        .limit(size)
    )
    sample = (
        classes.join(broadcast(drawn), "digest")
        .select("digest", "embedding")
        .toArrow()
        .sort_by("digest")
    )
    return spherical_k_means(
        _normalize_embeddings(sample["embedding"].combine_chunks(), width).astype(
            np.float32
        ),
        cells,
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Without centroids that link with one kept before. They would scatter a group of near copies over many cells."""
    kept = centroids[:0]
    for block in _split_into_blocks(centroids, len(centroids)):
        fresh = block[(block @ kept.T < threshold).all(axis=1)]
        stays = np.ones(len(fresh), bool)
        for index, cosines in enumerate(fresh @ fresh.T):
            stays[index] = (cosines[:index][stays[:index]] < threshold).all()
        kept = np.concatenate([kept, fresh[stays]])
    return kept


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, probes: int, threshold: float
) -> DataFrame:
    """Add each vector's nearest `cells`, and its `core` if it is in one. Each vector length has cells of its own."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)
    core_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    @arrow_udf("cells array<long>, core long")
    def place(embeddings: pa.Array) -> pa.Array:
        (count, width), lengths = (
            shared.value.shape,
            embeddings.value_lengths().to_numpy().astype(np.int64),
        )
        points = _normalize_embeddings(embeddings, width)
        nearest = _find_nearest_centroids(
            points.astype(np.float32), shared.value, min(probes, count)
        )
        in_core = (lengths == width) & (
            np.einsum("ij,ij->i", points, shared.value[nearest[:, 0]]) >= core_cosine
        )
        numbers = nearest + count * lengths[:, None]
        cells = pa.ListArray.from_arrays(
            np.arange(len(numbers) + 1) * numbers.shape[1], numbers.ravel()
        )
        return pa.StructArray.from_arrays(
            [cells, pa.array(numbers[:, 0], mask=~in_core)], ["cells", "core"]
        )

    return vectors.withColumn("place", place("embedding")).select(
        *vectors.columns, "place.*"
    )


def _build_core_links(placed: DataFrame) -> DataFrame:
    members = placed.dropna(subset="core").select("id", "core", "copies")
    cores = members.groupBy("core").agg(
        F.min("id").alias("linked_id"), F.sum("copies").alias("in_core")
    )
    others = (col("in_core") - col("copies")).alias("linked_copies")
    return skew_safe_join(members, cores, "core", spread="id").select(
        "id", "linked_id", others
    )


def _find_pairwise_links(
    placed: DataFrame, threshold: float, part_values: int, hold: Stage
) -> DataFrame:
    """Per tile and vector: how many `linked_copies` it has there outside its core, and a `linked_id` it can reach."""

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        cell, low_part, high_part = (value.as_py() for value in key)
        ids, copies, parts = (
            tile[name].to_numpy() for name in ("id", "copies", "part")
        )
        cores = tile["core"].fill_null(-1).to_numpy()
        embeddings = tile["embedding"].combine_chunks()
        cells = (
            tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        sides = np.flatnonzero(parts == low_part), np.flatnonzero(parts == high_part)

        linked_copies = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in _find_similar_pairs(
            _resize_and_scale(embeddings, len(embeddings[0])), *sides, threshold
        ):
            counts_here = (left < right) | (low_part != high_part)
            counts_here &= (cores[left] < 0) | (cores[left] != cores[right])
            for probed in cells[left].T:
                counts_here &= (probed >= cell) | (probed[:, None] != cells[right]).all(
                    axis=1
                )
            left = left[counts_here]
            right = right[counts_here]
            np.add.at(linked_copies, left, copies[right])
            np.add.at(linked_copies, right, copies[left])
            roots = union_sets(roots, left, right)
        return pa.table(
            {"id": ids, "linked_id": ids[roots], "linked_copies": linked_copies}
        ).filter(linked_copies > 0)

    label = struct("core", when(col("core").isNull(), col("id")).alias("id")).alias(
        "label"
    )
    members = placed.select(
        "id", label, explode("cells").alias("cell"), F.size("embedding").alias("weight")
    )
    loaded = (
        replicate_to_tiles(hold(members), part_values, hold)
        .select(*TILE_KEY, "part", "id")
        .join(placed, "id")
    )
    # A tile is far more work than its bytes suggest, so its partitions are not left to be merged by size.
    tiles = loaded.repartition(get_shuffle_partitions(placed), *TILE_KEY).groupBy(
        *TILE_KEY
    )
    return tiles.applyInArrow(compare, "id long, linked_id long, linked_copies long")


def _find_similar_pairs(
    vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of one of `rows` and one of `columns` whose cosine reaches `threshold`, a block of rows at a time."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    others = vectors[columns].T
    for block in _split_into_blocks(rows, len(columns)):
        cosines = (
            vectors[block]
            @ others
            / np.sqrt(np.outer(squares[block], squares[columns]))
        )
        left, right = np.nonzero(cosines >= threshold)
        yield block[left], columns[right]


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """The `count` nearest centroids of each point, the nearest first."""
    found = []
    for block in _split_into_blocks(points, len(centroids)):
        cosines = block @ centroids.T
        nearest = np.empty((len(block), count), np.int64)
        for place in range(count):
            nearest[:, place] = cosines.argmax(axis=1)
            cosines[np.arange(len(block)), nearest[:, place]] = -np.inf
        found.append(nearest)
    return np.concatenate(found)


def _split_into_blocks(rows: np.ndarray, products_per_row: int) -> list[np.ndarray]:
    return np.array_split(rows, 1 + len(rows) * products_per_row // _PRODUCTS_PER_BLOCK)


def _normalize_embeddings(embeddings: pa.ListArray, width: int) -> np.ndarray:
    return _normalize_rows(_resize_and_scale(embeddings, width))


def _resize_and_scale(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """The vectors padded or cut to `width`, and scaled by powers of two so that their squares stay in range."""
    row, column = enumerate_groups(embeddings.value_lengths().to_numpy())
    fits = column < width
    matrix = np.zeros((len(embeddings), width))
    matrix[row[fits], column[fits]] = embeddings.flatten().to_numpy()[fits]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)
