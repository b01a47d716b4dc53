import math

import numpy as np
import pytest

from tests.llm.support import (
    compute_expected_components,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.embedding_dedup import find_embedding_duplicates

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Randomly rotate each unit vector so that its cosine similarity to the original equals `cosine`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    components = compute_expected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(neighbors.sum()), components[vec_id], components[vec_id] == vec_id)
        for vec_id, neighbors in enumerate(adjacency)
    ]


def run_embedding_dedup(spark, vectors, **options):
    return collect_sorted_rows(
        find_embedding_duplicates(
            table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA),
            **options
        )
    )


def test_sample_vectors_match_brute_force(spark, medium_shop):
    _, vectors = zip(
        *collect_sorted_rows(
            queries.read_table(spark, medium_shop, "embeddings"), "vec_id", "embedding"
        )
    )
    assert collect_sorted_rows(
        queries.embedding_near_dedup(spark, medium_shop)
    ) == brute_force_duplicates(np.array(vectors))


@pytest.mark.parametrize("width", [64, 384])
def test_high_recall_and_no_false_positives_near_threshold(spark, width):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(2000, width)))
    above_threshold = rotate_vectors(originals[:1500], 0.95 + 1e-9, rng)
    below_threshold = rotate_vectors(originals[1500:], 0.95 - 1e-9, rng)
    vectors = np.vstack([originals, above_threshold, below_threshold])
    degrees = np.array(run_embedding_dedup(spark, vectors))[:, 1]
    expected_degrees = np.array(brute_force_duplicates(vectors))[:, 1]
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.99 * expected_degrees.sum()


def test_tiling_dense_cluster_does_not_drop_or_duplicate_edges(
    spark, without_broadcasts
):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(600, 32)))
    duplicates = np.repeat(originals[:1], 150, axis=0)
    chain = [originals[1:2]]
    for _ in range(10):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    near_duplicates = [
        rotate_vectors(duplicates, cosine, rng) for cosine in (0.9999, 0.99, 0.975)
    ]
    vectors = np.vstack(
        [originals, duplicates, 3 * duplicates[:5], *near_duplicates, *chain[1:]]
    )
    assert run_embedding_dedup(
        spark, vectors, part_values=60 * 32
    ) == brute_force_duplicates(vectors)


def test_handles_edge_case_vectors_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (4, [1.0, 1.0, 0.0]),
        (5, [0.0, 0.0, 2.0]),
        (6, [0.0, 0.0, 3.0]),
        (7, [-1.0, -1.0]),
    ]
    rows += enumerate(invalid_vectors, 8)
    assert collect_sorted_rows(
        find_embedding_duplicates(
            add_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
        )
    ) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(7, 8 + len(invalid_vectors))),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            find_embedding_duplicates(table(spark, [], EMBEDDINGS_SCHEMA))
        )
        == []
    )
