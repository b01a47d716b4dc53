import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    compute_expected_components,
    table,
    add_conflicting_columns,
    generate_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.count_tree import CountTree
from tillbook.llm.jaccard_join import find_jaccard_components


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold_percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]


def brute_force_components(texts, shingle_size, threshold_percent):
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    components = compute_expected_components(
        range(len(texts)), find_similar_pairs(shingle_sets, threshold_percent)
    )
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(words, n_edits, rng):
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = [f"new{rng.randrange(3)}"]
    return " ".join(edited)


def test_query_matches_reference_sql(spark, medium_shop):
    assert_matches_sql(
        queries.ngram_jaccard_join(spark, medium_shop),
        medium_shop,
        queries.NGRAM_JACCARD_JOIN_SQL,
    )


@pytest.mark.parametrize(
    ("size", "percent", "part_shingles"), [(4, 85, 3000), (5, 80, 2**19), (1, 40, 9000)]
)
def test_dense_clusters_near_threshold_match_brute_force(
    spark, without_broadcasts, size, percent, part_shingles
):
    rng = random.Random(size)
    texts = [
        apply_random_edits(generate_words("crowd", 90), rng.randint(1, 3), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(
            generate_words(seed % 30, 10 + seed % 30 * 4), rng.randint(0, 2), rng
        )
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(seed, seed % 12)} {generate_text('footer', 40)}"
        for seed in range(60)
    ]
    texts += [generate_text("copied", 20)] * 100 + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    components = find_jaccard_components(
        table(spark, list(enumerate(texts))), size, percent / 100, part_shingles
    )
    assert collect_sorted_rows(components) == brute_force_components(
        texts, size, percent
    )


def test_handles_exact_threshold_letter_case_and_extreme_text_lengths(spark):
    at_threshold = generate_words(1, 23)
    below_threshold = generate_words(2, 22)
    long_doc = generate_words(3, 100_000)
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:20],
            below_threshold,
            below_threshold[:19],
            long_doc,
            long_doc[9000:],
            long_doc[:50_000],
        )
    ]
    texts += ["One Two", "one\ttwo\n", "two one", "one two one", "École", "école"]
    expected = brute_force_components(texts, 4, 85)
    assert [component for *_, component in expected] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        7,
        9,
        10,
        11,
        12,
    ]
    assert (
        collect_sorted_rows(
            find_jaccard_components(table(spark, list(enumerate(texts))), 4, 0.85)
        )
        == expected
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(1, 50)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (2, None),
        (3, "a"),
        (3, "b"),
        (None, text),
        (-4, None),
    ]
    components = find_jaccard_components(add_conflicting_columns(table(spark, rows)))
    assert collect_sorted_rows(components) == [
        (-4, 0, -4),
        (1, 46, 1),
        (2, 47, 1),
        (3, 1, 3),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(find_jaccard_components(table(spark, []))) == []


def test_count_tree_keeps_all_similar_pairs_and_prunes_most_others():
    rng = random.Random(1)
    originals = [
        [rng.getrandbits(63) - 2**62 for _ in range(rng.randint(1, 300))]
        for _ in range(100)
    ]
    token_sets = [
        {token for token in tokens if rng.random() < 0.92} | {tokens[0]}
        for tokens in originals * 3
    ]
    tree = CountTree(
        np.array([token for tokens in token_sets for token in tokens]),
        np.array(list(map(len, token_sets))),
    )
    candidate_pairs = {
        (candidate_id, probe_id)
        for probe_id, candidate_ids in tree.candidates(
            Fraction(85, 100), np.arange(300)
        )
        for candidate_id in candidate_ids
    }
    assert candidate_pairs >= set(find_similar_pairs(token_sets, 85))
    assert len(candidate_pairs) < 0.01 * 300 * 299 / 2
