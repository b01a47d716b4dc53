import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
    generate_words,
)
from tests.support import collect_sorted_rows
from tillbook.llm import decontamination, queries
from tillbook.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_benchmark_matches,
    flag_contamination,
    smith_waterman,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_alignment_scores_match_full_scoring_matrix(item, passage):
    matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_token in enumerate(item):
        for column, passage_token in enumerate(passage):
            diagonal_score = matrix[row, column] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            matrix[row + 1, column + 1] = max(
                0,
                diagonal_score,
                matrix[row, column + 1] + GAP,
                matrix[row + 1, column] + GAP,
            )
    score, item_end, passage_end = smith_waterman(np.array(item), np.array(passage))
    assert score == matrix.max() == matrix[item_end, passage_end]
    assert score <= decontamination.score_upper_bound(np.array(item), np.array(passage))


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, medium_shop
):
    items = [
        text
        for (text,) in collect_sorted_rows(
            queries.read_table(spark, medium_shop, "benchmark"), "text"
        )
    ]
    documents = collect_sorted_rows(
        queries.read_table(spark, medium_shop, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in documents
    ]
    assert any(flag for _, flag in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_decontamination(spark, medium_shop),
            "doc_id",
            "contaminated",
        )
        == expected
    )


@pytest.mark.parametrize("bitmap_bits", [64, 2**28])
def test_reports_scores_and_offsets_for_edited_copies(spark, monkeypatch, bitmap_bits):
    monkeypatch.setattr(decontamination, "_MAX_BITMAP_BITS", bitmap_bits)
    item = generate_words("item", 40)
    copies = [
        item,
        [f"“{word.upper()}”,\n" for word in item],
        ["other" if index % 4 == 1 else word for index, word in enumerate(item)],
        [*item[:10], *generate_words("aside", 5), *item[10:25], *item[28:]],
        item[20:],
        item[21:],
        item[::-1],
    ]
    documents = [
        (doc_id, " ".join([*generate_words(doc_id, 7), *copy, *generate_words(-1, 9)]))
        for doc_id, copy in enumerate(copies)
    ]
    documents.append((9, " ".join([*generate_words(9, 100_000), *item])))
    assert collect_sorted_rows(
        find_benchmark_matches(
            table(spark, documents),
            table(spark, [(5, " ".join(item))], BENCHMARK_SCHEMA),
        )
    ) == [
        (0, 5, 1, 7, 47),
        (1, 5, 1, 7, 47),
        (2, 5, (60 - 10) / 80, 7, 47),
        (3, 5, (74 - 8) / 80, 7, 49),
        (4, 5, 0.5, 7, 27),
        (9, 5, 1, 100_000, 100_040),
    ]


def test_excerpt_of_long_item_matches_at_minimum_length(spark):
    item = generate_words("long item", 500)
    documents = table(
        spark, [(size, " ".join(item[100 : 100 + size])) for size in (24, 25)]
    )
    assert collect_sorted_rows(
        find_benchmark_matches(
            documents, table(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
        )
    ) == [(25, 1, 0.05, 0, 25)]


@pytest.mark.parametrize("count", [21, 1000])
def test_finds_edited_copies_and_excerpts_regardless_of_document_frequency(
    spark, count
):
    items = [
        generate_words("item", 40),
        generate_words("long item", 500),
        generate_words("reworded item", 40),
    ]
    copies = [
        (
            [
                "other" if index % 4 == 1 else word
                for index, word in enumerate(items[0])
            ],
            (60 - 10) / 80,
        ),
        (items[1][100:200], 0.2),
        # The only two intact seed n-grams are within the first four words, so they overlap.
        (
            [
                "other" if index > 3 and index % 3 == 1 else word
                for index, word in enumerate(items[2])
            ],
            (56 - 12) / 80,
        ),
    ]
    documents, expected = [], []
    for doc_id, (copy, score) in enumerate(copies * count):
        documents.append(
            (doc_id, " ".join([*generate_words(doc_id, doc_id % 2), *copy]))
        )
        expected.append((doc_id, doc_id % 3, score, doc_id % 2, doc_id % 2 + len(copy)))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    assert (
        collect_sorted_rows(find_benchmark_matches(table(spark, documents), benchmark))
        == expected
    )


def test_matches_frequent_item_but_not_boilerplate_phrase(spark, without_broadcasts):
    phrase = "which of the following is true"
    items = [
        (item_id, f"{phrase} {generate_text(-item_id - 1000, 20)}")
        for item_id in range(5)
    ]
    documents = [
        (doc_id, f"{generate_text(doc_id, 10)} {phrase if doc_id % 3 else items[2][1]}")
        for doc_id in range(900)
    ]
    matches = find_benchmark_matches(
        table(spark, documents), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id") == [
        (doc_id, 2) for doc_id in range(0, 900, 3)
    ]


def test_handles_edge_case_texts_nulls_ties_duplicate_rows_and_conflicting_columns(
    spark,
):
    item = generate_text(1, 12)
    items = [(8, item), (7, item), (7, item), (None, generate_text(2, 12)), (3, None)]
    items += [(4, "two words"), (5, "just three words")]
    documents = [
        (1, item),
        (1, item),
        (1, "clean"),
        (2, generate_text(2, 12)),
        (3, "Just three words."),
        (None, item),
    ]
    documents += [(4, text) for text in EDGE_CASE_TEXTS]
    flagged = flag_contamination(
        add_conflicting_columns(table(spark, documents)),
        add_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA)),
    )
    assert collect_sorted_rows(
        flagged, "doc_id", "contaminated", "n_items", "item_id"
    ) == [
        *[(1, True, 2, 7)] * 3,
        (2, False, 0, None),
        (3, True, 1, 5),
        *[(4, False, 0, None)] * len(EDGE_CASE_TEXTS),
        (None, False, 0, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_sorted_rows(
            flag_contamination(
                table(spark, []), table(spark, [(1, "a b c d")], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    unmatched = flag_contamination(
        table(spark, [(1, "a b c d")]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(unmatched, "contaminated") == [(False,)]
