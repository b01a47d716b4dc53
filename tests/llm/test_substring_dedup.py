import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
    generate_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from tillbook.llm import queries, substring_dedup
from tillbook.llm.substring_dedup import remove_repeated_substrings, find_repeated_spans
from tillbook.llm.words import WORD_PATTERN, window_hashes


def split(text):
    return re.findall(WORD_PATTERN, text or "")


def brute_force_substring_dedup(documents, window):
    seen = set()
    for doc_id, text in sorted(documents):
        words = split(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        yield doc_id, len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(spark, texts, window):
    documents = list(enumerate(texts))
    deduplicated_rows = collect_sorted_rows(
        remove_repeated_substrings(table(spark, documents), window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert [(*counts, split(text)) for *counts, text in deduplicated_rows] == list(
        brute_force_substring_dedup(documents, window)
    )


def test_query_matches_reference_sql(spark, small_shop):
    assert_matches_sql(
        queries.substring_dedup(spark, small_shop),
        small_shop,
        queries.SUBSTRING_DEDUP_SQL,
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (13, 2)])
def test_matches_brute_force_on_graphs_with_branches_and_cycles(
    spark, without_broadcasts, window, vocabulary
):
    overlapping_texts = [
        " ".join(generate_words(seed, 20 + seed, vocabulary)) for seed in range(80)
    ]
    long_doc_words = generate_words("long", 60_000)
    shared_suffix = generate_text("common", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *("la " * count for count in (12, 13, 40, 14)),
        " ".join(long_doc_words),
        "\n".join([*long_doc_words[:30_000], "edit", *long_doc_words[30_001:]]),
        *(f"{generate_text(seed, 5)} {shared_suffix}" for seed in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, window)


def test_repeated_span_splits_where_another_document_diverges(spark):
    passage = generate_words(1, 100)
    documents = [
        (1, " ".join(passage)),
        (2, " ".join(["own", *passage])),
        (3, " ".join(passage[:40])),
    ]
    spans_df = find_repeated_spans(table(spark, documents), window=13)
    assert collect_sorted_rows(spans_df, "doc_id", "start", "end", "source_doc_id") == [
        (2, 1, 41, 1),
        (2, 29, 101, 1),
        (3, 0, 40, 1),
    ]


def test_edge_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def one_bit_hashes(hashes, size):
        return window_hashes(hashes, size) & np.uint64(1)

    monkeypatch.setattr(substring_dedup, "window_hashes", one_bit_hashes)
    assert_matches_brute_force(
        spark, [generate_text(seed % 15, 4) for seed in range(20)], window=4
    )


def test_handles_whitespace_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "a b c d"),
        (2, " x\ta  b\nc y\n\nz "),
        (2, "q a b"),
    ]
    rows += [(None, "a b c"), (3, None)]
    deduplicated_df = remove_repeated_substrings(
        add_conflicting_columns(table(spark, rows)), window=3
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_words", "n_removed", "spans"
    ) == [
        (1, "a b c", 3, 0, "extra"),
        (1, "a b c", 3, 0, "extra"),
        (1, "a b c d", 4, 0, "extra"),
        (2, " x\ty\n\nz ", 6, 3, "extra"),
        (2, "q a b", 3, 0, "extra"),
        (3, None, 0, 0, "extra"),
        (None, "a b c", 3, 0, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_substrings(table(spark, []))) == []
