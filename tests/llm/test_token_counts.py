import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    table,
    add_conflicting_columns,
    generate_words,
)
from tests.support import get_query_plan, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.token_counts import MergeTable, count_tokens
from tillbook.llm.vocabularies import get_tokenizer_path


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.COUNTING_TOKENIZER)


def get_reference_counts(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_sample_document_counts_match_reference_tokenizer(spark, medium_shop, path):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            queries.read_table(spark, medium_shop, "documents"), "doc_id", "text"
        )
    )
    counts_df = queries.token_counts(spark, medium_shop)
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(
            doc_ids, texts, get_reference_counts(path, texts)
        )
    ]
    assert "Exchange" not in get_query_plan(counts_df)


def test_edge_case_and_long_text_counts_match_reference_tokenizer(spark, path):
    fragments = [*" \n\t'sa1.é \u0085   　’", "  ", "'ll", "<|endoftext|>"]
    random_texts = [
        "".join(
            fragments[int(word[1:])]
            for word in generate_words(seed, 12, len(fragments))
        )
        for seed in range(3000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a" * 200_000,
        " " * 50_000,
        " ".join(generate_words(0, 50_000)),
    ]
    counts_df = count_tokens(table(spark, list(enumerate(texts))), path)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(get_reference_counts(path, texts))
    )


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark, path
):
    documents_df = add_conflicting_columns(
        table(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    )
    counts_df = count_tokens(documents_df, path)
    assert counts_df.columns == documents_df.columns
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
    assert collect_sorted_rows(count_tokens(table(spark, []), path)) == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(table(spark, []), get_tokenizer_path(queries.PACKING_TOKENIZER))


@given(
    st.text("ab", max_size=30),
    st.permutations(["a a", "a b", "b a", "aa b", "ab ab", "b aa", "aa aa"]),
)
def test_heap_based_bpe_matches_naive_lowest_rank_merging(piece, merges):
    symbols = list(piece)
    while applicable_merges := set(merges) & set(
        pairs := list(map(" ".join, zip(symbols, symbols[1:])))
    ):
        index = pairs.index(min(applicable_merges, key=merges.index))
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    assert MergeTable(pair.split() for pair in merges).count(piece) == len(symbols)
