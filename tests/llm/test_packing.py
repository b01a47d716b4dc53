import math
import random
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.packing import OpenBins, assemble_sequences, pack_best_fit
from tillbook.llm.token_pieces import tokenize_into_pieces
from tillbook.llm.vocabularies import get_tokenizer_path

PIECES_SCHEMA = "doc_id long, piece int, length long"


def get_reference_pieces(tokenizer_name, documents, piece_size):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), piece_size):
            piece = ids[start : start + piece_size]
            yield doc_id, start // piece_size, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def check_contiguous_and_get_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_sample_documents_pack_into_near_minimum_sequence_count(spark, medium_shop):
    documents = collect_sorted_rows(
        queries.read_table(spark, medium_shop, "documents"), "doc_id", "text"
    )
    packed_df = queries.best_fit_packing(spark, medium_shop)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (*piece, zlib.crc32(ids))
        for *piece, ids in get_reference_pieces(
            queries.PACKING_TOKENIZER, documents, 4096
        )
    ]
    sequence_lengths = check_contiguous_and_get_lengths(packed_df)
    assert max(sequence_lengths) <= 4096
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_packing_round_trips_edge_case_and_long_texts(spark, name):
    tokenizer_edge_cases = ["a\x01 \x01 b", "<|ENDOFTEXT|>. WE'RE! A\u030a. J\u030c"]
    documents = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *tokenizer_edge_cases,
                "a " * 63,
                "a " * 64,
                generate_text(1, 20_000),
            ]
        )
    )
    documents += [documents[3], (None, "no id")]
    packed_df = pack_best_fit(
        tokenize_into_pieces(
            add_conflicting_columns(table(spark, documents)),
            get_tokenizer_path(name),
            64,
            1,
        ),
        64,
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    unpacked = [
        (*piece, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *piece, length, sequence_id, offset in collect_sorted_rows(
            packed_df.drop("token_ids")
        )
    ]
    assert sorted(unpacked, key=str) == sorted(
        get_reference_pieces(name, documents, 64), key=str
    )


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    pieces_df = table(
        spark,
        [(doc_id, 0, rng.randint(1, 90)) for doc_id in range(6000)],
        PIECES_SCHEMA,
    )
    packed_df = pack_best_fit(pieces_df, 128, open_bins=200, pieces_per_shard=2000)
    sequence_lengths = check_contiguous_and_get_lengths(packed_df)
    assert max(sequence_lengths) <= 128
    assert sum(sequence_lengths) / (128 * len(sequence_lengths)) > 0.99
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_best_fit(
            pieces_df.repartition(7), 128, open_bins=200, pieces_per_shard=2000
        )
    )


def test_handles_invalid_lengths_conflicting_columns_and_empty_input(spark):
    pieces_df = add_conflicting_columns(
        table(
            spark,
            [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 5), (5, None, 5)],
            PIECES_SCHEMA,
        )
    )
    packed_df = pack_best_fit(pieces_df, 10)
    assert packed_df.columns == pieces_df.columns
    assert collect_sorted_rows(packed_df, "doc_id", "offset") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 0),
        (5, 5),
    ]
    assert collect_sorted_rows(queries.build_packing_plan(table(spark, []))) == []


def test_fullest_bin_is_closed_first():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (6, 8, 7, 2, 4, 10, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
        (3, 0),
        (2, 9),
    ]


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_lookup_matches_linear_search_of_open_bins(lengths, limit):
    bins, bin_loads = OpenBins(20, limit), []
    for length in lengths:
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        if best_load + length < 20:
            bin_loads = [*sorted(bin_loads)[: limit - 1], best_load + length]
        assert bins.place(length)[1] == best_load
