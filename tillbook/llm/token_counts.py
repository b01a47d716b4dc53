"""Token counting for byte-level BPE tokenizers, without materializing token ids.

Each pre-tokenized piece starts as a linked list with one symbol per byte. A heap holds the mergeable
adjacent pairs, and the lowest-ranked pair is popped and merged until none remain. The token count is the
initial symbol count minus the number of merges. This takes O(n log n) even for a megabyte without a space.

The job is a single scan with no shuffle. Each worker caches the token counts of the words it has processed.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.vocabularies import (
    WordCache,
    cache_per_worker,
    read_tokenizer_definition,
)
from tillbook.llm.words import (
    NON_WHITESPACE_MASK,
    sum_by_group,
    compute_byte_mask,
    get_text_bytes,
    iter_text_slices,
)

_BYTES_PER_SLICE = 16 * 2**20
_PIECE_CACHE_SIZE = 2**18

# Fast path: most words are one piece plus optional punctuation, and a regex is cheaper than the pre-tokenizer.
_PLAIN_WORD_PATTERN = r" ([A-Za-z]+)([,.]?)"
_NEVER_MATCH_PATTERN = "(?!)"
# The symbol that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "Ġ"

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTE_MASK = bytes(byte in b"\x80\x81\x9a\xc2" for byte in range(256))


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` using the `tokenizers` file at `tokenizer_path`.

    A special token in the text counts as one token, and no special tokens are added. Null and empty texts
    count as 0. Rows are counted independently, so duplicates are preserved and other columns have no effect.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    _validate_byte_level_bpe(json.loads(definition))
    get_counter = cache_per_worker(documents.sparkSession, definition, _TokenCounter)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, _BYTES_PER_SLICE):
                yield pa.array(get_counter().of_texts(texts[row_slice]))

    return documents.withColumn(
        "n_tokens", count_tokens_udf(col("text").cast("string"))
    )


class MergeTable:
    """Lookup table of BPE merges, built from pairs in rank order."""

    def __init__(self, merges: Iterable[Sequence[str]]):
        self._ranks = defaultdict(dict)
        self._merged = []
        for rank, (left, right) in enumerate(merges):
            self._ranks[left][right] = rank
            self._merged.append(left + right)

    def count(self, piece: str) -> int:
        """Return the number of symbols left in `piece` after all merges. On equal rank, the leftmost pair merges first."""
        ranks, size = self._ranks, len(piece)
        # The empty string never merges. It is the sentinel at both ends and the tombstone for merged symbols.
        symbols = [*piece, ""]
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 2))
        heap = [
            rank * size + left
            for left in range(size - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        merge_count = 0
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merge_count += 1
            merged = symbols[left] = self._merged[rank]
            symbols[right] = ""
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := ranks[symbols[prev_index]].get(merged)) is not None:
                heappush(heap, rank * size + prev_index)
            if (rank := ranks[merged].get(symbols[next_index])) is not None:
                heappush(heap, rank * size + left)
        return size - merge_count


class _TokenCounter:
    def __init__(self, text: str):
        definition = json.loads(text)
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        )
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._of_piece = lru_cache(_PIECE_CACHE_SIZE)(MergeTable(merges).count)
        self._between_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or _NEVER_MATCH_PATTERN
        ).split
        disable_fast_path = any(
            re.fullmatch(r"[A-Za-z]*[,.]?", token) for token in special_tokens
        )
        self._plain_word = re.compile(
            _NEVER_MATCH_PATTERN if disable_fast_path else _PLAIN_WORD_PATTERN
        ).fullmatch
        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._memo = WordCache(pa.int32())

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        words, offsets = _split_before_whitespace(texts)
        encoded = words.dictionary_encode()
        counts = (
            self._memo.values_of(encoded.dictionary, self._of_words)
            .to_numpy()
            .astype(np.int64)
        )
        return sum_by_group(counts[encoded.indices.to_numpy()], offsets)

    def _of_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._of_word, words.to_numpy(zero_copy_only=False)), pa.int32()
        )

    def _of_word(self, word: str) -> int:
        if plain_match := self._plain_word(word):
            return self._of_piece(_SPACE_SYMBOL + plain_match[1]) + len(plain_match[2])
        parts = self._between_specials(word)
        count = len(parts) - 1
        for part in parts:
            for piece, _ in self._pieces(part):
                count += self._of_piece(piece)
        return count


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins, a boundary no piece crosses. Return the words and each text's word offsets."""
    data, text_offsets = get_text_bytes(texts)
    is_non_whitespace = compute_byte_mask(data, NON_WHITESPACE_MASK)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & ~is_non_whitespace[1:]
    is_boundary[2:] &= ~compute_byte_mask(data[:-1], _UNICODE_SPACE_BYTE_MASK)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_offsets)


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\s", token["content"]) for token in definition["added_tokens"]),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Tokens can be counted only for plain byte-level BPE tokenizers."
        )
