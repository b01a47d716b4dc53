"""Documents as token ids, cut into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillbook.llm.documents import select_document_columns
from tillbook.llm.vocabularies import (
    WordCache,
    cache_per_worker,
    read_tokenizer_definition,
)
from tillbook.llm.words import (
    counts_to_offsets,
    dictionary_encode_words,
    slice_batches,
    iter_text_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTES_PER_SLICE = 8 * 2**20
_WORDS_PER_CALL = 1024
_PIECES_PER_BATCH = 1024
_SEPARATOR = "\x01"
_TRAILING_PUNCTUATION_PATTERN = r"([a-z])([!#$%&*,.:;?]+)$"
_PROBE_TEXT = " It's  ONE,\ttwo.\n\nThree?! 45 6\r\n(seven)\v-\feight; a#$%&*: "


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """One row (doc_id, piece, start, length, token_ids) per piece of each document.

    A document is the ids of its whole `text` followed by `end_id`. Only one that is longer than
    `max_length` is cut, into full pieces and a rest. `start` counts the document's ids before the
    piece, and `token_ids` holds little-endian unsigned 32-bit numbers.

    A null or empty text gives the end id alone. Each row is a document of its own, even if its
    `doc_id` is null or repeated.
    """
    encoder = cache_per_worker(
        documents.sparkSession, read_tokenizer_definition(tokenizer_path), _Encoder
    )
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "piece": pa.int32(),
            "start": pa.int64(),
            "length": pa.int64(),
            "token_ids": pa.binary(),
        }
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = []
        for batch in slice_batches(batches, _BYTES_PER_SLICE):
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoder().encode(batch["text"])
            ):
                ids = np.append(text_ids, end_id).astype(TOKEN_ID_DTYPE)
                for number, start in enumerate(range(0, len(ids), max_length)):
                    piece = ids[start : start + max_length]
                    pieces.append((doc_id, number, start, len(piece), piece.tobytes()))
                if len(pieces) >= _PIECES_PER_BATCH:
                    yield pa.record_batch(list(zip(*pieces)), schema=schema)
                    pieces = []
            pa.default_memory_pool().release_unused()
        if pieces:
            yield pa.record_batch(list(zip(*pieces)), schema=schema)

    texts = select_document_columns(documents).select("doc_id", "text")
    return texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, token_ids binary"
    )


class _Encoder:
    """Encodes word by word if a probe shows that the tokenizer ignores spacing and case and splits off signs."""

    def __init__(self, definition: str):
        # A task has one core, so the tokenizer must not start a thread for each of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(pa.list_(pa.uint32()))
        # Case does decide whether a word holds an added token, and whether a letter and its mark compose.
        added = (
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._delicate = "|".join([r"\pM", *added])
        self._words_suffice = np.array_equal(
            self._ids(_PROBE_TEXT), *self._by_word(pa.array([_PROBE_TEXT]))
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            self._by_word(texts)
            if self._words_suffice
            else (self._ids(text.as_py() or "") for text in texts)
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The tokenizer sees a word once, whatever its case and closing signs."""
        spellings, words, bounds = dictionary_encode_words(texts)
        plain = pc.replace_substring_regex(
            pc.ascii_lower(spellings), _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
        )
        is_delicate = pc.match_substring_regex(
            spellings, self._delicate, ignore_case=True
        )
        vocabulary, parts, part_bounds = dictionary_encode_words(
            pc.if_else(is_delicate, spellings, plain)
        )
        of_parts = self._memo.values_of(vocabulary, self._of_words).take(parts)
        of_spellings = pa.ListArray.from_arrays(
            of_parts.offsets.take(part_bounds), of_parts.values
        )
        for rows in iter_text_slices(texts):
            some = bounds[rows.start : rows.stop + 1]
            of_words = of_spellings.take(words[some[0] : some[-1]])
            yield from np.split(
                of_words.values.to_numpy(),
                of_words.offsets.to_numpy()[some[1:-1] - some[0]],
            )

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        calls = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words) + 1, _WORDS_PER_CALL)
        )
        ids, counts = zip(
            *(
                self._in_a_row(some.to_numpy(zero_copy_only=False).tolist())
                for some in calls
            )
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        )

    def _in_a_row(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `words`, and how many each has.

        One text with a separator after each word encodes far faster than the words do singly. They are
        encoded singly only if the separator's id also turns up in a word.
        """
        separator = self._ids(_SEPARATOR)
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        ends = np.flatnonzero(np.isin(ids, separator))
        if len(separator) == 1 and len(ends) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        singly = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(singly.ids, TOKEN_ID_DTYPE), np.bincount(
            np.array(singly.word_ids, np.int64), minlength=len(words)
        )
