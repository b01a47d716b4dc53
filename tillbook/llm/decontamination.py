"""Detect benchmark contamination in training documents, including edited or partly paraphrased copies.

Seeds are the word n-grams of the benchmark items. A single corpus scan finds them using a bounded-size
bitmap filter, which allows false positives but no false negatives. Documents are then joined to items on
the seed. Where two seeds of an item occur close together, the surrounding passage is aligned with the item
using Smith-Waterman, unless it shares too few words with the item to match (e.g. only a common phrase).

The benchmark is only used in joins and never collected, so it can be arbitrarily large.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    min_by,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from tillbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    select_valid_documents,
    pack_row,
    unpack_with_outputs,
)
from tillbook.llm.words import Words, counts_to_offsets, slice_batches, window_hashes
from tillbook.plans.joins import skew_safe_join, prefilter_by_keys
from tillbook.plans.staging import stage, temporary_stages

# Alignment scores per word.
MATCH, MISMATCH, GAP = 2, -1, -1

_BITS_PER_SEED = 1024
_MAX_BITMAP_BITS = 2**28
_REMEMBERED_PASSAGES = 256
_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Add contamination columns to each document, passing `options` to `find_benchmark_matches`.

    Adds `contaminated`, `n_items` (the number of matched items), and the best match's `item_id`, `score`,
    `start_word` and `end_word`, which are null for clean documents. Ties go to the smaller item id.
    Rows with the same id get the same result, and rows with a null id are treated as clean.
    """
    match = struct("item_id", "score", "start_word", "end_word")
    match_summary = (
        find_benchmark_matches(documents, benchmark, **options)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            min_by(match, struct(-col("score"), "item_id")).alias("best"),
        )
    )
    joined = documents.select("doc_id", pack_row()).join(
        match_summary, "doc_id", "left"
    )
    outputs = {
        "contaminated": col("n_items").isNotNull(),
        "n_items": coalesce("n_items", lit(0)),
    }
    best_match_columns = {
        name: col("best")[name]
        for name in ("item_id", "score", "start_word", "end_word")
    }
    return unpack_with_outputs(joined, outputs | best_match_columns)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    enough_words: int = 25,
    seed_words: int = 3,
) -> DataFrame:
    """Return the best match per document and item as (doc_id, item_id, score, start_word, end_word).

    `documents` has columns (doc_id, text) and `benchmark` has (item_id, text). Words are lowercased runs
    of letters and digits. The alignment score is normalized so that a verbatim copy scores 1; 0.5 means
    half of the item, or all of it with every third word replaced. A match must reach `min_score` or score
    at least as much as `enough_words` verbatim words, so excerpts of long items are also detected.

    A copy is aligned if it has two intact seeds, or one if the item is at most two seeds long. Frequent
    seeds are not dropped, so a document's matches do not depend on how many others contain the same passage.

    Rows in either table with a null or fewer than `seed_words` words never match. Rows that share an id
    are treated as one and get their best match, with ties going to the earliest position.
    """
    texts = select_valid_documents(documents)
    with temporary_stages(documents.sparkSession) as stage_temp:
        items = stage_temp(_hash_benchmark_items(benchmark, seed_words))
        seeds = items.select(
            "item",
            F.size("words").alias("size"),
            posexplode("seeds").alias("place", "seed"),
        )
        hits = stage_temp(_find_seed_hits(texts, _build_seed_bitmap(seeds), seed_words))
        passages = stage_temp(
            _find_candidate_passages(
                skew_safe_join(hits, stage_temp(seeds), "seed", spread="doc_id"),
                seed_words,
            )
        )
        candidates = (
            skew_safe_join(passages, items.drop("seeds"), "item", spread="doc_id")
            .groupBy(*DOCUMENT_KEY)
            .agg(
                collect_list(struct("item_id", "start", "end", "words")).alias(
                    "passages"
                )
            )
        )
        aligned = _align_passages(
            prefilter_by_keys(texts, passages, "doc_id").join(candidates, DOCUMENT_KEY),
            min_score,
            enough_words,
        )
        span = "start_word", "end_word"
        best_match = min_by(struct("score", *span), struct(-col("score"), *span))
        return stage(
            aligned.groupBy("doc_id", "item_id")
            .agg(best_match.alias("best"))
            .select("doc_id", "item_id", "best.*")
        )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end positions in the item and the passage."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # The gap penalty is linear, so a cumulative maximum handles all gaps along the row in one pass.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score, assuming every item word present in the passage matches."""
    passage_words = set(passage.tolist())
    word_scores = (
        MATCH if word in passage_words else max(MISMATCH, GAP) for word in item.tolist()
    )
    return max(
        accumulate(word_scores, lambda acc, score: max(acc + score, 0), initial=0)
    )


def _normalize_words(texts: pa.Array) -> Words:
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]+", " ")
    return Words.of(pc.utf8_lower(cleaned_texts), _WORD_BYTES)


def _hash_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Hash the `words` and `seeds` of each distinct benchmark item, keyed by `item`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            hashes, (text_index, _, first_word) = words.hashes(), words.windows(
                seed_words
            )
            seeds = window_hashes(hashes, seed_words)[first_word]
            list_columns = [
                pa.ListArray.from_arrays(words.bounds, hashes.view(np.int64)),
                pa.ListArray.from_arrays(
                    counts_to_offsets(np.bincount(text_index, minlength=len(batch))),
                    seeds.view(np.int64),
                ),
            ]
            yield pa.record_batch(
                [batch["item"], batch["item_id"], *list_columns],
                ["item", "item_id", "words", "seeds"],
            )

    items = (
        benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
        .dropna()
        .distinct()
    )
    keyed_items = items.withColumn("item", xxhash64("item_id", "text"))
    return keyed_items.mapInArrow(
        hash_batches, "item long, item_id long, words array<long>, seeds array<long>"
    )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the low bits of each seed, packed into 64-bit words (at most 32 MB)."""
    num_bits = min(_MAX_BITMAP_BITS, _BITS_PER_SEED << seeds.count().bit_length())
    slots = seeds.select(col("seed").bitwiseAND(num_bits - 1).alias("slot"))
    nonzero_words = (
        slots.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap


def _find_seed_hits(texts: DataFrame, bitmap: np.ndarray, seed_words: int) -> DataFrame:
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            text_index, position, first_word = words.windows(seed_words)
            ngrams = window_hashes(words.hashes(), seed_words).view(np.int64)[
                first_word
            ]
            slots = ngrams & (64 * len(broadcast_bitmap.value) - 1)
            hits = np.flatnonzero(
                (broadcast_bitmap.value[slots >> 6] >> (slots & 63)) & 1
            )
            key_columns = batch.select(DOCUMENT_KEY).take(text_index[hits]).columns
            yield pa.record_batch(
                [*key_columns, position[hits], ngrams[hits]],
                [*DOCUMENT_KEY, "position", "seed"],
            )

    return texts.mapInArrow(
        scan_batches, f"{DOCUMENT_KEY_SCHEMA}, position int, seed long"
    )


def _find_candidate_passages(hits: DataFrame, seed_words: int) -> DataFrame:
    """Return the word range [start, end) around each chain of hits spaced at most one item length apart.

    A chain needs two or more hits, unless the item is at most two seeds long.
    """
    size = col("size")
    diagonal = col("position") - col("place")
    position_window = Window.partitionBy(*DOCUMENT_KEY, "item").orderBy("position")
    return (
        hits.withColumn(
            "detached", col("position") - lag("position").over(position_window) > size
        )
        .withColumn("chain", count_if("detached").over(position_window))
        .groupBy(*DOCUMENT_KEY, "item", "size", "chain")
        .agg(
            greatest(F.min(diagonal) - size, lit(0)).alias("start"),
            (F.max(diagonal) + 2 * size).alias("end"),
            (F.min("position") < F.max("position")).alias("confirmed"),
        )
        .filter(col("confirmed") | (size <= 2 * seed_words))
        .select(*DOCUMENT_KEY, "item", "start", "end")
    )


def _align_passages(texts: DataFrame, min_score: float, enough_words: int) -> DataFrame:
    """Align each of a text's `passages` with its item. A second, reversed alignment finds the match's start."""
    schema = pa.schema(
        {
            "doc_id": "int64",
            "item_id": "int64",
            "score": "double",
            "start_word": "int64",
            "end_word": "int64",
        }
    )

    def meets_threshold(raw_score: int, item: np.ndarray) -> bool:
        return (
            raw_score / (MATCH * len(item)) >= min_score
            or raw_score >= MATCH * enough_words
        )

    def match_passage(
        item_bytes: bytes, passage_bytes: bytes
    ) -> tuple[float, int, int] | None:
        item = np.frombuffer(item_bytes, np.int64)
        passage = np.frombuffer(passage_bytes, np.int64)
        if not meets_threshold(score_upper_bound(item, passage), item):
            return None
        raw_score, item_end, end = smith_waterman(item, passage)
        if not meets_threshold(raw_score, item):
            return None
        _, _, length = smith_waterman(item[:item_end][::-1], passage[:end][::-1])
        return raw_score / (MATCH * len(item)), end - length, end

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_match = lru_cache(_REMEMBERED_PASSAGES)(match_passage)
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            hashes_by_text = np.split(words.hashes().view(np.int64), words.bounds[1:-1])
            matches = []
            for doc_id, word_hashes, passages in zip(
                batch["doc_id"].to_pylist(), hashes_by_text, batch["passages"]
            ):
                for candidate in passages.as_py():
                    item = np.array(candidate["words"], np.int64)
                    offset = candidate["start"]
                    if match := cached_match(
                        item.tobytes(), word_hashes[offset : candidate["end"]].tobytes()
                    ):
                        score, start, end = match
                        matches.append(
                            (
                                doc_id,
                                candidate["item_id"],
                                score,
                                offset + start,
                                offset + end,
                            )
                        )
            if matches:
                yield pa.record_batch(list(zip(*matches)), schema=schema)

    return texts.mapInArrow(
        align_batches,
        "doc_id long, item_id long, score double, start_word long, end_word long",
    )
