"""Remove substrings that occur in an earlier document, using de Bruijn graph compaction.

Every window of k words is an edge from its first k - 1 words to its last k - 1. The steps are:

1. Prefilter. Identical windows have the same minimizer, the minimum hash of their shorter n-grams. Only
   windows whose minimizer occurs in multiple documents can repeat, and one row represents several windows.
2. Count the remaining edges and keep those that occur in multiple documents.
3. Compact. A self-join merges an edge with its successor where the graph does not branch, i.e. the successor
   always follows it and occurs nowhere else. The unmatched ends delimit the nonbranching paths.
4. Locate. A text that enters such a path traverses all of it, so the positions of the two endpoints
   give the path's occurrences in a single join, regardless of its length.
5. Verify. The words at those positions are compared by SHA-256. Edges are only 64-bit hashes, which
   do collide among trillions of windows, so text is never removed on an edge match alone.

All groupings use partial aggregation, joins on passages shared by many documents are salted, and
collected arrays only hold positions from a single document.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zip_with,
)

from tillbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    select_valid_documents,
    select_document_columns,
    pack_row,
    unpack_with_outputs,
)
from tillbook.llm.words import (
    WORD_PATTERN,
    Words,
    counts_to_offsets,
    sum_by_group,
    slice_batches,
    iter_text_slices,
    window_hashes,
)
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.staging import stage, temporary_stages

_PASSAGE = [*DOCUMENT_KEY, "start"]


def remove_repeated_substrings(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the
    original input. Each word is removed with its trailing whitespace; the rest of the text is
    preserved. Adds `n_words` (before removal) and `n_removed`.

    Null, empty and short texts and rows with a null id are left unchanged and never used as a source.
    Every row is returned. Rows that share an id are not deduplicated against each other, and each is
    processed using its own text.
    """
    spans = (
        find_repeated_spans(documents, window)
        .groupBy(*DOCUMENT_KEY)
        .agg(_collect_spans())
    )
    with_spans = (
        select_document_columns(documents, pack_row())
        .drop("text")
        .join(spans, DOCUMENT_KEY, "left")
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_in_batches, "text string, n_words long, n_removed long"
    )
    deduplicated = with_spans.withColumn(
        "cut", remove_spans_udf(col("row.text").cast("string"), "spans")
    )
    return unpack_with_outputs(
        deduplicated,
        {name: col("cut")[name] for name in ("text", "n_words", "n_removed")},
    )


def find_repeated_spans(documents: DataFrame, window: int = 13) -> DataFrame:
    """Return verified duplicates of nonbranching paths as (doc_id, variant, start, end, source_doc_id).

    The words in the zero-based range [`start`, `end`) first occur in `source_doc_id`. Spans may overlap.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = documents.sparkSession
    texts = select_valid_documents(documents)
    with temporary_stages(spark) as stage_temp:
        with temporary_stages(spark) as stage_prefilter:
            candidate_spans = stage_prefilter(
                _find_candidate_spans(
                    stage_prefilter(_compute_minimizers(texts, window)), window
                )
            )
            passages = stage_temp(
                _extract_spans(
                    texts.withColumn("start", lit(0)).join(
                        candidate_spans, DOCUMENT_KEY
                    )
                )
            )
        occurrences = _build_edge_occurrences(passages, window)
        paths = _find_path_occurrences(
            occurrences,
            stage_temp(
                _find_path_endpoints(stage_temp(_find_repeated_edges(occurrences)))
            ),
            window,
        )
        path_texts = _extract_spans(passages.join(paths, _PASSAGE))
        spans = stage_temp(
            path_texts.select(
                *_PASSAGE, "end", unhex(sha2("text", 256)).alias("digest")
            )
        )
        sources = spans.groupBy("digest").agg(F.min("doc_id").alias("source_doc_id"))
        return stage(
            skew_safe_join(spans, sources, "digest", spread="doc_id")
            .filter("source_doc_id < doc_id")
            .drop("digest")
        )


def _compute_minimizers(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per run of consecutive windows sharing a minimizer, with its `position` and length (`windows`)."""
    ngram_size = max(1, window // 2)

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            text_indices, positions, first_word_indices = words.windows(window)
            ngram_hashes = window_hashes(words.hashes(), ngram_size).view(np.int64)
            minimizers = reduce(
                np.minimum,
                (
                    np.roll(ngram_hashes, -shift)
                    for shift in range(window - ngram_size + 1)
                ),
            )[first_word_indices]
            run_starts = np.flatnonzero(
                (positions == 0) | (minimizers != np.roll(minimizers, 1))
            )
            run_columns = [
                positions[run_starts],
                np.diff(run_starts, append=len(minimizers)).astype(np.int32),
                minimizers[run_starts],
            ]
            key_columns = (
                batch.select(DOCUMENT_KEY).take(text_indices[run_starts]).columns
            )
            yield pa.record_batch(
                key_columns + run_columns,
                [*DOCUMENT_KEY, "position", "windows", "minimizer"],
            )

    return texts.mapInArrow(
        extract_minimizers,
        f"{DOCUMENT_KEY_SCHEMA}, position int, windows int, minimizer long",
    )


def _find_candidate_spans(minimizers: DataFrame, window: int) -> DataFrame:
    """Return each document's word `spans` in which every window's minimizer also occurs in another document."""
    shared_minimizers = (
        minimizers.groupBy("minimizer")
        .agg(_in_multiple_documents())
        .filter("shared")
        .select("minimizer")
    )
    runs = skew_safe_join(
        minimizers, shared_minimizers, "minimizer", "left_semi", spread="doc_id"
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("position")
    run_end = col("position") + col("windows")
    return (
        runs.withColumn(
            "detached", col("position") > lag(run_end).over(document_window)
        )
        .withColumn("stretch", count_if("detached").over(document_window))
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            F.min("position").alias("start"), (F.max(run_end) + window - 1).alias("end")
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(_collect_spans())
    )


def _extract_spans(passages: DataFrame) -> DataFrame:
    """Explode `spans` into one row per span, with its space-joined words and its word offsets in the document."""
    with_words = passages.withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    start = col("span.start")
    end = col("span.end")
    return with_words.select(*_PASSAGE, "words", explode("spans").alias("span")).select(
        *DOCUMENT_KEY,
        (col("start") + start).alias("start"),
        (col("start") + end).alias("end"),
        array_join(F.slice("words", start + 1, end - start), " ").alias("text"),
    )


def _build_edge_occurrences(passages: DataFrame, window: int) -> DataFrame:
    """Return the `edge` hash and its `successor` for each window.

    The last edge of a passage has no successor, so its bitwise complement is used as a sentinel.
    """

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            text_indices, positions, first_word_indices = words.windows(window)
            edges = window_hashes(words.hashes(), window).view(np.int64)[
                first_word_indices
            ]
            successors = np.where(
                np.roll(positions, -1) == 0, ~edges, np.roll(edges, -1)
            )
            key_columns = batch.select(_PASSAGE).take(text_indices).columns
            yield pa.record_batch(
                [*key_columns, positions, edges, successors],
                [*_PASSAGE, "position", "edge", "successor"],
            )

    return passages.mapInArrow(
        extract_edges,
        f"{DOCUMENT_KEY_SCHEMA}, start int, position int, edge long, successor long",
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return edges that occur in multiple documents, with their occurrence count (`copies`).

    If an edge has several successors, `successor` is set to the edge's bitwise complement as a sentinel.
    """
    unique_successor = when(
        F.min("successor") == F.max("successor"), F.min("successor")
    )
    edges = occurrences.groupBy("edge").agg(
        count("*").alias("copies"),
        unique_successor.otherwise(bitwise_not("edge")).alias("successor"),
        _in_multiple_documents(),
    )
    return edges.filter("shared").drop("shared")


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the first (`opens`) and last edge of each maximal nonbranching path; a single edge can be both."""
    incoming = edges.select(
        col("successor").alias("joint"), "copies", col("edge").alias("before")
    )
    outgoing = edges.select(
        col("edge").alias("joint"), "copies", lit(True).alias("goes_on")
    )
    unmatched = incoming.join(outgoing, ["joint", "copies"], "full").filter(
        "before IS NULL OR goes_on IS NULL"
    )
    return unmatched.select(
        coalesce("before", "joint").alias("edge"), col("before").isNull().alias("opens")
    )


def _find_path_occurrences(
    occurrences: DataFrame, endpoints: DataFrame, window: int
) -> DataFrame:
    """Return each passage's `spans` that match a path. First and last edges alternate, so they pair up in order."""
    endpoint_occurrences = skew_safe_join(
        occurrences.drop("successor"), endpoints, "edge", spread="doc_id"
    )
    first_positions = sort_array(collect_set(when(col("opens"), col("position"))))
    last_positions = sort_array(collect_set(when(~col("opens"), col("position"))))
    spans = zip_with(
        first_positions,
        last_positions,
        lambda first, last: struct(first.alias("start"), (last + window).alias("end")),
    )
    return endpoint_occurrences.groupBy(*_PASSAGE).agg(spans.alias("spans"))


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for row_slice in iter_text_slices(texts):
            yield _remove_spans(texts[row_slice], spans[row_slice])


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    first_word_indices = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            first_word_indices + positions.to_numpy(), minlength=len(words.starts) + 1
        )
        for positions in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    # Split the bytes into segments: each text's leading whitespace, then each word with its trailing whitespace.
    segment_sizes = np.diff(np.insert(words.starts, words.bounds, words.byte_bounds))
    keep_mask = np.insert(~is_removed, words.bounds[:-1], True)
    output_offsets = counts_to_offsets(segment_sizes * keep_mask)[
        words.bounds + np.arange(len(words.bounds))
    ]
    output_texts = pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(output_offsets.astype(np.int32)),
        pa.py_buffer(words.data[np.repeat(keep_mask, segment_sizes)]),
        texts.is_valid().buffers()[1],
    )
    counts = [words.counts, sum_by_group(is_removed.astype(np.int64), words.bounds)]
    return pa.StructArray.from_arrays(
        [output_texts, *counts], ["text", "n_words", "n_removed"]
    )


def _in_multiple_documents():
    return (F.min("doc_id") < F.max("doc_id")).alias("shared")


def _collect_spans():
    return collect_list(struct("start", "end")).alias("spans")
