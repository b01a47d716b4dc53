"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

Each line that occurs more than once gets an id. Unique lines cannot be part of a repeat, so they split
the documents into segments of ids; identical segments are indexed once. Suffixes that start with the same
sufficiently long run are adjacent in the suffix array and form a longest-common-prefix (LCP) interval.
The earliest suffix in an interval is the original. Each of the others is a duplicate up to the length of
its longest match with any earlier suffix.

Only DataFrame functions are used. Texts are shuffled once, to join them with the runs to remove, and no
window partition or array is larger than one document.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    flatten,
    greatest,
    inline,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.functions.columns import any_of
from tillbook.llm.documents import (
    DOCUMENT_KEY,
    select_valid_documents,
    select_document_columns,
    pack_row,
    unpack_with_outputs,
)
from tillbook.llm.suffix_array import SuffixArray, suffix_key
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.ordering import add_running_sums_and_lags
from tillbook.plans.staging import Stage, stage, temporary_stages

_WHITESPACE = " \t\v\f\r"
_DIGEST_COLUMNS = ("high", "low")


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from `text`.

    Adds `n_lines` (before removal), `n_removed_lines` and `n_runs`. Blank lines are removed only
    inside a run, and retained lines are not modified.

    Every row is returned. Full duplicates end up with empty text; rows with null or empty text or a
    null id are unchanged. Rows with the same id and text count as one document and get the same
    result. Different texts with the same id are separate documents, ordered by hash.
    """
    repeated_runs = find_repeated_runs(documents, min_lines, min_chars)
    runs_by_document = repeated_runs.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("new_from", "end")).alias("runs")
    )
    with_runs = (
        select_document_columns(documents, pack_row())
        .drop("text")
        .join(runs_by_document, DOCUMENT_KEY, "left")
    )
    # The generator is an optimiser barrier: it stops a downstream filter from recomputing the text.
    deduplicated = with_runs.select(
        "row", inline(array(_remove_runs(col("row.text").cast("string"), col("runs"))))
    )
    return unpack_with_outputs(
        deduplicated, {name: col(name) for name in deduplicated.columns[1:]}
    )


def find_repeated_runs(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Return maximal duplicate runs as (doc_id, variant, start, end, new_from, source_doc_id, source_start).

    A duplicate is a run of at least `min_lines` lines and `min_chars` characters that also occurs in a
    document with a smaller `doc_id` or earlier in the same one. Its source is the first occurrence of
    the whole run.

    The character threshold preserves short lines that repeat by chance. Chance repeats are less likely
    the more documents share a line, so its length is weighted by max(1, document frequency - 1). With
    the defaults, a single 20-character line is therefore a duplicate if it appears in four documents.

    Lines are trimmed before comparison and blank lines are skipped; `start` and `end` are zero-based
    indices into the non-blank lines. Runs are never nested. Where two overlap, the lines before
    `new_from` also belong to the previous run.
    """
    with temporary_stages(documents.sparkSession) as stage_temp:
        segments = stage_temp(
            _group_consecutive_lines(
                _find_repeated_lines(
                    select_valid_documents(documents), min_chars, stage_temp
                )
            )
        )
        first_occurrences = segments.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("place").alias("first")
        )
        segments_with_first = stage_temp(
            skew_safe_join(
                segments, first_occurrences, _DIGEST_COLUMNS, spread="place"
            ).drop(*_DIGEST_COLUMNS)
        )
        lines_to_index = segments_with_first.filter("place = first").select(
            "place.sequence", inline("lines")
        )
        matches = _find_longest_matches(
            SuffixArray(
                _add_min_run_length(lines_to_index, min_lines, min_chars),
                stage_temp,
                enough="opening",
            ),
            stage_temp,
        )
        return stage(
            _drop_nested_runs(_copies(segments_with_first, stage_temp(matches)))
        )


def _remove_runs(text: Column, runs: Column) -> Column:
    """Remove `runs` from `text` and return a struct (text, n_lines, n_removed_lines, n_runs).

    `runs` is null when there is nothing to remove.
    """

    def get_retained_lines(lines: Column) -> Column:
        def get_removed_indices(line_indices: Column) -> Column:
            return flatten(
                transform(
                    runs,
                    lambda run: sequence(
                        line_indices[run.new_from], line_indices[run.end - 1]
                    ),
                )
            )

        indices = sequence(lit(0), size(lines) - 1)
        non_blank_indices = F.filter(
            indices, lambda index: _ltrim_line(lines[index]) != ""
        )
        return transform(
            array_except(
                indices, _evaluate_once(non_blank_indices, get_removed_indices)
            ),
            lambda index: lines[index],
        )

    def build_result(lines: Column) -> Column:
        return _evaluate_once(
            when(runs.isNull(), lines).otherwise(get_retained_lines(lines)),
            lambda retained_lines: struct(
                array_join(retained_lines, "\n").alias("text"),
                when(text != "", size(lines))
                .otherwise(0)
                .cast("long")
                .alias("n_lines"),
                zeroifnull(size(lines) - size(retained_lines))
                .cast("long")
                .alias("n_removed_lines"),
                zeroifnull(array_size(runs)).cast("long").alias("n_runs"),
            ),
        )

    return _evaluate_once(split(text, "\n"), build_result)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    A plain column could be inlined into a lambda and recomputed for every array element.
    """
    return transform(array(value), func)[0]


def _ltrim_line(line: Column) -> Column:
    return ltrim(line, lit(_WHITESPACE))


def _trim_line(line: Column) -> Column:
    # rtrim scans the whole line, so apply it only to lines with trailing whitespace.
    has_trailing_whitespace = any_of(
        line.endswith(character) for character in _WHITESPACE
    )
    return _ltrim_line(
        when(has_trailing_whitespace, rtrim(line, lit(_WHITESPACE))).otherwise(line)
    )


def _compute_digest(column: str) -> list[Column]:
    return [
        xxhash64(lit(digest_column), column).alias(digest_column)
        for digest_column in _DIGEST_COLUMNS
    ]


def _find_repeated_lines(
    texts: DataFrame, min_chars: int, stage_temp: Stage
) -> DataFrame:
    """Return lines that occur more than once as (sequence, position, symbol, chars), compared by 128-bit hash.

    `chars` is the weighted length counted towards `min_chars`. Document frequency matters only for
    lines shorter than that threshold.
    """
    non_blank_lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    exploded = texts.select(
        *DOCUMENT_KEY, posexplode(non_blank_lines).alias("position", "line")
    )
    lines = stage_temp(
        exploded.select(
            *DOCUMENT_KEY,
            "position",
            F.length("line").alias("chars"),
            *_compute_digest("line")
        )
    )
    n_later_documents = (count_distinct(*DOCUMENT_KEY) - 1).alias("later")
    short_line_weights = (
        lines.filter(col("chars") < min_chars)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(n_later_documents)
        .filter("later > 1")
    )
    digests = (
        lines.groupBy(*_DIGEST_COLUMNS)
        .count()
        .filter("count > 1")
        .select(*_DIGEST_COLUMNS)
        .join(short_line_weights, list(_DIGEST_COLUMNS), "left")
    )
    # The order of the ids is irrelevant, but sorting keeps them deterministic if a partition is recomputed.
    line_ids = digests.sortWithinPartitions(*_DIGEST_COLUMNS).withColumn(
        "symbol", monotonically_increasing_id()
    )
    repeated_lines = skew_safe_join(
        lines, stage_temp(line_ids), _DIGEST_COLUMNS, spread="doc_id"
    )
    weighted_chars = (col("chars") * coalesce("later", lit(1))).alias("chars")
    return repeated_lines.select(
        struct(*DOCUMENT_KEY).alias("sequence"), "position", "symbol", weighted_chars
    )


def _group_consecutive_lines(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into segments, each with its `lines`, digest and end location (`place`)."""
    segment_id = col("position") - dense_rank().over(
        Window.partitionBy("sequence").orderBy("position")
    )
    sorted_lines = sort_array(collect_set(struct("position", "symbol", "chars"))).alias(
        "lines"
    )
    end_location = struct(
        "sequence", (array_max("lines.position") + 1).alias("end")
    ).alias("place")
    segments = (
        lines.withColumn("stretch", segment_id)
        .groupBy("sequence", "stretch")
        .agg(sorted_lines)
    )
    return segments.select(end_location, "lines", *_compute_digest("lines.symbol"))


def _add_min_run_length(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Add `opening`, the minimum run length from each line that meets both thresholds (null if too few lines follow)."""
    document_window = Window.partitionBy("sequence")
    with_offsets = lines.withColumn(
        "offset",
        F.sum("chars").over(document_window.orderBy("position")) - col("chars"),
    )
    lookahead_window = document_window.orderBy("offset").rangeBetween(
        0, max(min_chars - 1, 0)
    )
    min_run_length = when(
        F.sum("chars").over(lookahead_window) >= min_chars,
        greatest(count("*").over(lookahead_window), lit(min_lines)),
    )
    return with_offsets.select(
        "sequence", "position", "symbol", min_run_length.alias("opening")
    )


def _find_longest_matches(suffix_array: SuffixArray, stage_temp: Stage) -> DataFrame:
    """Return the longest match (`source`, `lcp`) for each sufficiently long suffix. Originals match themselves."""
    is_interval_start = when(col("lcp") >= col("opening"), 0).otherwise(1)
    with_intervals = add_running_sums_and_lags(
        suffix_array.rows.filter("opening <= length"),
        ["rank"],
        sums={"interval": is_interval_start},
    )
    suffixes = stage_temp(with_intervals.drop("rank", "opening", "lcp"))
    earliest_suffixes = suffixes.groupBy("interval").agg(
        F.min(suffix_key()).alias("other")
    )
    source = struct("other.sequence", "other.position")
    suffix_pairs = (
        skew_safe_join(suffixes, earliest_suffixes, "interval", spread="sequence")
        .drop("interval")
        .withColumn("source", source)
    )
    return suffix_array.longest_matches(suffix_array.with_common_prefix(suffix_pairs))


def _copies(segments: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop self-matches and add a full-length match for each segment that duplicates an earlier one (`first`)."""
    location = struct("sequence", "position")
    length = col("length")
    suffix_sources = matches.select(
        struct("sequence", (col("position") + length).alias("end")).alias("first"),
        "length",
        when(col("lcp") == length, col("source")).otherwise(location).alias("source"),
    )
    duplicate_segments = segments.filter("place != first").select(
        "place", "first", size("lines").alias("length")
    )
    segment_matches = duplicate_segments.join(
        suffix_sources, ["first", "length"]
    ).select(
        "place.sequence",
        (col("place.end") - length).alias("position"),
        length.alias("lcp"),
        "source",
    )
    return segment_matches.union(
        matches.filter(location != col("source")).select(segment_matches.columns)
    )


def _drop_nested_runs(duplicates: DataFrame) -> DataFrame:
    """Convert duplicate matches to runs and drop any run contained in another."""
    runs = duplicates.select(
        "sequence.*",
        col("position").alias("start"),
        (col("position") + col("lcp")).alias("end"),
        col("source.sequence.doc_id").alias("source_doc_id"),
        col("source.position").alias("source_start"),
    )
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "covered", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        .filter(col("end") > col("covered"))
        .withColumn("new_from", greatest("start", col("covered") - 1))
        .select(
            *DOCUMENT_KEY, "start", "end", "new_from", "source_doc_id", "source_start"
        )
    )
