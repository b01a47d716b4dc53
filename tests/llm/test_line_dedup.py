import os
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    table,
    add_conflicting_columns,
    generate_words,
)
from tests.support import get_query_plan, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from tillbook.llm.suffix_array import SuffixArray
from tillbook.plans.staging import stage


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


def brute_force_line_dedup(documents, min_lines, min_chars):
    line_sets = (
        {line.strip(" \t\v\f\r") for line in (text or "").split("\n")}
        for _, text in documents
    )
    doc_frequency = Counter(line for lines in line_sets for line in lines)
    seen_suffixes = defaultdict(list)
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        nonblank_lines, removed_indices = [
            lines[index].strip(" \t\v\f\r") for index in nonblank_indices
        ], set()
        for start in range(len(nonblank_lines)):
            suffix = nonblank_lines[start:]
            weighted_chars = accumulate(
                len(line) * max(doc_frequency[line] - 1, 1) for line in suffix
            )
            min_match = next(
                (
                    n
                    for n, total in enumerate(weighted_chars, 1)
                    if n >= min_lines and total >= min_chars
                ),
                None,
            )
            longest_match = max(
                (
                    common_prefix_length(source, suffix)
                    for source in seen_suffixes[suffix[0]]
                ),
                default=0,
            )
            if min_match and longest_match >= min_match:
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + longest_match - 1] + 1,
                    )
                )
            seen_suffixes[suffix[0]].append(suffix)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, text and cleaned_text, len(removed_indices)


def test_suffix_array_computes_ranks_and_lcp(spark):
    segments = [
        [int(word[1:]) for word in generate_words(seed, 1 + seed, 2)]
        for seed in range(24)
    ]
    segments += [[0] * 23, [0] * 15 + [1]]
    # These segments end or diverge just before, at and just after the prefix lengths used for ranking.
    segments += [
        [2] * length + ending
        for length in (7, 8, 9, 63, 64, 65, 513)
        for ending in ([], [1], [3, 2])
    ]
    # Each pair of segments forms one sequence, separated by a gap in positions.
    suffixes = [
        (segment[offset:], index // 2, 1000 * (index % 2) + offset)
        for index, segment in enumerate(segments)
        for offset in range(len(segment))
    ]
    rows = [(sequence, position, suffix[0]) for suffix, sequence, position in suffixes]
    suffix_array = SuffixArray(
        table(spark, rows, "sequence int, position int, symbol long"), stage
    )
    suffixes.sort()
    assert collect_sorted_rows(
        suffix_array.rows, "rank", "sequence", "position", "lcp"
    ) == [
        (
            rank + 1,
            sequence,
            position,
            rank and common_prefix_length(suffix, suffixes[rank - 1][0]),
        )
        for rank, (suffix, sequence, position) in enumerate(suffixes)
    ]


def test_sample_documents_match_brute_force_without_python_udfs(spark, small_shop):
    documents = collect_sorted_rows(
        queries.read_table(spark, small_shop, "documents"), "doc_id", "text"
    )
    result = queries.line_dedup(spark, small_shop)
    assert collect_sorted_rows(result, "doc_id", "text", "n_removed_lines") == list(
        brute_force_line_dedup(documents, 1, 50)
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 9), (1, 500)])
def test_handles_nested_overlapping_periodic_and_frequent_runs(
    spark, without_broadcasts, min_lines, min_chars
):
    lines = ["a", "bb", " bb\r", "cccccccc", "", " \t"]
    overlapping_texts = [
        "\n".join(lines[int(word[1:])] for word in generate_words(seed, 30, len(lines)))
        for seed in range(40)
    ]
    long_run = generate_words("long", 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        "again\n" * 300,
        "\n".join(long_run),
        "\n".join([*long_run[:700], "edit", *long_run[701:]]),
        *(f"home\nabout\ncontact\npage {number}" for number in range(300)),
    ]
    documents = list(enumerate(texts))
    result = remove_repeated_lines(table(spark, documents), min_lines, min_chars)
    assert collect_sorted_rows(result, "doc_id", "text", "n_removed_lines") == list(
        brute_force_line_dedup(documents, min_lines, min_chars)
    )


def test_runs_are_maximal_and_reference_first_occurrence(spark):
    documents = [(1, "x\nb\nc"), (2, "a\nb\nc\nd"), (3, "y\na\nb\n\nc\nd\nz\nb")]
    runs = find_repeated_runs(table(spark, documents), min_lines=2, min_chars=0)
    assert collect_sorted_rows(runs.drop("variant", "new_from")) == [
        (2, 1, 3, 1, 1),
        (3, 1, 5, 2, 0),
    ]


def test_removes_short_boilerplate_but_keeps_incidental_matches(spark):
    documents = [
        (doc_id, f"page {doc_id}\nAll rights reserved.") for doc_id in range(20)
    ]
    incidental_matches = [(20, "one\nThank you."), *[(21, "two\nThank you.")] * 10]
    result = remove_repeated_lines(table(spark, documents + incidental_matches))
    cleaned = [(doc_id, f"page {doc_id}") for doc_id in range(1, 20)]
    assert collect_sorted_rows(result, "doc_id", "text") == [
        documents[0],
        *cleaned,
        *incidental_matches,
    ]


def test_repeated_run_spans_longest_previous_match(spark):
    lines = generate_words("growing", 150)
    sizes = [3, 4, 7, 20, 21, 70, 85, 88, 89, 150, 150]
    documents = [(doc_id, "\n".join(lines[:size])) for doc_id, size in enumerate(sizes)]
    runs = find_repeated_runs(table(spark, documents), min_lines=3, min_chars=0)
    assert collect_sorted_rows(runs.drop("variant", "new_from")) == [
        (source_id + 1, 0, size, source_id, 0)
        for source_id, size in enumerate(sizes[:-1])
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nc"),
        (2, "d\n\nb"),
        (3, "a\nb"),
        (4, None),
        (5, ""),
        (None, "a\nb"),
    ]
    result = remove_repeated_lines(
        add_conflicting_columns(table(spark, rows)), min_chars=1
    )
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_removed_lines", "n_runs", "lines"
    ) == [
        (1, "a\nb", 2, 0, 0, "extra"),
        (1, "a\nb", 2, 0, 0, "extra"),
        (2, "c", 2, 1, 1, "extra"),
        (2, "d\n", 3, 1, 1, "extra"),
        (3, "", 2, 2, 1, "extra"),
        (4, None, 0, 0, 0, "extra"),
        (5, "", 0, 0, 0, "extra"),
        (None, "a\nb", 2, 0, 0, "extra"),
    ]


def test_long_text_is_split_once_despite_downstream_filters(spark):
    long_text = "\n".join(map(str, range(200_000)))
    result = remove_repeated_lines(
        table(spark, [(1, "footer"), (2, f"{long_text}\nfooter")]), min_chars=1
    )
    filtered = result.where("n_removed_lines > 0 AND text != ''").select("text")
    assert get_query_plan(filtered).count("split(") == 1
    assert collect_sorted_rows(filtered) == [(long_text,)]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(remove_repeated_lines(table(spark, []))) == []
