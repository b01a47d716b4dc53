import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, table, add_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.language_id import fit_language_model, identify_languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def documents(spark, medium_shop):
    return queries.read_table(spark, medium_shop, "documents")


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents.filter("doc_id < 700"))


def test_classifies_held_out_documents_accurately(spark, medium_shop, documents):
    predictions = (
        queries.language_id(spark, medium_shop).join(documents, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text))
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.lang_pred != "und"
    ]
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.97
    assert np.mean([row.rejected for row in held_out_rows]) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(30)]
    rows = [
        (doc_id, "zzz", "hidden") if is_held_out else (doc_id, "aaa", "seen")
        for doc_id, is_held_out in enumerate(held_out_mask)
    ]
    table(spark, rows, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert set(
        collect_sorted_rows(queries.language_id(spark, str(tmp_path)), "lang_pred")
    ) == {("seen",)}


def test_single_word_scores_are_calibrated_and_rejection_improves_precision(
    documents, model
):
    held_out_rows = collect_sorted_rows(
        documents.filter("doc_id >= 700"), "text", "lang"
    )
    cases = [
        (word, lang) for text, lang in held_out_rows for word in text.split()[20:30]
    ]
    texts, labels = zip(*cases)
    languages, scores = (
        np.array(field.to_pylist())
        for field in model.predict(pa.array(texts)).flatten()
    )
    is_correct = languages == labels
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.08)
    assert is_correct[scores >= 0.6].mean() > is_correct[scores < 0.6].mean() + 0.15


def test_rejects_unknown_script_and_uses_end_of_long_text(spark, documents, model):
    labelled = collect_sorted_rows(documents, "text", "lang")
    english, french = (
        " ".join(text for text, lang in labelled if lang == target_lang)
        for target_lang in ("en", "fr")
    )
    unknown_script = "Съешь же ещё этих мягких французских булок да выпей чаю"
    predictions = identify_languages(
        table(spark, [(1, unknown_script), (2, english[:50_000] + french * 12)]), model
    )
    assert collect_sorted_rows(
        predictions.filter("NOT rejected"), "doc_id", "lang_pred"
    ) == [(2, "fr")]
    assert (
        get_query_plan(predictions.filter("NOT rejected")).count(") ArrowEvalPython")
        == 1
    )


def test_handles_edge_case_texts_null_ids_duplicate_rows_and_conflicting_columns(
    spark, model
):
    df = add_conflicting_columns(
        table(spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "12 + 3 ́"] * 2])
    )
    predictions = identify_languages(df, model)
    assert predictions.columns == [*df.columns, "lang_pred"]
    results = collect_sorted_rows(predictions, "text", "lang_pred", "score", "rejected")
    assert results[::2] == results[1::2]
    for text, language, score, rejected in results:
        if any(map(str.isalpha, text or "")):
            assert language in model.languages and 0 < score <= 1
        else:
            assert (language, score, rejected) == ("und", 0, True)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, None, "aa"), (2, "abc", None), (3, "42", "aa")], "und"),
        ([(1, "abc", "aa")] * 5, "aa"),
        ([(None, "xyz xyz", "aa"), (2, "abc abc", "bb")], "bb"),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    small_model = fit_language_model(
        add_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )
    assert collect_sorted_rows(
        identify_languages(table(spark, [(1, "abc")]), small_model), "lang_pred"
    ) == [(expected,)]
    assert collect_sorted_rows(identify_languages(table(spark, []), small_model)) == []


def test_training_sample_is_balanced_and_independent_of_partitioning(documents):
    skewed = documents.filter("lang = 'en' OR doc_id < 60")
    baseline_model, repartitioned_model = (
        fit_language_model(df, sample_rows=60) for df in (skewed, skewed.repartition(5))
    )
    assert baseline_model.languages == ("de", "en", "es", "fr")
    assert np.array_equal(baseline_model.embeddings, repartitioned_model.embeddings)
