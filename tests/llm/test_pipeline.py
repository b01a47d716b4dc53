import random

import pytest

import corpus_pipeline
from tests.llm.support import table, add_conflicting_columns
from tests.support import collect_sorted_rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_random_text(seed, word_count, alphabet="aeklmnot"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(word_count))


ITEM = generate_random_text("item", 30)
FOOTER = generate_random_text("footer", 12)
ORIGINAL = generate_random_text("original", 200)
TEXTS = {
    1: ORIGINAL,
    2: f"{generate_random_text(2, 60)}\n{FOOTER}",
    3: f"{generate_random_text(3, 60)}\n{FOOTER}",
    4: generate_random_text(4, 20_000),
    5: generate_random_text(5, 60, "uirszv"),
    10: None,
    11: "",
    12: "404",
    20: ORIGINAL,
    30: f"{ORIGINAL} tomato",
    40: f"{generate_random_text(40, 60)} {ITEM.upper()}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    languages = dict.fromkeys(TEXTS, "aa") | {3: None, 5: "bb"}
    rows = [
        (doc_id, text, languages[doc_id], None, len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    rows += [rows[1], (None, ORIGINAL, None, None, None)]
    table(spark, rows, CORPUS_SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, corpus, tmp_path
):
    documents_df = add_conflicting_columns(
        spark.read.parquet(f"{corpus}/documents.parquet")
    )
    dropped_ids = []
    for stage_name, run_stage in corpus_pipeline.STAGES[:-1]:
        run_stage(spark, documents_df, corpus).write.parquet(str(tmp_path / stage_name))
        filtered_df = spark.read.parquet(str(tmp_path / stage_name))
        assert filtered_df.dtypes == documents_df.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    documents_df.select("doc_id").exceptAll(
                        filtered_df.select("doc_id")
                    )
                )
            ]
        )
        documents_df = filtered_df
    assert dropped_ids == [[10, 11, 12], [20], [30], [40]]
    assert collect_sorted_rows(
        documents_df.filter("doc_id = 3"), "text", "n_chars"
    ) == [(generate_random_text(3, 60), len(generate_random_text(3, 60)))]


def test_pipeline_packs_documents_that_pass_filters(spark, corpus):
    first_pieces_df = corpus_pipeline.run(spark, corpus).filter("piece = 0")
    assert collect_sorted_rows(first_pieces_df, "doc_id") == [
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, [], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
