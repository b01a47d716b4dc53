"""Turn raw documents into packed training sequences: `python corpus_pipeline.py <input folder> <output folder>`.

The input folder contains the `documents` and `benchmark` tables. Each stage consumes the full output of the
previous one. Results are checkpointed to Parquet, so losing an executor recomputes only part of one stage.
Every stage except the last preserves its input columns. Edge cases are handled as documented by each
stage's operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillbook.llm.decontamination import find_benchmark_matches
from tillbook.llm.documents import pack_row, unpack_with_outputs
from tillbook.llm.jaccard_join import find_jaccard_components
from tillbook.llm.language_id import fit_language_model, identify_languages
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.queries import build_packing_plan, read_table
from tillbook.plans.staging import stage, temporary_stages
from tillbook.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop the documents it rejects, such as null or letterless texts.

    Unlabelled documents can pass the filter, but all documents are rejected if none has a label.
    """
    predictions = identify_languages(
        docs.select("text", pack_row()), fit_language_model(docs)
    )
    return predictions.filter("NOT rejected").select("row.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop documents this leaves blank and update `n_chars`."""
    deduplicated = remove_repeated_lines(docs.select("doc_id", "text", pack_row()))
    filtered = deduplicated.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return unpack_with_outputs(
        filtered,
        {name: value for name, value in updates.items() if name in docs.columns},
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster (5-word shingles, Jaccard threshold of 0.8).

    Rows that share an ID are kept or dropped together. Rows with a null ID are always kept.
    """
    components = find_jaccard_components(docs, shingle_words=5, threshold=0.8)
    return _exclude_documents(docs, components.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Rows that share an ID are kept or dropped together. Rows with a null ID are always kept.
    """
    return _exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row to a sequence of at most 4096 tokens. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the table `documents` in `sf_dir`, by way of the folder in `spark.checkpoint.dir`."""
    *filters, (_, final_transform) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_stages(spark) as materialize:
        for _, transform in filters:
            docs = materialize(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return (
        docs.select("doc_id", pack_row())
        .join(excluded_docs.select("doc_id"), "doc_id", "left_anti")
        .select("row.*")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("folder", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.output)
