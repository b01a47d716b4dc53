"""Helpers for keying documents and attaching operator outputs to the original rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

# `variant` is a hash of the text. It prevents positions in one text from being applied to another with the same id.
DOCUMENT_KEY = ["doc_id", "variant"]
DOCUMENT_KEY_SCHEMA = "doc_id long, variant int"


def select_document_columns(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only (doc_id, variant, text) and `extra_columns` to avoid name collisions with internal columns."""
    text = col("text").cast("string")
    return documents.select(
        col("doc_id").cast("long"),
        F.hash(text).alias("variant"),
        text.alias("text"),
        *extra_columns
    )


def select_valid_documents(documents: DataFrame) -> DataFrame:
    """Apply `select_document_columns` and drop rows with a null id or text."""
    return select_document_columns(documents).dropna()


def pack_row() -> Column:
    """Pack all columns into a `row` struct for use with `unpack_with_outputs`."""
    return struct("*").alias("row")


def unpack_with_outputs(packed: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Expand the `row` struct and append `outputs`, replacing columns of the same name in place."""
    row = col("row")
    for name, value in outputs.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")
