"""Synthetic documents and reference implementations for testing the operators."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row variant id digest size count start end position spans runs lines kept filled cut found best item item_id score
    rejected n_tokens n_words n_lines component_id cell part weight label host path rule verdict tokens token shard wave
    offset sequence_id file node replica
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "  two  words\r\n",
    "It's 12 o'clock, isn't it?  Yes!\n\n\tNo.",
    "naïve café ́ ÉCOLE İstanbul ΟΔΟΣ",
    "日本語のテキスト 🙂🙂 שלום",
    "wide  spaces  　 and\u0085\nseparators\x1c \x1f\v\f\x00 end  ",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>  <|endoftext|><|endoftext|",
]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame with three partitions from `rows`."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(pa.schema(to_arrow_schema(spark_schema)), rows), spark_schema
    ).repartition(3)


def add_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_words(seed, count, vocab_size=10**6):
    """Generate random words. Overlap between seeds is unlikely unless the vocabulary is small."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def compute_expected_components(ids, edges):
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
