"""Queries that apply the corpus operators to the tables in an input folder, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    ifnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    when,
    zeroifnull,
)

from tillbook.llm.decontamination import flag_contamination
from tillbook.llm.embedding_dedup import find_embedding_duplicates
from tillbook.llm.jaccard_join import find_jaccard_components
from tillbook.llm.language_id import fit_language_model, identify_languages
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.packing import pack_best_fit
from tillbook.llm.substring_dedup import remove_repeated_substrings
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.token_pieces import tokenize_into_pieces
from tillbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_listed_rules,
    mine_url_rules,
)
from tillbook.llm.vocabularies import get_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 1

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over the token limit."""
    with_counts = count_tokens(
        read_table(spark, folder, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizers),
    )
    return with_counts.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word windows shared with an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=13
    )
    # The pattern skips single spaces to avoid a replacement at nearly every word boundary.
    normalised_text = regexp_replace(
        ifnull("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.filter(~_is_held_out()))
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and offset."""
    return build_packing_plan(read_table(spark, folder, "documents"), tokenizers)


def build_packing_plan(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Return one row per piece with its sequence and offset, replacing its token ids with a checksum."""
    pieces = tokenize_into_pieces(
        documents,
        get_tokenizer_path(PACKING_TOKENIZER, tokenizers),
        SEQUENCE_LENGTH,
        END_ID,
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's best match."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contamination(documents, read_table(spark, folder, "benchmark")).drop(
        "text"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeated runs of lines across the documents, keeping the first occurrence."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links, cluster and keep flag at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


NGRAM_JACCARD_JOIN_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 4
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS linked_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT linked_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Pages labelled toxic or low quality are the negative examples for rule mining.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    verdict = when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict")
    labels = read_table(spark, folder, "labels").select(
        col("doc_id").alias("page_id"), verdict
    )
    return classify_urls(
        pages,
        create_listed_rules(spark, URL_RULES),
        mine_url_rules(pages.join(labels, "page_id")),
    ).drop("url")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
