"""Jobs that each apply one operator to a full table in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from creditloom.errors import MissingInputError
from creditloom.llm import bpe
from creditloom.llm.decontamination import flag_contamination
from creditloom.llm.language import fit_languages, identify_languages
from creditloom.llm.line_dedup import drop_repeated_lines
from creditloom.llm.neighbours import nearest_neighbours
from creditloom.llm.quality import fit_quality, score_quality
from creditloom.llm.simhash import near_duplicate_groups
from creditloom.llm.token_counts import UnigramVocabulary, count_tokens
from creditloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from creditloom.runtime import spread
from creditloom.sources.tables import table_path

UNIGRAM_FILE = "piece_bpe_32k.model"
BPE_FILE = "word_bpe_49k.json"
MIN_QUALITY = 0.7
QUERY_ID_STRIDE = 50

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Gambling, drug and adult spam keywords used to label a fetched page as bad.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path; the directory defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(UNIGRAM_FILE, tokenizer_dir)
    )
    return count_tokens(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts and a digest of its remaining text."""
    deduped = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


LINE_DEDUP_REPORT_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS line FROM split
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(keeper != doc_id, false) AS goes FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's languages, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its URL template's spam rate."""
    is_spam = col("html").rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages.withColumn("is_bad", is_spam), URL_RULES)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0), k=5
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's BPE ids, token count, and digests of the ids and decoded text."""
    vocabulary = bpe.load_bpe(tokenizer_path(BPE_FILE, tokenizer_dir))
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through BPE and return its token count and digests."""
    return encode_with_digests(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, and by which benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark)
