"""Pipeline that cleans raw documents and tokenises them for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. It
processes the full output of the previous stage and never truncates long texts. All stages but the
last return the ``documents`` columns and pass through any extra columns, regardless of name. Nulls
in columns other than ``text`` never cause a row to be dropped, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from creditloom.llm.decontamination import drop_contaminated
from creditloom.llm.jobs import encode_with_digests, read_corpus_table
from creditloom.llm.language import drop_unidentified, fit_languages
from creditloom.llm.line_dedup import drop_repeated_lines
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.runtime import spread
from creditloom.sources.filesystem import scratch_folder
from creditloom.sources.outputs import OutputFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no clearly identifiable language.

    The language identifier is fitted on labelled documents and applied to all documents.
    Duplicate rows are either all kept or all dropped.
    """
    return drop_unidentified(docs, fit_languages(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. No documents are dropped.

    Rows with the same id count as one document, and null text becomes an empty string.
    """
    cleaned_df = drop_repeated_lines(docs, with_counts=False)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster, and duplicate rows are reduced to a single copy.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with substituted values.

    Null and empty texts count as uncontaminated. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, token count, and digests of the ids and decoded text.

    The output has one row per input row. Null and empty texts produce no tokens.
    """
    return encode_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Intermediate tables are kept in the shared scratch directory until the run ends. The final
    table is saved in ``output_dir``.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = spread(read_corpus_table(spark, sf_dir, "documents"), "doc_id")
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in cleaning_stages:
            stage_df = OutputFolder(spark, scratch_dir).publish(
                name, stage(spark, docs, sf_dir)
            )
            docs = spread(stage_df, "doc_id")
        result_df = last_stage(spark, docs, sf_dir)
        return OutputFolder.at(spark, output_dir).publish(last_name, result_df)
