"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from creditloom.llm.jobs import BPE_FILE, tokenizer_path
from tests.building import create_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = generate_text(100, 60)
ITEM = generate_text(101, 25)
ARTICLE = generate_text(102, 4000)


def write_corpus(spark, data_dir, rows):
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, text, "aa" if n else None, None, None) for n, text in rows],
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    items = create_df(spark, "item_id long, text string", [(0, ITEM)])
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(6)}
    rows = [(doc_id, f"{text}\n{NOTICE}") for doc_id, text in clean_texts.items()]
    rows += [
        (10, None),
        (11, "12 + 3"),
        (20, ARTICLE),
        (21, ARTICLE + " kalo"),
        (22, ARTICLE),
    ]
    write_corpus(
        spark,
        tmp_path,
        [*rows, (30, f"{generate_text(30, 50)} {ITEM} {generate_text(31, 50)}")],
    )
    expected_texts = clean_texts | {5: f"{clean_texts[5]}\n{NOTICE}", 20: ARTICLE}
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE_FILE))
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids"),
        [
            (doc_id, tokenizer.encode(text).ids)
            for doc_id, text in expected_texts.items()
        ],
    )


@pytest.mark.parametrize(
    ("rows", "counts"), [(make_edge_case_rows(), [11, 11, 10, 10, 10]), ([], [0] * 5)]
)
def test_stages_preserve_schema_for_edge_case_and_empty_inputs(
    spark, tmp_path, rows, counts
):
    docs = original = write_corpus(spark, tmp_path, rows)
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, counts, strict=True
    ):
        assert docs.dtypes == original.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.count() == expected_count, name
