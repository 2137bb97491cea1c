"""Tests for line deduplication, using hand-computed cases and a SQL reference."""

import random

import duckdb
import pyarrow.parquet as pq

from creditloom.llm.jobs import LINE_DEDUP_REPORT_SQL, line_dedup_report
from creditloom.llm.line_dedup import drop_repeated_lines
from tests.comparing import assert_tables_equal, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def assert_report_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = connection.sql(LINE_DEDUP_REPORT_SQL).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_tables_equal(line_dedup_report(spark, str(data_dir)), expected)


def test_report_matches_sql(spark, small_dir):
    assert_report_matches_sql(spark, small_dir)


def test_report_matches_sql_on_boundary_cases(spark, tmp_path):
    rng, line = random.Random(3), "É" + "x" * 38
    variants = [
        line,
        f"{line}😀",
        f"\t{line.upper()}😀\r",
        f"{line.lower()}😀",
        f"\xa0{line}😀",
        "",
    ]
    variants += [f" {line} ", *(generate_text(seed, 9) for seed in range(25))]
    texts = ["\n".join(rng.choices(variants, k=rng.randint(1, 9))) for _ in range(40)]
    create_documents_df(spark, enumerate(texts + EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_report_matches_sql(spark, tmp_path)


def test_counts_distinct_doc_ids_and_keeps_all_occurrences_in_highest_id(spark):
    rows = [
        (1, "twice\ntwice"),
        (1, "twice\ntwice"),
        (1, "own\nMenu"),
        (None, "menu "),
        (2, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (3, "menu\n\nMENU")])
    )
    deduplicated = drop_repeated_lines(docs, min_documents=2, min_length=4)
    assert deduplicated.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert_rows_equal(
        deduplicated.select("doc_id", "text", "n_lines", "n_dropped", "lines"),
        [
            (1, "twice\ntwice", 2, 0, "extra"),
            (1, "twice\ntwice", 2, 0, "extra"),
            (1, "own", 2, 1, "extra"),
            (None, "", 1, 1, "extra"),
            (2, "", 1, 0, "extra"),
            (3, "menu\n\nMENU", 3, 0, "extra"),
        ],
    )


def test_drops_repeated_lines_from_very_long_document(spark):
    unique_lines = [f"line {number}" for number in range(60_000)]
    docs = create_documents_df(
        spark, [(1, "\nshared\n".join(unique_lines)), (2, "shared")]
    )
    deduplicated = drop_repeated_lines(
        docs, min_documents=2, min_length=1, with_counts=False
    )
    assert_rows_equal(deduplicated, [(1, "\n".join(unique_lines)), (2, "shared")])


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []
