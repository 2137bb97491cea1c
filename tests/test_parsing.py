"""Test strict parsing of signal lines. The lines are synthetic, and most are deliberately malformed."""

import pytest

from creditloom import schemas
from creditloom.errors import MissingInputError
from creditloom.operators.parsing import parse_signal_lines
from creditloom.plans.preparation.signals import ingest_signal_files
from tests.building import create_df, read_source_records

LONG_TEXT = 'say ""hi"", ' * 20_000


def make_signal_line(**fields):
    return ",".join(
        ({"borrower_id": "B_1"} | fields).get(column, "")
        for column in schemas.SIGNALS.names
    )


VALID_FIELD_CASES = [
    ("age", "+7", 7),
    ("age", '"-2147483648"', -(2**31)),
    ("age", "0" * 30 + "5", 5),
    ("age", "NaN", None),
    ("credit_score", '"NaN"', None),
    ("credit_score", '""', None),
    ("credit_score", "1.5E-2", 0.015),
    ("credit_score", "5.", 5.0),
    ("credit_score", "-.5", -0.5),
    ("location", "NaN", "NaN"),
    ("location", " Rural ", " Rural "),
    ("location", '""', None),
    ("location", '""""', '"'),
    ("location", '"a,""b"",\nc"', 'a,"b",\nc'),
    ("location", f'"{LONG_TEXT}"', LONG_TEXT.replace('""', '"')),
]

BAD_INTS = ["2147483648", "1.0", "1e2", " 7", "7\n", "٧", "-", "seven"]
BAD_DOUBLES = [
    "inf",
    "Infinity",
    "nan",
    "-NaN",
    "1e999",
    "5%",
    "1d",
    "0x1p3",
    ".",
    "1e",
    '"2,480"',
]
INVALID_LINES_BY_REASON = {
    "shape": [
        " ",
        "B_1,20",
        make_signal_line() + ",",
        make_signal_line().replace(",", ";"),
        make_signal_line(location='a"b'),
        make_signal_line(location='"a"b'),
        make_signal_line(location=' "a"'),
        make_signal_line(is_default='"1'),
        make_signal_line(is_default='"1"\n'),
        make_signal_line(age="x") + ",extra",
    ],
    "number": [
        *(make_signal_line(age=text) for text in BAD_INTS),
        *(make_signal_line(existing_debt=text) for text in BAD_DOUBLES),
        make_signal_line(is_default="1\n"),
        make_signal_line(borrower_id="", age="x"),
        ",".join(schemas.SIGNALS.names),
    ],
    "key": [make_signal_line(borrower_id=""), make_signal_line(borrower_id='""')],
    "skipped": [""],
}


def parse_lines(spark, lines, line_no=2):
    lines_df = create_df(
        spark, "line_no int, line_text string", [(line_no, line) for line in lines]
    )
    return parse_signal_lines(lines_df).collect()


def test_parses_valid_edge_case_fields(spark):
    rows = parse_lines(
        spark, [make_signal_line(**{name: text}) for name, text, _ in VALID_FIELD_CASES]
    )
    assert {row.outcome for row in rows} == {"accepted"}
    assert [row[name] for row, (name, _, _) in zip(rows, VALID_FIELD_CASES)] == [
        v for _, _, v in VALID_FIELD_CASES
    ]


@pytest.mark.parametrize("outcome", INVALID_LINES_BY_REASON)
def test_invalid_line_gets_first_matching_reason(spark, outcome):
    rows = parse_lines(spark, INVALID_LINES_BY_REASON[outcome])
    assert {row.line_text: row.outcome for row in rows} == dict.fromkeys(
        INVALID_LINES_BY_REASON[outcome], outcome
    )


def test_first_line_is_skipped_regardless_of_content(spark):
    assert parse_lines(spark, [make_signal_line()], line_no=1)[0].outcome == "skipped"


def test_ingest_overwrites_tables_and_quarantines_raw_rejected_lines(
    spark, small_dir, odd_dir, output
):
    ingest_signal_files(spark, small_dir, output.root)
    result_df = ingest_signal_files(spark, odd_dir, output.root)
    lines_by_id = {
        row["line_id"]: row["line_text"]
        for row in read_source_records(odd_dir, "signal_file_lines")
    }
    quarantined_rows = spark.read.parquet(output.path("quarantined_lines")).collect()
    accepted_df = spark.read.parquet(output.path("accepted_signals"))
    assert quarantined_rows and all(
        row.line_text == lines_by_id[row.line_id] for row in quarantined_rows
    )
    assert (
        accepted_df.count() + len(quarantined_rows)
        == result_df.count()
        < len(lines_by_id)
    )


def test_ingest_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="signal_file_lines"):
        ingest_signal_files(spark, str(tmp_path))
