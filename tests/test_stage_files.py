"""Test reading and writing the intermediate files passed between pipeline stages."""

import gzip
from pathlib import Path

import pytest

from creditloom import schemas
from creditloom.errors import MissingInputError, SchemaMismatchError
from creditloom.plans.preparation.features import run_feature_stage
from creditloom.plans.preparation.signals import combine_deliveries
from creditloom.sources.stage_files import FEATURE_FILE, SIGNAL_FILE
from tests.building import format_csv_line, create_signals_df
from tests.comparing import assert_rows_equal, collect_rows

SIGNAL_COLUMNS = schemas.SIGNALS.names
HEADER = ",".join(SIGNAL_COLUMNS)
MALFORMED_ERROR_PATTERN = "MALFORMED|FAILED_READ_FILE|broken record"

parametrize_csv_dialects = pytest.mark.parametrize(
    "records", ["multi-line", "one-line"]
)

# Synthetic strings that CSV writers commonly corrupt.
EDGE_CASE_TEXTS = [
    " padded ",
    " ",
    "a,b",
    '"',
    '""',
    '"quoted" start',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nlines\r",
    "#comment",
    "NaN",
    "null",
    "Périurbain 😀",
    "\ttab",
    "x" * 50_000,
]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_round_trip_preserves_strings_and_numbers(spark, output, file_format):
    numbers = [0.1 + 0.2, 1e-320, -1.7e308, 2e23]
    signals_df = create_signals_df(
        spark,
        {},
        *({"borrower_id": text, "location": text} for text in EDGE_CASE_TEXTS),
        *({"existing_debt": number, "age": -(2**31)} for number in numbers),
    )
    path = SIGNAL_FILE.write(signals_df, output, file_format)
    assert set(collect_rows(SIGNAL_FILE.read(spark, path))) == set(
        collect_rows(signals_df)
    )


def test_csv_has_header_and_empty_fields_for_nulls(spark, output):
    path = SIGNAL_FILE.write(
        create_signals_df(spark, {"age": 30, "location": ""}), output
    )
    (part_file,) = Path(path).glob("*.csv")
    assert part_file.read_text().splitlines() == [HEADER, "B_0,30" + "," * 16]


def test_write_overwrites_target_and_preserves_sibling_files(spark, output):
    SIGNAL_FILE.write(create_signals_df(spark, {}, {}), output)
    sibling_file = Path(output.path("notes.txt"))
    sibling_file.write_text("keep me")
    path = SIGNAL_FILE.write(create_signals_df(spark), output)
    assert SIGNAL_FILE.read(spark, path).count() == 0
    assert sibling_file.exists()


def write_csv(path, columns, *rows):
    lines = [columns, *([row.get(column) for column in columns] for row in rows)]
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(format_csv_line(line) + "\n" for line in lines))
    return str(path)


@parametrize_csv_dialects
def test_reads_gzip_csv_with_bom_crlf_and_nan(spark, tmp_path, records):
    path = tmp_path / "signals.csv.gz"
    path.write_bytes(
        gzip.compress(f"\ufeff{HEADER}\r\nB_1,30,,,,NaN{',' * 12}1\r\n".encode())
    )
    signals_df = SIGNAL_FILE.read(spark, str(path), records)
    assert_rows_equal(
        signals_df.select("age", "credit_score", "is_default"), [(30, None, 1)]
    )


@parametrize_csv_dialects
def test_directory_read_resolves_columns_from_each_file_header(
    spark, tmp_path, records
):
    rows = [
        {"borrower_id": f"B_{i}", "age": i, "location": ' a, "b" ', "x": "y"}
        for i in range(3)
    ]
    for row, columns in zip(
        rows,
        [SIGNAL_COLUMNS, SIGNAL_COLUMNS[::-1], ["x", *sorted(SIGNAL_COLUMNS), "x"]],
    ):
        write_csv(tmp_path / "in box" / f"[{row['age']}] 100%.csv", columns, row)
    (tmp_path / "in box" / "nothing.csv").touch()
    signals_df = SIGNAL_FILE.read(spark, str(tmp_path / "in box"), records)
    assert_rows_equal(signals_df, collect_rows(create_signals_df(spark, *rows)))


@pytest.mark.parametrize("place", ["signals", "signals/large.csv"])
def test_single_line_csv_is_splittable_via_file_or_directory_path(
    spark, tmp_path, place
):
    write_csv(
        tmp_path / "signals/large.csv",
        SIGNAL_COLUMNS,
        *({"age": age} for age in range(3000)),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    signals_df = SIGNAL_FILE.read(session, str(tmp_path / place), "one-line")
    assert signals_df.rdd.getNumPartitions() > 3
    assert_rows_equal(
        signals_df, collect_rows(SIGNAL_FILE.read(session, str(tmp_path / place)))
    )
    assert signals_df.count() == 3000


@pytest.mark.parametrize("note", ["two\nlines", "like a record\nB_2" + "," * 18])
def test_quoted_newline_does_not_start_new_record(spark, tmp_path, note):
    path = write_csv(
        tmp_path / "signals.csv", [*SIGNAL_COLUMNS, "note"], {"age": 1, "note": note}
    )
    assert SIGNAL_FILE.read(spark, path).count() == 1
    with pytest.raises(Exception, match="broken record"):
        SIGNAL_FILE.read(spark, path, "one-line").count()


# Synthetic malformed records.
@parametrize_csv_dialects
@pytest.mark.parametrize(
    "line, complaint",
    [
        ("B_1,thirty" + "," * 16, MALFORMED_ERROR_PATTERN),
        ("B_1,30", MALFORMED_ERROR_PATTERN),
        ("B_1" + "," * 18, MALFORMED_ERROR_PATTERN),
        ('B_1,,"a"b' + "," * 15, MALFORMED_ERROR_PATTERN),
        ("B_1,,,,,1e999" + "," * 12, "infinite number"),
        ("B_1,,,,,NaN,-Inf" + "," * 11, "infinite number"),
    ],
)
def test_malformed_record_raises_even_on_count(
    spark, tmp_path, records, line, complaint
):
    path = tmp_path / "signals.csv"
    path.write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(Exception, match=complaint):
        SIGNAL_FILE.read(spark, str(path), records).count()


@parametrize_csv_dialects
def test_read_raises_on_unclosed_quote(spark, tmp_path, records):
    path = tmp_path / "signals.csv"
    path.write_text(f'{HEADER},note\nB_1{"," * 18}"made up, left open\nB_2{"," * 18}\n')
    with pytest.raises(Exception, match="broken record"):
        SIGNAL_FILE.read(spark, str(path), records).count()


def test_stage_accepts_reordered_and_extra_columns(spark, tmp_path, output):
    path = write_csv(
        tmp_path / "in.csv",
        ["x", *SIGNAL_COLUMNS[::-1]],
        {"borrower_id": "B_1", "age": 30},
    )
    features_df = run_feature_stage(spark, path, output.root, csv_records="one-line")
    assert_rows_equal(features_df.select("borrower_id", "age"), [("B_1", 30)])


def test_combine_deliveries_unions_inputs_and_preserves_table_on_failure(
    spark, tmp_path, output
):
    deliveries = {
        "north": write_csv(
            tmp_path / "north.csv", SIGNAL_COLUMNS[::-1], {"age": 1}, {"age": 2}
        ),
        "south": write_csv(
            tmp_path / "south.csv",
            ["note", *SIGNAL_COLUMNS],
            {"age": 3, "note": 'a,"\n'},
        ),
        "west": write_csv(tmp_path / "west.csv", SIGNAL_COLUMNS),
    }
    combined_df = combine_deliveries(spark, deliveries, output.root).select(
        "age", "delivery"
    )
    with pytest.raises(SchemaMismatchError, match="borrower_id"):
        combine_deliveries(
            spark,
            {"east": write_csv(tmp_path / "a.csv", SIGNAL_COLUMNS[1:])},
            output.root,
        )
    malformed_path = write_csv(tmp_path / "b.csv", SIGNAL_COLUMNS, {"age": "old"})
    with pytest.raises(Exception, match=MALFORMED_ERROR_PATTERN):
        combine_deliveries(spark, {"east": malformed_path}, output.root)
    assert_rows_equal(combined_df, [(1, "north"), (2, "north"), (3, "south")])


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_read_raises_on_schema_mismatch(spark, output, file_format):
    path = SIGNAL_FILE.write(create_signals_df(spark, {}), output, file_format)
    with pytest.raises(SchemaMismatchError, match="savings_ratio"):
        FEATURE_FILE.read(spark, path)


def test_read_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(MissingInputError, match="signals is absent"):
        SIGNAL_FILE.read(spark, str(tmp_path / "signals.csv"))


def test_read_raises_on_partially_written_file(spark, output):
    path = SIGNAL_FILE.write(create_signals_df(spark, {}), output)
    Path(path, "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="partly written"):
        SIGNAL_FILE.read(spark, path)
