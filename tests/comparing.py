"""Helpers for comparing a job's result with expected rows or with its SQL definition."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom import schemas, sql_definitions


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the source tables in ``data_dir``."""
    return run_sql(sql_definitions.build_statement(name), data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in schemas.SOURCE_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: Iterable[Sequence[Any]],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal, within a floating-point tolerance for doubles."""
    actual_rows = collect_rows(actual)
    expected_rows = [tuple(row) for row in expected]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_tables_equal(
    actual: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that the tables have the same column names, types and rows."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{_get_column_types(table)} instead of {_get_column_types(expected)}"
    assert_rows_equal(table, collect_rows(expected), ordered)


def assert_binomial(count: int, trials: int, probability: float) -> None:
    """Assert that ``count`` is within four standard deviations of the binomial mean."""
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert (
        abs(count - trials * probability) <= 4 * stddev
    ), f"{count} of {trials} at {probability}"


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _values_equal(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0, 0) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]
