"""Strict CSV reader that resolves columns by name from each file's header."""

import csv
import math
import re
from collections import defaultdict
from contextlib import closing
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    format_string,
    from_csv,
    inline,
    lit,
    raise_error,
    regexp_count,
    when,
)
from pyspark.sql.types import StructField, StructType

from creditloom import schemas
from creditloom.errors import InputError, SchemaMismatchError
from creditloom.operators.joins import union_all
from creditloom.operators.parsing import FIELD_PATTERN
from creditloom.runtime import run_concurrently
from creditloom.sources import filesystem

# Multi-line CSV is not splittable: record boundaries can only be found by parsing from the start,
# so each file is read by one task. Files with one record per line are split across tasks.
CsvRecords = Literal["multi-line", "one-line"]

# RFC 4180: quotes are escaped by doubling, whitespace is preserved, and empty fields are missing.
DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_OPTIONS = DIALECT | {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

Header = tuple[str, ...]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    records: CsvRecords = "multi-line",
) -> DataFrame:
    """Read the ``schema`` columns from a CSV file or directory of any size and column order.

    Extra columns are ignored, and missing columns raise an error immediately. Empty strings and NaN
    become null. Malformed records, invalid or infinite numbers, and line breaks within ``one-line``
    records fail any job that reads them, even if it does not select the affected columns.
    """
    if records not in get_args(CsvRecords):
        raise ValueError(
            f"records must be one of {get_args(CsvRecords)}, not {records!r}."
        )
    file_groups = _files_by_header(spark, path)
    read_files = _read_multi_line if records == "multi-line" else _read_one_line
    dfs = []
    for header, files in file_groups.items():
        invalid_columns = [name for name in schema.names if header.count(name) != 1]
        if invalid_columns:
            raise SchemaMismatchError(
                f"The header of {files[0]} must name each of {invalid_columns} once."
            )
        fields = [
            (
                schema[name]
                if name in schema.names
                else StructField(f"_extra_{index}", schemas.TEXT)
            )
            for index, name in enumerate(header)
        ]
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
        dfs.append(
            read_files(spark, escaped_paths, header, StructType(fields)).select(
                schema.names
            )
        )
    return _validate_values(union_all(dfs), path)


def _files_by_header(spark: SparkSession, path: str) -> dict[Header, list[str]]:
    """Group non-empty files by header. If there are none, map an empty header to ``path``."""

    def read_header(file: str) -> Header:
        with closing(filesystem.iter_lines(spark, file)) as lines:
            return tuple(next(filter(None, csv.reader(lines)), ()))

    files = filesystem.list_data_files(spark, path)
    file_groups = defaultdict(list)
    for file, header in zip(files, run_concurrently(spark, read_header, files)):
        if header:
            file_groups[header].append(file)
    return file_groups or {(): [path]}


def _read_multi_line(
    spark: SparkSession, files: list[str], header: Header, layout: StructType
) -> DataFrame:
    if layout[-1].dataType == schemas.TEXT:
        _check_unclosed_quotes(spark, files)
    reader = spark.read.options(**_STRICT_OPTIONS, columnPruning=False)
    return reader.csv(files, layout, header=True, multiLine=True)


def _check_unclosed_quotes(spark: SparkSession, files: list[str]) -> None:
    """Raise ``InputError`` if a file has an unclosed quote.

    In a trailing string column, an unclosed quote would silently consume the rest of the file.
    """
    quoted_lines = spark.read.text(files).filter(col("value").contains('"'))
    quote_count = F.sum(regexp_count("value", lit('"'))).alias("quotes")
    malformed_file = (
        quoted_lines.groupBy("_metadata.file_path")
        .agg(quote_count)
        .filter("quotes % 2 = 1")
        .first()
    )
    if malformed_file:
        raise InputError(
            f"{malformed_file.file_path} has a broken record: a quote is never closed."
        )


def _read_one_line(
    spark: SparkSession, files: list[str], header: Header, layout: StructType
) -> DataFrame:
    """Parse single-line records, validating each first because Spark accepts unclosed quotes."""
    line = col("value")
    escaped_names = (re.escape(name.replace('"', '""')) for name in header)
    is_header = line.rlike(
        r"\A" + ",".join(f'"?{name}"?' for name in escaped_names) + r"\z"
    )
    is_well_formed = line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(header) - 1}}}\z"
    )
    error_message = format_string(
        "%s has a broken record: %s", "_metadata.file_path", line
    )
    validated_line = when(is_well_formed, line).otherwise(raise_error(error_message))
    lines = spark.read.text(files).filter((line != "") & ~is_header)
    return lines.select(
        inline(array(from_csv(validated_line, layout.toDDL(), _STRICT_OPTIONS)))
    )


def _validate_values(df: DataFrame, path: str) -> DataFrame:
    """Reject infinite numbers and convert NaN and empty strings to null.

    The filter references every numeric column so that none is pruned before it is parsed.
    """
    column_types = schemas.types_of(df.schema)
    numeric_columns = [
        name for name, data_type in column_types.items() if data_type != schemas.TEXT
    ]
    infinity_flags = array(
        *(F.abs(col(name).cast("double")) == math.inf for name in numeric_columns)
    )
    infinity_check = when(
        array_max(infinity_flags), raise_error(f"{path} has an infinite number.")
    )
    cleanup_templates = {
        schemas.DOUBLE: "nanvl({0}, NULL) AS {0}",
        schemas.TEXT: "nullif({0}, '') AS {0}",
    }
    return df.filter(infinity_check.otherwise(True)).selectExpr(
        *(
            cleanup_templates.get(data_type, "{0}").format(name)
            for name, data_type in column_types.items()
        )
    )
