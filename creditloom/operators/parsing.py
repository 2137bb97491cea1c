"""Strict CSV parsing of raw signal lines, with a reason for every rejected line.

Spark's CSV reader tolerates stray quotes, trims numbers and accepts infinities, and it does not
report why a line is malformed. Lines are therefore validated with regular expressions in the JVM.
Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from creditloom import schemas

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECT_REASONS = ("shape", "number", "key")

LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Valid numeric formats. A missing value is an empty field or NaN.
NUMBER_PATTERNS = {
    schemas.INT: r"[+-]?+[0-9]++",
    schemas.DOUBLE: r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+",
}
NUMBER_FIELD_PATTERNS = {
    dtype: f'(?:{pattern}|NaN|"(?:{pattern}|NaN|)"|)'
    for dtype, pattern in NUMBER_PATTERNS.items()
}

LINE_SHAPE_PATTERN = ",".join(FIELD_PATTERN for _ in schemas.SIGNALS)
TYPED_LINE_PATTERN = ",".join(
    NUMBER_FIELD_PATTERNS.get(field.dataType, FIELD_PATTERN)
    for field in schemas.SIGNALS
)


def parse_signal_lines(lines: DataFrame) -> DataFrame:
    """Add the typed signal columns and each line's ``outcome``. Supports batch and streaming input.

    Headers and empty lines are skipped. A line is rejected for the first reason that applies: it
    does not have 18 well-formed fields, a number is malformed or overflows, or the borrower ID is
    missing. The typed columns are valid only for accepted lines.
    """
    cast_exprs, overflow_checks = [], []
    for position, (name, dtype) in enumerate(schemas.types_of(schemas.SIGNALS).items()):
        field = f"_fields[{position}]"
        has_value = (
            f"{field} NOT IN ('', 'NaN')"
            if dtype in NUMBER_PATTERNS
            else f"{field} <> ''"
        )
        cast_exprs.append(
            f"if({has_value}, try_cast({field} AS {dtype.simpleString()}), NULL) AS {name}"
        )
        if dtype == schemas.INT:
            overflow_checks.append(f"({name} IS NULL AND {has_value})")
        elif dtype == schemas.DOUBLE:
            overflow_checks.append(f"abs({name}) = double('inf')")

    text = col("line_text")
    invalid_shape, invalid_number, missing_key = REJECT_REASONS
    outcome = (
        when((col("line_no") == 1) | (text == ""), SKIPPED)
        .when(isnull("_fields") & ~_matches(text, LINE_SHAPE_PATTERN), invalid_shape)
        .when(isnull("_fields") | expr(" OR ".join(overflow_checks)), invalid_number)
        .when(isnull("borrower_id"), missing_key)
        .otherwise(ACCEPTED)
    )
    return (
        lines.withColumn(
            "_fields", when(_matches(text, TYPED_LINE_PATTERN), _split(text))
        )
        .selectExpr("*", *cast_exprs)
        .withColumn("outcome", outcome)
        .drop("_fields")
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _split(text: Column) -> Column:
    """Split a well-formed line into unquoted fields. Most lack quotes and use a plain split."""
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    unquoted = transform(quoted_fields, _unquote)
    return when(text.contains('"'), unquoted).otherwise(split(text, ","))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the lineage and typed signal columns of accepted lines."""
    return parsed.filter(col("outcome") == ACCEPTED).select(
        *LINEAGE_COLUMNS, *schemas.SIGNALS.names
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lineage columns, reject reason and raw text of rejected lines."""
    rejected = parsed.filter(col("outcome").isin(*REJECT_REASONS))
    return rejected.select(
        *LINEAGE_COLUMNS, col("outcome").alias("reject_reason"), "line_text"
    )


def count_outcomes_by_file(parsed: DataFrame) -> DataFrame:
    """Return one row per file with line counts for each parse outcome."""
    outcome = col("outcome")
    return parsed.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        count_if(outcome == SKIPPED).alias("skipped"),
        count_if(outcome == ACCEPTED).alias("accepted"),
        *(
            count_if(outcome == reason).alias(f"rejected_{reason}")
            for reason in REJECT_REASONS
        ),
    )
