"""Column expressions and join helpers shared by the operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    translate,
    xxhash64,
)

from creditloom.runtime import checkpointed

SALTED_KEYS = 10_000
ROWS_PER_SALT = 100
MAX_SALTS = 2**16
MAX_BROADCAST_KEYS = 500_000


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result does not depend on the Unicode version or locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a key for joining results back to their rows, even if ids are null or not unique."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of ``struct_col`` into columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys to handle skew in ``rows``.

    Only the ``SALTED_KEYS`` most frequent keys are broadcast, and each is salted in proportion to
    its row count. No other key can account for more than one in ``SALTED_KEYS`` rows. ``rows`` is
    read twice, so it should be cached or checkpointed.
    """
    num_salts_col = unique_column_name(rows, "salts")
    salt_col = unique_column_name(rows, "salt")
    hot_keys = (
        rows.groupBy(key)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias(num_salts_col))
        .filter(col(num_salts_col) > 1)
        .orderBy(desc(num_salts_col), key)
        .limit(SALTED_KEYS)
    )
    num_salts = least(coalesce(num_salts_col, lit(1)), lit(MAX_SALTS))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn(salt_col, salt)
            .drop(num_salts_col)
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [key, salt_col], how).drop(salt_col)


def join_on_row_key(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``docs`` on ``key`` against a single-column DataFrame of row keys.

    The distinct keys are counted first. Up to ``MAX_BROADCAST_KEYS`` are broadcast to avoid
    shuffling the document text; larger sets fall back to a shuffle join.
    """
    key_col = unique_column_name(docs, "listed")
    keys = checkpointed(keys.toDF(key_col).distinct())
    should_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    return docs.join(
        broadcast(keys) if should_broadcast else keys, key == col(key_col), how
    )
