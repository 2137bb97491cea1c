"""Line-level deduplication of boilerplate such as menus, notices and signatures.

Lines are counted by their 128-bit hashes, so document text is shuffled only once, in the join with
the positions of the lines to drop.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
)

from creditloom.llm.frames import (
    ascii_lower,
    row_key,
    salted_join,
    unique_column_name,
    sanitize_text,
)
from creditloom.runtime import checkpointed


def line_key(line: Column) -> Column:
    """Build a line's deduplication key by trimming ASCII whitespace and lower-casing A-Z."""
    return ascii_lower(btrim(line, lit(string.whitespace)))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    with_counts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines repeated across documents; ``with_counts`` adds ``n_lines`` and ``n_dropped``.

    If a ``line_key`` has at least ``min_length`` characters and occurs in ``min_documents`` or more
    documents, its lines are dropped from all but the one with the largest id. Other lines are
    unchanged.

    All rows are preserved, regardless of text length. A null or empty text counts as one empty line
    and is returned empty. Rows with the same id count as one document, as do all rows with a null
    id, which sorts lowest. Other columns are preserved unless an added column overwrites them.
    Empty input produces empty output.
    """
    join_key = row_key(id_col, text_col)
    lines = split(sanitize_text(text_col), "\n")
    line_hashes = checkpointed(
        docs.select(join_key.alias("row"), lines.alias("lines"))
        .select("row", posexplode("lines").alias("position", "line"))
        .filter(length(btrim("line", lit(string.whitespace))) >= min_length)
        .select("row", "position", unhex(md5(line_key(col("line")))).alias("hash"))
    )
    repeated_hashes = (
        line_hashes.select("hash", "row.id")
        .distinct()
        .groupBy("hash")
        .agg(count("*").alias("documents"), F.max("id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    key_col, dropped_col, lines_col = (
        unique_column_name(docs, stem) for stem in ("row", "dropped", "lines")
    )
    lines_to_drop = (
        salted_join(line_hashes, repeated_hashes, "hash")
        .filter(~col("row.id").eqNullSafe(col("keeper")))
        .groupBy(col("row").alias(key_col))
        .agg(collect_set("position").alias(dropped_col))
    )
    dropped_positions = coalesce(dropped_col, array())
    kept_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_positions
    )
    updates = {
        text_col: array_join(
            transform(kept_positions, lambda i: get(lines_col, i)), "\n"
        )
    }
    if with_counts:
        updates["n_lines"] = size(lines_col).cast("long")
        updates["n_dropped"] = size(dropped_positions).cast("long")
    joined = docs.join(lines_to_drop, join_key == col(key_col), "left")
    return (
        joined.withColumn(lines_col, lines)
        .withColumns(updates)
        .drop(key_col, dropped_col, lines_col)
    )
