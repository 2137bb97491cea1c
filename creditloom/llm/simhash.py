"""Near-duplicate document detection with SimHash fingerprints (Charikar, STOC 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group
of exact duplicates costs the same to search as a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnotnull, isnull, struct
from xxhash import xxh64_intdigest

from creditloom.llm.batches import map_texts
from creditloom.llm.components import connected_components
from creditloom.llm.frames import join_on_row_key, row_key, salted_join, sanitize_text
from creditloom.llm.gray_index import BITS, spanning_edges
from creditloom.runtime import checkpointed

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SHINGLES_PER_STEP = 2**15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased and words are split on ASCII whitespace. Shingles are not deduplicated. A
    text shorter than ``shingle_words`` is a single shingle, and one with no words hashes to 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * votes > len(words) - width + 1).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, hex ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and ``component_id`` is
    the smallest id in the connected component. Texts are not truncated. Null and empty texts have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved. A row with a null id
    can link other rows, but ``component_id`` is null only if the component has no non-null id.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    groups = _assign_duplicate_groups(
        docs, row_key(id_col, text_col), text_col, shingle_words, max_distance
    )
    return groups.select(
        col("row.id").alias(id_col),
        fingerprint_hex,
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of ``near_duplicate_groups``.

    The row with the smallest id is kept, with ties broken by the text hash. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    key = row_key(id_col, text_col)
    duplicate_keys = checkpointed(
        _assign_duplicate_groups(docs, key, text_col, shingle_words, max_distance)
        .groupBy("row", (col("row") == col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    unique_leaders = join_on_row_key(
        docs, key, duplicate_keys.select("row"), "left_anti"
    )
    duplicate_leader_keys = duplicate_keys.filter("leads").select("row")
    if duplicate_leader_keys.isEmpty():
        return unique_leaders
    duplicate_leaders = join_on_row_key(docs, key, duplicate_leader_keys, "left_semi")
    return unique_leaders.union(duplicate_leaders.dropDuplicates([id_col, text_col]))


def _assign_duplicate_groups(
    docs: DataFrame, key: Column, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``row``), ``fingerprint`` and canonical row key (``leader``)."""

    def fingerprint_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    fingerprint_expr = map_texts(
        sanitize_text(text_col), lambda: fingerprint_batch, "long"
    )
    rows = checkpointed(
        docs.select(key.alias("row"), fingerprint_expr.alias("fingerprint"))
    )
    first_row = F.min(struct(isnull("row.id").alias("is_nameless"), "row"))
    distinct_fingerprints = checkpointed(
        rows.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    components = connected_components(
        spanning_edges(distinct_fingerprints, max_distance)
    )
    with_roots = checkpointed(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "root"), "fingerprint", "left"
        )
    )
    members = with_roots.filter(isnotnull("root"))
    leaders = members.groupBy("root").agg(F.min("first").alias("first"))
    with_leaders = salted_join(members.drop("first"), leaders, "root").unionByName(
        with_roots.filter(isnull("root"))
    )
    leader_lookup = with_leaders.select("fingerprint", col("first.row").alias("leader"))
    return salted_join(rows, leader_lookup, "fingerprint")
