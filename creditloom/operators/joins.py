"""Join helpers that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_KEYS = 1_000_000
MAX_HOT_KEYS = 1_000


def star_join(
    base: DataFrame, inner: Iterable[DataFrame] = (), left: Iterable[DataFrame] = ()
) -> DataFrame:
    """Join tables on ``borrower_id``: ``inner`` ones are required, ``left`` ones optional."""
    for how, tables in (("inner", inner), ("left", left)):
        for table in tables:
            base = base.join(table, "borrower_id", how)
    return base


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has one row per key, salting hot keys to avoid skew.

    Rows with a hot key are salted by their source partition id, which is stable across task
    retries. Only the hot keys' rows of ``lookup_df`` are replicated for each salt. If ``df`` is
    expensive to compute, pass a cheaper DataFrame with similar key frequencies as ``keys_like``.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = xxhash64(key).isin(
        _find_hot_key_hashes(df if keys_like is None else keys_like, key, num_salts)
    )
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        df.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", exploded_salts), [key, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_key_hashes(df: DataFrame, key: str, num_partitions: int) -> list[int]:
    """Return the hashes of keys, including null, that would each fill half a shuffle partition.

    Uses a single-pass top-k sketch. A key with fewer rows than there are partitions is not worth
    salting and is excluded, so salting never adds more rows than it redistributes.
    """
    top_keys = expr(
        f"approx_top_k(xxhash64({key}), {MAX_HOT_KEYS}, {20 * MAX_HOT_KEYS})"
    )
    row_count, candidates = df.agg(F.count("*"), top_keys).first()
    threshold = max(row_count / num_partitions / 2, num_partitions)
    return [key_hash for key_hash, count in candidates if count > threshold]


def select_batch_keys(
    batch: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the cached ``batch``'s keys for filtering: broadcast if small, else deduplicated."""
    keys = batch.select(key)
    return broadcast(keys) if batch.count() <= max_keys else keys.distinct()


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter ``table`` to the join keys of the cached ``batch``, if the batch is small.

    A broadcast semi join filters the table as it is scanned, which avoids shuffling all of it.
    For a larger batch, the table is returned unchanged.
    """
    if batch.count() > max_keys:
        return table
    return table.join(broadcast(batch.select(key)), key, "semi")


def split_possible_duplicates(
    df: DataFrame, key: str, num_words: int = MAX_BROADCAST_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely unique and possible duplicates.

    Only key hashes are shuffled. Duplicate hashes set a bit in a broadcast bitmap of at most
    ``num_words`` 64-bit words. As with a Bloom filter, false positives can occur: a unique row
    that collides with a set bit is treated as a possible duplicate.
    """
    dup_hashes = (
        df.groupBy(xxhash64(key).alias("hashed")).count().filter(col("count") > 1)
    )

    def word_idx(hashed: Column) -> Column:
        return shiftrightunsigned(hashed, 6) % num_words

    def mask(hashed: Column) -> Column:
        bit_offset = hashed.bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_offset)

    hashed = col("hashed")
    bitmap = dup_hashes.groupBy(word_idx(hashed).alias("_word")).agg(
        bit_or(mask(hashed)).alias("_bits")
    )
    joined = df.join(broadcast(bitmap), word_idx(xxhash64(key)) == col("_word"), "left")
    is_unique = coalesce(col("_bits"), lit(0)).bitwiseAND(mask(xxhash64(key))) == 0
    return joined.filter(is_unique).select(df.columns), joined.filter(
        ~is_unique
    ).select(df.columns)


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's single ``summary`` row, using null-safe key matching.

    Uses a broadcast join if the summary is small at runtime, and a salted shuffle join otherwise.
    """
    join_key = struct(*keys)
    summary = summary.withColumn("_group", join_key).drop(*keys)
    df = df.withColumn("_group", join_key)
    head = summary.limit(max_broadcast_rows + 1).toArrow()
    if head.num_rows > max_broadcast_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return salted_lookup(df, summary, "_group", how).drop("_group")
    local_summary = df.sparkSession.createDataFrame(head, summary.schema)
    return df.join(broadcast(local_summary), "_group", how).drop("_group")
