"""Detect benchmark items in documents, even when numbers, names and units have been substituted.

Both sides are tokenized in several modes (the ``reading`` column): verbatim, and as templates with
typed placeholders for single words and for whole phrases. Each mode's n-gram windows are joined on
their hashes. A span of consecutive matching windows must then fill its slots consistently: the
document repeats a value exactly where the benchmark does (parameterised matching, Baker, STOC 1993).

The benchmark can be any size. A window counts for every item that contains it, but when a document
matches several items identically, only the first is compared, so a common template or prefix does
not cause a join explosion. Only a bounded-size Bloom filter is broadcast. It drops nearly all
windows of clean text before the shuffle and has no false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    expr,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    nullifzero,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from creditloom.llm.batches import list_array, splitmix64, start_offsets, text_slices
from creditloom.llm.frames import join_on_row_key, row_key, salted_join, sanitize_text
from creditloom.llm.templates import TokenizedTexts, Slot, TemplateReader
from creditloom.llm.words import window_hashes
from creditloom.runtime import checkpointed

MAX_FILTER_WORDS = 2**22

# Offsets of the six-bit hash fields that select which bits to set in one 64-bit Bloom filter word.
_FILTER_FIELDS = (40, 46, 52, 58)
_WINDOW_SCHEMA = """hash long, start long, echoes array<int>, reading byte, words long,
    starts_fixed boolean, later_fixed int"""
_LITERAL_READING = 0


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for reporting a match as a benchmark leak.

    Consistent windows of ``window`` words must cover at least ``min_words`` of an item's words, or
    a ``min_share`` fraction of them. An item shorter than ``window`` is a single window, and items
    with fewer than ``shortest_item`` words are ignored. So are spans whose fixed (non-slot) words
    total less than half a window, since any table of numbers or list of names would match them.
    Only the slot types in ``tied`` are checked for consistency.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.8
    shortest_item: int = 5
    tied: tuple[Slot, ...] = (Slot.NUMBER, Slot.NAME, Slot.UNIT)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated``, ``item_id``, ``matched_words`` and ``is_verbatim``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The last three output columns describe
    the leak with the most matched words and are null for clean documents. Ties prefer a verbatim
    leak, then the smaller item id. A passage shared by several items counts for each of them.

    Texts are searched in full. Null and empty documents are clean, and null and empty items match
    nothing. Null ids and duplicate documents are preserved, while duplicate items count once. Other
    columns are ignored. If the benchmark is empty, every document is clean.
    """
    key = row_key(id_col, text_col)
    sort_key = struct(-col("matched_words"), ~col("is_verbatim"), "item_id")
    details = struct("item_id", "matched_words", "is_verbatim")
    leaks = _find_leaks(docs, benchmark, settings, id_col, text_col)
    largest_leaks = leaks.groupBy("row").agg(min_by(details, sort_key).alias("leak"))
    return (
        docs.select(key.alias("row"))
        .join(largest_leaks, "row", "left")
        .select(
            col("row.id").alias(id_col),
            isnotnull("leak").alias("contaminated"),
            "leak.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, keeping all columns."""
    leaks = _find_leaks(docs, benchmark, settings, id_col, text_col)
    return join_on_row_key(
        docs, row_key(id_col, text_col), leaks.select("row"), "left_anti"
    )


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return benchmark leaks for each document ``row``, always including its largest.

    Consider the rarest window that an item shares with a document. The first item with the same
    ``stem`` digest at that window matches everything this item does, so its leak is at least as
    large unless it has a slot conflict. Documents with a conflict are therefore rechecked against
    every distinct template they share a window with.
    """
    item_windows = checkpointed(_item_windows(benchmark, settings))
    doc_windows = checkpointed(
        _document_windows(docs, item_windows, settings, id_col, text_col)
    )
    spans = checkpointed(
        _stretches(
            _candidate_pairs(doc_windows, item_windows, "stem"),
            doc_windows,
            item_windows,
        )
    )
    conflict_rows = spans.filter("not is_consistent").select("row")
    if not conflict_rows.isEmpty():
        recheck_windows = doc_windows.filter(col("reading") != _LITERAL_READING).join(
            conflict_rows, "row", "left_semi"
        )
        spans = spans.union(
            _stretches(
                _candidate_pairs(recheck_windows, item_windows, "whole"),
                recheck_windows,
                item_windows,
            )
        )
    matched_words = F.size(array_distinct(flatten(collect_set("in_item"))))
    return (
        spans.filter("is_consistent and is_evidence")
        .groupBy("row", "item")
        .agg(matched_words.alias("matched_words"), F.min("needed").alias("needed"))
        .filter("matched_words >= needed")
        .select(
            "row", col("item.id").alias("item_id"), "matched_words", "item.is_verbatim"
        )
    )


def _candidate_pairs(found: DataFrame, wanted: DataFrame, digest_col: str) -> DataFrame:
    """Join document windows (``found``) to item windows (``wanted``) to get (row, item) pairs.

    Only the first item is kept for each combination of window hash and ``digest_col``.
    """
    first_items = wanted.groupBy("hash", digest_col).agg(F.min("item").alias("item"))
    return (
        salted_join(found.select("row", "hash"), first_items, "hash")
        .select("row", "item")
        .distinct()
    )


def _stretches(pairs: DataFrame, found: DataFrame, wanted: DataFrame) -> DataFrame:
    """Group each pair's matching windows into spans consecutive in both ``row`` and ``item``."""
    window_struct = struct(*wanted.drop("item", "stem", "whole").columns)
    items = wanted.groupBy("item").agg(collect_list(window_struct).alias("windows"))
    alignment_cols = ["row", "item", "reading", "shift"]
    span_id = col("start") - row_number().over(
        Window.partitionBy(alignment_cols).orderBy("start")
    )
    conflict_pos = coalesce(_last_conflict(), lit(-1))
    fixed_words = count_if("starts_fixed") + max_by("later_fixed", "start")
    last_word_pos = col("item_start") + F.size("echoes") - 1
    return (
        salted_join(checkpointed(pairs), items, "item")
        .select("row", "item", inline("windows"))
        .join(found, ["row", "hash"])
        .withColumn("shift", col("item_start") - col("start"))
        .withColumn("stretch", span_id)
        .groupBy(*alignment_cols, "stretch")
        .agg(
            (F.max(conflict_pos) < F.min("start")).alias("is_consistent"),
            (2 * fixed_words >= F.min(F.size("echoes"))).alias("is_evidence"),
            sequence(F.min("item_start"), F.max(last_word_pos)).alias("in_item"),
            F.min("needed").alias("needed"),
        )
    )


def _document_windows(
    docs: DataFrame,
    wanted: DataFrame,
    settings: MatchSettings,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the deduplicated document windows that pass the benchmark's Bloom filter."""
    counts_by_size = dict(wanted.groupBy(F.size("item_echoes")).count().collect())
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(wanted, sum(counts_by_size.values()))
    )

    def may_match(hashes: np.ndarray, size: int, word_counts: np.ndarray) -> np.ndarray:
        filter_words = bloom.value[hashes & np.uint64(len(bloom.value) - 1)]
        bits = [filter_words >> ((hashes >> offset) & 63) for offset in _FILTER_FIELDS]
        return np.bitwise_and.reduce(bits) & 1 == 1

    windows = _extract_windows(
        docs, id_col, text_col, settings, list(counts_by_size), may_match
    )
    return windows.select("row", "hash", "reading", "start", "echoes").distinct()


def _last_conflict() -> Column:
    """Return the last document position whose value only one side repeats within this window.

    It is a conflict only if it falls inside the matched span, since earlier text is not compared.
    """

    def conflict_distance(doc_distance: Column, item_distance: Column) -> Column:
        return when(
            doc_distance != item_distance,
            least(nullifzero(doc_distance), nullifzero(item_distance)),
        )

    distances = zip_with("echoes", "item_echoes", conflict_distance)
    return col("start") + array_max(
        transform(distances, lambda distance, i: i - distance)
    )


def _item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return each ``item``'s verbatim and template windows, with its word threshold ``needed``.

    ``whole`` is a digest of all the item's windows. ``stem`` is a running digest up to the current
    window, with windows ordered by descending frequency in the benchmark.
    """

    def is_item_window_size(
        hashes: np.ndarray, size: int, word_counts: np.ndarray
    ) -> np.ndarray:
        return np.minimum(word_counts, settings.window) == size

    sizes = list(
        range(min(settings.shortest_item, settings.window), settings.window + 1)
    )
    item_key = col("row").withField("is_verbatim", col("reading") == _LITERAL_READING)
    required_words = least(lit(settings.min_words), settings.min_share * col("words"))
    items = benchmark.select("item_id", "text").distinct()
    windows = checkpointed(
        _extract_windows(
            items, "item_id", "text", settings, sizes, is_item_window_size
        ).select(
            item_key.alias("item"),
            "hash",
            col("start").alias("item_start"),
            col("echoes").alias("item_echoes"),
            required_words.alias("needed"),
            "starts_fixed",
            "later_fixed",
        )
    )
    digest = bit_xor(xxhash64("hash", "item_start", "item_echoes", "needed"))
    by_item = Window.partitionBy("item")
    return salted_join(windows, windows.groupBy("hash").count(), "hash").select(
        *windows.columns,
        digest.over(by_item.orderBy(desc("count"), "hash")).alias("stem"),
        digest.over(by_item).alias("whole"),
    )


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    size = min(1 << (4 * count).bit_length(), MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(hash >>> {offset} & 63))" for offset in _FILTER_FIELDS
    )
    by_word = windows.groupBy(col("hash").bitwiseAND(size - 1))
    indices, filter_words = by_word.agg(bit_or(expr(mask_sql))).toArrow().columns
    bloom = np.zeros(size, np.int64)
    bloom[indices.to_numpy()] = filter_words.to_numpy()
    return bloom.view(np.uint64)


def _extract_windows(
    df: DataFrame,
    id_col: str,
    text_col: str,
    settings: MatchSettings,
    sizes: list[int],
    predicate: Callable[[np.ndarray, int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract windows in every mode, filtered by ``predicate(hashes, size, word_counts)``."""

    def build_batch(
        row_keys: pa.Array, tokens: TokenizedTexts, mode: int, size: int
    ) -> pa.RecordBatch:
        word_counts = np.bincount(tokens.text, minlength=len(row_keys))
        hashes = splitmix64(window_hashes(tokens.symbols, size) + np.uint64(mode))
        starts = np.flatnonzero(
            predicate(hashes, size, word_counts[tokens.text[: len(hashes)]])
        )
        windows = np.add.outer(starts, np.arange(size))
        windows = windows[tokens.text[windows[:, 0]] == tokens.text[windows[:, -1]]]
        is_fixed = ~tokens.is_slot[windows]
        starts = windows[:, 0]
        row_indices = tokens.text[windows[:, 0]]
        return pa.record_batch(
            {
                "row": row_keys.take(row_indices),
                "hash": hashes[starts].view(np.int64),
                "start": starts - start_offsets(word_counts)[row_indices],
                "echoes": list_array(
                    np.full(len(windows), size), tokens.echo[windows].ravel()
                ),
                "reading": np.full(len(windows), mode, np.int8),
                "words": word_counts[row_indices],
                "starts_fixed": is_fixed[:, 0],
                "later_fixed": is_fixed[:, 1:].sum(axis=1, dtype=np.int32),
            }
        )

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TemplateReader(settings.tied)
        for sub_batch in (
            batch[span] for batch in batches for span in text_slices(batch["text"])
        ):
            for mode, tokens in enumerate(reader.read(sub_batch["text"].to_pylist())):
                yield from (
                    build_batch(sub_batch["row"], tokens, mode, size) for size in sizes
                )

    texts = df.select(
        row_key(id_col, text_col).alias("row"), sanitize_text(text_col).alias("text")
    )
    schema = StructType([texts.schema["row"], *StructType.fromDDL(_WINDOW_SCHEMA)])
    return texts.mapInArrow(generate_windows, schema)
