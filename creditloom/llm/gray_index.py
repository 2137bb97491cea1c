"""Match 64-bit fingerprints by Hamming distance, using a hierarchical index in Gray order.

Neighbours in Gray order share most of their leading bits. Each index node stores the bits common to
all fingerprints in its subtree as a mask and a pattern (the HA-Index of Tang et al., EDBT 2015). If
the patterns of two nodes already differ in too many bits, all pairs across their subtrees are
pruned at once.

One index is built for each of ``max_distance + 1`` bit bands, with the fingerprints rotated so that
the band comes first. Any two matching fingerprints have a rotation in which their first n bands
differ in fewer than n bits, for every n (Qin and Xiao, arXiv:1804.01614). Enforcing this tighter
bound on each prefix therefore loses no matches.

The top-level nodes are bounded-size blocks, paired by a Spark join. Lower levels are built and
searched within a task. Dense clusters of similar fingerprints are split into blocks like any other
range of the sort order.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    when,
)

from creditloom.llm.batches import batch_by_length, list_array
from creditloom.llm.components import union_roots
from creditloom.llm.frames import salted_join
from creditloom.runtime import checkpointed

BITS = 64
DEFAULT_BLOCK_SIZE = 2**16
FAN_OUT = 4
PAIRS_PER_STEP = 2**14

_BLOCK_SCHEMA = "rotation int, head long, mask long, pattern long, codes array<long>"


class Nodes(NamedTuple):
    """One index level: a mask of the bits shared by each node's members, and their values."""

    mask: np.ndarray
    pattern: np.ndarray

    def above(self, starts: np.ndarray) -> "Nodes":
        """Build the parent level, with one node for the range beginning at each of ``starts``."""
        pattern = np.bitwise_and.reduceat(self.pattern, starts)
        varying_bits = pattern ^ np.bitwise_or.reduceat(self.pattern, starts)
        return Nodes(
            np.bitwise_and.reduceat(self.mask, starts) & ~varying_bits, pattern
        )

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the bits where every member of one node differs from every member of the other."""
        return (
            (self.pattern[left] ^ self.pattern[right])
            & self.mask[left]
            & self.mask[right]
        )

    def all_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether all members of both nodes have the same value."""
        varying_bits = ~(self.mask[left] & self.mask[right])
        return (varying_bits | (self.pattern[left] ^ self.pattern[right])) == 0


def _build_leaf_nodes(values: np.ndarray) -> Nodes:
    return Nodes(~np.zeros(len(values), np.uint64), values.view(np.uint64))


def _build_tree_levels(values: np.ndarray) -> list[Nodes]:
    levels = [_build_leaf_nodes(values)]
    while (num_nodes := len(levels[-1].mask)) > 1:
        levels.append(levels[-1].above(np.arange(0, num_nodes, FAN_OUT)))
    return levels


def _band_shifts(max_distance: int) -> list[int]:
    """Return right shifts, where entry n extracts the prefix that may differ in at most n bits."""
    band_width = BITS // (max_distance + 1)
    return [
        BITS - band_width * num_bands for num_bands in range(1, max_distance + 1)
    ] + [0]


def cluster_codes(codes: np.ndarray, max_distance: int) -> np.ndarray:
    """Map each rotated, Gray-ordered fingerprint to the smallest index in its cluster.

    Node pairs whose members are all connected already are also pruned, which avoids comparing
    every pair in a dense cluster.
    """
    roots = np.arange(len(codes))
    component_levels = _build_tree_levels(roots)
    for edges in batch_by_length(
        _find_near_pairs(_build_tree_levels(codes), component_levels, max_distance),
        len(codes) // 8,
    ):
        roots = union_roots(roots, *np.concatenate(edges).T)
        component_levels[:] = _build_tree_levels(roots)
    return roots


def _find_near_pairs(
    levels: list[Nodes], component_levels: list[Nodes], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield matching leaf pairs by traversing node pairs depth-first in bounded batches."""
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(len(levels) - 1, left_child[:1], right_child[:1])]
    while stack:
        level, left, right = stack.pop()
        diff_bits = levels[level].differences(left, right)
        for max_diffs, shift in reversed(list(enumerate(_band_shifts(max_distance)))):
            candidates = np.flatnonzero(
                np.bitwise_count(diff_bits >> shift) <= max_diffs
            )
            left = left[candidates]
            right = right[candidates]
            diff_bits = diff_bits[candidates]
        is_unconnected = ~component_levels[level].all_equal(left, right)
        left = left[is_unconnected]
        right = right[is_unconnected]
        if level == 0:
            yield np.column_stack([left, right])
            continue
        left = np.add.outer(left * FAN_OUT, left_child).ravel()
        right = np.add.outer(right * FAN_OUT, right_child).ravel()
        pairs = np.flatnonzero((left <= right) & (right < len(levels[level - 1].mask)))
        for start in range(0, len(pairs), PAIRS_PER_STEP):
            batch = pairs[start : start + PAIRS_PER_STEP]
            stack.append((level - 1, left[batch], right[batch]))


def spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialised and have a ``fingerprint`` column of distinct longs.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, not {max_distance}."
        )
    blocks = checkpointed(_build_blocks(fingerprints, max_distance, block_size))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, code_list in zip(
                batch["rotation"].to_numpy(), batch["codes"]
            ):
                codes = code_list.values.to_numpy()
                roots = codes[cluster_codes(codes, max_distance)]
                edges = {
                    "rotation": np.full(len(codes), rotation),
                    "code": codes,
                    "root": roots,
                }
                yield pa.record_batch(edges).filter(codes != roots)

    left = blocks.select("rotation", "head", "codes")
    right = left.toDF("rotation", "other_head", "other_codes")
    combined_codes = when(
        col("head") != col("other_head"), concat("codes", "other_codes")
    )
    inverse_rotation = BITS - col("rotation")
    return (
        _candidate_block_pairs(blocks.drop("codes"), max_distance)
        .join(left, ["rotation", "head"])
        .join(right, ["rotation", "other_head"])
        .select("rotation", coalesce(combined_codes, "codes").alias("codes"))
        .mapInArrow(find_edges, "rotation int, code long, root long")
        .select(
            _rotate_left(col("code"), inverse_rotation),
            _rotate_left(col("root"), inverse_rotation),
        )
        .toDF("fingerprint", "other")
    )


def _rotate_left(code: Column, bits: Column) -> Column:
    wrapped = call_function("shiftrightunsigned", code, BITS - bits)
    return call_function("shiftleft", code, bits).bitwiseOR(wrapped)


def _sort_by_gray_order(fingerprints: DataFrame, num_bands: int) -> DataFrame:
    rotations = explode(lit([BITS * band // num_bands for band in range(num_bands)]))
    rank = col("rank")
    ranked = (
        fingerprints.select("fingerprint", rotations.alias("rotation"))
        .select(
            "rotation", _rotate_left(col("fingerprint"), col("rotation")).alias("code")
        )
        .withColumn("rank", col("code"))
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    unsigned_rank = rank.bitwiseXOR(-(2 ** (BITS - 1)))
    partitioned = ranked.repartitionByRange("rotation", unsigned_rank)
    return partitioned.sortWithinPartitions("rotation", unsigned_rank).drop("rank")


def _build_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Split the Gray order into blocks, each keyed by ``head``, the first of its ``codes``.

    Matching codes share a leading band. A block holds either all codes for its leading bands or
    codes from a single leading band, so the leading band of its head can serve as the join key for
    finding candidate blocks.
    """
    shift = _band_shifts(max_distance)[0]

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batch_by_length(batches, block_size)):
            rotations = table["rotation"].to_numpy()
            codes = table["code"].to_numpy()
            rotation_starts = np.flatnonzero(np.diff(rotations)) + 1
            boundaries = {
                *range(0, len(codes), block_size),
                *rotation_starts,
                len(codes),
            }
            for start, end in pairwise(sorted(boundaries)):
                band_starts = (
                    start + 1 + np.flatnonzero(np.diff(codes[start:end] >> shift))
                )
                boundaries.update(band_starts[:1], band_starts[-1:])
            offsets = np.array(sorted(boundaries))
            nodes = _build_leaf_nodes(codes).above(offsets[:-1])
            yield pa.record_batch(
                {
                    "rotation": rotations[offsets[:-1]],
                    "head": codes[offsets[:-1]],
                    "mask": nodes.mask.view(np.int64),
                    "pattern": nodes.pattern.view(np.int64),
                    "codes": list_array(np.diff(offsets), codes),
                }
            )

    return _sort_by_gray_order(fingerprints, max_distance + 1).mapInArrow(
        split_into_blocks, _BLOCK_SCHEMA
    )


def _candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Pair each block with itself and with blocks whose shared bits meet the distance bounds."""
    shifts = _band_shifts(max_distance)
    band = struct(
        "rotation", shiftrightunsigned("head", shifts[0]).alias("bits")
    ).alias("band")
    other_blocks = blocks.select(
        band,
        *(col(name).alias(f"other_{name}") for name in ("head", "mask", "pattern")),
    )
    diff_bits = expr("(pattern ^ other_pattern) & mask & other_mask")
    distance_conditions = [
        bit_count(shiftrightunsigned(diff_bits, shift)) <= max_diffs
        for max_diffs, shift in enumerate(shifts)
    ]
    return (
        salted_join(blocks.select("*", band), other_blocks, "band")
        .filter(reduce(and_, distance_conditions, col("head") <= col("other_head")))
        .select("rotation", "head", "other_head")
    )
