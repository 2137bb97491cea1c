"""Exact, task-local cosine reranking of the candidate rows that share a leaf with a query."""

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.batches import batch_by_length, positions_in_runs

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "distance": pa.float64(), "id": pa.int64()}
)
TILE_SIZE = 1024

_COSINE_SENTINEL = -2.0
_ROUNDING_MARGIN = 1e-9

# Query indices and row indices. Every row in a tile is a candidate for every query in it.
Tile = tuple[np.ndarray, np.ndarray]


class Vectors(NamedTuple):
    """Ids and their vectors, scaled by powers of two to avoid overflow when squaring."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Vectors":
        """Build from a non-empty batch or table with ``id`` and ``vector`` columns."""
        flat = pa.table(batch)["vector"].combine_chunks().flatten()
        values = flat.to_numpy().astype(np.float64).reshape(len(batch), -1)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            batch["id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    @property
    def units(self) -> np.ndarray:
        """The L2-normalised vectors."""
        return self.values / self.norms[:, None]


def iter_tiles(query_idx: np.ndarray, row_idx: np.ndarray) -> Iterator[Tile]:
    """Split the cross product of queries and rows into tiles of at most ``TILE_SIZE`` per side."""

    def split_indices(indices: np.ndarray) -> list[np.ndarray]:
        return [indices[i : i + TILE_SIZE] for i in range(0, len(indices), TILE_SIZE)]

    return product(split_indices(query_idx), split_indices(row_idx))


def iter_leaf_tiles(
    query_leaves: pa.ListArray, row_leaves: pa.ListArray
) -> Iterator[Tile]:
    """Yield tiles of the queries and rows that share a leaf, given the leaf ids of each."""
    queries_by_leaf = _group_by_leaf(query_leaves)
    rows_by_leaf = _group_by_leaf(row_leaves)
    for leaf in sorted(queries_by_leaf.keys() & rows_by_leaf.keys()):
        yield from iter_tiles(queries_by_leaf[leaf], rows_by_leaf[leaf])


def _group_by_leaf(leaf_lists: pa.ListArray) -> dict[int, np.ndarray]:
    leaves = leaf_lists.flatten().to_numpy()
    order = np.argsort(leaves)
    starts = np.flatnonzero(np.diff(leaves[order], prepend=-1))
    parent_idx = pc.list_parent_indices(leaf_lists).to_numpy()[order]
    return dict(zip(leaves[order[starts]].tolist(), np.split(parent_idx, starts[1:])))


def top_k_matches(
    queries: Vectors, rows: Vectors, tiles: Iterable[Tile], k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest candidates, with negated cosine similarity as ``distance``.

    Ties are broken by the smaller id. Candidates are deduplicated, and self-matches (rows with the
    query's own id) are excluded.

    Floating-point rounding in a matrix product depends on the matrix shapes, so the product is only
    a prefilter. The final cosines are summed in a fixed order to be reproducible across tasks.
    """
    query_units, row_units = queries.units, rows.units
    kth_best = np.full(len(queries.ids), _COSINE_SENTINEL)

    def prefilter_pairs(query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        approx_cosines = query_units[query_idx] @ row_units[row_idx].T
        approx_cosines[queries.ids[query_idx, None] == rows.ids[row_idx]] = -np.inf
        cutoff = kth_best[query_idx, None]
        if (exceeds_k := np.count_nonzero(approx_cosines >= cutoff, axis=1) > k).any():
            cutoff[exceeds_k] = np.partition(approx_cosines[exceeds_k], -k, axis=1)[
                :, [-k]
            ]
        query_pos, row_pos = np.nonzero(approx_cosines >= cutoff - _ROUNDING_MARGIN)
        return query_idx[query_pos] * len(rows.ids) + row_idx[row_pos]

    pairs = np.empty(0, np.int64)
    cosines = np.empty(0)
    for batch in batch_by_length(
        (prefilter_pairs(*tile) for tile in tiles), k * len(queries.ids)
    ):
        pairs = np.unique(np.concatenate([pairs, *batch]))
        query_idx, row_idx = np.divmod(pairs, len(rows.ids))
        dots = sum(
            q[query_idx] * r[row_idx] for q, r in zip(queries.values.T, rows.values.T)
        )
        cosines = dots / (queries.norms[query_idx] * rows.norms[row_idx])
        order = np.lexsort([rows.ids[row_idx], -cosines, query_idx])
        ranks = positions_in_runs(np.bincount(query_idx))
        top_k_idx = order[ranks < k]
        kth_idx = order[ranks == k - 1]
        kth_best[query_idx[kth_idx]] = cosines[kth_idx]
        pairs = pairs[top_k_idx]
        cosines = cosines[top_k_idx]
    query_idx, row_idx = np.divmod(pairs, len(rows.ids))
    return pa.record_batch(
        [queries.ids[query_idx], -cosines, rows.ids[row_idx]], schema=MATCH_SCHEMA
    )
