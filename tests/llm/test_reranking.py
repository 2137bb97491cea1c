"""Tests for exact reranking of rows that share a leaf with a query, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.reranking import (
    TILE_SIZE,
    Vectors,
    top_k_matches,
    iter_leaf_tiles,
    iter_tiles,
)

# Small integer components produce many exact ties.
vectors = st.lists(st.integers(-2, 2).map(float), min_size=3, max_size=3).filter(any)
leaves = st.lists(st.integers(0, 5), min_size=1, max_size=4, unique=True)
entries = st.lists(
    st.fixed_dictionaries({"vector": vectors, "leaves": leaves}), min_size=1
)


def cosine_similarity(a, b):
    return np.dot(a, b) / (math.sqrt(np.dot(a, a)) * math.sqrt(np.dot(b, b)))


def numbered(records):
    return [record | {"id": -index} for index, record in enumerate(records)]


@settings(deadline=None)
@given(entries.map(numbered), entries.map(numbered), st.integers(1, 4))
def test_top_k_matches_brute_force_over_shared_leaves(queries, rows, k):
    expected = []
    for query in queries:
        expected += sorted(
            (query["id"], -cosine_similarity(query["vector"], row["vector"]), row["id"])
            for row in rows
            if row["id"] != query["id"] and set(row["leaves"]) & set(query["leaves"])
        )[:k]
    query_batch, candidate_batch = map(pa.RecordBatch.from_pylist, (queries, rows))
    tiles = iter_leaf_tiles(query_batch["leaves"], candidate_batch["leaves"])
    actual = top_k_matches(
        Vectors.of(query_batch), Vectors.of(candidate_batch), tiles, k
    )
    assert list(zip(*actual.to_pydict().values())) == expected


def test_tiles_are_bounded_and_cover_every_pair_once():
    pair_counts = np.zeros((TILE_SIZE + 1, 2 * TILE_SIZE), int)
    for query_indices, candidate_indices in iter_tiles(
        *map(np.arange, pair_counts.shape)
    ):
        assert max(len(query_indices), len(candidate_indices)) <= TILE_SIZE
        pair_counts[np.ix_(query_indices, candidate_indices)] += 1
    assert (pair_counts == 1).all()
