"""Tests for forest-based approximate nearest neighbour search, compared with brute force."""

import math
from itertools import islice

import numpy as np
import pytest

from creditloom.llm.forest import Forest
from creditloom.llm.jobs import embedding_neighbours
from creditloom.llm.neighbours import ForestSearch, nearest_neighbours
from tests.building import create_df, read_source_records
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall(results, vectors, query_ids, k=5):
    """Validate the ranks and scores, then return recall@k against the exact neighbours."""
    results, unit_vectors, hits = sorted(collect_rows(results)), units(vectors), 0
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        neighbours = [
            (-score, vec_id) for q, _, vec_id, score in results if q == query_id
        ]
        assert neighbours == sorted(set(neighbours))
        assert all(
            -neg_score == pytest.approx(similarities[i], abs=1e-12) and i != query_id
            for neg_score, i in neighbours
        )
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len(set(exact_ids) & {vec_id for _, vec_id in neighbours})
    return hits / len(results)


def test_traversal_visits_each_leaf_once_starting_with_query_leaves():
    points = units(np.random.default_rng(0).normal(size=(300, 8)))
    forest = Forest.grow(points, trees=3, depth=4, seed=1)
    assert sorted(forest.visits(points[7])) == list(range(3 * 16))
    query = units(points[:2].sum(axis=0, keepdims=True))
    assert set(islice(forest.visits(query[0]), 3)) == set(forest.leaves(query)[0])
    assert np.bincount(forest.leaves(points).ravel()).max() <= 22


def test_job_meets_recall_target(spark, medium_dir):
    rows = sorted(
        read_source_records(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows], np.float64)
    assert (
        recall(
            embedding_neighbours(spark, medium_dir), vectors, range(0, len(rows), 50)
        )
        >= 0.9
    )


def test_recall_holds_for_unseen_queries_unsampled_rows_and_skewed_leaves(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    vectors[1:900:3] = vectors[1] + rng.normal(0, 1e-3, (300, 24))
    embeddings = create_df(
        spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist())
    ).repartition(3)
    search = ForestSearch(sample_size=500, trial_queries=120, block_size=40)
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 5 = 0"), search=search
    )
    assert recall(neighbours, vectors, range(0, 3000, 5)) >= 0.9


def test_result_is_independent_of_block_size(spark):
    vectors = np.random.default_rng(3).normal(size=(800, 12))
    embeddings = create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    large_block_result, small_block_result = (
        nearest_neighbours(
            embeddings,
            embeddings.filter("vec_id % 4 = 0"),
            search=ForestSearch(block_size=size),
        )
        for size in (800, 20)
    )
    assert sorted(large_block_result.collect()) == sorted(small_block_result.collect())


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1e200, 0.0]),
        (2, [1e-200, 0.0]),
        *[(1, [0.0, 2.0])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings = create_df(
        spark,
        EMBEDDING_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])],
    )
    embeddings = with_conflicting_columns(embeddings)
    neighbours = nearest_neighbours(
        embeddings, embeddings.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert_rows_equal(neighbours, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 0.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings = create_df(spark, EMBEDDING_SCHEMA, rows)
    neighbours = nearest_neighbours(embeddings, embeddings)
    assert (neighbours.columns, neighbours.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
