"""Tests for the shared join helpers and connected components."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from creditloom.llm import frames
from creditloom.llm.components import connected_components
from tests.building import create_df
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import create_documents_df


def test_salted_join_distributes_skewed_key_across_partitions(spark, as_if_large):
    skewed = spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    lookup = spark.range(-1, 20_000).selectExpr("id AS key", "-id AS value")
    actual = collect_rows(
        frames.salted_join(skewed, lookup, "key", "left").withColumn(
            "task", spark_partition_id()
        )
    )
    assert sorted(row[1] for row in actual) == list(range(30_000))
    assert all(value == (-key if key < 20_000 else None) for key, _, value, _ in actual)
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 10_000


@pytest.mark.parametrize(("bound", "is_broadcast"), [(2, True), (1, False)])
def test_broadcasts_row_keys_only_within_threshold(
    spark, as_if_large, monkeypatch, bound, is_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", bound)
    docs = create_documents_df(spark, [(1, "a"), (1, "b"), (None, "a"), (None, None)])
    key = frames.row_key("doc_id", "text")
    unmatched = frames.join_on_row_key(
        docs, key, docs.filter("text = 'a'").select(key), "left_anti"
    )
    assert_rows_equal(unmatched, [(1, "b"), (None, None)])
    assert ("BroadcastHashJoin" in get_physical_plan(unmatched)) == is_broadcast


def test_finds_connected_components_spanning_partitions(spark):
    random_ids = random.Random(1).sample(range(-(2**62), 2**62, 2**40), 150)
    components = [random_ids, list(range(100)), list(range(1000, 1200)), [5000, 5001]]
    edges = [edge for chain in components[:2] for edge in zip(chain, chain[1:])]
    edges += [(1000, node) for node in components[2]] + [
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    actual = connected_components(
        create_df(spark, "a long, b long", edges), links_per_task=150
    )
    nodes_by_root = {}
    for node, root in collect_rows(actual):
        nodes_by_root.setdefault(root, []).append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, components)
    )
    assert all(root in nodes for root, nodes in nodes_by_root.items())
