"""Distributed connected components for graphs too large for a single machine.

Uses randomised contraction (Bögeholz, Brand and Todor, arXiv:1802.09478), which needs a
logarithmic number of passes. Each task fully contracts the components in its bounded partition of
the edges, so a few passes are usually enough. A high-degree node's edges are split across tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    struct,
    when,
)

from creditloom.llm.batches import batch_by_length, splitmix64
from creditloom.llm.frames import salted_join
from creditloom.runtime import checkpointed

EDGES_PER_TASK = 250_000


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left``/``right`` pair and map every index to the smallest in its component."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents := roots[roots], roots):
            roots = parents
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected ``node`` with the ``root`` of its component.

    ``edges`` must have two non-null long columns. The root is one of the component's nodes. Edge
    direction, duplicate edges and self-loops are ignored.
    """
    edges = checkpointed(_symmetrize_edges(edges))
    root_mappings = []
    while num_partitions := math.ceil(edges.count() / links_per_task):
        partitioned_edges = edges.repartitionByRange(num_partitions, "node", "other")
        contracted = _contract(
            partitioned_edges, 2 * links_per_task, seed=len(root_mappings)
        )
        contracted = checkpointed(contracted.coalesce(num_partitions))
        root_mappings.append(contracted.select("node", "root"))
        root_edges = _symmetrize_edges(contracted.select("root", explode("roots")))
        edges = checkpointed(root_edges.coalesce(num_partitions))
    components = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping in reversed(root_mappings):
        joined = salted_join(mapping, components.toDF("root", "final"), "root", "left")
        components = joined.select("node", coalesce("final", "root").alias("root"))
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    both_directions = inline(array(struct("node", "other"), reversed_edge))
    return (
        edges.toDF("node", "other")
        .filter("node != other")
        .select(both_directions)
        .distinct()
    )


def _contract(partitioned_edges: DataFrame, max_edges: int, seed: int) -> DataFrame:
    """Contract each batch of edges locally and aggregate the results by node.

    ``root`` is the node's smallest root among the batches holding its outgoing edges. ``roots`` is
    the set of its roots across all batches it appears in.
    """

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in map(pa.Table.from_batches, batch_by_length(batches, max_edges)):
            endpoints = np.concatenate(
                [edges["node"].to_numpy(), edges["other"].to_numpy()]
            )
            hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(seed))
            _, first_indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = nodes[union_roots(np.arange(len(nodes)), *np.split(inverse, 2))]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "is_own": first_indices < len(edges)}
            )

    return (
        partitioned_edges.sortWithinPartitions("node", "other")
        .mapInArrow(find_local_roots, "node long, root long, is_own boolean")
        .groupBy("node")
        .agg(
            F.min(when(col("is_own"), col("root"))).alias("root"),
            collect_set("root").alias("roots"),
        )
    )
