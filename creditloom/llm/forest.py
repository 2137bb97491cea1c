"""A forest of random-projection trees (Dasgupta and Freund, STOC 2008) for unit vectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, stored in arrays indexed by tree and node.

    Node 1 is the root, and the children of node n are 2n and 2n + 1. Leaf ids are consecutive
    across the whole forest, in tree order.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Fit a forest to ``sample``.

        Each node splits at the median projection onto the line through two of its points, chosen
        at random.
        """
        rng = np.random.default_rng(seed)
        normals = rng.normal(0, 1e-9, (trees, 2**depth, sample.shape[1]))
        offsets = np.zeros((trees, 2**depth))
        for tree in range(trees):
            node_points = {1: sample}
            for node in range(1, 2**depth):
                points = node_points.pop(node)
                normal = normals[tree, node]
                if len(points) > 1:
                    normal += np.subtract(*rng.choice(points, 2, replace=False))
                normal /= np.linalg.norm(normal)
                projections = points @ normal
                offsets[tree, node] = np.median(projections) if len(points) else 0.0
                is_right = projections > offsets[tree, node]
                node_points[2 * node], node_points[2 * node + 1] = (
                    points[~is_right],
                    points[is_right],
                )
        return cls(normals, offsets)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the leaf containing each vector, indexed by vector and tree."""
        num_trees, leaves_per_tree = self.offsets.shape
        leaf_ids = np.empty((len(vectors), num_trees), np.int32)
        for tree in range(num_trees):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaf_ids[:, tree] = nodes + (tree - 1) * leaves_per_tree
        return leaf_ids

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue for all trees.

        A branch's cost is the sum of the query's distances to the hyperplanes crossed to reach it.
        """
        num_trees, leaves_per_tree = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            normals = self.normals[tree]
            offsets = self.offsets[tree]
            while node < leaves_per_tree:
                margin = float(query.dot(normals[node]) - offsets[node])
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + abs(margin), tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree
