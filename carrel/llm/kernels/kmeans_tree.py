"""A hierarchical k-means tree for inner-product search, with best-bin-first traversal."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_STEPS = 12

# A node's priority is its centroid's score plus this many standard deviations of the scores in its subtree.
_OPTIMISM = 2.0


class KMeansTree(NamedTuple):
    """Tree nodes in breadth-first order. The children of node i are ``range(first_child[i], first_child[i + 1])``."""

    centres: np.ndarray
    reach: np.ndarray
    first_child: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.first_child[node : node + 2]
            if start == end:
                leaves[rows] = node
            else:
                nearest = _nearest_centroids(vectors[rows], self.centres[start:end])
                stack += [
                    (start + child, rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves in best-bin-first order, using a priority queue of unexplored nodes."""
        norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            start, end = self.first_child[node : node + 2].tolist()
            if start == end:
                yield node
            else:
                priorities = (
                    self.centres[start:end] @ query + norm * self.reach[start:end]
                )
                for entry in zip((-priorities).tolist(), range(start, end)):
                    heapq.heappush(queue, entry)


def fit_tree(
    sample: np.ndarray, leaf_rows: float, branching: int, seed: int = 0
) -> KMeansTree:
    """Split the sample recursively with k-means until each leaf has at most ``leaf_rows`` or only identical vectors."""
    rng = np.random.default_rng(seed)
    node_rows, first_child = [np.arange(len(sample))], []
    for rows in node_rows:
        first_child.append(len(node_rows))
        assignments = _k_means(
            sample[rows], min(branching, math.ceil(len(rows) / leaf_rows)), rng
        )
        if len(cluster_ids := np.unique(assignments)) > 1:
            node_rows += [rows[assignments == cluster_id] for cluster_id in cluster_ids]
    first_child.append(len(node_rows))

    centroids = np.array([sample[rows].mean(axis=0) for rows in node_rows])
    margins = np.zeros(len(node_rows))
    for node in reversed(range(len(node_rows))):
        children = slice(first_child[node], first_child[node + 1])
        points = (
            centroids[children]
            if children.start < children.stop
            else sample[node_rows[node]]
        )
        margins[node] = margins[children].max(initial=0) + _OPTIMISM * np.sqrt(
            np.mean((points - centroids[node]) ** 2)
        )
    return KMeansTree(centroids, margins, np.array(first_child))


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    assignments = _nearest_centroids(
        vectors, vectors[rng.choice(len(vectors), k, replace=False)]
    )
    for _ in range(_LLOYD_STEPS if k > 1 else 0):
        membership = (assignments == np.unique(assignments)[:, None]).astype(
            vectors.dtype
        )
        assignments = _nearest_centroids(
            vectors, membership @ vectors / membership.sum(axis=1, keepdims=True)
        )
    return assignments
