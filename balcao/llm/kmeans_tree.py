"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009), for maximum inner product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BRANCHING_FACTOR = 16
ITERATIONS = 10
MAX_DEPTH = 16


@dataclass(frozen=True)
class _Branch:
    """An internal node whose children are branches or leaf IDs.

    A child's margin estimates how much higher its best vector can score than its centroid.
    """

    centres: np.ndarray
    margins: np.ndarray
    children: list["_Branch | int"]


class KMeansTree:
    """A tree fitted to a sample, with about ``leaf_points`` sample points per leaf. Leaves are numbered depth first."""

    def __init__(self, points: np.ndarray, leaf_points: float, seed: int = 42):
        self.width = points.shape[1]
        self.leaves = 0
        self._root = self._grow(
            points, leaf_points, np.random.default_rng(seed), MAX_DEPTH
        )

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID, found by descending to the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                labels = _find_nearest_centroid(vectors[indices], node.centres)
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, keeping unexplored branches in a priority queue."""
        query_norm = np.linalg.norm(query)
        heap = [(0.0, 0, self._root)]
        push_count = 0
        while heap:
            node = heapq.heappop(heap)[2]
            if isinstance(node, int):
                yield node
                continue
            for score, child in zip(
                (node.centres @ query + query_norm * node.margins).tolist(),
                node.children,
            ):
                push_count += 1
                heapq.heappush(heap, (-score, push_count, child))

    def _grow(
        self,
        points: np.ndarray,
        leaf_points: float,
        rng: np.random.Generator,
        max_depth: int,
    ) -> "_Branch | int":
        num_clusters = (
            min(round(len(points) / leaf_points), BRANCHING_FACTOR) if max_depth else 1
        )
        if (
            num_clusters > 1
            and len(centroids := _fit_kmeans(points, num_clusters, rng)) > 1
        ):
            labels = _find_nearest_centroid(points, centroids)
            clusters = [points[labels == i] for i in range(len(centroids))]
            margins = np.array(
                [
                    _estimate_margin(cluster, centroid)
                    for cluster, centroid in zip(clusters, centroids)
                ]
            )
            return _Branch(
                centroids,
                margins,
                [
                    self._grow(cluster, leaf_points, rng, max_depth - 1)
                    for cluster in clusters
                ],
            )
        self.leaves += 1
        return self.leaves - 1


def _find_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit at most ``num_clusters`` centroids with Lloyd's algorithm, dropping empty clusters."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(ITERATIONS):
        membership = (
            _find_nearest_centroid(points, centroids)
            == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = (
            membership.astype(float) @ points / membership.sum(axis=1, keepdims=True)
        )
    return centroids


def _estimate_margin(points: np.ndarray, centroid: np.ndarray) -> float:
    """Estimate the expected maximum deviation from the centroid along a random direction, assuming normality."""
    return (
        float(np.sqrt(2 * np.log(len(points)) * np.mean((points - centroid) ** 2)))
        if len(points)
        else 0.0
    )
