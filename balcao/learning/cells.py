"""Strategies for partitioning the feature space into cells, which are the shuffle keys of a neighbour search.

Each strategy is fitted on a bounded sample of the training points. ``home`` assigns each training point to one cell,
and ``visits`` returns the cells to search for each query.
"""

import sys
from collections.abc import Sequence
from typing import Protocol

import numpy as np
from pyspark import cloudpickle

from balcao.learning.geometry import (
    ExactSearch,
    KdTree,
    Pairs,
    score_centroids,
    find_leaves_within_radius,
    find_nearest_centroid,
    refine_centroids,
    init_centroids,
    squared_distances,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CALIBRATION_QUERIES = 512
_MAX_SCORES_PER_BATCH = 2**22
_MAX_CENTROID_MAGNITUDE = 1e100
_ROUNDING_TOLERANCE = 1e-9


class Cells(Protocol):
    """A partitioning of the feature space into ``count`` cells."""

    count: int

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell assigned to each training point."""

    def visits(self, queries: np.ndarray, folds: np.ndarray) -> Pairs:
        """Return the (query, cell) index pairs to search, ordered by query."""


class SearchRadiusEstimator:
    """Estimates an upper bound on the distance from a query to its ``k``-th nearest neighbour.

    The sample is a subset of the training set, so a query's ``k``-th distance within it bounds the true one. Searching
    every cell within that radius is exact: an unrepresentative sample affects performance, never correctness.
    """

    def __init__(
        self,
        sample: np.ndarray,
        sample_folds: np.ndarray,
        query_folds: Sequence[int],
        k: int,
    ):
        searches = {
            fold: ExactSearch(sample[sample_folds != fold], k) for fold in query_folds
        }
        self._searches = {
            fold: search for fold, search in searches.items() if search.k == k
        }

    def squared(self, queries: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return each query's squared radius, or infinity if the sample has too few points from other folds."""
        sq_radii = np.full(len(queries), np.inf)
        for fold, search in self._searches.items():
            _, distances = search.nearest(queries[folds == fold])
            sq_radii[folds == fold] = distances[:, -1]
        return sq_radii


class BoxCells:
    """Balanced k-d tree cells for exact low-dimensional search. A query searches the cells within its radius."""

    def __init__(
        self, sample: np.ndarray, cells: int, radius_estimator: SearchRadiusEstimator
    ):
        depth = min((cells - 1).bit_length(), len(sample).bit_length() - 1)
        self.count = 2**depth
        self._tree = KdTree(sample, depth)
        self._reach = radius_estimator

    def home(self, points: np.ndarray) -> np.ndarray:
        return self._tree.leaf_of(points)

    def visits(self, queries: np.ndarray, folds: np.ndarray) -> Pairs:
        query_idx, cell_idx = zip(
            *find_leaves_within_radius(
                queries, self._reach.squared(queries, folds), self._tree.regions
            )
        )
        return np.concatenate(query_idx), np.concatenate(cell_idx)


class ClusterCells:
    """K-means cells for exact high-dimensional search.

    A cell is pruned if its boundary with the query's own cell lies outside the search radius. Well-clustered data
    searches few cells; unclustered data requires a full scan, as with any exact method.
    """

    def __init__(
        self, sample: np.ndarray, cells: int, radius_estimator: SearchRadiusEstimator
    ):
        self._centres = _fit_centroids(sample, cells)
        self._reach = radius_estimator
        self._apart = np.sqrt(squared_distances(self._centres[:, None], self._centres))
        self.count = len(self._centres)

    def home(self, points: np.ndarray) -> np.ndarray:
        return find_nearest_centroid(points, self._centres)

    def visits(self, queries: np.ndarray, folds: np.ndarray) -> Pairs:
        radii = np.sqrt(self._reach.squared(queries, folds))[:, None]
        scores = score_centroids(queries, self._centres)
        with np.errstate(over="ignore", invalid="ignore"):
            # Score margin over the nearest centroid = 2 * (query-to-boundary distance) * (inter-centroid distance).
            margin = scores - scores.min(axis=1, keepdims=True)
            separation = self._apart[scores.argmin(axis=1)]
            scale = (
                np.linalg.norm(queries, axis=1)[:, None]
                + radii
                + np.linalg.norm(self._centres, axis=1)
                + separation
            )
            return np.nonzero(
                ~(
                    margin
                    > 2 * radii * separation
                    + _ROUNDING_TOLERANCE * scale**2
                    + np.finfo(float).tiny
                )
            )


class ProbedCells:
    """Inverted file (IVF) index for approximate high-dimensional search. A query probes only the nearest k-means cells.

    The number of probes is calibrated on held-out sample points: it is the minimum that achieves the target ``recall``
    against their true neighbours in the sample.
    """

    def __init__(self, sample: np.ndarray, cells: int, k: int, recall: float):
        holdout, train = np.split(sample, [min(len(sample) // 4, _CALIBRATION_QUERIES)])
        centroids = _fit_centroids(train, cells)
        # Keep only clusters with at least k points, so that a single probe can return all k neighbours.
        sizes = np.bincount(
            find_nearest_centroid(train, centroids), minlength=len(centroids)
        )
        self._centres = centroids[sizes >= k] if sizes.max() >= k else centroids[:1]
        self.count = len(self._centres)
        self.probes = self._probes_needed(holdout, train, k, recall)

    def _probes_needed(
        self, holdout: np.ndarray, train: np.ndarray, k: int, recall: float
    ) -> int:
        # Raise the target by two standard errors so that a small holdout set errs on the side of more probes.
        target = recall + 2 * np.sqrt(recall * (1 - recall) / max(len(holdout), 1))
        if target >= 1 or len(holdout) == 0:
            return self.count
        neighbors, _ = ExactSearch(train, k).nearest(holdout)
        cell_ranks = (
            score_centroids(holdout, self._centres).argsort(axis=1).argsort(axis=1)
        )
        required_probes = (
            np.take_along_axis(cell_ranks, self.home(train)[neighbors], axis=1) + 1
        )
        return int(np.quantile(required_probes, target, method="higher"))

    def home(self, points: np.ndarray) -> np.ndarray:
        return find_nearest_centroid(points, self._centres)

    def visits(self, queries: np.ndarray, folds: np.ndarray) -> Pairs:
        batches = np.array_split(
            queries, len(queries) * self.count // _MAX_SCORES_PER_BATCH + 1
        )
        ranked = (
            np.argpartition(
                score_centroids(batch, self._centres), self.probes - 1, axis=1
            )
            for batch in batches
        )
        nearest_cells = np.concatenate(
            [order[:, : self.probes].flatten() for order in ranked]
        )
        return np.repeat(np.arange(len(queries)), self.probes), nearest_cells


def _fit_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    points = sample.clip(-_MAX_CENTROID_MAGNITUDE, _MAX_CENTROID_MAGNITUDE)
    weights = np.ones(len(sample))
    return refine_centroids(
        points, weights, init_centroids(points, weights, num_clusters), steps=10
    )
