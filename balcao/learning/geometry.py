"""The NumPy arithmetic that one task runs on its share of a neighbour search.

Points are matrices with one row each. Reported distances are squared, and always summed feature by feature, so that
equal pairs give equal doubles in every task and ties stay ties.
"""

import sys
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive this module with the function that they run, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Pairs = tuple[np.ndarray, np.ndarray]
# Positions of queries in order, positions of their possible neighbours, and the squared distances between them.
Shortlist = tuple[np.ndarray, np.ndarray, np.ndarray]

# Beyond this many features, boxes no longer rule anything out and matrix products are faster.
MAX_TREE_WIDTH = 8

_LEAF_POINTS = 16

# Work is done in batches whose temporary arrays stay small.
_BATCH_ROWS = 1024
_MAX_OPEN_PAIRS = 2048
_MAX_PRODUCT_CELLS = 2**22


def to_matrix(features: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of feature arrays as a matrix; refuses anything but ``width`` finite numbers per row."""
    lists = (
        features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    )
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (
        not (lists.value_lengths().to_numpy(zero_copy_only=False) == width).all()
        or not np.isfinite(values).all()
    ):
        raise ValueError(f"features must be {width} finite numbers")
    return values.reshape(-1, width)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances along the last axis, with broadcasting over the others."""
    with np.errstate(over="ignore"):
        return sum(
            (left[..., axis] - right[..., axis]) ** 2 for axis in range(left.shape[-1])
        )


class KdTree:
    """A balanced k-d tree, stored level by level: node ``i`` has the children ``2i`` and ``2i + 1`` one level down.

    ``boxes`` are the bounds of each node's own points; ``regions`` are the parts of space that its cuts assign to it.
    """

    def __init__(self, points: np.ndarray, depth: int):
        count, width = points.shape
        self.order = np.arange(count)
        self.cuts, self.boxes = [], []
        self.regions = [(np.full((1, width), -np.inf), np.full((1, width), np.inf))]
        for level in range(depth + 1):
            self.edges = np.arange(2**level + 1) * count // 2**level
            arranged = points[self.order]
            low = np.minimum.reduceat(arranged, self.edges[:-1])
            high = np.maximum.reduceat(arranged, self.edges[:-1])
            self.boxes.append((low, high))
            if level < depth:
                self._halve(points, axes=np.argmax(high / 2 - low / 2, axis=1))

    def _halve(self, points: np.ndarray, axes: np.ndarray) -> None:
        """Cut every node of the lowest level at the median of its axis."""
        nodes = np.arange(len(axes))
        owner = np.repeat(nodes, np.diff(self.edges))
        self.order = self.order[np.lexsort((points[self.order, axes[owner]], owner))]
        medians = points[
            self.order[(2 * nodes + 1) * len(points) // (2 * len(nodes))], axes
        ]
        self.cuts.append((axes, medians))
        low, high = (np.repeat(bound, 2, axis=0) for bound in self.regions[-1])
        high[2 * nodes, axes] = low[2 * nodes + 1, axes] = medians
        self.regions.append((low, high))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf whose region holds each point."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        for axes, medians in self.cuts:
            node = 2 * node + (points[rows, axes[node]] >= medians[node])
        return node

    def close_leaf(self, points: np.ndarray) -> np.ndarray:
        """A leaf whose own points are near each point, also for a point far outside them all."""
        node = np.zeros(len(points), dtype=np.int64)
        for box in self.boxes[1:]:
            node = 2 * node + (
                _squared_distance_to_box(points, box, 2 * node + 1)
                < _squared_distance_to_box(points, box, 2 * node)
            )
        return node


def find_leaves_within_radius(
    queries: np.ndarray, radii: np.ndarray, levels: list[Pairs]
) -> Iterator[Pairs]:
    """The (query, leaf) pairs whose bounds are no farther apart than the query's squared radius.

    They come in query order, in batches of bounded size that never divide a query.
    """
    pending = [(np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64), 1)]
    while pending:
        query, node, level = pending.pop()
        if len(query) > _MAX_OPEN_PAIRS and query[0] != query[-1]:
            half = np.searchsorted(query, (query[0] + query[-1]) // 2, side="right")
            pending += [
                (query[half:], node[half:], level),
                (query[:half], node[:half], level),
            ]
        elif level == len(levels):
            yield query, node
        else:
            query = np.repeat(query, 2)
            node = (2 * node[:, None] + (0, 1)).ravel()
            reached = (
                _squared_distance_to_box(queries.take(query, 0), levels[level], node)
                <= radii[query]
            )
            pending.append((query[reached], node[reached], level + 1))


def _squared_distance_to_box(
    points: np.ndarray, bounds: Pairs, node: np.ndarray
) -> np.ndarray:
    low, high = bounds
    return squared_distances(
        points, np.minimum(np.maximum(points, low.take(node, 0)), high.take(node, 0))
    )


class ExactSearch:
    """The ``k`` nearest of a set of points, or all of them if there are fewer. Ties go to the earlier point."""

    def __init__(self, points: np.ndarray, k: int):
        self.points = points
        self.k = min(k, len(points))
        self.tree = None
        if self.k and points.shape[1] <= MAX_TREE_WIDTH:
            leaves = max(len(points) // max(4 * k, _LEAF_POINTS), 1)
            self.tree = KdTree(points, depth=leaves.bit_length() - 1)

    def nearest(self, queries: np.ndarray) -> Pairs:
        """Two matrices with a row per query, nearest first: the points' positions and their squared distances."""
        found = np.empty((len(queries), self.k), dtype=np.int64)
        distances = np.empty(found.shape)
        if found.size == 0:
            return found, distances
        shortlist = self._by_tree if self.tree else self._by_product
        step = (
            _BATCH_ROWS if self.tree else max(_MAX_PRODUCT_CELLS // len(self.points), 1)
        )
        for first in range(0, len(queries), step):
            for query, point, distance in shortlist(queries[first : first + step]):
                order = np.lexsort((point, distance, query))
                served = np.arange(query[0], query[-1] + 1)
                best = order[
                    np.searchsorted(query, served)[:, None] + np.arange(self.k)
                ]
                found[first + served], distances[first + served] = (
                    point[best],
                    distance[best],
                )
        return found, distances

    def _radii(self, queries: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Any ``k`` different points bound a query's ``k``-th distance from above; good ``seeds`` bound it tightly."""
        distances = squared_distances(queries[:, None], self.points.take(seeds, 0))
        return np.partition(distances, self.k - 1, axis=1)[:, self.k - 1]

    def _by_tree(self, queries: np.ndarray) -> Iterator[Shortlist]:
        """Shortlist the points, in any leaf, that are as near as the ``k``-th of one close leaf."""
        tree = self.tree
        sizes = np.diff(tree.edges)
        radii = self._radii(
            queries,
            tree.order[
                tree.edges[tree.close_leaf(queries), None] + np.arange(sizes.min())
            ],
        )
        slots = np.arange(sizes.max())
        for query, leaf in find_leaves_within_radius(queries, radii, tree.boxes):
            members = tree.order.take(tree.edges[leaf, None] + slots, mode="clip")
            distances = squared_distances(
                queries.take(query, 0)[:, None], self.points.take(members, 0)
            )
            pair, slot = np.nonzero(
                (slots < sizes[leaf, None]) & (distances <= radii[query, None])
            )
            yield query[pair], members[pair, slot], distances[pair, slot]

    def _by_product(self, queries: np.ndarray) -> Iterator[Shortlist]:
        """Shortlist by a matrix product that can only underestimate a distance, then measure the shortlist exactly."""
        origin, lifted = self._lifted
        count = len(self.points)
        with np.errstate(over="ignore", invalid="ignore"):
            coarse, norms = _to_single_precision(queries - origin)
            at_least = (
                np.column_stack([-2 * coarse, np.ones_like(norms), norms]) @ lifted
            )
            strips = pairwise(
                np.unique(np.arange(4 * self.k + 1) * count // (4 * self.k))
            )
            seeds = np.column_stack(
                [start + at_least[:, start:end].argmin(axis=1) for start, end in strips]
            )
            too_far = at_least > self._radii(queries, seeds).astype(np.float32)[:, None]
            query, point = np.divmod(np.flatnonzero(~too_far), count)
            distance = sum(
                (mine[query] - theirs[point]) ** 2
                for mine, theirs in zip(queries.T, self.points.T)
            )
        yield query, point, distance

    @cached_property
    def _lifted(self) -> Pairs:
        """The points' centre, and the points around it as columns, with two rows that add both squared lengths."""
        with np.errstate(over="ignore", invalid="ignore"):
            origin = np.median(self.points[:_BATCH_ROWS], axis=0)
            coarse, norms = _to_single_precision(self.points - origin)
        return origin, np.vstack([coarse.T, norms, np.ones_like(norms)])


def _to_single_precision(points: np.ndarray) -> Pairs:
    """The points as floats, and their squared lengths lowered by more than a product's rounding error can be.

    A length that could overflow the product becomes NaN, which rules nothing out.
    """
    coarse = points.astype(np.float32)
    limits = np.finfo(np.float32)
    norms = np.einsum("ij,ij->i", coarse, coarse)
    error = 8 * (points.shape[1] + 2) * (norms * limits.eps + limits.tiny)
    return coarse, np.where(norms < limits.max / 8, norms - error, np.nan)


def score_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A matrix with a row per point that orders the centres by their distance from it."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.einsum("ij,ij->i", centres, centres) - 2 * points @ centres.T


def find_nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The position of the nearest centre of each point."""
    batches = np.array_split(
        points, len(points) * len(centres) // _MAX_PRODUCT_CELLS + 1
    )
    return np.concatenate(
        [score_centroids(batch, centres).argmin(axis=1) for batch in batches]
    )


def init_centroids(points: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Starting centres by weighted k-means++; fewer than ``count`` if fewer points differ."""
    random = np.random.default_rng(0)
    seeds = []
    gaps = np.full(len(points), np.inf)
    odds = weights.astype(float)
    while len(seeds) < count and odds.any():
        seeds.append(points[random.choice(len(points), p=odds / odds.sum())])
        gaps = np.minimum(gaps, np.square(points - seeds[-1]).sum(axis=1))
        odds = weights * gaps
    return np.array(seeds)


def refine_centroids(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, steps: int = 100
) -> np.ndarray:
    """Move the centres to the weighted mean of their points until no point changes sides."""
    centres, members = centres.copy(), None
    for _ in range(steps):
        previous, members = members, find_nearest_centroid(points, centres)
        if np.array_equal(previous, members):
            break
        mass = np.bincount(members, weights, len(centres))
        offsets = points - centres[members]
        pull = np.column_stack(
            [
                np.bincount(members, weights * offset, len(centres))
                for offset in offsets.T
            ]
        )
        centres[mass > 0] += pull[mass > 0] / mass[mass > 0, None]
    return centres
