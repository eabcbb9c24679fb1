"""A distributed k-nearest-neighbour join by Euclidean distance, with ties broken by the smaller id.

1. Deduplicate. Among training rows with identical features only the ``k`` smallest ids can be neighbours, and identical
   queries have identical results. This removes skew, such as a stuck sensor that produces a third of all readings.
2. Partition the feature space into cells (see ``cells``). A training point is assigned to one cell, and a query is
   routed to every cell that may contain its neighbours, which in low dimensions is one or two.
3. Search the cells in tiles of bounded size (see ``tiles``).
4. Join the results back to the queries.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from balcao.learning.cells import (
    BoxCells,
    Cells,
    ClusterCells,
    ProbedCells,
    SearchRadiusEstimator,
)
from balcao.learning.geometry import MAX_TREE_WIDTH, to_matrix
from balcao.learning.tiles import MIN_TILE_ROWS, Tiling
from balcao.operators.skew import join_lookup
from balcao.sources.folders import checkpoint

# Sizes count feature values rather than rows, so memory use is independent of dimensionality.
CELL_VALUES = 2**19
MAX_SAMPLE_VALUES = 2**22

_MIN_SAMPLE_PER_CELL = 64
_SAMPLE_PER_PROBED_CELL = 32
_TRIAL_POINTS = 256
_BYTES_PER_NEIGHBOR = 48

# Prefixing a key with this hash leaves the grouping unchanged but lets sorts compare numbers instead of arrays.
_POINT_HASH = "xxhash64(features)"

# Metrics observed on the training rows while they are checkpointed.
_SHAPE = (
    "count(*) AS rows",
    "min(size(features)) AS narrowest",
    "max(size(features)) AS widest",
    "coalesce(max(octet_length(string(label))), 0) AS label_bytes",
)

# A query never matches neighbours in its own fold. Outside cross-validation the two sides use distinct sentinel folds.
_TRAINING_FOLD, _QUERY_FOLD = -1, -2


class InsufficientTrainingRowsError(ValueError):
    """Raised when there are fewer training rows than requested neighbours."""

    def __init__(self, rows: int, k: int):
        super().__init__(
            f"{k} neighbours need at least {k} training rows, but there are {rows}"
        )


class NeighborIndex:
    """A reusable index of training examples for ``k``-nearest-neighbour searches.

    The search is exact unless the data is high-dimensional and ``recall`` sets a target fraction of true neighbours.
    For cross-validation, ``folds`` lists the values of a ``fold`` column present in both examples and queries. Each
    query's neighbours then come from the other folds.
    """

    def __init__(
        self,
        train_df: DataFrame,
        k: int = 3,
        recall: float | None = None,
        folds: Sequence[int] = (),
    ):
        if k < 1:
            raise ValueError("k must be at least 1")
        if recall is not None and (folds or not 0 < recall < 1):
            raise ValueError(
                "recall must lie between 0 and 1, and can't be combined with folds"
            )
        self._k, self._folds = k, folds
        metrics = Observation()
        self._candidates = checkpoint(
            self._without_surplus_copies(train_df).observe(
                metrics, *map(F.expr, _SHAPE)
            )
        )
        # Spark optimises the observation away when it determines that the plan is empty.
        if (rows := metrics.get.get("rows", 0)) < k:
            raise InsufficientTrainingRowsError(rows, k)
        min_width, self._width, self._label_bytes = map(
            metrics.get.get, ("narrowest", "widest", "label_bytes")
        )
        if min_width != self._width:
            raise ValueError(
                f"the training rows have from {min_width} to {self._width} features"
            )
        self._cells, self._candidates_per_cell = self._divide_space(rows, recall)

    @property
    def cells(self) -> Cells:
        """The partitioning of the feature space."""
        return self._cells

    def search(
        self,
        queries_df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add ``neighbors``, an array of (``squared_distance``, ``id``, ``label``) sorted by ascending distance.

        Queries require ``id`` and ``features``; null features give a null result. ``summarize`` optionally reduces
        ``neighbors`` and must not increase its size. It is applied per distinct point rather than per query.
        """
        join_keys = (
            ["point_hash", "features", "fold"]
            if self._folds
            else ["point_hash", "features"]
        )
        queries_df = queries_df.withColumn("point_hash", F.expr(_POINT_HASH))
        points_df = checkpoint(
            self._route(
                queries_df.where("features IS NOT NULL").groupBy(*join_keys).count()
            )
        )
        probes_df = points_df.selectExpr(
            "point_id", "features", "fold", "posexplode(cells) AS (visit, cell)"
        )
        point_count, probes_per_cell = self._count(probes_df)

        tiling = Tiling.plan(
            self._k,
            self._width,
            self._candidates_per_cell,
            probes_per_cell,
            self._cores(),
        )
        neighbors_df = tiling.search(
            self._candidates.withColumn("cell", _assign_cell(self._cells, self._width)),
            probes_df,
        )
        results_df = (
            points_df.select("point_id", *join_keys)
            .join(neighbors_df, "point_id")
            .drop("point_id")
        )
        bytes_per_result = 8 * self._width + (self._k + 1) * (
            _BYTES_PER_NEIGHBOR + self._label_bytes
        )
        return join_lookup(
            queries_df,
            checkpoint(summarize(results_df) if summarize else results_df),
            join_keys,
            lookup_bytes=point_count * bytes_per_result,
            spread_by=["id"],
            key_counts=points_df,
            how="left",
        ).drop("point_hash")

    def _without_surplus_copies(self, train_df: DataFrame) -> DataFrame:
        """Keep the ``k`` smallest ids per point and fold. Each task drops its excess duplicates before the shuffle."""
        examples_df = train_df.selectExpr(
            "id",
            "features",
            "label",
            "fold" if self._folds else f"{_TRAINING_FOLD} AS fold",
        )
        row_number = F.expr(
            f"row_number() OVER (PARTITION BY {_POINT_HASH}, features, fold ORDER BY id)"
        )
        return (
            examples_df.withColumn("copy", row_number)
            .where(f"copy <= {self._k:d}")
            .drop("copy")
        )

    def _divide_space(
        self, rows: int, recall: float | None
    ) -> tuple[Cells, np.ndarray]:
        """Fit cells on a sample and return them with the estimated number of candidates per cell.

        Exact search samples at most ``MAX_SAMPLE_VALUES``, which caps the cell count but never affects results.
        Approximate search uses ``sqrt(rows)`` cells and a sample proportional to that count.
        """
        is_approximate = recall is not None and self._width > MAX_TREE_WIDTH
        if is_approximate:
            samples_per_cell = max(_SAMPLE_PER_PROBED_CELL, 8 * self._k)
            num_cells = math.isqrt(rows)
        else:
            target_cells = max(
                math.ceil(rows * self._width / CELL_VALUES),
                min(self._cores(), rows // MIN_TILE_ROWS),
            )
            samples_per_cell = max(_MIN_SAMPLE_PER_CELL, 16 * self._k)
            num_cells = max(
                min(
                    target_cells, MAX_SAMPLE_VALUES // (self._width * samples_per_cell)
                ),
                1,
            )

        sample = _sample_by_hash(self._candidates, rows, num_cells * samples_per_cell)
        points = to_matrix(sample["features"], self._width)
        if is_approximate:
            cells = ProbedCells(points, num_cells, self._k, recall)
        else:
            cells = self._exact_cells(points, sample["fold"].to_numpy(), num_cells)
        return cells, np.bincount(cells.home(points), minlength=cells.count) * (
            rows / len(points)
        )

    def _exact_cells(self, points: np.ndarray, folds: np.ndarray, count: int) -> Cells:
        query_folds = self._folds or [_QUERY_FOLD]
        radius_estimator = SearchRadiusEstimator(points, folds, query_folds, self._k)
        if self._width <= MAX_TREE_WIDTH:
            return BoxCells(points, count, radius_estimator)
        cells = ClusterCells(points, count, radius_estimator)
        trial_points = points[:_TRIAL_POINTS]
        probes, _ = cells.visits(
            trial_points, np.full(len(trial_points), query_folds[0])
        )
        # Clusters that can't be pruned only replicate the queries. Fall back to one cell, split into full-size tiles.
        return (
            cells
            if len(probes) <= len(trial_points) * cells.count / 2
            else ClusterCells(points, 1, radius_estimator)
        )

    def _route(self, points_df: DataFrame) -> DataFrame:
        """Add a ``point_id`` and the ``cells`` to probe to each distinct query point."""
        if not self._folds:
            points_df = points_df.withColumn("fold", F.lit(_QUERY_FOLD))
        routing_cols = {
            "point_id": F.monotonically_increasing_id(),
            "cells": _get_cells_to_probe(self._cells, self._width),
        }
        return points_df.withColumns(routing_cols)

    def _count(self, probes_df: DataFrame) -> tuple[int, np.ndarray]:
        """Return the number of distinct query points and the number of probes per cell."""
        agg_exprs = F.expr("count(*) AS visits"), F.expr(
            "count_if(visit = 0) AS points"
        )
        cell_ids, probe_counts, point_counts = (
            column.to_numpy()
            for column in probes_df.groupBy("cell").agg(*agg_exprs).toArrow()
        )
        return int(point_counts.sum()), np.bincount(
            cell_ids, probe_counts, self._cells.count
        )

    def _cores(self) -> int:
        return self._candidates.sparkSession.sparkContext.defaultParallelism


def _sample_by_hash(candidates_df: DataFrame, rows: int, size: int) -> pa.Table:
    """Sample at most ``size`` rows by id hash. Filtering on a threshold avoids each task returning that many rows."""
    threshold = min(2**64 * (2 * size + 100) // rows, 2**64 - 1) - 2**63
    sampled_df = candidates_df.selectExpr(
        "features", "fold", "xxhash64(id) AS draw"
    ).where(f"draw <= {threshold}")
    return sampled_df.orderBy("draw").limit(size).toArrow()


def _assign_cell(cells: Cells, width: int) -> Column:
    @F.arrow_udf("INT")
    def assign_cell_udf(features: pa.Array) -> pa.Array:
        return pa.array(cells.home(to_matrix(features, width)), pa.int32())

    return assign_cell_udf("features")


def _get_cells_to_probe(cells: Cells, width: int) -> Column:
    @F.arrow_udf("ARRAY<INT>")
    def cells_to_probe_udf(features: pa.Array, folds: pa.Array) -> pa.Array:
        query_indices, cell_ids = cells.visits(
            to_matrix(features, width), folds.to_numpy()
        )
        offsets = np.searchsorted(query_indices, np.arange(len(features) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(cell_ids, pa.int32()))

    return cells_to_probe_udf("features", "fold")
