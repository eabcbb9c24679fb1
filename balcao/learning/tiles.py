"""Search the cells of a nearest-neighbour join in tiles of bounded size.

An oversized cell's training points are hash-partitioned into shards, and its queries into lanes. Each (shard, lane)
pair of a cell forms one tile. A task searches a tile and emits ``k`` neighbours per query, never the full cross join.
"""

import sys
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.learning.geometry import ExactSearch, to_matrix

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target maximum number of feature values on either side of a tile (32 MB).
TILE_VALUES = 2**22
# Smaller tiles don't justify the overhead of a separate task.
MIN_TILE_ROWS = 1024

_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Tiling:
    """The number of shards and lanes per cell. A cell that no query probes has no lanes, and therefore no tiles."""

    k: int
    width: int
    shards: np.ndarray
    lanes: np.ndarray

    @classmethod
    def plan(
        cls,
        k: int,
        width: int,
        examples_per_cell: np.ndarray,
        probes_per_cell: np.ndarray,
        cores: int,
    ) -> Self:
        """Plan tiles that fit in memory and keep all cores busy even when the queries are skewed to a few cells."""
        rows_per_shard = max(TILE_VALUES // width, 1)
        rows_per_lane = min(
            max(2 * probes_per_cell.sum() / cores, MIN_TILE_ROWS),
            max(rows_per_shard // k, 1),
        )
        shards = np.ceil(examples_per_cell / rows_per_shard).clip(min=1)
        return cls(
            k,
            width,
            shards.astype(int),
            np.ceil(probes_per_cell / rows_per_lane).astype(int),
        )

    def search(self, examples_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        """Return each ``point_id`` with its ``neighbors`` among the examples in the cells that it probes.

        Both inputs require ``cell``, ``features`` and ``fold``. Examples also require ``id`` and ``label``, and probes
        require ``point_id``.
        """
        shard_start_sql = "first_tile + pmod(hash(id), shards) * lanes"
        explode_lanes_sql = f"explode(if(lanes = 0, NULL, sequence({shard_start_sql}, {shard_start_sql} + lanes - 1))) AS tile"
        training = self._with_layout(examples_df).selectExpr(
            "id",
            "label",
            "features AS example",
            "fold AS example_fold",
            explode_lanes_sql,
        )
        lane_start_sql = "first_tile + pmod(hash(point_id), lanes)"
        explode_shards_sql = f"explode(sequence({lane_start_sql}, first_tile + shards * lanes - 1, lanes)) AS tile"
        queries = self._with_layout(probes_df).selectExpr(
            "point_id", "features", "fold", explode_shards_sql
        )

        # Tiles are small in bytes but CPU-heavy, so partition them evenly and prevent coalescing.
        num_partitions = int((self.shards @ self.lanes).clip(1, _MAX_TASKS))
        queries, training = (
            df.repartitionById(num_partitions, "tile").groupBy("tile")
            for df in (queries, training)
        )
        label_type = examples_df.schema["label"].dataType.simpleString()
        tile_neighbors_df = queries.cogroup(training).applyInArrow(
            partial(_search_tile, self.k, self.width),
            f"point_id BIGINT, neighbors ARRAY<STRUCT<squared_distance DOUBLE, id BIGINT, label {label_type}>>",
        )
        top_k = F.expr(
            f"slice(sort_array(flatten(collect_list(neighbors))), 1, {self.k}) AS neighbors"
        )
        return tile_neighbors_df.groupBy("point_id").agg(top_k)

    def _with_layout(self, rows: DataFrame) -> DataFrame:
        """Add the ``shards``, ``lanes`` and ``first_tile`` of each row's cell."""
        tile_counts = self.shards * self.lanes
        layout = {
            "shards": self.shards,
            "lanes": self.lanes,
            "first_tile": tile_counts.cumsum() - tile_counts,
        }
        return rows.withColumns(
            {
                name: F.expr(f"array({', '.join(map(str, values))})[cell]")
                for name, values in layout.items()
            }
        )


def _search_tile(k: int, width: int, asking: pa.Table, training: pa.Table) -> pa.Table:
    """Return up to ``k`` nearest training rows for each query in a tile, excluding the query's own fold."""
    training = training.take(np.argsort(training["id"].to_numpy()))
    examples = to_matrix(training["example"], width)
    example_folds = training["example_fold"].to_numpy()
    queries = to_matrix(asking["features"], width)
    query_folds = asking["fold"].to_numpy()
    neighbor_indices = np.full((len(queries), k), -1)
    distances = np.empty((len(queries), k))
    for fold in np.unique(query_folds):
        candidate_indices = np.flatnonzero(example_folds != fold)
        query_mask = query_folds == fold
        search = ExactSearch(examples[candidate_indices], k)
        positions, distances[query_mask, : search.k] = search.nearest(
            queries[query_mask]
        )
        neighbor_indices[query_mask, : search.k] = candidate_indices[positions]

    is_valid = neighbor_indices >= 0
    columns = [
        training[name].take(neighbor_indices[is_valid]).combine_chunks()
        for name in ("id", "label")
    ]
    neighbors = pa.StructArray.from_arrays(
        [pa.array(distances[is_valid]), *columns], ["squared_distance", "id", "label"]
    )
    offsets = np.append(0, is_valid.sum(axis=1).cumsum())
    return pa.table(
        {
            "point_id": asking["point_id"],
            "neighbors": pa.ListArray.from_arrays(offsets, neighbors),
        }
    )
