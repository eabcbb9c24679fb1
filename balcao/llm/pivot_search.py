"""Exact top-k inner product search with a pivot table (LAESA; Micó, Oncina and Vidal, 1994).

Distances from every candidate to each pivot are precomputed. By the triangle inequality, the largest difference between
a query's and a candidate's pivot distances is a lower bound on the distance between them. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this gives an upper bound on the score. Candidates are scored in descending order
of that bound until no remaining candidate can beat or tie the k-th best score.

Candidates with the same two nearest pivots form a region. Each query first searches the cell containing its own region.
The k-th best score there becomes a pruning threshold, and the query is then routed only to the cells whose pivot
distance ranges allow a score at or above it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm import ragged, vectors
from balcao.llm.frames import sample, stored
from balcao.llm.tasks import BroadcastValue, to_struct_array, apply_arrow_udf

SAMPLE_VALUES = 2**19

_INITIAL_BATCH_SIZE = 64
_SORT_KEY_LEVELS = (
    2**15 - 1
)  # Distances and bounds are quantised to 16 bits for comparison, always conservatively.
_ROUNDING_TOLERANCE = 1e-9  # Relative tolerance on every upper bound, well above double-precision rounding error.


def quantise(df: DataFrame, scale: float) -> DataFrame:
    """Map each component ``x`` in the output of ``vectors.filter_finite_vectors`` to the integer ``floor(scale * x)``."""
    return df.withColumn(
        "vector", F.expr(f"transform(vector, x -> floor({float(scale)}D * x))")
    )


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 20, pivots: int = 32
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantise``. Ties are broken by the smaller id. A query never matches its own id, and
    gets all candidates if there are fewer than ``k``. Shorter vectors are zero-padded, and ids are deduplicated. The
    job fails if a top score overflows 64 bits. Pivots are selected from a sample of at most ``SAMPLE_VALUES`` vector
    components; the sample affects only the run time, never the result.
    """
    candidates_df, _, dim = vectors.downcast_and_profile(
        stored(vectors.prune_duplicate_vectors(candidates, k), "vectors")
    )
    sample_points = vectors.to_dense_matrix(
        sample(candidates_df, max(SAMPLE_VALUES // dim, 1))["vector"], dim
    )
    pivot_points = choose_pivots(sample_points.astype(float), pivots)
    index_df = stored(_with_pivot_distances(candidates_df, pivot_points), "pivot-table")
    regions = _Regions.measure(index_df, len(pivot_points))
    cells = vectors.Cells.pack(regions.sizes, dim + len(pivot_points))

    def search_cells(probes_df: DataFrame) -> DataFrame:
        return vectors.search_tiles(
            index_df,
            probes_df,
            cells,
            lambda partition, block: _search_block(partition, block, dim, k),
            "long",
        )

    home_cell = F.expr(f"array({', '.join(map(str, cells.of_region))})[region]")
    queries_df = (
        _with_pivot_distances(vectors.deduplicate_by_id(queries), pivot_points)
        .withColumn("cell", home_cell)
        .drop("region")
    )
    queries_df = stored(queries_df, "queries")
    initial_hits_df = stored(
        vectors.ranked(search_cells(queries_df.withColumn("floor", F.lit(-np.inf))), k),
        "first-hits",
    )

    thresholds_df = initial_hits_df.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "CAST(score AS DOUBLE) AS floor"
    )
    bounded_queries_df = queries_df.join(thresholds_df, "id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(-np.inf))
    )
    broadcast_regions = BroadcastValue(queries.sparkSession, regions)
    query_struct = F.struct("distances", "square", "floor", "cell")
    cells_to_probe = apply_arrow_udf(
        lambda batch: broadcast_regions.get().cells_in_reach(batch, cells),
        query_struct,
        "array<int>",
    )
    probes_df = stored(
        bounded_queries_df.withColumn("cell", cells_to_probe), "visits"
    ).withColumn("cell", F.explode("cell"))
    return vectors.ranked(
        initial_hits_df.drop("rank").union(search_cells(probes_df)), k
    )


def choose_pivots(points: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.column_stack([np.linalg.norm(points - pivot, axis=1) for pivot in pivots])


class PivotTable:
    """In-memory index of candidates and their pivot distances. ``evaluated`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, distances: np.ndarray):
        self._ids, self._points = ids, {np.int64: points}
        self._step = max(distances.max(), 1) / _SORT_KEY_LEVELS
        self._by_pivot = np.ascontiguousarray(self._levels(distances).T)
        self._squares = (points.astype(float) ** 2).sum(axis=1)
        self._longest = self._squares.max()
        self.evaluated = 0

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates that score at least ``min_score``."""
        differences = self._by_pivot - self._levels(distances)[:, None]
        min_distances = (
            np.maximum(
                np.maximum(differences.max(axis=0), -differences.min(axis=0)) - 1, 0
            )
            * self._step
        )
        query_sq_norm = (query.astype(float) ** 2).sum()
        upper_bounds = _score_upper_bounds(
            query_sq_norm, self._squares, min_distances, distances
        )
        order, tolerance = _sort_by_upper_bound(
            upper_bounds,
            np.flatnonzero((upper_bounds >= min_score) & (self._ids != query_id)),
        )

        points = self._exactly_multipliable(query_sq_norm)
        query = query.astype(points.dtype)
        ids = self._ids[:0]
        scores = points[:0, 0]
        num_scored = 0
        while (
            num_scored < len(order)
            and upper_bounds[order[num_scored]] + tolerance >= min_score
        ):
            batch_indices = order[num_scored : 2 * num_scored + _INITIAL_BATCH_SIZE]
            num_scored += len(batch_indices)
            batch_scores = points.take(batch_indices, axis=0) @ query
            if len(hits := np.flatnonzero(batch_scores.astype(float) >= min_score)):
                ids, scores = vectors.best(
                    np.append(ids, self._ids[batch_indices[hits]]),
                    np.append(scores, batch_scores[hits]),
                    k,
                )
                min_score = float(scores[-1]) if len(scores) == k else min_score
        self.evaluated += num_scored
        if len(scores) and not -(2**63) <= scores[-1] <= scores[0] < 2**63:
            raise OverflowError(
                f"a best score of query {query_id} exceeds 64 bits; quantise with a smaller scale"
            )
        return ids, scores.astype(np.int64)

    def _levels(self, distances: np.ndarray) -> np.ndarray:
        return np.minimum(distances / self._step, _SORT_KEY_LEVELS).astype(np.int16)

    def _exactly_multipliable(self, query_sq_norm: float) -> np.ndarray:
        """Return the vectors in the narrowest dtype that keeps every partial sum exact for this query's squared norm."""
        max_partial_sum = np.sqrt(query_sq_norm * self._longest)
        dtype = (
            np.float32
            if max_partial_sum < 2**23
            else np.float64 if max_partial_sum < 2**52 else object
        )
        if dtype not in self._points:
            self._points[dtype] = self._points[np.int64].astype(dtype)
        return self._points[dtype]


@dataclass(frozen=True)
class _Regions:
    """Statistics per region (ordered pivot pair): candidate count, maximum squared norm and pivot distance ranges."""

    sizes: np.ndarray
    squares: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def measure(cls, index_df: DataFrame, pivots: int) -> "_Regions":
        min_max_exprs = [
            f"array({', '.join(f'{agg}(distances[{p}])' for p in range(pivots))})"
            for agg in ("min", "max")
        ]
        stats_df = index_df.groupBy("region").agg(
            F.count("*"), F.max("square"), *map(F.expr, min_max_exprs)
        )
        region_ids, sizes, max_sq_norms, lows, highs = (
            stats_df.toArrow().sort_by("region").columns
        )
        sizes = np.bincount(
            region_ids.to_numpy(), sizes.to_numpy(), pivots**2
        ).astype(np.int64)
        return cls(
            sizes,
            max_sq_norms.to_numpy(),
            vectors.to_dense_matrix(lows, pivots),
            vectors.to_dense_matrix(highs, pivots),
        )

    def cells_in_reach(
        self, queries: pa.StructArray, cells: vectors.Cells
    ) -> pa.ListArray:
        """For each query, list the cells other than its own with a region whose upper bound meets its threshold."""
        region_cells = cells.of_region[self.sizes > 0]
        cells_per_query = []
        for distances, query_sq_norm, min_score, home_cell in zip(
            *map(np.asarray, queries.flatten())
        ):
            min_distances = np.maximum(
                self.lows - distances, distances - self.highs
            ).max(axis=1, initial=0)
            candidate_cells = region_cells[
                _score_upper_bounds(
                    query_sq_norm, self.squares, min_distances, distances
                )
                >= min_score
            ]
            cells_per_query.append(
                np.unique(candidate_cells[candidate_cells != home_cell])
            )
        return pa.array(cells_per_query, pa.list_(pa.int32()))


def _sort_by_upper_bound(
    upper_bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, float]:
    """Radix sort indices by descending upper bound. Also return how far a later bound may exceed an earlier one."""
    upper_bounds = upper_bounds[indices]
    if not len(indices):
        return indices, 0.0
    step = max(np.ptp(upper_bounds), 1) / _SORT_KEY_LEVELS
    return (
        indices[
            np.argsort(
                ((upper_bounds.max() - upper_bounds) / step).astype(np.int16),
                kind="stable",
            )
        ],
        step,
    )


def _score_upper_bounds(
    query_sq_norm: float,
    sq_norms: np.ndarray,
    min_distances: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    """Compute score upper bounds from the candidates' squared norms and their minimum distances to the query."""
    return (query_sq_norm + sq_norms - min_distances**2) / 2 + _ROUNDING_TOLERANCE * (
        query_sq_norm + sq_norms + distances.max() ** 2
    )


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's pivot ``distances``, squared norm (``square``) and ``region``."""

    def compute_pivot_features(batch: pa.Array) -> pa.StructArray:
        points = vectors.to_dense_matrix(batch, pivots.shape[1]).astype(float)
        distances = pivot_distances(points, pivots)
        nearest_pivots = np.argsort(distances, axis=1, kind="stable")[:, :2]
        return to_struct_array(
            distances=ragged.to_lists(
                distances.ravel(), np.arange(len(points) + 1) * len(pivots)
            ),
            square=(points**2).sum(axis=1),
            region=(nearest_pivots[:, 0] * len(pivots) + nearest_pivots[:, -1]).astype(
                np.int32
            ),
        )

    pivot_features = apply_arrow_udf(
        compute_pivot_features,
        "vector",
        "distances array<double>, square double, region int",
    )
    return df.select("id", "vector", pivot_features.alias("located")).select(
        "id", "vector", "located.*"
    )


def _search_block(
    candidates: pa.Table, query_block: pa.Table, dim: int, k: int
) -> vectors.Hits:
    num_pivots = len(candidates["distances"][0])
    points, queries = (
        vectors.to_dense_matrix(table["vector"], dim)
        for table in (candidates, query_block)
    )
    pivot_table = PivotTable(
        candidates["id"].to_numpy(),
        points,
        vectors.to_dense_matrix(candidates["distances"], num_pivots),
    )
    distances = vectors.to_dense_matrix(query_block["distances"], num_pivots)
    for i, (query_id, min_score) in enumerate(
        zip(query_block["id"].to_pylist(), query_block["floor"].to_pylist())
    ):
        yield query_id, *pivot_table.best(
            query_id, queries[i], distances[i], k, min_score
        )
