"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a sample of at most ``SAMPLE_VALUES`` values and broadcast, then every vector is assigned to a
leaf. Each query probes only its top-priority leaves. The probe count is calibrated: exact neighbours for a sample of
the queries are computed by brute force over all vectors, and the count is increased until the target recall is met.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from balcao.llm import ragged, vectors
from balcao.llm.frames import sample, stored
from balcao.llm.kmeans_tree import KMeansTree
from balcao.llm.tasks import BroadcastValue, apply_arrow_udf, slice_batches
from balcao.operators.skew import repartition_if_few_splits

SAMPLE_VALUES = 2**22
CALIBRATION_QUERIES = 256

_LEAVES_PER_ROOT = (
    4  # Target leaf count, as a multiple of the square root of the number of vectors.
)
_MIN_LEAF_POINTS = 4
_PROBE_GROWTH_FACTOR = 1.1
_QUERY_BATCH_SIZE = 256
_PROBE_SCHEMA = "id long, vector array<double>, cell int, leaves array<int>"


@dataclass(frozen=True)
class TreeIndex:
    """A fitted tree, the materialized candidates (``id``, ``vector`` and leaf as ``region``), and the leaf sizes."""

    k: int
    tree: KMeansTree
    candidates: DataFrame
    leaf_sizes: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall on the sampled queries."""

    visits: int
    recall: float


def find_approximate_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, recall: float = 0.95
) -> tuple[DataFrame, Calibration]:
    """Return the top ``k`` matches per query (``query_id``, ``rank``, ``vec_id``, ``score``) and the calibration.

    Both inputs must come from ``vectors.filter_finite_vectors``. The score is the double-precision inner product, with
    ties broken by the smaller id. A query never matches its own id, and gets all candidates if there are fewer than
    ``k``. Zero vectors are dropped, shorter vectors are zero-padded, and rows are deduplicated by id.
    """
    index = build_index(candidates, k)
    queries = stored(vectors.deduplicate_by_id(_drop_zero_vectors(queries)), "queries")
    calibration = calibrate(index, queries, recall)
    return search(index, queries, calibration.visits), calibration


def build_index(candidates: DataFrame, k: int) -> TreeIndex:
    """Index every vector that can appear in a query's top ``k``."""
    vectors_df, count, width = vectors.downcast_and_profile(
        stored(
            vectors.prune_duplicate_vectors(_drop_zero_vectors(candidates), k),
            "vectors",
        )
    )
    points = vectors.to_dense_matrix(
        sample(vectors_df, max(SAMPLE_VALUES // width, 1))["vector"], width
    )
    tree = KMeansTree(
        points,
        max(len(points) / (_LEAVES_PER_ROOT * math.sqrt(count or 1)), _MIN_LEAF_POINTS),
    )

    broadcast_tree = BroadcastValue(vectors_df.sparkSession, tree)
    leaf = apply_arrow_udf(
        lambda batch: pa.array(
            broadcast_tree.get().leaf_of(vectors.to_dense_matrix(batch, width))
        ),
        "vector",
        "int",
    )
    indexed_df = stored(vectors_df.withColumn("region", leaf), "tree-index")
    leaves, sizes = indexed_df.groupBy("region").count().toArrow().columns
    return TreeIndex(
        k,
        tree,
        indexed_df,
        np.bincount(leaves.to_numpy(), sizes.to_numpy(), tree.leaves).astype(np.int64),
    )


def calibrate(index: TreeIndex, queries: DataFrame, recall: float) -> Calibration:
    """Widen the visits until ``recall`` of the true neighbours of at most ``CALIBRATION_QUERIES`` queries are found."""
    if not 0 < recall <= 1:
        raise ValueError(f"the recall must be above 0 and at most 1, not {recall}")
    k, width = index.k, index.tree.width
    sample_queries = sample(queries, CALIBRATION_QUERIES)
    sample_queries = dict(
        zip(
            sample_queries["id"].to_pylist(),
            vectors.to_dense_matrix(sample_queries["vector"], width),
        )
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            searcher = _BruteForceSearcher(
                batch["id"].to_numpy(),
                vectors.to_dense_matrix(batch["vector"], width),
                k,
            )
            yield from vectors.hits_to_table(
                (searcher.best(*query) for query in sample_queries.items()), "double"
            ).to_batches()

    ground_truth_df = vectors.ranked(
        index.candidates.mapInArrow(
            search_brute_force, "query_id long, vec_id long, score double"
        ),
        k,
    )
    neighbour_leaves_df = ground_truth_df.join(
        index.candidates.selectExpr("id AS vec_id", "region"), "vec_id"
    )
    required_probes = []
    for query_id, leaves in (
        neighbour_leaves_df.groupBy("query_id")
        .agg({"region": "collect_list"})
        .collect()
    ):
        required_probes += (
            np.argsort(list(index.tree.best_bins(sample_queries[query_id])))[leaves] + 1
        ).tolist()

    required_probes = np.array(required_probes or [1])
    num_probes = 1
    while (measured_recall := np.mean(required_probes <= num_probes)) < recall:
        num_probes = math.ceil(num_probes * _PROBE_GROWTH_FACTOR)
    return Calibration(min(num_probes, index.tree.leaves), float(measured_recall))


def search(index: TreeIndex, queries: DataFrame, num_probes: int) -> DataFrame:
    """Search each query's first ``num_probes`` leaves, probing more leaves if they hold too few candidates."""
    k = index.k
    width = index.tree.width
    leaf_sizes = index.leaf_sizes.tolist()
    cells = vectors.Cells.pack(index.leaf_sizes, width)
    broadcast_tree = BroadcastValue(queries.sparkSession, index.tree)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch[start : start + _QUERY_BATCH_SIZE]
                leaf_orders = map(
                    broadcast_tree.get().best_bins,
                    vectors.to_dense_matrix(query_batch["vector"], width),
                )
                yield _group_probes_by_cell(
                    query_batch,
                    [
                        _select_probe_leaves(leaf_order, leaf_sizes, num_probes, k + 1)
                        for leaf_order in leaf_orders
                    ],
                    cells,
                )

    def search_tile(candidate_part: pa.Table, query_block: pa.Table) -> vectors.Hits:
        candidate_part = candidate_part.sort_by("region")
        searcher = _BruteForceSearcher(
            candidate_part["id"].to_numpy(),
            vectors.to_dense_matrix(candidate_part["vector"], width),
            k,
        )
        offsets = np.searchsorted(
            candidate_part["region"].to_numpy(), np.arange(len(leaf_sizes) + 1)
        )
        query_rows = zip(
            query_block["id"].to_pylist(),
            vectors.to_dense_matrix(query_block["vector"], width),
            query_block["leaves"].to_numpy(),
        )
        for query_id, query, leaves in query_rows:
            yield searcher.best(
                query_id,
                query,
                ragged.concat_ranges(
                    offsets[leaves], offsets[leaves + 1] - offsets[leaves]
                ),
            )

    probes_df = stored(
        repartition_if_few_splits(queries.select("id", "vector"), "id").mapInArrow(
            route_queries, _PROBE_SCHEMA
        ),
        "visits",
    )
    return vectors.ranked(
        vectors.search_tiles(index.candidates, probes_df, cells, search_tile, "double"),
        k,
    )


def _drop_zero_vectors(df: DataFrame) -> DataFrame:
    return df.where("exists(vector, x -> x <> 0)")


def _select_probe_leaves(
    leaf_order: Iterator[int], leaf_sizes: list[int], num_probes: int, min_rows: int
) -> list[int]:
    leaves, row_count = [], 0
    for leaf in leaf_order:
        leaves.append(leaf)
        row_count += leaf_sizes[leaf]
        if len(leaves) >= num_probes and row_count >= min_rows:
            break
    return sorted(leaves)


def _group_probes_by_cell(
    queries: pa.RecordBatch, probe_leaves: list[list[int]], cells: vectors.Cells
) -> pa.RecordBatch:
    """Return one row per query and cell, listing the leaves to probe in that cell."""
    leaves = np.concatenate(probe_leaves).astype(np.int32)
    query_indices = np.repeat(
        np.arange(len(probe_leaves)), list(map(len, probe_leaves))
    )
    cell_ids = cells.of_region[leaves]
    group_starts = np.flatnonzero(
        np.diff(query_indices * len(cells.parts) + cell_ids, prepend=-1)
    )
    rows = queries.take(query_indices[group_starts]).append_column(
        "cell", pa.array(cell_ids[group_starts])
    )
    return rows.append_column(
        "leaves", ragged.to_lists(leaves, np.append(group_starts, len(leaves)))
    )


class _BruteForceSearcher:
    """Exact top-k search over an in-memory set of vectors."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self._ids, self._points, self._k = ids, points, k
        self._rounding = (
            4
            * points.shape[1]
            * np.finfo(float).eps
            * np.linalg.norm(points, axis=1).max()
        )

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        row_indices: np.ndarray | slice = slice(None),
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Shortlist with a fast matrix product, then rescore with a sequential sum so equal vectors always tie."""
        ids = self._ids[row_indices]
        points = self._points[row_indices]
        shortlist_mask = ids != query_id
        if shortlist_mask.sum() > self._k:
            approx_scores = points @ query
            shortlist_mask &= approx_scores >= np.partition(
                approx_scores[shortlist_mask], -self._k
            )[-self._k] - self._rounding * np.linalg.norm(query)
        return query_id, *vectors.best(
            ids[shortlist_mask],
            np.cumsum(points[shortlist_mask] * query, axis=1)[:, -1] + 0.0,
            self._k,
        )
