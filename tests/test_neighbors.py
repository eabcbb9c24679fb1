"""Compare nearest-neighbor search with a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from balcao.learning import geometry, neighbors, tiles
from balcao.learning.cells import (
    BoxCells,
    ClusterCells,
    ProbedCells,
    SearchRadiusEstimator,
)
from balcao.learning.classifier import knn_neighbors
from balcao.learning.neighbors import NeighborIndex, InsufficientTrainingRowsError
from balcao.plans import classification
from balcao.plans.shared_sql import nearest, build_holdout_cte
from tests.support import collect_sorted_rows, run_sql

# Point distributions, ranging from well-behaved to adversarial.
POINT_GENERATORS = {
    "cloud": lambda rng, size: rng.normal(size=size),
    "grid of ties": lambda rng, size: rng.integers(0, 4, size).astype(float),
    "outliers": lambda rng, size: rng.standard_cauchy(size) ** 3,
    "far from the origin": lambda rng, size: 1e9 + rng.integers(0, 50, size) / 16,
    "diagonal": lambda rng, size: rng.exponential(size=(size[0], 1)) * np.ones(size),
    "overflowing": lambda rng, size: rng.choice(
        [0, 1, 1e-170, -1e200, 1e200, 1.7e308], size
    ),
}


def brute_force_neighbors(points, queries, k):
    with np.errstate(over="ignore"):
        squared_distances = np.cumsum((queries[:, None] - points) ** 2, axis=2)[
            :, :, -1
        ]
    indices = np.argsort(squared_distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(squared_distances, indices, axis=1)


def make_reach(sample, k):
    return SearchRadiusEstimator(sample, np.zeros(len(sample)), [1], k)


def examples(spark, points):
    columns = {
        "id": np.arange(len(points)),
        "features": points.tolist(),
        "label": np.arange(len(points)) % 3,
    }
    return spark.createDataFrame(pa.table(columns))


@settings(max_examples=300, deadline=None, database=None)
@given(
    shapes=st.tuples(*[st.sampled_from(list(POINT_GENERATORS))] * 2),
    width=st.sampled_from([1, 2, 5, 9, 64]),
    size=st.integers(0, 400),
    k=st.sampled_from([1, 3, 15]),
    seed=st.integers(0, 99),
)
def test_local_search_matches_brute_force(shapes, width, size, k, seed):
    rng = np.random.default_rng(seed)
    points = POINT_GENERATORS[shapes[0]](rng, (size, width))
    queries = POINT_GENERATORS[shapes[1]](rng, (40, width))
    actual = geometry.ExactSearch(points, k).nearest(queries)
    np.testing.assert_equal(actual, brute_force_neighbors(points, queries, k))


def test_local_search_in_small_batches_matches_brute_force(monkeypatch):
    monkeypatch.setattr(geometry, "_MAX_OPEN_PAIRS", 8)
    monkeypatch.setattr(geometry, "_MAX_PRODUCT_CELLS", 1000)
    for width in (2, 20):
        points, queries = np.split(
            np.random.default_rng(0).normal(size=(400, width)), [300]
        )
        np.testing.assert_equal(
            geometry.ExactSearch(points, 3).nearest(queries),
            brute_force_neighbors(points, queries, 3),
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    partitioner_cls=st.sampled_from([BoxCells, ClusterCells]),
    shapes=st.tuples(*[st.sampled_from(list(POINT_GENERATORS))] * 2),
    width=st.sampled_from([1, 2, 12]),
    sample_size=st.integers(1, 300),
    seed=st.integers(0, 99),
)
def test_query_probes_every_cell_containing_a_true_neighbor(
    partitioner_cls, shapes, width, sample_size, seed
):
    rng = np.random.default_rng(seed)
    points = POINT_GENERATORS[shapes[0]](rng, (300, width))
    queries = POINT_GENERATORS[shapes[1]](rng, (40, width))
    cells = partitioner_cls(
        points[:sample_size], 16, make_reach(points[:sample_size], 3)
    )
    neighbor_cells = cells.home(points)[brute_force_neighbors(points, queries, 3)[0]]
    probed_pairs = set(zip(*cells.visits(queries, np.ones(40))))
    assert {
        (query, cell) for query in range(40) for cell in neighbor_cells[query]
    } <= probed_pairs


def test_low_dimensional_queries_probe_few_cells_and_cells_are_balanced():
    points = np.random.default_rng(0).normal(size=(200_000, 2))
    cells = BoxCells(points[: 256 * 64], 256, make_reach(points[: 256 * 64], 3))
    query_indices, _ = cells.visits(points[-5000:], np.ones(5000))
    assert len(query_indices) < 2 * 5000
    assert np.bincount(cells.home(points)).max() < 2 * len(points) / 256


def test_clustered_vectors_probe_fewer_cells_than_unclustered_vectors():
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(4000, 32))
    clustered = noise + 10 * rng.normal(size=(32, 32))[rng.integers(0, 32, len(noise))]
    assert (
        ProbedCells(clustered, 32, 3, 0.8).probes
        <= 2
        < ProbedCells(noise, 32, 3, 0.8).probes
        < 24
    )
    query_indices, _ = ClusterCells(
        clustered[:3000], 32, make_reach(clustered[:3000], 3)
    ).visits(clustered[3000:], np.ones(1000))
    assert len(query_indices) < 2 * 1000


def test_probed_cell_fraction_decreases_with_row_count(spark):
    rng = np.random.default_rng(0)
    probed_fractions = []
    for row_count in (1_000, 12_000):
        points, queries = rng.normal(size=(row_count, 32)), rng.normal(size=(100, 32))
        index = NeighborIndex(examples(spark, points), recall=0.75)
        approx_ids = [
            ids
            for _, ids in collect_sorted_rows(
                index.search(examples(spark, queries)), "id", "neighbors.id"
            )
        ]
        exact_ids, _ = geometry.ExactSearch(points, 3).nearest(queries)
        assert (
            np.mean(
                [np.isin(ids, true_ids) for ids, true_ids in zip(approx_ids, exact_ids)]
            )
            >= 0.7
        )
        probed_fractions.append(index.cells.probes / index.cells.count)
    assert probed_fractions[1] < 0.6 * probed_fractions[0]


def test_exact_search_uses_single_cell_when_clusters_cannot_be_pruned(spark):
    assert (
        NeighborIndex(
            examples(spark, np.random.default_rng(0).normal(size=(5_000, 32)))
        ).cells.count
        == 1
    )


@pytest.mark.parametrize(
    "shape, width", [("grid of ties", 3), ("outliers", 2), ("cloud", 12)]
)
def test_sharded_search_matches_brute_force(spark, at_scale, monkeypatch, shape, width):
    monkeypatch.setattr(tiles, "TILE_VALUES", 40 * width)
    monkeypatch.setattr(neighbors, "MAX_SAMPLE_VALUES", 128 * width)
    points, queries = np.split(
        POINT_GENERATORS[shape](np.random.default_rng(0), (260, width)), [200]
    )
    neighbors_df = knn_neighbors(examples(spark, points), examples(spark, queries), k=2)
    ids, squared_distances = brute_force_neighbors(points, queries, 2)
    assert collect_sorted_rows(
        neighbors_df, "id", "neighbor_rank", "neighbor_id", "distance"
    ) == [
        (query, rank + 1, ids[query, rank], np.sqrt(squared_distances[query, rank]))
        for query, rank in np.ndindex(ids.shape)
    ]


def test_search_preserves_queries_with_null_features(spark):
    index = NeighborIndex(examples(spark, np.eye(3)))
    null_features_df = spark.sql(
        "SELECT 1L AS id, CAST(NULL AS ARRAY<DOUBLE>) AS features"
    )
    assert collect_sorted_rows(index.search(null_features_df), "id", "neighbors") == [
        (1, None)
    ]


def test_rejects_invalid_input(spark):
    train_df = examples(spark, np.eye(3))
    with pytest.raises(InsufficientTrainingRowsError, match="there are 3"):
        NeighborIndex(train_df, k=4)
    for false_predicate in ("false", "id < 0"):
        with pytest.raises(InsufficientTrainingRowsError, match="there are 0"):
            NeighborIndex(train_df.where(false_predicate))
    with pytest.raises(PySparkException, match="must be 3 finite numbers"):
        NeighborIndex(train_df).search(examples(spark, np.eye(2))).collect()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approximate_neighbors_have_correct_distances_and_sufficient_recall(
    spark, data_root, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else data_root / "sf0.01"
    reference_sql = f"{build_holdout_cte(classification.USABLE_EMBEDDINGS)} {nearest('test', k=10**6)}"
    all_pairs = run_sql(reference_sql, data_dir).to_pylist()
    true_distance = {
        (pair["id"], pair["neighbor_id"]): pair["squared"] ** 0.5 for pair in all_pairs
    }
    kth_distance = {
        pair["id"]: pair["squared"] ** 0.5
        for pair in all_pairs
        if pair["neighbor_rank"] == 3
    }

    actual = collect_sorted_rows(
        classification.embedding_neighbors_approx(spark, str(data_dir))
    )
    assert [row[:2] for row in actual] == [
        (query, rank) for query in sorted(kth_distance) for rank in (1, 2, 3)
    ]
    ranked = [(query, distance, neighbor) for query, _, neighbor, distance in actual]
    assert ranked == sorted(set(ranked))
    assert all(
        distance == pytest.approx(true_distance[query, neighbor])
        for query, distance, neighbor in ranked
    )
    assert (
        np.mean(
            [
                true_distance[query, neighbor] <= kth_distance[query]
                for query, _, neighbor in ranked
            ]
        )
        >= 0.7
    )
