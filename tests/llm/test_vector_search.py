import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from balcao.llm import queries, vectors
from balcao.llm.kmeans_tree import KMeansTree
from balcao.llm.pivot_search import (
    PivotTable,
    choose_pivots,
    exact_top_k,
    pivot_distances,
    quantise,
)
from balcao.llm.tree_search import (
    find_approximate_neighbours,
    build_index,
    calibrate,
    search,
)
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_table, collect_sorted_rows

# Covers invalid, zero, short and empty vectors, tied scores, and a duplicate row.
EDGE_CASE_VECTORS = [
    (1, None),
    (2, [1.0, None]),
    (3, [math.nan, 1.0]),
    (4, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
    (5, [0.0, 0.0]),
    (6, []),
    (7, [2.0]),
    (8, [1.0, -1.0]),
    (8, [1.0, -1.0]),
    (-9, [1.0, 3.0]),
]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr("balcao.llm.vectors.TILE_VALUES", 1_200)
    monkeypatch.setattr("balcao.llm.vectors.MIN_BLOCK_QUERIES", 40)


def create_embeddings_df(spark, records):
    df = spark.createDataFrame(list(records), "vec_id long, embedding array<double>")
    return vectors.filter_finite_vectors(with_conflicting_columns(df))


def generate_clustered_vectors(count: int, dim: int) -> np.ndarray:
    """Generate tightly clustered unit vectors, a third of which are identical."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(30, dim))[
        rng.integers(30, size=count)
    ] + 0.1 * rng.normal(size=(count, dim))
    points[::3] = points[0]
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_neighbors(points: np.ndarray, query_step: int, k: int) -> list[tuple]:
    expected = []
    for query_id in range(0, len(points), query_step):
        scores = np.cumsum(points * points[query_id], axis=1)[:, -1].tolist()
        ranked_ids = sorted(
            set(range(len(points))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return expected


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    return len(
        {(q, v, s) for q, _, v, s in actual} & {(q, v, s) for q, _, v, s in expected}
    ) / len(expected)


def test_query_blocks_grow_to_partition_size_once_all_cores_have_a_tile():
    cells = vectors.Cells.pack(np.full(64, 2**14), width=64)
    assert set(cells.blocks(np.full(64, 2**16), cores=8)) == {4}
    assert set(cells.blocks(np.full(64, 2**16), cores=2048)) == {32}
    assert (
        cells.blocks(np.append(5, np.zeros(63, int)), cores=8).tolist()
        == [1] + [0] * 63
    )


@pytest.mark.parametrize(
    "component, scale, kind",
    [
        (0.5, None, "float"),
        (0.1, None, "double"),
        (1e99, None, "double"),
        (-2.0, 64, "tinyint"),
        (2.0, 64, "smallint"),
    ],
)
def test_vectors_are_downcast_to_narrowest_lossless_type(spark, component, scale, kind):
    df = create_embeddings_df(spark, [(1, [1.0, component]), (2, [0.0])])
    df = quantise(df, scale) if scale else df
    downcast_df, count, dim = vectors.downcast_and_profile(df)
    assert (downcast_df.dtypes[1][1], count, dim) == (
        f"array<{kind}>",
        2,
        2,
    ) and collect_sorted_rows(downcast_df) == collect_sorted_rows(df)


def test_traversal_visits_each_leaf_once_and_query_leaf_early():
    points = generate_clustered_vectors(3_000, 8)
    tree = KMeansTree(points, leaf_points=10)
    visit_order = list(tree.best_bins(points[1]))
    assert sorted(visit_order) == list(range(tree.leaves)) and tree.leaves > 100
    assert visit_order.index(tree.leaf_of(points[1:2])[0]) < 10


def test_calibration_generalises_to_other_queries_and_prunes_most_leaves(
    spark, small_tiles, monkeypatch
):
    monkeypatch.setattr("balcao.llm.tree_search.CALIBRATION_QUERIES", 80)
    monkeypatch.setattr("balcao.llm.tree_search.SAMPLE_VALUES", 8 * 1_000)
    points = (
        generate_clustered_vectors(3_000, 8)
        * np.where(np.arange(3_000) % 3 == 1, 1.5, 1)[:, None]
    )
    df = create_embeddings_df(spark, enumerate(points.tolist()))
    index = build_index(df, k=10)
    queries_df = df.where("id % 10 = 0")
    calibration = calibrate(index, queries_df, recall=0.95)
    assert calibration.recall >= 0.95 and calibration.visits < index.tree.leaves / 5
    assert (
        recall(
            collect_sorted_rows(search(index, queries_df, calibration.visits)),
            brute_force_neighbors(points, 10, 10),
        )
        >= 0.9
    )
    assert collect_sorted_rows(
        search(index, df.where("id % 50 = 0"), index.tree.leaves)
    ) == brute_force_neighbors(points, 50, 10)


def test_tree_search_handles_edge_case_vectors_and_empty_input(spark):
    df = create_embeddings_df(spark, EDGE_CASE_VECTORS)
    assert collect_sorted_rows(find_approximate_neighbours(df, df)[0]) == [
        (-9, 1, 7, 2.0),
        (-9, 2, 8, -2.0),
        (7, 1, -9, 2.0),
        (7, 2, 8, 2.0),
        (8, 1, 7, 2.0),
        (8, 2, -9, -2.0),
    ]
    assert find_approximate_neighbours(df, df.limit(0))[0].count() == 0
    assert find_approximate_neighbours(df.limit(0), df.limit(0))[0].count() == 0


def test_tree_query_meets_target_recall(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_neighbors(
        np.array(embeddings["embedding"].to_pylist()), 20, 20
    )
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, str(data_root / "sf0.1"))
    )
    assert len(actual) == len(expected)
    assert recall([row[:4] for row in actual], expected) >= actual[0][4] >= 0.95


def test_pivot_bounds_prune_most_inner_products():
    points = np.floor(64 * generate_clustered_vectors(6_000, 6)).astype(np.int64)[1::3]
    distances = pivot_distances(
        points.astype(float), choose_pivots(points.astype(float), 16)
    )
    pivot_table = PivotTable(np.arange(len(points)), points, distances)
    actual = []
    for query_id in range(0, len(points), 40):
        ids, scores = pivot_table.best(
            query_id, points[query_id], distances[query_id], k=5
        )
        actual += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(zip(ids.tolist(), scores.tolist()), 1)
        ]
    assert actual == brute_force_neighbors(points, 40, 5)
    assert pivot_table.evaluated < 0.1 * 50 * len(points)


def test_pivot_search_is_exact_and_prunes_cells(spark, small_tiles, monkeypatch):
    points = generate_clustered_vectors(1_500, 6)
    visits_per_cell = []

    def spy_search_tiles(
        candidates, visits, cells, *args, search_tiles=vectors.search_tiles
    ):
        visits_per_cell.append(visits.count() / len(cells.parts))
        return search_tiles(candidates, visits, cells, *args)

    monkeypatch.setattr(vectors, "search_tiles", spy_search_tiles)
    df = quantise(create_embeddings_df(spark, enumerate(points.tolist())), 16)
    result_df = exact_top_k(df.where("id % 10 = 0"), df, k=7, pivots=12)
    assert collect_sorted_rows(result_df) == brute_force_neighbors(
        np.floor(16 * points), 10, 7
    )
    assert sum(visits_per_cell) < 0.5 * 150


def test_scores_beyond_double_precision_are_exact():
    points = np.array([[2**30, 1], [2**30, 3], [2**30, 2], [1, 0]])
    distances = pivot_distances(
        points.astype(float), choose_pivots(points.astype(float), 3)
    )
    ids, scores = PivotTable(np.arange(4), points, distances).best(
        0, points[0], distances[0], k=2
    )
    assert (ids.tolist(), scores.tolist()) == ([1, 2], [2**60 + 3, 2**60 + 2])


def test_int64_score_overflow_raises_descriptive_error(spark):
    df = quantise(create_embeddings_df(spark, [(1, [1e8, 1e8]), (2, [1e8, 0.0])]), 64)
    with pytest.raises(
        Exception, match="exceeds 64 bits; quantise with a smaller scale"
    ):
        exact_top_k(df, df).collect()


def test_pivot_search_handles_edge_case_vectors_and_empty_input(spark):
    df = quantise(create_embeddings_df(spark, EDGE_CASE_VECTORS), 1)
    actual = collect_sorted_rows(
        exact_top_k(df.where("id IN (2, 6, 8)"), df),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert [row[2:] for row in actual] == [
        (-9, 0),
        (5, 0),
        (7, 0),
        (8, 0),
        (7, 2),
        (5, 0),
        (6, 0),
        (-9, -2),
    ]
    assert exact_top_k(df, df.limit(0)).count() == 0
    assert exact_top_k(df.limit(0), df.limit(0)).count() == 0


def test_pivot_query_matches_reference_sql(spark, data_root):
    result_df = queries.top_inner_products(spark, str(data_root / "sf0.1"))
    assert_same_table(
        result_df, run_sql(queries.TOP_INNER_PRODUCTS_SQL, data_root / "sf0.1")
    )
