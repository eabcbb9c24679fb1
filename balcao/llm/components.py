"""Connected components of a graph of any size, by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the neighbour with the smallest hash, which shrinks the graph by a constant factor
regardless of its topology. Every pass is materialised, so losing an executor reruns only its own tasks. Once at most
``MAX_EDGES_PER_TASK`` edges remain, a single task computes their components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm.frames import stored

MAX_EDGES_PER_TASK = 100_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``component``, the smallest node reachable from it."""
    return _compute_components(stored(edges_df.select("a", "b"), "edges"), depth=0)


def union_edges(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's root after adding ``edges``, a 2 x n array of node indices, to the union-find ``roots``.

    Links each edge's larger root to its smaller one and applies path compression, until no edge spans two trees.
    """
    roots, edges = roots.copy(), roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return roots


def _compute_components(edges_df: DataFrame, depth: int) -> DataFrame:
    if edges_df.count() <= MAX_EDGES_PER_TASK:
        return stored(
            edges_df.coalesce(1).mapInArrow(
                _compute_local_components, "node long, component long"
            ),
            "components",
        )

    adjacency_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    parent_expr = F.expr(f"min_by(other, xxhash64({depth}, other)) AS parent")
    parents_df = stored(adjacency_df.groupBy("node").agg(parent_expr), "parents")
    # Use each group's smallest member as its id, so the smallest group id in a component is its smallest node.
    group_ids_df = parents_df.groupBy("parent").agg(F.min("node").alias("name"))
    groups_df = stored(
        parents_df.join(stored(group_ids_df, "names"), "parent").select("node", "name"),
        "groups",
    )

    group_edges_df = (
        edges_df.join(groups_df.toDF("a", "x"), "a")
        .join(groups_df.toDF("b", "y"), "b")
        .where("x <> y")
    )
    contracted_df = stored(
        group_edges_df.selectExpr("least(x, y) AS a", "greatest(x, y) AS b").distinct(),
        "edges",
    )
    group_components_df = _compute_components(contracted_df, depth + 1).toDF(
        "name", "component"
    )
    components_df = groups_df.join(group_components_df, "name", "left").selectExpr(
        "node", "coalesce(component, name) AS component"
    )
    return stored(components_df, "components")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = union_edges(np.arange(len(nodes)), node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
