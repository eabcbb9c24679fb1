"""Compress a nearest-neighbour model, which stores every example, into a small set of labelled prototypes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.learning.geometry import (
    to_matrix,
    refine_centroids,
    init_centroids,
    squared_distances,
)
from balcao.sources.folders import checkpoint

SEEDS_PER_PROTOTYPE = 64

_BANDS = 16


def fit_prototypes(
    examples_df: DataFrame,
    width: int,
    count: int = 32,
    tolerance: float = 0.1,
    max_passes: int = 200,
) -> DataFrame:
    """Fit k-means prototypes to examples with ``width`` features and label each by majority vote of its members.

    Returns ``prototype_id``, ``features``, ``member_count``, ``label`` and ``label_count`` for ``count`` prototypes,
    or one per distinct point if there are fewer. A small sample is used only for initialisation. Full passes over the
    data then run until every prototype has members and lies within ``tolerance`` of their mean.
    """
    points_df = checkpoint(
        examples_df.groupBy("features", "label").agg(F.expr("count(*) AS weight"))
    )
    centroids = _run_lloyd_iterations(
        points_df,
        _init_prototypes(points_df, width, count),
        count,
        tolerance,
        max_passes,
    )
    votes_df = (
        _assign_to_centroids(points_df, centroids)
        .groupBy("prototype_id", "label")
        .agg(F.expr("sum(weight) AS members"))
    )
    prototypes_df = votes_df.groupBy("prototype_id").agg(
        F.expr("sum(members) AS member_count"),
        F.expr("min(struct(-members, label)).label AS label"),
        F.expr("max(members) AS label_count"),
    )
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids.tolist()
    )
    return prototypes_df.selectExpr(
        "prototype_id",
        f"array({centroids_sql})[prototype_id] AS features",
        "member_count",
        "label",
        "label_count",
    )


def _init_prototypes(points_df: DataFrame, width: int, count: int) -> np.ndarray:
    """Initialise centroids from a priority sample, which keeps all high-weight points and reweights the others."""
    sample_size = count * SEEDS_PER_PROTOTYPE
    uniform_sql = (
        "((shiftrightunsigned(xxhash64(features, label), 11) + 1) / pow(2, 53))"
    )
    priority_df = points_df.selectExpr(
        "features", "weight", f"weight / {uniform_sql} AS priority"
    )
    sample = priority_df.orderBy(F.desc("priority")).limit(sample_size).toArrow()
    if len(sample) == 0:
        return np.zeros((1, width))
    min_weight = sample["priority"][-1].as_py() if len(sample) == sample_size else 0
    weighted_points = to_matrix(sample["features"], width), np.maximum(
        sample["weight"].to_numpy(), min_weight
    )
    return refine_centroids(*weighted_points, init_centroids(*weighted_points, count))


def _run_lloyd_iterations(
    points_df: DataFrame,
    centroids: np.ndarray,
    count: int,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Run Lloyd's algorithm with multiple local centroid updates per pass over the data.

    Each pass aggregates the points by nearest centroid, second-nearest centroid and margin band. This gives at most
    ``count * count * _BANDS`` groups, finest near the cluster boundaries, on which the centroids are refined. It
    converges in about a quarter of the passes needed with one update per pass.
    """
    width = centroids.shape[1]
    mean_sql = ", ".join(
        f"sum(features[{axis}] * weight) / sum(weight)" for axis in range(width)
    )
    for _ in range(max_passes):
        assigned_df = _assign_to_centroids(points_df, centroids)
        grouped = assigned_df.groupBy("prototype_id", "rival_id", "band")
        group_stats = grouped.agg(
            F.expr(f"array({mean_sql}) AS mean"), F.expr("sum(weight) AS mass")
        ).toArrow()
        if len(group_stats) == 0:
            return centroids
        means, weights = (
            to_matrix(group_stats["mean"], width),
            group_stats["mass"].to_numpy(),
        )
        cluster_ids = group_stats["prototype_id"].to_numpy()
        non_empty_ids = np.unique(cluster_ids)
        centroids = centroids[non_empty_ids]
        updated_centroids = np.array(
            [
                np.average(means[cluster_ids == i], 0, weights[cluster_ids == i])
                for i in non_empty_ids
            ]
        )
        if new_seeds := _find_farthest_points(assigned_df, count - len(centroids)):
            centroids = np.vstack([centroids, new_seeds])
        elif squared_distances(updated_centroids, centroids).max() >= tolerance**2:
            centroids = refine_centroids(means, weights, updated_centroids)
        else:
            return centroids
    raise RuntimeError(f"the prototypes did not settle in {max_passes} passes")


def _find_farthest_points(assigned_df: DataFrame, count: int) -> list[list[float]]:
    """Return up to ``count`` points farthest from their assigned centroid, used to reseed missing prototypes."""
    if count == 0:
        return []
    candidates_df = assigned_df.where("gap > 0").select("features", "gap").distinct()
    return [
        row.features
        for row in candidates_df.orderBy(F.desc("gap"), "features")
        .limit(count)
        .collect()
    ]


def _assign_to_centroids(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid (the first on a tie), its squared distance ``gap``, the second nearest, and a ``band``.

    ``band`` bins the margin between the two centroids geometrically; higher bands are closer to the cluster boundary.
    """

    @F.arrow_udf("prototype_id INT, gap DOUBLE, rival_id INT, band INT")
    def assign_centroid_udf(features: pa.Array) -> pa.Array:
        distances = squared_distances(
            to_matrix(features, centroids.shape[1])[:, None], centroids
        )
        nearest = distances.argmin(axis=1)
        min_distance = distances.min(axis=1)
        distances[np.arange(len(distances)), nearest] = np.inf
        margin = 1 - np.sqrt(
            min_distance / np.maximum(distances.min(axis=1), np.finfo(float).tiny)
        )
        band = np.digitize(margin, 0.75 ** np.arange(1, _BANDS))
        columns = (
            nearest.astype(np.int32),
            min_distance,
            distances.argmin(axis=1).astype(np.int32),
            band.astype(np.int32),
        )
        return pa.StructArray.from_arrays(
            columns, ["prototype_id", "gap", "rival_id", "band"]
        )

    return points_df.withColumn("place", assign_centroid_udf("features")).select(
        *points_df.columns, "place.*"
    )
