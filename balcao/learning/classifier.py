"""K-nearest-neighbours classifier using an unweighted majority vote, with ties broken by the smallest label."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.learning.neighbors import NeighborIndex

# Running vote count for each neighbour's label, negated so that array_min returns the winning label.
_VOTE_COUNTS_SQL = """transform(neighbors.label, (label, place) -> struct(
    -size(filter(slice(neighbors.label, 1, place + 1), other -> other = label)) AS behind, label AS label
))"""


def with_vote(answers: DataFrame) -> DataFrame:
    """Replace ``neighbors`` with the majority-vote ``prediction``, its ``votes`` and the nearest neighbour's id."""
    voted_df = answers.withColumn("winner", F.expr(f"array_min({_VOTE_COUNTS_SQL})"))
    return voted_df.selectExpr(
        "* EXCEPT (neighbors, winner)",
        "winner.label AS prediction",
        "-winner.behind AS votes",
        "neighbors[0].id AS nearest_id",
    )


def with_vote_for_every_k(answers: DataFrame) -> DataFrame:
    """Replace ``neighbors`` with ``predictions``, an array of the majority-vote labels for k = 1, 2, and so on."""
    pred_sql = "transform(tallies, (tally, place) -> array_min(slice(tallies, 1, place + 1)).label) AS predictions"
    return answers.withColumn("tallies", F.expr(_VOTE_COUNTS_SQL)).selectExpr(
        "* EXCEPT (neighbors, tallies)", pred_sql
    )


def knn_neighbors(
    train_df: DataFrame, query_df: DataFrame, k: int = 3, recall: float | None = None
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours, one per row. A target ``recall`` enables approximate search."""
    neighbors_df = NeighborIndex(train_df, k, recall).search(query_df)
    return neighbors_df.selectExpr(
        "id", "posexplode(neighbors) AS (place, neighbor)"
    ).selectExpr(
        "id",
        "place + 1 AS neighbor_rank",
        "neighbor.id AS neighbor_id",
        "neighbor.label AS neighbor_label",
        "sqrt(neighbor.squared_distance) AS distance",
    )


def knn_predict(train_df: DataFrame, query_df: DataFrame, k: int = 3) -> DataFrame:
    """Add ``prediction``, ``votes`` and ``nearest_id`` to each query. All three are null if it has no features."""
    return NeighborIndex(train_df, k).search(query_df, with_vote)


def classify_new_points(
    index: NeighborIndex,
    query_df: DataFrame,
    class_names: Mapping[object, str],
    otherwise: str,
) -> DataFrame:
    """Classify unlabelled points and add the name of the predicted class as ``verdict``."""
    class_name_col = F.when(F.isnull("prediction"), None)
    for label, name in class_names.items():
        class_name_col = class_name_col.when(F.col("prediction") == label, name)
    return index.search(query_df, with_vote).withColumn(
        "verdict", class_name_col.otherwise(otherwise)
    )
