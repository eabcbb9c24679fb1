"""Compare the skew-handling operators with native window functions, joins and NumPy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from balcao.operators import ordering
from balcao.operators.skew import join_lookup
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def scores(spark):
    """Return skewed data where one group holds most rows and a tied score in it spans several range partitions."""
    rng = random.Random(0)
    row_count = 1200
    columns = {
        "team": rng.choices(["hot", "cold", "rare", None], [30, 4, 1, 5], k=row_count),
        "name": list(range(row_count)),
        "score": [
            7 if rng.random() < 0.5 else rng.randrange(-5, 15) for _ in range(row_count)
        ],
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("per", [[], ["team"]])
@pytest.mark.parametrize("partitions", [1, 5])
def test_aggregates_and_ranks_match_native_window_functions(
    scores, at_scale, per, partitions
):
    repartitioned_df = scores.repartition(partitions)
    partition_clause = "PARTITION BY team" if per else ""
    aggregated_df = ordering.with_window_aggregates(
        repartitioned_df,
        ordering.ranking_order("score", "name"),
        per,
        place=ordering.group_row_number(),
        so_far=ordering.running_sum("score"),
        total=ordering.group_sum("score"),
        least=ordering.group_min("name"),
    )
    assert collect_sorted_rows(aggregated_df) == collect_sorted_rows(
        scores.selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY score DESC, name)",
            f"sum(score) OVER ({partition_clause} ORDER BY score DESC, name)",
            f"sum(score) OVER ({partition_clause})",
            f"min(name) OVER ({partition_clause})",
        )
    )
    ranked_df = ordering.with_rank(repartitioned_df, "standing", "score", "name", per)
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        scores.selectExpr("*", f"rank() OVER ({partition_clause} ORDER BY score DESC)")
    )


def test_rank_distributes_tied_rows_across_tasks(spark):
    tied_df = spark.range(4000, numPartitions=4).selectExpr("id", "0 AS score")
    ranked_df = ordering.with_rank(tied_df, "standing", "score", "id")
    task_counts = collect_sorted_rows(
        ranked_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "standing")
        .count()
    )
    assert {rank for _, rank, _ in task_counts} == {1}
    assert max(count for *_, count in task_counts) < 1500


def test_top_k_breaks_ties_by_code_point_with_nulls_last(spark):
    tied_df = spark.createDataFrame(
        [(None, 1), ("água", 1), ("b", 1), ("Z", 1), ("top", 2)],
        "name string, score int",
    )
    top_df = ordering.top_k(tied_df, 4, "score", "name")
    assert collect_sorted_rows(top_df, "list_position", "name") == [
        (1, "top"),
        (2, "Z"),
        (3, "b"),
        (4, "água"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, scores, at_scale, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("rare", 3), ("unused", 4)], "team string, fact int"
    )
    joined_df = join_lookup(
        scores, lookup_df, ["team"], lookup_bytes=100, spread_by=["name"], how=how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        scores.join(lookup_df, "team", how)
    )


def test_salted_lookup_distributes_hot_key_across_tasks(spark, scores, at_scale):
    lookup_df = spark.createDataFrame([("hot", 1)], "team string, fact int")
    joined_df = join_lookup(
        scores, lookup_df, ["team"], lookup_bytes=100, spread_by=["name"]
    )
    task_counts = [
        count
        for _, count in collect_sorted_rows(
            joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
    ]
    assert max(task_counts) < sum(task_counts) / 2
