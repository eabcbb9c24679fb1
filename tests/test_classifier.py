"""Tests for train/test splits, k-NN voting, the beach classifier and its prototype model."""

import hashlib
import logging
from datetime import datetime

import numpy as np
import pytest

from balcao.jobs import beach
from balcao.learning import prototypes
from balcao.learning.classifier import knn_neighbors, knn_predict
from balcao.learning.evaluation import cross_validate
from balcao.learning.examples import holdout_split
from balcao.learning.neighbors import InsufficientTrainingRowsError
from balcao.plans import classification
from balcao.plans.shared_sql import BEACH_EXAMPLES_SQL
from balcao.schema import BEACH_OBSERVATIONS, BEACH_REQUESTS
from tests.support import collect_sorted_rows, run_sql

# Twelve daily observations: temperature, humidity, and label (1 if the person went to the beach).
WEATHER_ROWS = [
    (18.0, 90.0, 0),
    (20.0, 85.0, 0),
    (22.0, 80.0, 0),
    (25.0, 70.0, 1),
    (27.0, 65.0, 1),
    (30.0, 50.0, 1),
    (15.0, 95.0, 0),
    (28.0, 55.0, 1),
    (23.0, 75.0, 1),
    (19.0, 88.0, 0),
    (26.0, 60.0, 1),
    (21.0, 82.0, 0),
]

EXAMPLES_SCHEMA = "id bigint, features array<double>, label string"


@pytest.fixture(scope="module")
def twelve_days(spark):
    return spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(WEATHER_ROWS)], BEACH_OBSERVATIONS
    )


@pytest.mark.parametrize(
    "size, share, held_out",
    [
        (0, 0.3, 0),
        (1, 0.3, 1),
        (10, 0.3, 3),
        (12, 0.3, 4),
        (100, 0.07, 7),
        (90_001, 0.5, 45_001),
    ],
)
def test_holdout_split_has_exact_sizes_and_expected_rows(
    spark, at_scale, size, share, held_out
):
    holdout = holdout_split(spark.range(size), share, seed=7)
    ids_by_hash = sorted(
        range(size), key=lambda row_id: hashlib.md5(f"7:{row_id}".encode()).hexdigest()
    )
    assert (holdout.train_rows, holdout.test_rows) == (size - held_out, held_out)
    assert collect_sorted_rows(holdout.test) == sorted(zip(ids_by_hash[:held_out]))
    assert collect_sorted_rows(holdout.train) == sorted(zip(ids_by_hash[held_out:]))


def test_knn_neighbors_are_ranked_by_distance(spark, twelve_days):
    query_df = spark.createDataFrame([(0, [29.0, 52.0], None)], EXAMPLES_SCHEMA)
    actual = collect_sorted_rows(
        knn_neighbors(beach.build_beach_examples(twelve_days), query_df),
        "neighbor_rank",
        "neighbor_id",
        "distance",
    )
    assert actual == [(1, 5, 5**0.5), (2, 7, 10**0.5), (3, 10, 73**0.5)]


def test_knn_predicts_majority_label_for_borderline_example(twelve_days):
    examples_df = beach.build_beach_examples(twelve_days)
    assert collect_sorted_rows(
        knn_predict(examples_df.where("id != 8"), examples_df.where("id = 8")),
        "label",
        "prediction",
        "votes",
    ) == [(1, 0, 2)]


def test_knn_breaks_ties_by_smallest_label(spark):
    train_df = spark.createDataFrame(
        [(n, [float(n)], label) for n, label in enumerate("cbcba")], EXAMPLES_SCHEMA
    )
    assert collect_sorted_rows(
        knn_predict(train_df, train_df.where("id = 0"), k=5),
        "prediction",
        "votes",
        "nearest_id",
    ) == [("b", 2, 0)]


def test_train_and_evaluate_reports_split_and_invalid_row_counts(
    spark, twelve_days, caplog
):
    invalid_df = spark.createDataFrame(
        [(20, float("nan"), 50.0, 1), (21, 30.0, 50.0, None)], BEACH_OBSERVATIONS
    )
    with caplog.at_level(logging.INFO, "balcao"):
        result_df = beach.train_and_evaluate(twelve_days.union(invalid_df))
    assert collect_sorted_rows(
        result_df, "train_rows", "test_rows", "probe_prediction", "probe_verdict"
    ) == [(8, 4, 1, "Vai à praia")]
    assert (
        "8 training rows and 4 test rows" in caplog.text and "2 unusable" in caplog.text
    )


def test_cross_validate_raises_when_fold_has_too_few_training_rows(twelve_days):
    with pytest.raises(InsufficientTrainingRowsError):
        cross_validate(beach.build_beach_examples(twelve_days), folds=2, k=8)


@pytest.mark.parametrize(
    "tables, seeds", [("sf0.001", 64), ("sf0.01", 16), ("awkward", 1)]
)
def test_prototypes_converge_and_approach_knn_accuracy(
    spark, data_root, awkward_dir, monkeypatch, tables, seeds
):
    monkeypatch.setattr(prototypes, "SEEDS_PER_PROTOTYPE", seeds)
    data_dir = awkward_dir if tables == "awkward" else data_root / tables
    model = collect_sorted_rows(classification.beach_prototypes(spark, str(data_dir)))
    valid_examples = run_sql(BEACH_EXAMPLES_SQL, data_dir)
    points = np.array(valid_examples["features"].to_pylist())
    labels = valid_examples["label"].to_numpy()
    centroids = np.array([prototype[1:3] for prototype in model])
    assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert [prototype[0] for prototype in model] == list(range(32))
    for prototype_id, _, _, member_count, label, label_count in model:
        votes = np.bincount(labels[assignments == prototype_id])
        assert (member_count, label, label_count) == (
            votes.sum(),
            votes.argmax(),
            votes.max(),
        )
        assert (
            np.linalg.norm(
                points[assignments == prototype_id].mean(axis=0)
                - centroids[prototype_id]
            )
            <= 0.1
        )
    knn_accuracy = run_sql(classification.BEACH_TRAIN_AND_EVALUATE_SQL, data_dir)[
        "accuracy"
    ][0].as_py()
    assert sum(prototype[5] for prototype in model) / len(points) >= knn_accuracy - 0.1


def test_small_dataset_yields_one_prototype_per_row_and_saved_model_predicts(
    spark, twelve_days, tmp_path
):
    twelve_days.write.parquet(str(tmp_path / "days"))
    model = beach.run_prototype_fit(
        spark, str(tmp_path / "days"), str(tmp_path / "model")
    )
    assert collect_sorted_rows(model, "temperatura", "umidade", "label") == sorted(
        WEATHER_ROWS
    )
    requested_at = datetime(2024, 1, 1)
    request_rows = [
        (1, requested_at, 29.0, 52.0),
        (2, requested_at, 10.0, 99.0),
        (3, requested_at, None, 9.0),
    ]
    requests_df = spark.createDataFrame(request_rows, BEACH_REQUESTS)
    predictions_df = beach.classify_requests(
        beach.load_prototype_model(spark, str(tmp_path / "model")), requests_df
    )
    assert collect_sorted_rows(predictions_df, "request_id", "verdict") == [
        (1, "Vai à praia"),
        (2, "Não vai à praia"),
        (3, None),
    ]


def test_points_missing_from_seed_sample_still_get_prototypes(spark, monkeypatch):
    monkeypatch.setattr(prototypes, "SEEDS_PER_PROTOTYPE", 1)
    common_rows = [(row_id, [0.1], str(row_id % 20)) for row_id in range(2000)]
    rare_rows = [
        (-row_id, [feature], "rare")
        for row_id, feature in enumerate([0.7] * 3 + [1.1] * 3, start=1)
    ]
    model = prototypes.fit_prototypes(
        spark.createDataFrame(common_rows + rare_rows, EXAMPLES_SCHEMA),
        width=1,
        count=5,
    )
    assert collect_sorted_rows(model, "features", "member_count") == [
        ([0.1], 2000),
        ([0.7], 3),
        ([1.1], 3),
    ]


def test_empty_input_yields_no_prototypes(spark):
    assert (
        prototypes.fit_prototypes(
            spark.createDataFrame([], EXAMPLES_SCHEMA), width=2
        ).count()
        == 0
    )
