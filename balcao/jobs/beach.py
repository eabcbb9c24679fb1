"""The "goes to the beach" classifier, which predicts a visit from temperature and humidity."""

import logging

from pyspark.sql import DataFrame, SparkSession

from balcao.functions.formatting import format_percent
from balcao.learning.classifier import classify_new_points
from balcao.learning.examples import (
    IS_USABLE,
    Holdout,
    to_examples,
    assemble_features,
    feature_vector,
    holdout_split,
)
from balcao.learning.neighbors import NeighborIndex
from balcao.learning.prototypes import fit_prototypes
from balcao.schema import BEACH_OBSERVATIONS, BEACH_REQUESTS
from balcao.sources.folders import resolve_output_folder
from balcao.sources.tables import read_parquet, replace_table
from balcao.sources.versions import resolve_current_path

log = logging.getLogger(__name__)

FEATURES = ("temperatura", "umidade")

# User-facing prediction labels, and the sample input that each evaluation classifies as a spot check.
GOES = "Vai à praia"
STAYS_HOME = "Não vai à praia"
PROBE_READING = (29.0, 52.0)


def build_beach_examples(observations: DataFrame) -> DataFrame:
    """Build labelled examples from the valid observations: those with two finite features and a label."""
    return assemble_features(observations, "obs_id", FEATURES, "alvo")


def split_observations(
    observations: DataFrame, test_size: float = 0.3, seed: int = 42
) -> Holdout:
    """Split the valid observations into training and test sets, and log the row counts."""
    holdout = holdout_split(
        to_examples(observations, "obs_id", FEATURES, "alvo"),
        test_size,
        seed,
        IS_USABLE,
    )
    log.info("%d training rows and %d test rows", holdout.train_rows, holdout.test_rows)
    log.info("%d unusable observations set aside", holdout.unusable_rows)
    return holdout


def train_and_evaluate(
    observations: DataFrame,
    k: int = 3,
    test_size: float = 0.3,
    seed: int = 42,
    probe: tuple[float, float] = PROBE_READING,
) -> DataFrame:
    """Return one row with the train and test sizes, the test accuracy and the prediction for the ``probe`` input.

    The probe is appended to the test set as an unlabelled row, so a single neighbour search covers both.
    """
    holdout = split_observations(observations, test_size, seed)
    probe_df = observations.sparkSession.sql(
        "SELECT array(double(?), double(?)) AS features", args=list(probe)
    )
    queries_df = holdout.test.unionByName(probe_df, allowMissingColumns=True)
    metrics_df = _with_verdict(NeighborIndex(holdout.train, k), queries_df).selectExpr(
        f"bigint({holdout.train_rows}) AS train_rows",
        "count(label) AS test_rows",
        "count_if(prediction = label) AS correct_rows",
        "try_divide(count_if(prediction = label), count(label)) AS accuracy",
        "max(if(label IS NULL, struct(prediction, verdict), NULL)) AS probe",
    )
    return metrics_df.withColumn(
        "accuracy_text", format_percent("accuracy * 100", decimals=2)
    ).selectExpr(
        "* EXCEPT (probe)",
        "probe.prediction AS probe_prediction",
        "probe.verdict AS probe_verdict",
    )


def classify_requests(index: NeighborIndex, requests: DataFrame) -> DataFrame:
    """Return a ``prediction`` and ``verdict`` per request. Both are null if any feature is missing or not finite."""
    points_df = requests.withColumn(
        "features", feature_vector(FEATURES)
    ).withColumnRenamed("request_id", "id")
    return _with_verdict(index, points_df).selectExpr(
        "id AS request_id", "requested_at", "prediction", "verdict"
    )


def run_request_classification(
    spark: SparkSession, observations: str, requests: str, output: str, k: int = 3
) -> DataFrame:
    """Classify the deduplicated requests using the training set, then overwrite and return the table at ``output``."""
    folder = resolve_output_folder(spark, output, observations, requests)
    index = NeighborIndex(
        split_observations(read_parquet(spark, observations, BEACH_OBSERVATIONS)).train,
        k,
    )
    deduplicated_df = read_parquet(spark, requests, BEACH_REQUESTS).dropDuplicates(
        ["request_id"]
    )
    return replace_table(
        classify_requests(index, deduplicated_df).drop("requested_at"), folder
    )


def run_prototype_fit(
    spark: SparkSession, observations: str, output: str, count: int = 32
) -> DataFrame:
    """Fit labelled prototypes on all valid observations, then overwrite and return the model at ``output``."""
    folder = resolve_output_folder(spark, output, observations)
    examples_df = build_beach_examples(
        read_parquet(spark, observations, BEACH_OBSERVATIONS)
    )
    feature_exprs = (f"features[{i}] AS {name}" for i, name in enumerate(FEATURES))
    prototypes_df = fit_prototypes(examples_df, len(FEATURES), count)
    model_df = prototypes_df.selectExpr(
        "prototype_id", *feature_exprs, "member_count", "label", "label_count"
    )
    return replace_table(model_df, folder)


def load_prototype_model(spark: SparkSession, path: str) -> NeighborIndex:
    """Load saved prototypes as a nearest-neighbour index (k=1) for ``classify_requests``."""
    prototypes_df = spark.read.parquet(resolve_current_path(spark, path))
    return NeighborIndex(
        assemble_features(prototypes_df, "prototype_id", FEATURES, "label"), k=1
    )


def _with_verdict(index: NeighborIndex, points_df: DataFrame) -> DataFrame:
    return classify_new_points(index, points_df, {1: GOES}, otherwise=STAYS_HOME)
