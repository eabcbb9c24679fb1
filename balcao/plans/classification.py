"""k-nearest neighbours (k-NN) queries on weather observations, embeddings and uncategorized sales."""

from pyspark.sql import DataFrame, SparkSession

from balcao.jobs import beach
from balcao.learning.categories import predict_missing_categories
from balcao.learning.classifier import knn_neighbors, knn_predict
from balcao.learning.evaluation import class_report, cross_validate, sweep_k
from balcao.learning.examples import Holdout, assemble_vectors, holdout_split
from balcao.plans import inputs
from balcao.plans.shared_sql import (
    BEACH_EXAMPLES_SQL,
    CLASSIFIED_REQUESTS_CTE,
    SALES_CTE,
    cents_sql,
    nearest,
    majority_vote_sql,
    build_holdout_cte,
)
from balcao.sources.folders import scratch_path
from balcao.sources.tables import read_table, table_path

EMBEDDING_WIDTH = 64
SUFFICIENT_RECALL = 0.75

_CORRECT = "prediction = label AS correct"
_WITH_BEACH = build_holdout_cte(BEACH_EXAMPLES_SQL)
_VERDICT = "CASE WHEN prediction = 1 THEN 'Vai à praia' WHEN prediction != 1 THEN 'Não vai à praia' END"


def _load_beach_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return beach.split_observations(read_table(spark, data_dir, "beach_observations"))


def _load_embedding_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    embeddings = read_table(spark, data_dir, "embeddings")
    return holdout_split(
        assemble_vectors(embeddings, "vec_id", "embedding", "label", EMBEDDING_WIDTH)
    )


def beach_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid observations deterministically into exactly 70% training and 30% test rows."""
    return _load_beach_holdout(spark, data_dir).examples.withColumnRenamed(
        "id", "obs_id"
    )


BEACH_HOLDOUT_SPLIT_SQL = (
    f"{_WITH_BEACH} SELECT id AS obs_id, features, label, split FROM holdout"
)


def beach_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact three nearest neighbours in the training set for each test observation."""
    holdout = _load_beach_holdout(spark, data_dir)
    return knn_neighbors(holdout.train, holdout.test).withColumnRenamed("id", "obs_id")


BEACH_NEAREST_NEIGHBORS_SQL = f"""{_WITH_BEACH}
SELECT id AS obs_id, neighbor_rank, neighbor_id, neighbor_label, sqrt(squared) AS distance FROM ({nearest("test")})"""


def beach_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test observation by majority vote of its three nearest neighbours in the training set."""
    holdout = _load_beach_holdout(spark, data_dir)
    return knn_predict(holdout.train, holdout.test).selectExpr(
        "id AS obs_id", "label", "prediction", "votes", _CORRECT
    )


BEACH_HOLDOUT_PREDICTIONS_SQL = f"""{_WITH_BEACH}
SELECT id AS obs_id, label, prediction, votes, prediction = label AS correct
FROM test JOIN ({majority_vote_sql(nearest("test"))}) USING (id)"""


def beach_train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classifier job end to end: split, fit, measure accuracy and classify one new observation."""
    return beach.train_and_evaluate(read_table(spark, data_dir, "beach_observations"))


BEACH_TRAIN_AND_EVALUATE_SQL = f"""{_WITH_BEACH},
    probe AS (SELECT 0 AS id, [29, 52]::DOUBLE[] AS features), answer AS ({majority_vote_sql(nearest("probe"))})
SELECT (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows, count(*) FILTER (correct) AS correct_rows,
    correct_rows / test_rows AS accuracy, format('{{:.2f}}%', accuracy * 100) AS accuracy_text,
    (SELECT prediction FROM answer) AS probe_prediction, (SELECT {_VERDICT} FROM answer) AS probe_verdict
FROM ({BEACH_HOLDOUT_PREDICTIONS_SQL})"""


def beach_classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the new observations in ``beach_requests`` and write the predictions."""
    input_paths = table_path(data_dir, "beach_observations"), table_path(
        data_dir, "beach_requests"
    )
    return beach.run_request_classification(
        spark, *input_paths, scratch_path(spark, "verdicts")
    )


BEACH_CLASSIFY_REQUESTS_SQL = f"""{CLASSIFIED_REQUESTS_CTE}
SELECT request_id, prediction, {_VERDICT} AS verdict FROM classified"""


def beach_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class counts, precision and recall on the holdout set."""
    holdout = _load_beach_holdout(spark, data_dir)
    return class_report(knn_predict(holdout.train, holdout.test))


BEACH_CLASS_REPORT_SQL = f"""WITH predicted AS ({BEACH_HOLDOUT_PREDICTIONS_SQL}),
    classes AS (SELECT label AS class FROM predicted UNION SELECT prediction FROM predicted)
SELECT class AS label, count(*) FILTER (p.label = class) AS actual_rows,
    count(*) FILTER (prediction = class) AS predicted_rows, count(*) FILTER (correct) AS correct_rows,
    correct_rows / nullif(predicted_rows, 0) AS class_precision, correct_rows / nullif(actual_rows, 0) AS class_recall
FROM classes JOIN predicted p ON class IN (p.label, prediction) GROUP BY class"""


def beach_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout accuracy for each ``k`` from 1 to 15."""
    holdout = _load_beach_holdout(spark, data_dir)
    return sweep_k(holdout.train, holdout.test)


BEACH_K_SWEEP_SQL = f"""{_WITH_BEACH}, winners AS (
    SELECT id, k, neighbor_label AS prediction
    FROM ({nearest("test", k=15)}) JOIN range(1, 16) ks(k) ON neighbor_rank <= k
    GROUP BY id, k, neighbor_label QUALIFY row_number() OVER (PARTITION BY id, k ORDER BY count(*) DESC, prediction) = 1
)
SELECT k::INT AS k, count(*) AS test_rows, count(*) FILTER (prediction = label) AS correct_rows,
    correct_rows / test_rows AS accuracy, row_number() OVER (ORDER BY correct_rows DESC, k) = 1 AS is_best
FROM test JOIN winners USING (id) GROUP BY winners.k"""


def beach_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the accuracy of each fold."""
    return cross_validate(
        beach.build_beach_examples(read_table(spark, data_dir, "beach_observations"))
    )


BEACH_CROSS_VALIDATION_SQL = f"""
WITH train AS (SELECT *, (('0x' || md5('42:' || id)[:8])::BIGINT % 5)::INT AS fold FROM ({BEACH_EXAMPLES_SQL}))
SELECT fold, (SELECT count(*) FROM train) - count(*) AS train_rows, count(*) AS test_rows,
    count(*) FILTER (prediction = label) AS correct_rows, correct_rows / test_rows AS accuracy
FROM train JOIN ({majority_vote_sql(nearest("train", allowed="q.fold != t.fold"))}) USING (id) GROUP BY fold"""


def beach_prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the model to 32 labelled prototypes and write them."""
    return beach.run_prototype_fit(
        spark,
        table_path(data_dir, "beach_observations"),
        scratch_path(spark, "prototypes"),
    )


def embedding_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact k-NN classifier on high-dimensional embeddings with many classes."""
    holdout = _load_embedding_holdout(spark, data_dir)
    predictions = knn_predict(holdout.train, holdout.test)
    return predictions.selectExpr(
        "id AS vec_id", "label", "prediction", "votes", "nearest_id", _CORRECT
    )


USABLE_EMBEDDINGS = """SELECT vec_id AS id, embedding::DOUBLE[] AS features, label FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"""
EMBEDDING_HOLDOUT_PREDICTIONS_SQL = f"""{build_holdout_cte(USABLE_EMBEDDINGS)}, neighbors AS ({nearest("test")})
SELECT id AS vec_id, label, prediction, votes, neighbor_id AS nearest_id, prediction = label AS correct
FROM test JOIN ({majority_vote_sql("FROM neighbors")}) USING (id) JOIN neighbors USING (id) WHERE neighbor_rank = 1"""


def embedding_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbours per test vector, searching only its closest training clusters."""
    holdout = _load_embedding_holdout(spark, data_dir)
    neighbors = knn_neighbors(holdout.train, holdout.test, recall=SUFFICIENT_RECALL)
    return neighbors.selectExpr(
        "id AS vec_id", "neighbor_rank", "neighbor_id", "distance"
    )


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category and its tax rate for each uncategorized sale."""
    return predict_missing_categories(inputs.sales(spark, data_dir))


MISSING_CATEGORY_PREDICTION_SQL = f"""{SALES_CTE}, points AS (
    SELECT row_id AS id, [{cents_sql("preco_unitario")}, {cents_sql("custo_unitario")}] AS features,
        nullif(categoria, '') AS label
    FROM sales WHERE preco_unitario IS NOT NULL AND custo_unitario IS NOT NULL
), train AS (FROM points WHERE label IS NOT NULL), unlabelled AS (FROM points WHERE label IS NULL)
SELECT row_id, prediction AS predicted_category, votes,
    (CASE WHEN prediction = 'Acessórios' THEN 0.1 WHEN prediction = 'Eletrônicos' THEN 0.075
        WHEN prediction IS NOT NULL THEN 0.05 END)::DOUBLE AS tax_rate
FROM sales LEFT JOIN ({majority_vote_sql(nearest("unlabelled"))}) ON id = row_id WHERE coalesce(categoria, '') = ''"""
