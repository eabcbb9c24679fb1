"""Classifier evaluation: accuracy, per-class metrics, tuning of k, and cross-validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.learning.classifier import with_vote, with_vote_for_every_k
from balcao.learning.examples import assign_folds
from balcao.learning.neighbors import NeighborIndex, InsufficientTrainingRowsError
from balcao.operators.ordering import top_k


def classification_accuracy(pred_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count, number of correct predictions and accuracy, overall or per group."""
    counts = F.expr("count(*) AS test_rows"), F.expr(
        "count_if(prediction = label) AS correct_rows"
    )
    return (
        pred_df.groupBy(*group_cols)
        .agg(*counts)
        .withColumn("accuracy", F.try_divide("correct_rows", "test_rows"))
    )


def class_report(pred_df: DataFrame) -> DataFrame:
    """Compute precision and recall for every class that appears as a label or a prediction."""
    confusion_df = pred_df.groupBy(F.expr("label AS actual"), "prediction").count()
    classes_df = confusion_df.withColumn(
        "label", F.expr("explode(array_distinct(array(actual, prediction)))")
    )
    counts_df = classes_df.groupBy("label").agg(
        F.expr("sum(if(actual = label, count, 0)) AS actual_rows"),
        F.expr("sum(if(prediction = label, count, 0)) AS predicted_rows"),
        F.expr("sum(if(actual = prediction, count, 0)) AS correct_rows"),
    )
    return counts_df.withColumns(
        {
            "class_precision": F.try_divide("correct_rows", "predicted_rows"),
            "class_recall": F.try_divide("correct_rows", "actual_rows"),
        }
    )


def sweep_k(train_df: DataFrame, test_df: DataFrame, max_k: int = 15) -> DataFrame:
    """Compute accuracy for every k up to ``max_k`` in a single search and flag the best k (the smallest on ties)."""
    voted_df = NeighborIndex(train_df, max_k).search(test_df, with_vote_for_every_k)
    # With a non-outer explode, Spark would infer a filter for empty arrays and evaluate the vote expression twice.
    pred_df = voted_df.selectExpr(
        "label", "posexplode_outer(predictions) AS (place, prediction)"
    )
    scores_df = classification_accuracy(
        pred_df.withColumn("k", F.expr("place + 1")), "k"
    )
    ranked_df = top_k(scores_df, max_k, "correct_rows", "k")
    return ranked_df.selectExpr(
        "* EXCEPT (list_position)", "list_position = 1 AS is_best"
    )


def cross_validate(
    examples_df: DataFrame, folds: int = 5, k: int = 3, seed: int = 42
) -> DataFrame:
    """Run k-fold cross-validation in a single search and return the accuracy of each non-empty fold."""
    folds_df = assign_folds(examples_df, folds, seed)
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    total_rows = sum(fold_sizes.values())
    min_train_rows = total_rows - max(fold_sizes.values(), default=0)
    if min_train_rows < k:
        raise InsufficientTrainingRowsError(min_train_rows, k)
    pred_df = NeighborIndex(folds_df, k, folds=sorted(fold_sizes)).search(
        folds_df, with_vote
    )
    return classification_accuracy(pred_df, "fold").selectExpr(
        "fold",
        f"{total_rows} - test_rows AS train_rows",
        "test_rows",
        "correct_rows",
        "accuracy",
    )
