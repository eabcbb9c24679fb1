"""Assemble labelled examples from table rows and split them into training and test sets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_USABLE = "features IS NOT NULL AND label IS NOT NULL"


def feature_vector(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, or null if any value is null or non-finite."""
    all_finite = " AND ".join(f"abs({name}) < double('Infinity')" for name in columns)
    return F.expr(
        f"CASE WHEN {all_finite} THEN array({', '.join(f'double({name})' for name in columns)}) END"
    )


def to_examples(
    df: DataFrame, id_column: str, feature_columns: Sequence[str], label_column: str
) -> DataFrame:
    """Project every row to ``id``, ``features`` and ``label`` without filtering out invalid rows."""
    features_df = df.withColumn("features", feature_vector(feature_columns))
    return features_df.selectExpr(
        f"bigint({id_column}) AS id", "features", f"{label_column} AS label"
    )


def assemble_features(
    df: DataFrame, id_column: str, feature_columns: Sequence[str], label_column: str
) -> DataFrame:
    """Build examples from the rows that have a label and finite values in all feature columns."""
    return to_examples(df, id_column, feature_columns, label_column).where(IS_USABLE)


def assemble_vectors(
    df: DataFrame, id_column: str, vector_column: str, label_column: str, width: int
) -> DataFrame:
    """Build examples from the rows that have a label and a vector of exactly ``width`` finite numbers."""
    examples_df = df.selectExpr(
        f"bigint({id_column}) AS id",
        f"{vector_column} AS features",
        f"{label_column} AS label",
    )
    # Also rejects nulls (array_contains is null if there is a null but no match) and NaN (which sorts above infinity).
    all_finite = "NOT array_contains(features, float('-Infinity')) AND array_max(features) < float('Infinity')"
    valid_df = examples_df.where(
        f"label IS NOT NULL AND array_size(features) = {width:d} AND {all_finite}"
    )
    return valid_df.withColumn("features", F.expr("CAST(features AS ARRAY<DOUBLE>)"))


@dataclass(frozen=True)
class Holdout:
    """A train/test split: examples with a ``split`` column of ``train`` or ``test``, and exact row counts for both."""

    examples: DataFrame
    train_rows: int
    test_rows: int
    unusable_rows: int

    @property
    def train(self) -> DataFrame:
        return self.examples.where("split = 'train'").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.examples.where("split = 'test'").drop("split")


def holdout_split(
    df: DataFrame, test_size: float = 0.3, seed: int = 42, valid_sql: str = "true"
) -> Holdout:
    """Hold out exactly ``test_size`` of the examples, rounded up, taking those with the lowest MD5 of ``seed:id``.

    Unlike ``randomSplit``, the result is independent of partitioning and row order. The examples are not sorted or
    shuffled: once the cutoff hash is known, each row is assigned by comparing against it. Rows that fail the SQL
    predicate ``valid_sql`` are counted in the same pass and excluded.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    hashes_df = df.selectExpr(
        f"if({valid_sql}, {_split_hash_sql(seed)}, NULL) AS digest"
    )
    hashes_df = hashes_df.withColumn("bucket", _quantile_bucket(test_size))
    bucket_sizes = dict(hashes_df.groupBy("bucket").count().collect())
    unusable_rows = bucket_sizes.pop(None, 0)
    total = sum(bucket_sizes.values())
    # Use Fraction to avoid floating-point error, which would round 7% of 100 rows up to 8.
    test_rows = math.ceil(Fraction(str(test_size)) * total)
    cutoff_hash = (
        _find_nth_hash(hashes_df, bucket_sizes, test_rows) if test_rows else ""
    )
    split_col = F.expr(
        f"if({_split_hash_sql(seed)} <= '{cutoff_hash}', 'test', 'train')"
    )
    return Holdout(
        df.where(valid_sql).withColumn("split", split_col),
        total - test_rows,
        test_rows,
        unusable_rows,
    )


def assign_folds(df: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add a zero-based ``fold`` column derived deterministically from the seed and the id."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return df.withColumn(
        "fold",
        F.expr(
            f"int(bigint(conv(left({_split_hash_sql(seed)}, 8), 16, 10)) % {folds:d})"
        ),
    )


def _split_hash_sql(seed: int) -> str:
    return f"md5(concat('{seed:d}:', id))"


def _quantile_bucket(quantile: float) -> Column:
    """Map hashes to fewer than 1,000 order-preserving, log-scale buckets, narrowest around the expected cutoff.

    Hashes are uniformly distributed, so for ``n`` rows the cutoff falls in a bucket of about ``sqrt(n) / 25`` rows:
    roughly 40,000 out of a trillion.
    """
    offset = f"(bigint(conv(left(digest, 15), 16, 10)) - {int(quantile * 16**15)})"
    return F.expr(f"int(sign({offset}) * floor(8 * log2(abs({offset}) + 1)))")


def _find_nth_hash(hashes_df: DataFrame, bucket_sizes: dict[int, int], n: int) -> str:
    """Return the ``n``-th smallest hash, sorting only the bucket that contains it."""
    for bucket in sorted(bucket_sizes):
        if n <= bucket_sizes[bucket]:
            return (
                hashes_df.where(f"bucket = {bucket}")
                .orderBy("digest")
                .offset(n - 1)
                .first()
                .digest
            )
        n -= bucket_sizes[bucket]
    raise ValueError("there are fewer digests than the place asked for")
