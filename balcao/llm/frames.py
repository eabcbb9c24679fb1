"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.operators import skew
from balcao.sources.folders import scratch_folder, scratch_path

_ROW_BYTES = (
    64  # Per-row overhead in a broadcast join's hash table, excluding the values.
)
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.expr("coalesce(make_valid_utf8(CAST(text AS STRING)), '')")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared folder, which survives executor loss and allows column pruning."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialise ``rows`` like ``stored``, but delete the table on exit. Read it only inside the ``with`` block."""
    with scratch_folder(rows.sparkSession, label) as path:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and the cleanup of shuffle files after each table is written.

    Spark otherwise keeps shuffle files until a later garbage collection, so they accumulate across steps.
    """
    previous_conf = {name: spark.conf.get(name, None) for name in _LOW_DISK_USAGE_CONF}
    try:
        for name, value in _LOW_DISK_USAGE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sample(rows: DataFrame, limit: int) -> pa.Table:
    """Sample at most ``limit`` rows from a materialised table, ordered by a hash of ``id``.

    Filtering on a hash threshold first prevents every task from returning ``limit`` candidate rows.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "id"), 11) / 2.0**53
    return (
        rows.where(uniform_hash < (1.2 * limit + 50) / max(rows.count(), 1))
        .orderBy(uniform_hash, "id")
        .limit(limit)
        .toArrow()
    )


def join_lookup(
    docs_df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    how: str = "left",
    only: Column | None = None,
) -> DataFrame:
    """Join documents to ``lookup_df``, a materialised table with at most one row per ``key``.

    A small lookup table is broadcast to avoid shuffling the text; otherwise skewed keys are salted. In a left join, the
    optional predicate ``only`` selects the documents that can match, and the rest bypass the shuffle. To avoid name
    collisions, the document columns stay nested in the ``doc`` struct until ``unwrap_documents`` is called.
    """
    lookup_bytes = (
        lookup_df.selectExpr(
            f"sum({_ROW_BYTES} + octet_length(to_json(struct(*))))"
        ).first()[0]
        or 0
    )
    doc = F.struct("*").alias("doc")

    def wrap_and_join(df: DataFrame) -> DataFrame:
        wrapped_df = df.select(doc, join_key.alias("key"))
        return skew.join_lookup(
            wrapped_df,
            lookup_df,
            ["key"],
            lookup_bytes=lookup_bytes,
            spread_by=["doc.doc_id"],
            how=how,
        )

    if only is None or lookup_bytes <= skew.BROADCAST_BYTES:
        return wrap_and_join(docs_df)
    return wrap_and_join(docs_df.where(only)).unionByName(
        docs_df.where(~only).select(doc), allowMissingColumns=True
    )


def unwrap_documents(joined_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct of a ``join_lookup`` result, adding or replacing the given columns."""
    doc = F.col("doc")
    for name, value in new_columns.items():
        doc = doc.withField(name, value)
    return joined_df.select(doc.alias("doc")).select("doc.*")


def filter_by_doc_ids(
    docs_df: DataFrame, ids_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in the single-column ``ids_df``, or exclude them with ``left_anti``."""
    return unwrap_documents(
        join_lookup(
            docs_df, doc_id(), stored(ids_df.toDF("key").distinct(), "ids"), how
        )
    )
