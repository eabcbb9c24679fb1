"""Streaming classification of weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from balcao.jobs.beach import classify_requests, split_observations
from balcao.learning.neighbors import NeighborIndex, InsufficientTrainingRowsError
from balcao.schema import BEACH_OBSERVATIONS, BEACH_REQUESTS
from balcao.sources.folders import checkpoint, resolve_output_folder
from balcao.sources.tables import (
    read_current_version,
    read_parquet,
    replace_table,
    write_part_if_absent,
)
from balcao.sources.versions import has_committed_version
from balcao.streaming.base import TriggerConfig, StreamJob

_DAILY_COUNT_PREDICATES = {
    "request_count": "true",
    "beach_count": "prediction <=> 1",
    "home_count": "coalesce(prediction != 1, false)",
    "unscored_count": "prediction IS NULL",
}


class BeachRequestStream(StreamJob):
    """Appends one prediction per request to ``output/predictions`` and maintains daily counts in ``output/daily``.

    The training set is snapshotted to ``output/training`` before the first request, so predictions stay consistent
    across restarts even if the observations change.
    """

    schema = BEACH_REQUESTS
    large_state = True

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        pace: TriggerConfig = TriggerConfig(),
        *,
        observations: str,
        k: int = 3,
    ):
        super().__init__(spark, source, output, pace)
        resolve_output_folder(spark, output, observations)
        self.observations, self.k = observations, k

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        index = NeighborIndex(self._training_rows(), self.k)

        def classify_batch(requests: DataFrame, batch_id: int) -> None:
            predictions = classify_requests(index, checkpoint(requests))
            self._count(
                write_part_if_absent(
                    predictions, self.folder / "predictions" / f"batch={batch_id}"
                ),
                batch_id,
            )

        return {
            "predictions": _deduplicate_requests(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(classify_batch)
        }

    def result(self) -> DataFrame:
        return read_current_version(self.folder / "daily").drop("last_batch")

    def _training_rows(self) -> DataFrame:
        folder = self.folder / "training"
        if has_committed_version(folder):
            return read_current_version(folder)
        holdout = split_observations(
            read_parquet(self.spark, self.observations, BEACH_OBSERVATIONS)
        )
        if holdout.train_rows < self.k:
            raise InsufficientTrainingRowsError(holdout.train_rows, self.k)
        return replace_table(holdout.train, folder)

    def _count(self, predictions: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the daily counts. Each day records its ``last_batch`` to avoid double-counting replays."""
        daily_folder = self.folder / "daily"
        count_exprs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _DAILY_COUNT_PREDICATES.items()
        )
        counts = predictions.groupBy(F.expr("date(requested_at) AS request_day")).agg(
            *count_exprs
        )
        counts = counts.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
        if has_committed_version(daily_folder):
            stored_counts = read_current_version(daily_folder)
            sum_exprs = (
                F.expr(f"sum({name}) AS {name}") for name in _DAILY_COUNT_PREDICATES
            )
            combined_counts = counts.join(
                stored_counts, "last_batch", "left_anti"
            ).unionByName(stored_counts)
            counts = combined_counts.groupBy("request_day").agg(
                *sum_exprs, F.expr("max(last_batch) AS last_batch")
            )
        replace_table(counts, daily_folder)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Emit each request once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a request to one task, whereas an aggregation combines them
    map-side. In a stream, ``current_timestamp`` is the micro-batch timestamp, which is preserved on replay.
    """
    grouped = requests.withColumn("batch_time", F.current_timestamp()).groupBy(
        *requests.columns
    )
    return (
        grouped.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )
