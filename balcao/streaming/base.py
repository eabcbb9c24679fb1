"""Shared streaming infrastructure: the file source, checkpointing, state store config and idempotent sinks."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from balcao.operators.cleaning import normalize_dates_to_iso
from balcao.rules import STANDARD_RATES, Rates
from balcao.sources.bucketed_table import BucketedTable
from balcao.sources.column_checks import fail_on_missing_columns, with_sentinel_defaults
from balcao.sources.folders import Folder, resolve_output_folder
from balcao.sources.tables import read_parquet, replace_table
from balcao.sources.versions import RUN_GLOB, has_committed_version

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a stream.

    Without an ``interval`` (such as ``"1 minute"``), the stream processes all available files and stops, which suits
    scheduled runs.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob(ABC):
    """Base class for jobs that stream the Parquet files at ``source`` to tables under ``output``.

    Progress and state are checkpointed in ``output/checkpoints``, so a new job with the same locations resumes there.
    ``date_format`` is the date format of incoming sales, if not ISO. If ``source`` is the versioned output of a job
    that has already run, such as landed CSV records, the files from all of its runs are read as input.
    """

    schema: ClassVar[StructType]
    optional: ClassVar[StructType] = StructType()
    # Whether the state grows with the data, and so belongs in RocksDB on disk rather than on the executor heap.
    large_state: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        pace: TriggerConfig = TriggerConfig(),
        *,
        date_format: str | None = None,
    ):
        if date_format and "data_venda" not in self.schema.names:
            raise ValueError(f"{type(self).__name__} takes no date format")
        self.spark = spark
        self.source = source
        self.pace = pace
        self.date_format = date_format
        self.folder = resolve_output_folder(spark, output, source)

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def start(self) -> list[StreamingQuery]:
        """Start the job in the background."""
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writers = self.writers(self._arriving())
        with _apply_default_config(self.spark, self._state_settings()):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=(self.folder / "checkpoints" / name).path
                )
                for name, writer in writers.items()
            ]

    def run(self) -> None:
        """Run the job until it terminates. If one query fails, stop the others and raise its error."""
        queries = active_queries = self.start()
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        """Read the input stream with the declared schema.

        On the first start, a file with a missing column prevents the stream from starting. If such a file lands later
        and the stream uses the column, its micro-batch fails before committing anything.
        """
        is_first_run = not (self.folder / "checkpoints").exists()
        if is_first_run and any(
            not name.startswith(("_", "."))
            for name in Folder(self.spark, self.source).names()
        ):
            read_parquet(self.spark, self.source, self.schema)
        unchecked_df = reader.schema(
            StructType([*with_sentinel_defaults(self.schema), *self.optional])
        ).parquet(path)
        return fail_on_missing_columns(unchecked_df, self.optional.names)

    def _state_settings(self) -> dict[str, str]:
        if not self.large_state:
            return {}
        # In a single-batch run, unload the state stores on commit. Left open, they could still be compacting when the
        # process exits, which crashes it.
        is_single_batch = self.pace == TriggerConfig()
        return _ROCKSDB_STATE_CONFIG | {
            "spark.sql.streaming.stateStore.unloadOnCommit": str(
                is_single_batch
            ).lower()
        }

    def _arriving(self) -> DataFrame:
        path = self.source.rstrip("/")
        if Folder(self.spark, path).is_file():
            # The file source requires a folder or a glob, so express a single file as a glob.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        elif has_committed_version(Folder(self.spark, path)):
            path = f"{path}/{RUN_GLOB}"
        # By default Spark ignores files over a week older than the newest one, which could skip moved files.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        return normalize_dates_to_iso(self.read(reader, path), self.date_format)


class PricingStream(StreamJob):
    """Base class for streams that need rates to curate sales."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        pace: TriggerConfig = TriggerConfig(),
        rates: Rates = STANDARD_RATES,
        *,
        date_format: str | None = None,
    ):
        super().__init__(spark, source, output, pace, date_format=date_format)
        self.rates = rates


def append_to(df: DataFrame, folder: Folder) -> DataStreamWriter:
    """Create an exactly-once append sink. Readers of the folder see only files from committed micro-batches."""
    return df.writeStream.format("parquet").option("path", folder.path)


def upsert_into(aggregated_df: DataFrame, table: BucketedTable) -> DataStreamWriter:
    """Upsert the groups updated by each micro-batch. Replays are idempotent because they write the same values."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def publish_snapshot(
    aggregated_df: DataFrame,
    output: Folder,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Replace a small table with the complete aggregate after each micro-batch. A replay publishes the same rows."""
    writer = aggregated_df.writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda batch_df, _: replace_table(transform(batch_df), output)
    )


@contextmanager
def _apply_default_config(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the session hasn't set while streams start; each stream keeps its own copy."""
    with _STREAM_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
