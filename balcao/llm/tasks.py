"""Helpers for running vectorised Arrow and NumPy code in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 4 * 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
Value = TypeVar("Value")


class BroadcastValue(Generic[Value]):
    """A broadcast object of bounded size, deserialised once per Python worker so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> Value:
        payload = self._box.value
        if "value" not in payload:
            payload["value"] = pickle.loads(payload["packed"])
            del payload["packed"]
        return payload["value"]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MiB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and by default a batch of documents is tens of megabytes.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "2m")


def slice_batches(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Split batches into slices of at most ``PIECE_BYTES``. A row larger than the limit gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > PIECE_BYTES:
            middle = len(batch) // 2
            yield from slice_batches([batch[:middle], batch[middle:]])
        elif len(batch):
            yield batch
            pa.default_memory_pool().release_unused()  # Workers are reused and would otherwise retain peak memory.


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays into a struct array, to return multiple values per row from ``apply_arrow_udf``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def apply_arrow_udf(
    function: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``function`` to ``column`` as an Arrow UDF, one size-limited slice at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, slice_batches(batches))

    return F.arrow_udf(apply_to_slices, return_type)(column)
