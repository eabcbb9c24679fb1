"""Helpers for Hadoop file system paths and the shared checkpoint directory that holds intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessible to every executor, such as ``hdfs://...`` or ``s3a://...``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop()[1].getName()

    @property
    def parent(self) -> "Folder | None":
        """The parent directory, or None at the file system root."""
        file_system, path = self._hadoop()
        parent_path = file_system.makeQualified(path).getParent()
        return (
            None if parent_path is None else Folder(self.spark, parent_path.toString())
        )

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.isFile(path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a committed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> Iterator[str]:
        """Yield the names of the directory's direct children, or nothing if it doesn't exist."""
        file_system, path = self._hadoop()
        if file_system.exists(path):
            yield from (
                status.getPath().getName() for status in file_system.listStatus(path)
            )

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two paths are the same or one contains the other."""
        self_uri = self._qualified()
        other_uri = other._qualified()
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def read_note(self, name: str) -> str:
        """Read a small text file written by ``write_note``."""
        file_system, path = (self / name)._hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def head(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of a file, decompressing it if its extension matches a codec."""
        file_system, path = self._hadoop()
        codec_factory_cls = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory_cls(file_system.getConf()).getCodec(path)
        stream = file_system.open(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def write_note(self, name: str, text: str, encoding: str = "utf-8") -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_file = self / make_unique_name("_draft")
        file_system, path = temp_file._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode(encoding))
        finally:
            stream.close()
        temp_file.rename(self / name)

    def rename(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        file_system, path = self._hadoop()
        if target.exists() or not file_system.rename(path, target._hadoop()[1]):
            raise OSError(
                f"could not create {target.path}; is another run writing there?"
            )

    def _qualified(self) -> str:
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString().rstrip("/") + "/"

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def make_unique_name(label: str) -> str:
    """Return a file name that is unique across runs and retries."""
    return f"{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output: str, *input_paths: str
) -> Folder:
    """Return a job's output directory, raising ``ValueError`` if it overlaps any input path."""
    folder = Folder(spark, output)
    for input_path in input_paths:
        if folder.overlaps(Folder(spark, input_path)):
            raise ValueError(f"the output {output} overlaps the input {input_path}")
    return folder


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if active_dir is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="balcao-"))
        active_dir = sc.getCheckpointDir()
    return configured_dir or active_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory for one run's output."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{make_unique_name(label)}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new ``scratch_path`` and delete it when the context exits."""
    folder = Folder(spark, scratch_path(spark, label))
    try:
        yield folder.path
    finally:
        file_system, path = folder._hadoop()
        file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory so that it survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run steps that each materialize a table in parallel threads, so small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(lambda func: func()), step)
            for step in steps
        ]
    return [future.result() for future in futures]
