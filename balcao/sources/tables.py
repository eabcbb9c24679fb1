"""Parquet table I/O: reads with a declared schema, and writes that are safe to retry after an interrupted run."""

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from balcao import schema
from balcao.functions.text import sql_text
from balcao.sources.column_checks import require_columns_in_every_file
from balcao.sources.folders import Folder, scratch_path, make_unique_name
from balcao.sources.versions import (
    resolve_current_path,
    has_committed_version,
    new_version,
)

TABLE_SCHEMAS = {
    "raw_sales": schema.RAW_SALES,
    "sales_csv_lines": schema.SALES_CSV_LINES,
    "sales_csv_files": schema.SALES_CSV_FILES,
    "sale_revisions": schema.SALE_REVISIONS,
    "store_months": schema.STORE_MONTHS,
    "saved_filters": schema.SAVED_FILTERS,
    "rate_rules": schema.RATE_RULES,
    "beach_observations": schema.BEACH_OBSERVATIONS,
    "beach_requests": schema.BEACH_REQUESTS,
    "embeddings": schema.EMBEDDINGS,
}

COMPACT_CODEC = "zstd"  # Compression codec for tables that hold every sale.
MAX_OPEN_FILES = 16

_MAX_NAMED_FILES = 20_000
_RENAMED_MARKER = "_RENAMED"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_CONCURRENT_WRITER_SESSIONS: list[SparkSession] = []  # One entry per write in progress.
_WRITER_CONFIG_LOCK = threading.Lock()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder. The table may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLE_SCHEMAS`` tables from a data folder."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(
    spark: SparkSession,
    path: str,
    declared_schema: StructType,
    optional: StructType = StructType(),
) -> DataFrame:
    """Read Parquet with the declared schema, raising ``SchemaError`` if any file is missing one of its columns.

    The ``optional`` columns come after the declared ones, and are null for files that don't have them.
    """
    is_file = Folder(spark, path).is_file()
    path = path if is_file else resolve_current_path(spark, path)
    inferred_df = spark.read.parquet(path)
    schema.require_columns(inferred_df.columns, declared_schema.names, path)
    if not is_file:
        require_columns_in_every_file(spark, path, declared_schema)
    if not optional and all(
        inferred_df.schema[field.name].dataType == field.dataType
        for field in declared_schema
    ):
        return inferred_df.selectExpr(
            *declared_schema.names
        )  # Reuse the DataFrame to avoid a second file listing.
    return spark.read.schema(StructType([*declared_schema, *optional])).parquet(path)


def read_sales_received_between(
    spark: SparkSession, path: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Read the raw sales received from ``start`` (inclusive) to ``end`` (exclusive); ``None`` means unbounded.

    Spark can't push ``TIMESTAMP_NTZ`` predicates down to Parquet. To prune files, ``received_at`` is scanned first and
    the other columns are read only from files with matching sales, provided there are few enough for an ``IN`` list.
    """
    sales = read_parquet(spark, path, schema.RAW_SALES)
    for comparison, bound in ((">=", start), ("<", end)):
        if bound:
            sales = sales.where(
                f"received_at {comparison} TIMESTAMP_NTZ '{bound.isoformat()}'"
            )
    if Folder(spark, path).is_file():
        return sales
    file_paths = (
        sales.select("_metadata.file_path")
        .distinct()
        .limit(_MAX_NAMED_FILES)
        .toArrow()[0]
        .to_pylist()
    )
    if len(file_paths) == _MAX_NAMED_FILES:
        return sales
    return sales.where(
        f"_metadata.file_path IN ({', '.join(map(sql_text, file_paths)) or 'NULL'})"
    )


def read_partitions(
    table: Folder, partitions: Iterable[Folder], declared_schema: StructType
) -> DataFrame:
    """Read the given partitions of a table, including the partition columns."""
    reader = table.spark.read.schema(declared_schema).option("basePath", table.path)
    return reader.parquet(*(partition.path for partition in partitions))


def create_writer(rows: DataFrame, folder: Folder) -> DataFrameWriter:
    """Create a writer for a new or empty folder, raising ``FileExistsError`` if the folder is not empty."""
    if any(folder.names()):
        raise FileExistsError(f"refusing to write to {folder.path}, which is not empty")
    return rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_files(
    rows: DataFrame,
    folder: Folder,
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Write Parquet to a new folder. A task falls back to sorting by partition only on reaching ``MAX_OPEN_FILES``."""
    with (
        _enable_concurrent_writers(rows.sparkSession) if partition_by else nullcontext()
    ):
        create_writer(rows, folder).parquet(
            folder.path, partitionBy=partition_by, compression=compression
        )


def write_table(
    rows: DataFrame,
    folder: Folder,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write the rows to a new folder and read them back."""
    write_files(rows, folder, partition_by, compression)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialise the rows in the shared scratch folder. Unlike a checkpoint, the result supports column pruning."""
    return write_table(
        rows,
        Folder(rows.sparkSession, scratch_path(rows.sparkSession, label)),
        compression=COMPACT_CODEC,
    )


def replace_table(
    rows: DataFrame, output: Folder, partition_by: str | None = None
) -> DataFrame:
    """Write the rows as the output's next version and read them back."""
    with new_version(output) as folder:
        return write_table(rows, folder, partition_by)


def read_current_version(output: Folder) -> DataFrame:
    """Read the latest version that ``replace_table`` committed to ``output``."""
    if not has_committed_version(output):
        raise FileNotFoundError(f"nothing has been stored in {output.path} yet")
    return output.spark.read.parquet(resolve_current_path(output.spark, output.path))


def write_part_if_absent(
    rows: DataFrame, part_folder: Folder, partition_by: str | None = None
) -> DataFrame:
    """Idempotently add a part, such as a micro-batch, to an unversioned table and read it back.

    The part is written to a hidden staging folder and then renamed, so a failed write leaves nothing in the table.
    """
    if not part_folder.exists():
        staging_folder = part_folder.parent / make_unique_name("_draft")
        write_files(rows, staging_folder, partition_by)
        staging_folder.rename(part_folder)
        part_folder.write_note(_RENAMED_MARKER, "")
    stored_df = part_folder.spark.read.schema(rows.schema).parquet(part_folder.path)
    # Renames are not atomic on object stores: files move one at a time, so an interruption can leave partial data.
    if (
        not (part_folder / _RENAMED_MARKER).exists()
        and stored_df.count() != rows.count()
    ):
        raise OSError(f"{part_folder.path} is incomplete; remove it and run again")
    return stored_df


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep one file open per partition, unless the session already configures concurrent writers.

    Spark reads the setting during both planning and execution, so it stays set until the last concurrent write ends.
    """
    with _WRITER_CONFIG_LOCK:
        if (
            owns_config := spark in _CONCURRENT_WRITER_SESSIONS
            or spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None
        ):
            spark.conf.set(_MAX_FILE_WRITERS_KEY, MAX_OPEN_FILES)
            _CONCURRENT_WRITER_SESSIONS.append(spark)
    try:
        yield
    finally:
        with _WRITER_CONFIG_LOCK:
            if owns_config:
                _CONCURRENT_WRITER_SESSIONS.remove(spark)
                if spark not in _CONCURRENT_WRITER_SESSIONS:
                    spark.conf.unset(_MAX_FILE_WRITERS_KEY)
