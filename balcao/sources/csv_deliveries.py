"""Read CSV files as one row per record: ``file_id``, ``line_no`` (zero-based starting line) and ``csv_line``.

Spark's CSV reader applies one header to all files, can't split files with multiline values, and merges all records
after an unclosed quote. Files are therefore read as plain text lines, in parallel regardless of size, and
``operators.csv_splitting`` reassembles multiline records.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from balcao.functions.csv_fields import (
    DATA_FRAME,
    RECORD,
    is_record,
    opens_quote,
    count_separators,
)
from balcao.operators import skew
from balcao.operators.csv_splitting import split_records
from balcao.schema import FRAGMENT_FLAG, SALES_CSV_LINES
from balcao.sources.folders import Folder, checkpoint
from balcao.sources.tables import read_parquet
from balcao.sources.versions import resolve_current_path

BLOCK_CHARACTERS = 4 * 2**20

_BYTES_PER_FILE = 64
_HEAD_BYTES = 2**16
_CR_HEADER_END_PATTERN = re.compile(
    rf"(?:[ \t]*+[\r\n])*+{DATA_FRAME.field}(?:,{DATA_FRAME.field})*+(\r\r\n|\r(?!\n))"
)


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_sep: str = "\n"
) -> DataFrame:
    """Read the files at ``path`` as one row per ``line``, with its ``file_path`` and ``block`` start offset."""
    text_df = reader.text(path, lineSep=line_sep, recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS block", "value AS line"
    )


def read_strict_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV records at ``path``, splitting by quoting rules alone, as Python's strict CSV reader does.

    LF and CRLF line endings can be mixed. CR (from some Mac spreadsheets) and CR CR LF (from writing CRLF in text mode
    on Windows) are supported only if all files use the same line ending.
    """
    path = resolve_current_path(spark, path)
    line_sep = _detect_line_separator(spark, path)
    return split_records(
        _with_line_position(read_lines(spark.read, path, line_sep)),
        DATA_FRAME,
        line_sep,
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV records at ``path``, tolerating malformed files."""
    return lines_to_records(read_lines(spark.read, resolve_current_path(spark, path)))


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of CSV records that were split either by this library or upstream."""
    return read_parquet(spark, path, SALES_CSV_LINES, optional=FRAGMENT_FLAG)


def lines_to_records(raw_lines_df: DataFrame) -> DataFrame:
    """Assemble lines from possibly malformed files into records.

    ``raw_lines_df`` must come directly from ``read_lines``, with its row order preserved.
    """
    lines_df = _with_line_position(raw_lines_df)
    field_count = F.when(~opens_quote("line"), _width("line"))
    widths_df = checkpoint(
        lines_df.where("block = 0")
        .groupBy("file_id")
        .agg(F.min_by(field_count, "place").alias("width"))
    )
    unknown_width_df = widths_df.where("width IS NULL")
    if (
        not unknown_width_df.isEmpty()
    ):  # A multiline header must be reassembled before its fields can be counted.
        headers_df = split_records(
            _join_file_metadata(lines_df, unknown_width_df.select("file_id"))
        ).where("is_header")
        header_widths_df = headers_df.select("file_id", _width("csv_line"))
        widths_df = checkpoint(
            widths_df.where("width IS NOT NULL").union(header_widths_df)
        )
    return split_records(_join_file_metadata(lines_df, widths_df))


def split_file_contents(files_df: DataFrame) -> DataFrame:
    """Split possibly malformed files, given as one ``file_id`` and ``content`` row each, into records.

    Each file is split into blocks at line boundaries and repartitioned, so a large file is processed by many tasks.
    """
    text_df = files_df.selectExpr(
        "file_id", r"regexp_replace(content, '^\ufeff+', '') AS text"
    )
    header_sql = rf"nullif(regexp_extract(text, r'^{RECORD}\r?(?:\n|\z)', 0), '')"
    explode_blocks_sql = rf"posexplode(regexp_extract_all(text, r'(?s).{{1,{BLOCK_CHARACTERS}}}+[^\n]*+\n?', 0)) AS (block, text)"
    blocks_df = text_df.withColumn(
        "width", count_separators(header_sql) + 1
    ).selectExpr("file_id", "width", explode_blocks_sql)
    repartitioned_df = blocks_df.repartition("file_id", "block").distinct()
    explode_lines_sql = r"posexplode(split(if(endswith(text, '\n'), left(text, length(text) - 1), text), '\n')) AS (place, line)"
    return split_records(
        repartitioned_df.selectExpr(
            "file_id", "string(NULL) AS file_path", "width", "block", explode_lines_sql
        )
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Infer the line separator from one file's header. Splitting a CR-only file on LF would give one huge line."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    sample_file = files_df.where("length > 0").select("_metadata.file_path").first()
    head_bytes = (
        Folder(spark, unquote(sample_file.file_path)).head(_HEAD_BYTES)
        if sample_file
        else b""
    )
    cr_match = _CR_HEADER_END_PATTERN.match(head_bytes.decode("utf-8-sig", "replace"))
    return cr_match[1] if cr_match else "\n"


def _with_line_position(raw_lines_df: DataFrame) -> DataFrame:
    return raw_lines_df.withColumns(
        {"file_id": F.xxhash64("file_path"), "place": F.monotonically_increasing_id()}
    )


def _width(header: str) -> Column:
    """Return the header's field count, or -1 (which matches no record) if the header is malformed."""
    return F.when(is_record(header), count_separators(header) + 1).otherwise(-1)


def _join_file_metadata(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Inner join lines to per-file metadata on ``file_id``, preserving line order."""
    estimated_bytes = files_df.count() * _BYTES_PER_FILE
    joined_df = skew.join_lookup(
        lines_df,
        files_df,
        ["file_id"],
        lookup_bytes=estimated_bytes,
        spread_by=["block"],
    )
    return (
        joined_df
        if estimated_bytes <= skew.BROADCAST_BYTES
        else joined_df.sortWithinPartitions("place")
    )
