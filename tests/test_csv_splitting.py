"""Tests for splitting CSV files into records in parallel. All malformed input is synthetic."""

import csv
import gzip
import io
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as examples
from hypothesis import strategies as st

from balcao.functions.csv_fields import split_record
from balcao.operators.csv_splitting import split_records
from balcao.schema import SALE_COLUMNS, SALES_CSV_FILES
from balcao.sources.csv_deliveries import (
    split_file_contents,
    read_csv_records,
    read_strict_records,
)
from tests.awkward import DEFAULT_SALE, csv_line
from tests.plain_csv import parse_reference_records
from tests.support import create_df, collect_sorted_rows, settings

HEADER = csv_line(SALE_COLUMNS)

# Field values that resemble full records, partial records and line terminators.
FIELD_FRAGMENTS = st.lists(
    st.sampled_from(["a", "é", ",", '"', '","', "\n", "\r\n", "\r", "\na,b,c\n", " "]),
    max_size=5,
)
VALID_FILES = st.tuples(
    st.lists(
        st.lists(FIELD_FRAGMENTS.map("".join), max_size=4), min_size=5, max_size=25
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)

# Candidate lines for a seven-column file, mapped to their sampling weights.
MALFORMED_LINE_WEIGHTS = {
    "1,2,3,4,5,6,7": 3,
    "1,2,3,4,5,6": 2,
    "short": 12,
    "": 2,
    '"1",2,3,4,5,6,7': 1,
    '"",2,3,4,5,6,7': 1,
}
MALFORMED_LINE_WEIGHTS |= {
    '1,2,"open': 4,
    '"open': 1,
    'shut",4,5,6,7': 3,
    'shut",4,5,6': 1,
    'shut"': 2,
    '"': 4,
    '",4,5,6,7': 2,
}
MALFORMED_LINE_WEIGHTS |= {
    'x","y': 2,
    '1,2,"': 2,
    'stray"quote': 1,
    "a\rb": 1,
    "1,2,3,4,5,6,7,8": 1,
}

# Manually entered fields that mix literal quotes with quotes that open a quoted field.
RAW_FIELDS = [
    "a",
    "",
    " é ",
    'Monitor 24"',
    'a "b" c',
    ' "',
    'x""',
    '"24"""',
    '"a,b"',
    '"a\n \n\nb"',
    '"\r \r"',
]
RAW_FIELDS += ['"a\r\n"",b"', '" "']

MANY_SPLITS_PER_TASK = {"spark.sql.files.maxPartitionNum": "8"}


def make_sale_line(customer: str, num_fields: int = 12) -> str:
    return csv_line(list((DEFAULT_SALE | {"cliente": customer}).values())[:num_fields])


def write_files(directory, contents) -> str:
    directory.mkdir(exist_ok=True)
    for file_id, content in enumerate(contents):
        (directory / f"{file_id:03}.csv").write_bytes(content.encode())
    return str(directory)


def override_split_settings(spark, split_bytes: int, batch_rows: int = 10_000):
    sizes = {
        "files.maxPartitionBytes": split_bytes,
        "execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    return settings(
        spark,
        {f"spark.sql.{name}": str(size) for name, size in sizes.items()}
        | MANY_SPLITS_PER_TASK,
    )


def collect_rows_by_file(records_df, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        records_df.selectExpr("int(left(right(file_path, 7), 3)) AS file", *columns)
    )


def generate_malformed_files(seed: int) -> list[str]:
    rng = random.Random(seed)
    headers = [
        "a,b,c,d,e,f,g",
        '\ufeff"a",b,c,d,e,f,g',
        'a,"two\nlines",c,"and\nmore",e,f,g',
        'a,"cut',
        'a"a,b',
        "",
    ]
    bodies = (
        rng.choices(
            list(MALFORMED_LINE_WEIGHTS), list(MALFORMED_LINE_WEIGHTS.values()), k=400
        )
        for _ in headers
    )
    return [
        rng.choice(["\n", "\r\n"]).join([header, *body])
        for header, body in zip(headers, bodies)
    ]


def expected_records(contents) -> list[tuple]:
    return [
        (file_id, *record)
        for file_id, content in enumerate(contents)
        for record in parse_reference_records(content)
    ]


@examples(
    max_examples=6,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    files=st.lists(VALID_FILES, min_size=4, max_size=6), split_bytes=st.integers(3, 200)
)
def test_valid_files_match_python_strict_csv_reader(
    spark, tmp_path_factory, files, split_bytes
):
    contents = [
        eol.join(csv_line(row, quoting) for row in rows) + eol * has_final_eol
        for rows, quoting, eol, has_final_eol in files
    ]
    with override_split_settings(spark, split_bytes):
        records_df = read_strict_records(
            spark, write_files(tmp_path_factory.mktemp("valid"), contents)
        )
    actual = collect_rows_by_file(
        records_df.withColumn("fields", split_record("csv_line")),
        "line_no",
        "csv_line",
        "fields",
    )
    readers = (
        csv.reader(io.StringIO(content, newline=""), strict=True)
        for content in contents
    )
    expected = [
        (file_id, fields) for file_id, reader in enumerate(readers) for fields in reader
    ]
    assert [
        (file_id, fields if text else []) for file_id, _, text, fields in actual
    ] == expected


def test_header_filter_is_pushed_down_to_scan(spark, tmp_path):
    headers_df = read_strict_records(
        spark, write_files(tmp_path, ["\na,b\n1,2\n"])
    ).where("is_header")
    assert collect_sorted_rows(headers_df, "line_no", "csv_line") == [(1, "a,b")]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "EqualTo(leads,true)"
            in headers_df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("split_bytes, batch_rows", [(11, 1000), (60, 3), (100_000, 7)])
def test_malformed_files_match_sequential_parser(
    spark, tmp_path, monkeypatch, split_bytes, batch_rows
):
    monkeypatch.setattr("balcao.operators.csv_splitting.CHUNK_LINES", 20)
    contents = generate_malformed_files(split_bytes)
    with override_split_settings(spark, split_bytes, batch_rows):
        records_df = read_csv_records(spark, write_files(tmp_path, contents))
    actual = collect_rows_by_file(
        records_df, "line_no", "csv_line", "is_fragment", "record_no"
    )
    assert [row[:4] for row in actual] == expected_records(contents)
    record_numbers = [
        record_no for _, line_no, text, _, record_no in actual if line_no and text
    ]
    assert record_numbers == list(range(len(record_numbers)))


def test_uses_sort_merge_join_above_broadcast_threshold(spark, tmp_path, at_scale):
    contents = generate_malformed_files(0)
    with override_split_settings(spark, 500):
        records_df = read_csv_records(spark, write_files(tmp_path, contents))
    assert collect_rows_by_file(
        records_df, "line_no", "csv_line", "is_fragment"
    ) == expected_records(contents)
    assert "SortMergeJoin" in records_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("block_characters", [1, 40, 100_000])
def test_split_file_contents_is_independent_of_block_size(
    spark, monkeypatch, block_characters
):
    monkeypatch.setattr(
        "balcao.sources.csv_deliveries.BLOCK_CHARACTERS", block_characters
    )
    contents = [
        *generate_malformed_files(block_characters),
        None,
        "",
        "\n",
        "\ufeff",
        "\ufeff\ufeffa\n\n",
        'a\n"open\n',
    ]
    files_df = create_df(
        spark,
        ({"file_id": n, "content": text} for n, text in enumerate(contents)),
        SALES_CSV_FILES,
    )
    assert collect_sorted_rows(
        split_file_contents(files_df), "file_id", "line_no", "csv_line", "is_fragment"
    ) == expected_records(contents)


def test_sample_files_match_sequential_parser(spark, data_root):
    path = data_root / "sf0.1" / "sales_csv_files.parquet"
    files = pq.read_table(path).sort_by("file_id").to_pylist()
    expected = [
        (file["file_id"], *record)
        for file in files
        for record in parse_reference_records(file["content"])
    ]
    records_df = split_file_contents(spark.read.parquet(str(path)))
    assert (
        collect_sorted_rows(records_df, "file_id", "line_no", "csv_line", "is_fragment")
        == expected
    )


def test_split_records_is_independent_of_row_order(spark):
    content = generate_malformed_files(1)[0]
    input_rows = [
        (0, "000.csv", 7, 0, position, line)
        for position, line in enumerate(content.split("\n"))
    ]
    schema = (
        "file_id long, file_path string, width int, block long, place long, line string"
    )
    lines_df = spark.createDataFrame(input_rows, schema).repartition(3, "line")
    assert collect_rows_by_file(
        split_records(lines_df), "line_no", "csv_line", "is_fragment"
    ) == expected_records([f"{content}\n"])


@pytest.mark.parametrize("read", [read_strict_records, read_csv_records])
def test_unclosed_quote_does_not_cause_partition_skew(spark, tmp_path, read):
    lines = ["a,b,c", 'a,"cut', *(f"short,{n}" for n in range(10_000))]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        records_df = read(spark, write_files(tmp_path, ["\n".join(lines)]))
    assert collect_sorted_rows(records_df, "line_no", "csv_line") == list(
        enumerate(lines)
    )
    assert max(
        collect_sorted_rows(
            records_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    ) < (3_000,)
