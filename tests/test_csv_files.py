"""Tests for reading and writing CSV files on disk. All malformed files are synthetic."""

import csv
import gzip
import itertools
import random

import pandas as pd
import pytest
from balcao.jobs.etl import run_sales_etl
from balcao.operators.enrichment import curate_sales
from balcao.reports.revenue import overview_kpis
from balcao.schema import INDEXED_SALES, SALE_COLUMNS
from balcao.sources.csv_deliveries import read_csv_records
from balcao.sources.sales import read_sales
from tests.awkward import DEFAULT_SALE, csv_line
from tests.support import collect_sorted_rows, settings

EDGE_CASE_TEXTS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in itertools.product('a",\n\r\\ #\0é', repeat=length)
]


def write_file(path, lines, ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def write_sales_file(path, columns, *sales, ending="\n"):
    return write_file(
        path,
        [csv_line(columns), *(csv_line(map(row.get, columns)) for row in sales)],
        ending,
    )


def make_sale_line(customer):
    return csv_line((DEFAULT_SALE | {"cliente": customer}).values())


def test_columns_colliding_with_temp_column_names_are_preserved(spark, tmp_path):
    extra_columns = {"_amounts": "a", "_AMOUNTS_": "b", "_moment": "c"}
    source_path = write_sales_file(
        tmp_path / "raw.csv",
        [*SALE_COLUMNS, *extra_columns],
        DEFAULT_SALE | extra_columns,
    )
    raw_df = read_sales(spark, source_path, "csv", date_format="yyyy-MM-dd")
    assert raw_df.columns == [*INDEXED_SALES.names, *extra_columns]
    assert collect_sorted_rows(raw_df, "preco_unitario", *extra_columns) == [
        (DEFAULT_SALE["preco_unitario"], "a", "b", "c")
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_records_across_file_split_boundaries(spark, tmp_path, at_scale, ending):
    rng = random.Random(0)
    records = [csv_line(rng.choices(EDGE_CASE_TEXTS, k=3)) for _ in range(600)]
    source_path = write_file(tmp_path / "delivery.csv", records, ending)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_sorted_rows(
            read_csv_records(spark, source_path), "line_no", "csv_line"
        )
    assert [text for _, text in actual] == records
    assert actual[0][0] == 0
