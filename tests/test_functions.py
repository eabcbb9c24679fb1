"""Tests that compare column expressions with the equivalent Python and NumPy numeric and string operations."""

import csv
import random
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balcao.functions import csv_fields, dates, formatting, money, text
from balcao.operators.cleaning import REGIONS
from tests.awkward import csv_line

few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate_expression(spark, expr, values, dtype=pa.string()):
    """Evaluate ``expr`` on a DataFrame with ``values`` in column ``x`` and return the results as a list."""
    df = spark.createDataFrame(pa.table({"x": pa.array(values, dtype)}))
    return df.select(expr).toArrow().column(0).to_pylist()


def text_lists(alphabet):
    return st.lists(st.text(alphabet, max_size=8), min_size=30, max_size=60)


def test_round_money_matches_numpy_on_taxed_amounts(spark):
    amounts = np.outer(
        np.arange(-5_000, 20_000) / 100, [0.1, 0.075, 0.05, 0.025]
    ).ravel()
    assert (
        evaluate_expression(spark, money.round_money("x"), amounts, pa.float64())
        == amounts.round(2).tolist()
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_under_any_partitioning(spark, partitions):
    cents = random.Random(0).choices(range(-(10**9), 10**11), k=20_000)
    amounts_df = spark.createDataFrame(
        pa.table({"x": [value / 100 for value in cents]})
    ).repartition(partitions)
    assert amounts_df.agg(money.money_sum("x")).first()[0] == sum(cents) / 100


def test_money_sum_preserves_cents_when_amounts_overflow_bigint(spark):
    amounts_df = spark.createDataFrame(
        [(1e18,), (0.07,), (-1e18,), (None,)], "x double"
    )
    assert amounts_df.agg(money.money_sum("x")).first()[0] == 0.07
    assert amounts_df.where("x IS NULL").agg(money.money_sum("x")).first()[0] == 0


def test_percentages_with_zero_or_negative_base(spark):
    bases = [0.0, None, -50.0, 40.0]
    assert evaluate_expression(
        spark, money.percent_of("50", "x"), bases, pa.float64()
    ) == [None, None, -100, 125]
    assert evaluate_expression(
        spark, money.percent_change("x", "50"), bases, pa.float64()
    ) == [0, 0, -200, 25]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_number_formats_match_python(spark, decimals):
    rng = random.Random(1)
    numbers = [
        0.0,
        -0.0,
        1e-9,
        -1e-9,
        999.995,
        999_999.5,
        2.0**53,
        *(step / 1000 for step in range(-3000, 3000)),
    ]
    numbers += [
        rng.randrange(-(10**digits), 10**digits) / 200
        for digits in range(3, 16)
        for _ in range(300)
    ]
    amounts = evaluate_expression(
        spark, formatting.format_amount("x", decimals), numbers, pa.float64()
    )
    percentages = evaluate_expression(
        spark, formatting.format_percent("x", decimals), numbers, pa.float64()
    )
    assert amounts == [f"R$ {number:,.{decimals}f}" for number in numbers]
    assert percentages == [f"{number:.{decimals}f}%" for number in numbers]


def test_formats_brazilian_currency(spark):
    actual = evaluate_expression(
        spark,
        formatting.format_brl("x"),
        [16800.0, -1234567.891, 0.0, None],
        pa.float64(),
    )
    assert actual == ["R$ 16.800,00", "R$ -1.234.567,89", "R$ 0,00", None]


@few_examples
@given(values=text_lists("aZÁç -'1\t\u0301$\\"))
def test_title_case_matches_python(spark, values):
    values = [*values, "CENTRO-OESTE", "sul", "nORDESTE"]
    assert evaluate_expression(spark, text.title_case("x", REGIONS), values) == [
        value.title() for value in values
    ]


@few_examples
@given(values=text_lists(text.WHITE_SPACE + "aàZ!~\u200b🪑"))
def test_strip_matches_python(spark, values):
    assert evaluate_expression(spark, text.strip("x"), [*values, None]) == [
        *(value.strip() for value in values),
        None,
    ]


@pytest.mark.parametrize(
    "value", ["d'Água", "back\\slash\\", "${spark.app.name}", "a\nb", "' OR '1", ""]
)
def test_sql_text_round_trips(spark, value):
    assert spark.sql(f"SELECT {text.sql_text(value)}").first()[0] == value


def test_parses_only_valid_iso_timestamps(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2018-11-04 00:30:59": datetime(2018, 11, 4, 0, 30, 59),
    }
    invalid = [
        None,
        "",
        "2024",
        "2023-02-29",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00",
        "0000-01-01",
    ]
    assert evaluate_expression(
        spark, dates.parse_iso_timestamp("x"), [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_parses_and_formats_day_first_dates(spark):
    values = ["03/04/2024", "31/04/2024", "3/4/2024", "03/04/2024 ", "45333"]
    assert evaluate_expression(spark, dates.parse_day_first_date("x"), values) == [
        date(2024, 4, 3),
        None,
        None,
        None,
        None,
    ]
    timestamps = [datetime(2018, 11, 4), datetime(987, 1, 2, 23), None]
    formatted = evaluate_expression(
        spark,
        formatting.format_day_first("CAST(x AS TIMESTAMP_NTZ)"),
        [ts and str(ts) for ts in timestamps],
    )
    assert formatted == ["04/11/2018", "02/01/0987", None]


@few_examples
@given(
    records=st.lists(
        st.lists(st.text('a," \n\r\\', max_size=4), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_split_record_round_trips_csv_writer_output(spark, records):
    lines = [
        csv_line(fields, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for fields in records
    ]
    assert (
        evaluate_expression(spark, csv_fields.split_record("x"), lines) == records * 2
    )


def test_split_record_detects_malformed_quoting_at_any_length(spark):
    # Synthetic malformed records.
    long_field = '"' + 'x""' * 200_000
    records = [
        '"open',
        'in"side',
        '"closed"early',
        ' "padded"',
        "bare\nbreak",
        long_field,
    ]
    records.append(long_field + '",' + "," * 50_000)
    assert evaluate_expression(
        spark, F.array_size(csv_fields.split_record("x")), records
    ) == [*[None] * 6, 50_002]
