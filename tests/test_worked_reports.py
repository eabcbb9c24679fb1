"""Test named queries on five synthetic sales against hand-calculated expected values.

row  date                 store  region  category     product  payment  gross   COGS   tax   fee  profit
1    2024-01-10           A      Sul     Eletrônicos  Mouse    Crédito    100     60   7.5     5    27.5
2    2024-03-05           A      Norte   Móveis       Mesa     Pix        200    100    10     0      90
3    2024-03-05 09:00:00  B      Sul     Eletrônicos  Mouse    Boleto     400    200    30    10     160
4    2023-12-31           B      Sul     (padded)     Cabo     (padded)   100     60     5     -       -
5    (unparseable)        B      Norte   Eletrônicos  mouse    Dinheiro   200    120    15     -       -
"""

from datetime import date, datetime

import pytest

from balcao.plans.catalog import get_named_queries
from balcao.sources.tables import TABLE_SCHEMAS
from tests.awkward import make_sale
from tests.support import collect_sorted_rows, write_parquet

DECEMBER = date(2023, 12, 31)
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)

SALE_FIELDS = "data_venda loja regiao categoria produto forma_pagamento quantidade custo_unitario".split()
SALES = [
    ("2024-01-10", "A", "SUL", "Eletrônicos", "Mouse", "Crédito", 2, 30.0),
    ("2024-03-05", " A", "norte", "Móveis", "Mesa", "Pix", 4, 25.0),
    ("2024-03-05 09:00:00", "B", "Sul", "Eletrônicos", "Mouse", "Boleto", 8, 25.0),
    ("2023-12-31", "B", "Sul", "Eletrônicos ", "Cabo", " Pix", 2, 30.0),
    ("ontem", "B", "Norte", "Eletrônicos", "mouse", "Dinheiro", 4, 30.0),
]


def make_revision(revision_id, row_id, day, **overrides):
    return (
        make_sale(
            row_id,
            revision_id=revision_id,
            revised_at=datetime(2025, 1, day),
            cancelled=False,
        )
        | overrides
    )


def table(table_name, *records):
    return [dict(zip(TABLE_SCHEMAS[table_name].names, record)) for record in records]


TABLES = {
    "raw_sales": [
        make_sale(row_id, **dict(zip(SALE_FIELDS, values)))
        for row_id, values in enumerate(SALES, 1)
    ],
    "rate_rules": table(
        "rate_rules",
        (1, "flat", "tax", None, 0.5),
        (2, "flat", "tax", None, 0.1),
        (3, "flat", "tax", "Móveis", 0.2),
        (4, "flat", "fee", None, 0.01),
        (5, "flat", "fee", "Boleto", None),
        (6, "no fees", "tax", "Eletrônicos", 0.25),
    ),
    "saved_filters": table(
        "saved_filters",
        (1, "Todas", None, None, date(2024, 1, 1), None),
        (2, "Eletrônicos", "Todas", "Sul", date(2023, 12, 31), date(2024, 3, 5)),
        (3, None, None, "sul", None, None),
    ),
    "sale_revisions": [
        make_revision(1, 1, 2, data_venda="2024-02-01", quantidade=3),
        make_revision(2, 1, 1, cancelled=True),
        make_revision(3, 2, 1, quantidade=100),
        make_revision(4, 2, 1, cancelled=True),
        *[make_revision(5, 99, 1, data_venda=None, quantidade=1)] * 2,
    ],
    "sales_csv_lines": table(
        "sales_csv_lines",
        *(
            (1, *line)
            for line in enumerate(
                [
                    'whole,gap,"price",name',
                    "1,2,1.5,a",
                    "-3,NA,2",
                    "",
                    "x,x,x,x,x",
                    '"x',
                ]
            )
        ),
        (1, 1, "1,2,1.5,a"),
        (2, 1, "a,file,without,header"),
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, records in TABLES.items():
        write_parquet(
            data_dir / f"{table_name}.parquet", records, TABLE_SCHEMAS[table_name]
        )
    return lambda query_name: get_named_queries()[query_name](spark, str(data_dir))


def test_cube_distinguishes_month_rollup_from_null_month(run):
    cube = {row[:5]: row[5:] for row in collect_sorted_rows(run("filter_cube"))}
    assert cube[15, None, None, None, None] == (5, 1000, 277.5)
    assert cube[14, None, None, None, None] == (1, 200, 0)
    assert cube[14, None, None, None, date(2024, 3, 1)] == (2, 600, 250)
    assert cube[5, "Eletrônicos", None, "Sul", None] == (3, 600, 187.5)
    assert cube[0, "Móveis", "A", "Norte", date(2024, 3, 1)] == (1, 200, 90)
    assert sum(grouping_id == 0 for grouping_id, *_ in cube) == 5


def run_named_query(spark, data_dir, query_name, *sales):
    write_parquet(data_dir / "raw_sales.parquet", sales, TABLE_SCHEMAS["raw_sales"])
    return get_named_queries()[query_name](spark, str(data_dir))


def test_detail_report_formats_dates_day_first_and_amounts_as_currency(spark, tmp_path):
    detail_df = run_named_query(
        spark,
        tmp_path,
        "detail_report",
        *TABLES["raw_sales"][2:],
        make_sale(6, quantidade=-100),
    )
    columns = (
        "row_id",
        "data_venda",
        "categoria",
        "preco_unitario",
        "total_venda",
        "custo_venda",
        "lucro_venda",
    )
    assert collect_sorted_rows(detail_df, *columns) == [
        (
            3,
            "05/03/2024",
            "Eletrônicos",
            "R$ 50.00",
            "R$ 400.00",
            "R$ 240.00",
            "R$ 160.00",
        ),
        (4, "31/12/2023", "Eletrônicos", "R$ 50.00", "R$ 100.00", None, None),
        (5, None, "Eletrônicos", "R$ 50.00", "R$ 200.00", None, None),
        (
            6,
            "05/03/2024",
            "Eletrônicos",
            "R$ 50.00",
            "R$ -5,000.00",
            "R$ -3,625.00",
            "R$ -1,375.00",
        ),
    ]


def test_column_profile_counts_empty_string_as_non_null_and_nan_as_null(
    spark, tmp_path
):
    incomplete_sales = make_sale(
        2, cliente=None, loja="", preco_unitario=float("nan")
    ), make_sale(3, cliente=None, quantidade=None)
    profile = collect_sorted_rows(
        run_named_query(
            spark, tmp_path, "column_profile", make_sale(1), *incomplete_sales
        )
    )
    assert len(profile) == 12 and ("loja", 2, "string", 3, 0, 3) in profile
    assert [row for row in profile if row[4]] == [
        ("cliente", 1, "string", 1, 2, 3),
        ("preco_unitario", 6, "double", 2, 1, 3),
        ("quantidade", 5, "bigint", 2, 1, 3),
    ]


def test_preview_returns_first_ten_raw_rows_by_row_id(spark, tmp_path):
    sales = (
        make_sale(row_id, regiao=f" SUL {row_id}")
        for row_id in [2**40, *range(11, -2, -1)]
    )
    preview_df = run_named_query(spark, tmp_path, "preview_first_rows", *sales)
    assert [(row.row_id, row.regiao) for row in preview_df.collect()] == [
        (n, f" SUL {n}") for n in range(-1, 9)
    ]
