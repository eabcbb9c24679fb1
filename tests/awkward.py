"""Small test tables of edge-case rows. All names, amounts and malformed text are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from balcao.schema import SALE_COLUMNS
from balcao.sources.tables import TABLE_SCHEMAS
from tests.support import write_parquet

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

DEFAULT_SALE = {
    "data_venda": "2024-03-05",
    "cliente": "Ana",
    "loja": "Loja Orvalume",
    "produto": "Mouse",
    "categoria": "Eletrônicos",
    "quantidade": 2,
    "preco_unitario": 50.0,
    "custo_unitario": 30.0,
    "forma_pagamento": "Crédito",
    "cidade": "Vila Nova",
    "estado": "QA",
    "regiao": "Centro-Oeste",
}

_EDGE_CASE_STRINGS = [None, "", " ", "NA", "null", " NA", 'say "hi", ok', '"', '""']
_EDGE_CASE_STRINGS += ["back\\slash\\", "a\nb", "a\r\nb", "a\rb", "#1"]
_VALUES_BY_COLUMN = {
    "data_venda": [
        *(
            f"{year}-{month:02}-15"
            for year in (2023, 2024)
            for month in (1, 2, 6, 11, 12)
        ),
        *(
            "2018-11-04",
            "2023-03-01",
            "2023-12-31 23:59:59",
            "2024-01-01",
            "2024-02-29",
            "2024-11-29 00:00:00",
        ),
        *("2024-11-29", "2024-11-29 00:00:01", "2025-01-31", "2025-01-31 08:00:00"),
        *(
            None,
            "",
            " ",
            "2023-02-29",
            "2024-1-05",
            "2024-01-05 ",
            "2024-01-05\n",
            "2024-01-05T10:00:00",
            "45333",
        ),
        *(
            "2024-01-05 24:00:00",
            "0000-01-01",
            "03/04/2024",
            "31/04/2024",
            "3/4/2024",
            "٢٠٢٤-01-05",
            "NA",
        ),
    ],
    "cliente": [*_EDGE_CASE_STRINGS, "Ana", "ANA", " Ana", "Zé 🏖", "Bia"],
    "loja": [
        None,
        "",
        *["Loja Orvalume"] * 2,
        "\u2003Loja Orvalume\xa0",
        "LOJA ORVALUME",
        "Loja Sul",
        "Todas",
    ],
    "produto": [
        *_EDGE_CASE_STRINGS,
        "Mouse",
        "\tMouse",
        "mouse",
        "Sofá",
        "Água",
        "\uffee",
        "🪑",
        'x", ' * 3000,
        "\u200bMesa",
    ],
    "categoria": [
        *(None, "", "\xa0"),
        *(
            "Eletrônicos",
            "Eletrônicos ",
            "Eletro\u0302nicos",
            "Acessórios",
            "Móveis",
            "móveis",
        ),
    ],
    "quantidade": [None, -3, -1, 0, 1, 1, 2, 3, 250],
    "preco_unitario": [
        *NON_FINITE_VALUES,
        0.0,
        -0.0,
        0.004,
        0.05,
        0.125,
        1.25,
        2.675,
        10.05,
        50.0,
        50.0,
        999.5,
        12345678.9,
    ],
    "custo_unitario": [
        *NON_FINITE_VALUES,
        0.0,
        0.5,
        1.005,
        9.99,
        30.0,
        30.0,
        48.0,
        60.0,
    ],
    "forma_pagamento": [
        None,
        "",
        "Crédito",
        "Débito",
        "Boleto",
        "Pix",
        "Pix",
        " Pix",
        "PIX",
        "Dinheiro",
    ],
    "cidade": [*_EDGE_CASE_STRINGS, "Vila Nova", "VILA NOVA "],
    "estado": [None, "QA", "qa", " QA", "None"],
    "regiao": [
        *(None, "", "sudeste", "sUDESTE\u3000"),
        *("CENTRO-OESTE", " centro-oeste", "centro  oeste", "d'ÁGUA 2b", "n/a"),
    ],
}


def make_sale(row_id: int, **overrides) -> dict:
    """Build a valid raw sale, overriding the given columns."""
    return {
        "row_id": row_id,
        **DEFAULT_SALE,
        "received_at": datetime(2024, 3, 5, 12),
    } | overrides


def _make_random_sale(rng: random.Random) -> dict:
    return {name: rng.choice(choices) for name, choices in _VALUES_BY_COLUMN.items()}


def _ids(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(-(2**40), 2**40), count)


def raw_sales() -> list[dict]:
    """Build raw sales: a third duplicate one sale; some differ only by a null or non-finite price, or tie on revenue."""
    rng = random.Random(1)
    sales = [_make_random_sale(rng) for _ in range(330)] + [DEFAULT_SALE] * 230
    sales += [
        DEFAULT_SALE | {"data_venda": text, "cliente": rng.choice(_EDGE_CASE_STRINGS)}
        for text in _VALUES_BY_COLUMN["data_venda"]
    ]
    sales += [
        original | {"preco_unitario": price}
        for original in sales[:10]
        for price in NON_FINITE_VALUES
    ]
    sales += [
        DEFAULT_SALE | {"produto": f"Cabo {i}", "loja": f"Loja {i % 20}"}
        for i in range(60)
    ]
    arrival_times = [
        datetime(2023, 1, 22, 23, 59),
        datetime(2023, 1, 23),
        datetime(2024, 1, 1),
        datetime(2024, 3, 5, 12),
    ]
    arrival_times += [
        datetime(2024, 6, 30, 23, 59, 59),
        datetime(2024, 7, 1),
        datetime(2025, 2, 1),
    ]
    rng.shuffle(sales)
    return [
        make_sale(row_id, **columns, received_at=rng.choice(arrival_times))
        for row_id, columns in zip(_ids(rng, 999), sales)
    ]


def csv_line(fields, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def sales_csv_lines() -> list[dict]:
    rng = random.Random(2)
    shuffled_columns = rng.sample(SALE_COLUMNS, len(SALE_COLUMNS))
    layouts = {
        1: (SALE_COLUMNS, csv_line(SALE_COLUMNS)),
        2: (shuffled_columns, "\ufeff" + csv_line(shuffled_columns, csv.QUOTE_ALL)),
        3: (
            ["nota", *SALE_COLUMNS, "nota"],
            csv_line(['a "nota", livre', *SALE_COLUMNS, "loja"]),
        ),
        4: (SALE_COLUMNS[1:], csv_line(SALE_COLUMNS[1:])),
        5: (SALE_COLUMNS, '"' + csv_line(SALE_COLUMNS)),
        6: (SALE_COLUMNS, ""),
        2**40: (SALE_COLUMNS, None),
    }
    numeric_strings = [
        "12,50",
        "R$ 9.90",
        " 2",
        "+2",
        "2.",
        ".5",
        "1e3",
        "2\n",
        "-0",
        "007",
        "9" * 18,
        "9" * 19,
        "#N/A",
        "2.5",
    ]
    lines = [
        (7, 0, csv_line(SALE_COLUMNS)),
        (8, 0, "a,b"),
        (8, 1, "1,2"),
        (8, 2, '"-3"'),
    ]
    for file_id, (columns, header) in layouts.items():
        sales = [_make_random_sale(rng) for _ in range(150 if file_id == 1 else 15)]
        sales += [
            DEFAULT_SALE | {name: text}
            for text in numeric_strings
            for name in ("quantidade", "custo_unitario")
        ]
        records = [
            csv_line(
                map(row.get, columns), rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            )
            for row in sales
        ]
        default_line = csv_line(map(DEFAULT_SALE.get, columns))
        records += [
            "",
            " ",
            '""',
            ",",
            default_line,
            default_line,
            default_line + ",",
            default_line[:14],
        ]
        records += ['"cut', 'a"b', '"a"b', ' "a"', "a\nb", header or ""]
        lines += [
            (file_id, line_no, text)
            for line_no, text in enumerate([header, *records])
            if text is not None
        ]
    lines += (
        rng.sample(lines, 40)
        + [line for line in lines if line[:2] in ((1, 0), (1, 5))] * 100
    )
    rng.shuffle(lines)
    return [dict(zip(("file_id", "line_no", "csv_line"), line)) for line in lines]


def sale_revisions() -> list[dict]:
    rng = random.Random(3)
    target_row_ids = [row["row_id"] for row in raw_sales()[:50]] + list(range(10))
    revisions = [
        {
            "revision_id": revision_id,
            "row_id": (
                target_row_ids[0]
                if rng.random() < 1 / 3
                else rng.choice(target_row_ids)
            ),
            "revised_at": datetime(2025, 1, rng.randint(1, 3)),
            "cancelled": rng.random() < 0.3,
            **_make_random_sale(rng),
        }
        for revision_id in _ids(rng, 200)
    ]
    return revisions + rng.sample(revisions, 30)


def store_months() -> list[dict]:
    rng = random.Random(4)
    stores = [
        None,
        "",
        "Loja Orvalume ",
        *["Loja Orvalume"] * 20,
        *(f"Loja {i}" for i in range(40)),
    ]
    months = [None, "Janeiro", "janeiro", "Março", "Marco", " Abril"]
    amounts = [None, -1, 0, 1200, 3500, 10**12]
    return [
        {
            "row_id": row_id,
            "meses": rng.choice(months),
            "vendas": rng.choice(amounts),
            "lojas": rng.choice(stores),
        }
        for row_id in _ids(rng, 120)
    ]


def saved_filters() -> list[dict]:
    rng = random.Random(5)
    dates = [
        None,
        date(2023, 3, 1),
        date(2024, 3, 5),
        date(2024, 11, 29),
        date(2024, 11, 30),
        date(2025, 1, 31),
    ]
    wildcards = [None, "Todas", "Todas"]
    return [
        {
            "filter_id": filter_id,
            "categoria": rng.choice(
                [*wildcards, "", "Eletrônicos", "Eletrônicos ", "Todos"]
            ),
            "loja": rng.choice([*wildcards, "", "Loja Orvalume"]),
            "regiao": rng.choice([*wildcards, "Centro-Oeste", "sudeste"]),
            "data_ini": rng.choice(dates[:4]),
            "data_fim": rng.choice(dates),
        }
        for filter_id in range(80)
    ]


def rate_rules() -> list[dict]:
    rules = [
        ("full", "tax", None, 0.2),
        ("full", "tax", None, 0.05),
        ("full", "tax", "Móveis", 0.3),
        ("full", "tax", "Móveis", None),
        ("full", "tax", "", 0.5),
        ("full", "fee", None, 0.01),
        ("full", "fee", "Pix", math.nan),
        ("full", "fee", " Pix", 0.025),
        ("Full", "tax", "Eletrônicos", 0.075),
        ("Full", "fee", "Crédito", 0.0),
        ("tax only", "tax", None, 0.1),
        ("other kind", "rebate", None, 0.1),
    ]
    return [
        dict(zip(TABLE_SCHEMAS["rate_rules"].names, (rule_id, *rule)))
        for rule_id, rule in enumerate(rules)
    ]


def _make_random_reading(rng: random.Random) -> dict:
    """Build a reading: a third are constant (stuck sensor); the rest are outliers or on a coarse grid, so distances tie."""
    if rng.random() < 1 / 3:
        return {"temperatura": 25.0, "umidade": 70.0}
    temperatures = [*map(float, range(10, 40)), *NON_FINITE_VALUES, 0.0, -0.0, -999.0]
    humidities = [*map(float, range(40, 100, 3)), 6553.5, None]
    return {"temperatura": rng.choice(temperatures), "umidade": rng.choice(humidities)}


def beach_observations() -> list[dict]:
    rng = random.Random(6)
    readings = [
        {"obs_id": obs_id, **_make_random_reading(rng)} for obs_id in _ids(rng, 600)
    ]
    for reading in readings:
        is_warm = (reading["temperatura"] or 0) > 24
        reading["alvo"] = rng.choice([None, 0, 1, 2, *[int(is_warm)] * 12])
    return readings


def beach_requests() -> list[dict]:
    rng = random.Random(7)
    start_time = datetime(2024, 1, 1)
    requests = [
        {
            "request_id": request_id,
            "requested_at": start_time + timedelta(hours=rng.randrange(120)),
        }
        | _make_random_reading(rng)
        for request_id in _ids(rng, 120)
    ]
    return requests + rng.sample(requests, 20) + requests[:1] * 60


def embeddings() -> list[dict]:
    rng = random.Random(8)
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(90)]
    vectors += [vectors[0]] * 50 + [
        [1e30] * 64,
        [0.0] * 64,
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
    ]
    vectors += [
        [*vectors[1][:30], invalid_value, *vectors[1][31:]]
        for invalid_value in NON_FINITE_VALUES
    ]
    return [
        {"vec_id": vec_id, "embedding": vector, "label": rng.choice([None, *range(12)])}
        for vec_id, vector in zip(_ids(rng, len(vectors)), vectors)
    ]


TABLES = (
    raw_sales,
    sales_csv_lines,
    sale_revisions,
    store_months,
    saved_filters,
    rate_rules,
    beach_observations,
    beach_requests,
    embeddings,
)


def write_multi_file_tables(data_dir: Path, num_files: int = 3) -> None:
    """Write each table as a directory of Parquet part files."""
    for build_table in TABLES:
        name = build_table.__name__
        records = build_table()
        for part in range(num_files):
            write_parquet(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                records[part::num_files],
                TABLE_SCHEMAS[name],
            )
