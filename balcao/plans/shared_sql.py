"""DuckDB SQL fragments shared by the ``..._SQL`` reference queries. Shares no code with the Spark implementation."""

SALE_FIELDS = (
    "data_venda, cliente, loja, produto, categoria, quantidade, preco_unitario, custo_unitario, forma_pagamento, "
    "cidade, estado, regiao"
)
TEXT_FIELDS = (
    "cliente",
    "loja",
    "produto",
    "categoria",
    "forma_pagamento",
    "cidade",
    "estado",
    "regiao",
)
MONTH_END_SQL = "last_day(data_venda::DATE)"


def cents_sql(amount: str) -> str:
    scaled = f"(({amount}) * 100)"
    return f"if(abs({scaled} - trunc({scaled})) = 0.5, 2 * round({scaled} / 2), round({scaled}))"


def total(amount: str, clause: str = "") -> str:
    """Build SQL for an exact sum of amounts rounded to cents; ``clause`` is an optional ``FILTER`` or ``OVER``."""
    return f"(coalesce(sum({cents_sql(amount)}::HUGEINT) {clause}, 0)::DOUBLE / 100)"


def percent_sql(numerator: str, denominator: str) -> str:
    return f"(({numerator}) / nullif({denominator}, 0) * 100)"


def percent_change_sql(base: str, current: str) -> str:
    return f"coalesce({percent_sql(f'{current} - {base}', base)}, 0)"


def strip_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g')"


def nullify_na_sql(column: str) -> str:
    return f"if({column} IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'null', 'NULL', 'None'), NULL, {column})"


def parse_sale_date_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"if(regexp_full_match({column}, '{pattern}') AND {column} >= '0001', try_cast({column} AS TIMESTAMP), NULL)"


def format_brl_sql(amount: str) -> str:
    return f"'R$ ' || translate(format('{{:,.2f}}', {amount}), ',.', '.,')"


def nullify_non_finite_sql(source: str) -> str:
    return f"""SELECT * REPLACE (
        if(isfinite(preco_unitario), preco_unitario, NULL) AS preco_unitario,
        if(isfinite(custo_unitario), custo_unitario, NULL) AS custo_unitario
    ) FROM {source}"""


def curate_sales_sql(source: str) -> str:
    return rf"""SELECT * REPLACE (
            {parse_sale_date_sql("data_venda")} AS data_venda,
            if(regiao = '', '', list_aggregate(
                [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(regiao, '\pL+|\PL+')], 'string_agg', ''
            )) AS regiao
        ),
        preco_unitario * quantidade AS total_venda,
        (CASE categoria WHEN 'Acessórios' THEN 0.1 WHEN 'Eletrônicos' THEN 0.075 ELSE 0.05 END)::DOUBLE
            AS imposto_porcentagem,
        {cents_sql("total_venda * imposto_porcentagem")} / 100 AS imposto_pago,
        (CASE forma_pagamento WHEN 'Crédito' THEN 0.05 WHEN 'Débito' THEN 0.05 WHEN 'Boleto' THEN 0.025
            WHEN 'Pix' THEN 0 END)::DOUBLE AS taxa_pagamento_porcentagem,
        {cents_sql("total_venda * taxa_pagamento_porcentagem")} / 100 AS taxa_pagamento_pago,
        quantidade * custo_unitario AS custo_produtos,
        custo_produtos + imposto_pago + taxa_pagamento_pago AS custo_venda,
        total_venda - custo_venda AS lucro_venda,
        {cents_sql("total_venda - imposto_pago")} / 100 AS faturamento
    FROM ({nullify_non_finite_sql(source)})"""


def strip_dimensions_sql(source: str) -> str:
    dimensions = ("categoria", "forma_pagamento", "regiao", "loja", "produto")
    return f"SELECT * REPLACE ({', '.join(f'{strip_sql(name)} AS {name}' for name in dimensions)}) FROM {source}"


def csv_round_trip_sql(source: str) -> str:
    return f"SELECT * REPLACE ({', '.join(f'{nullify_na_sql(name)} AS {name}' for name in TEXT_FIELDS)}) FROM {source}"


GROSS_SQL = total("total_venda")
COST_SQL = total("custo_venda")
PROFIT_SQL = total("lucro_venda")

SALES_CTE = f"WITH curated AS ({curate_sales_sql('raw_sales')}), sales AS ({strip_dimensions_sql('curated')})"
FLAGSHIP_SELECTION_PREDICATE = """categoria = 'Eletrônicos' AND loja = 'Loja Orvalume' AND lower(regiao) = 'centro-oeste'
    AND data_venda BETWEEN TIMESTAMP '2023-03-01' AND TIMESTAMP '2024-11-29'"""
LATEST_REVISIONS_SQL = """SELECT * FROM sale_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC, revision_id DESC) = 1"""

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'
_FIELDS_BY_HEADER_SQL = ", ".join(
    f"""{nullify_na_sql(f"fields[list_position(header, '{name}')]")} AS {name}"""
    for name in SALE_FIELDS.split(", ")
)
CSV_RECORDS_CTE = rf"""WITH lines AS (
    SELECT *, count(*) AS copies, if(line_no = 0, regexp_replace(csv_line, '^\x{{FEFF}}', ''), csv_line) AS body
    FROM sales_csv_lines GROUP BY file_id, line_no, csv_line
), split AS (
    SELECT *, if(regexp_full_match(body, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'), [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(body || ',', '{_CSV_FIELD_PATTERN},', 1)
    ], NULL) AS fields FROM lines
), headers AS (
    SELECT file_id, body AS header_line, fields AS header FROM split WHERE line_no = 0
), records AS (
    SELECT *, {_FIELDS_BY_HEADER_SQL}, CASE
        WHEN header_line IS NULL THEN 'no_header'
        WHEN header IS NULL OR NOT list_has_all(header, {SALE_FIELDS.split(", ")}) THEN 'bad_header'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) > len(header) THEN 'too_many_fields'
        WHEN NOT regexp_full_match(quantidade, '-?\d{{1,18}}')
            OR NOT regexp_full_match(preco_unitario, '-?\d{{1,18}}(\.\d+)?')
            OR NOT regexp_full_match(custo_unitario, '-?\d{{1,18}}(\.\d+)?') THEN 'bad_number'
    END AS reason
    FROM split LEFT JOIN headers USING (file_id) WHERE line_no > 0 AND csv_line != ''
), accepted AS (
    SELECT * REPLACE (
        try_cast(quantidade AS BIGINT) AS quantidade,
        try_cast(preco_unitario AS DOUBLE) AS preco_unitario,
        try_cast(custo_unitario AS DOUBLE) AS custo_unitario
    ) FROM (SELECT file_id, line_no, {SALE_FIELDS} FROM records WHERE reason IS NULL)
)"""


def build_holdout_cte(examples_sql: str) -> str:
    """Build CTEs for ``examples`` (id, features, label) and their 70:30 split into ``train`` and ``test``."""
    return f"""WITH examples AS ({examples_sql}), holdout AS (
        SELECT *, if(
            row_number() OVER (ORDER BY md5('42:' || id)) <= (3 * count(*) OVER () + 9) // 10, 'test', 'train'
        ) AS split FROM examples
    ), train AS (FROM holdout WHERE split = 'train'), test AS (FROM holdout WHERE split = 'test')"""


def nearest(query_table: str, k: int = 3, allowed: str = "true") -> str:
    """Build SQL for a brute-force search of each query point's ``k`` nearest neighbors in ``train``."""
    return f"""SELECT q.id, t.id AS neighbor_id, t.label AS neighbor_label,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(q.features, t.features)]) AS squared,
        row_number() OVER (PARTITION BY q.id ORDER BY squared, t.id)::INT AS neighbor_rank
    FROM {query_table} q JOIN train t ON {allowed} QUALIFY neighbor_rank <= {k}"""


def majority_vote_sql(neighbors_sql: str) -> str:
    return f"""SELECT id, neighbor_label AS prediction, count(*)::INT AS votes FROM ({neighbors_sql})
    GROUP BY id, neighbor_label QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, prediction) = 1"""


BEACH_EXAMPLES_SQL = """SELECT obs_id AS id, [temperatura, umidade] AS features, alvo AS label FROM beach_observations
    WHERE isfinite(temperatura) AND isfinite(umidade) AND alvo IS NOT NULL"""
CLASSIFIED_REQUESTS_CTE = f"""{build_holdout_cte(BEACH_EXAMPLES_SQL)},
    requests AS (SELECT DISTINCT * FROM beach_requests),
    readable AS (
        SELECT request_id AS id, [temperatura, umidade] AS features FROM requests
        WHERE isfinite(temperatura) AND isfinite(umidade)
    ),
    classified AS (FROM requests LEFT JOIN ({majority_vote_sql(nearest("readable"))}) ON id = request_id)"""
