"""Schemas for the input tables and the curated sales table.

Sales columns keep the Portuguese names used in the stores' source data; report columns are in English.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``SchemaError`` if a required column is missing, so it isn't silently read as nulls."""
    present = set(actual_columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks the columns: {', '.join(missing)}")


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALE_TYPES = {
    "data_venda": StringType(),
    "cliente": StringType(),
    "loja": StringType(),
    "produto": StringType(),
    "categoria": StringType(),
    "quantidade": LongType(),
    "preco_unitario": DoubleType(),
    "custo_unitario": DoubleType(),
    "forma_pagamento": StringType(),
    "cidade": StringType(),
    "estado": StringType(),
    "regiao": StringType(),
}

SALE_COLUMNS = tuple(_SALE_TYPES)
TEXT_COLUMNS = (
    "cliente",
    "loja",
    "produto",
    "categoria",
    "forma_pagamento",
    "cidade",
    "estado",
    "regiao",
)
UNIT_AMOUNTS = ("preco_unitario", "custo_unitario")
REPORT_DIMENSIONS = ("loja", "produto", "categoria", "forma_pagamento", "regiao")

DERIVED_COLUMNS = (
    "total_venda",  # gross revenue
    "imposto_porcentagem",  # tax rate
    "imposto_pago",  # tax
    "taxa_pagamento_porcentagem",  # payment fee rate
    "taxa_pagamento_pago",  # payment fee
    "custo_produtos",  # cost of goods
    "custo_venda",  # total cost: goods + tax + payment fee
    "lucro_venda",  # profit
    "faturamento",  # gross revenue minus tax
)
MEASURES = (
    "total_venda",
    "imposto_pago",
    "taxa_pagamento_pago",
    "custo_venda",
    "lucro_venda",
)

_CURATED_TYPES = (
    _SALE_TYPES
    | {"data_venda": TimestampNTZType()}
    | dict.fromkeys(DERIVED_COLUMNS, DoubleType())
)

SALE = _table(**_SALE_TYPES)
RAW_SALES = _table(row_id=LongType(), **_SALE_TYPES, received_at=TimestampNTZType())
INDEXED_SALES = _table(row_id=LongType(), **_SALE_TYPES)
CURATED_SALES = _table(row_id=LongType(), **_CURATED_TYPES)

SALES_CSV_LINES = _table(file_id=LongType(), line_no=LongType(), csv_line=StringType())
# Added when this library splits the records itself. Flags a record that may be the remainder of a truncated one.
FRAGMENT_FLAG = _table(is_fragment=BooleanType())
SALES_CSV_FILES = _table(
    file_id=LongType(), date_format=StringType(), content=StringType()
)
SALE_REVISIONS = _table(
    revision_id=LongType(),
    row_id=LongType(),
    revised_at=TimestampNTZType(),
    cancelled=BooleanType(),
    **_SALE_TYPES,
)
STORE_MONTHS = _table(
    row_id=LongType(), meses=StringType(), vendas=LongType(), lojas=StringType()
)
SAVED_FILTERS = _table(
    filter_id=LongType(),
    categoria=StringType(),
    loja=StringType(),
    regiao=StringType(),
    data_ini=DateType(),
    data_fim=DateType(),
)
RATE_RULES = _table(
    rule_id=LongType(),
    scenario=StringType(),
    kind=StringType(),
    applies_to=StringType(),
    rate=DoubleType(),
)
BEACH_OBSERVATIONS = _table(
    obs_id=LongType(), temperatura=DoubleType(), umidade=DoubleType(), alvo=LongType()
)
BEACH_REQUESTS = _table(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    temperatura=DoubleType(),
    umidade=DoubleType(),
)
EMBEDDINGS = _table(
    vec_id=LongType(), embedding=ArrayType(FloatType()), label=IntegerType()
)
