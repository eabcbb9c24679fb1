"""Business rules that derive tax, fee, cost and profit. All are projections, so curation needs no shuffle.

Amounts are doubles, and floating-point arithmetic is not associative, so operand order is part of each rule. A null
operand produces a null result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions.money import round_money
from balcao.functions.text import sql_text
from balcao.operators.cleaning import (
    cast_text_columns,
    normalize_region,
    null_non_finite,
    parse_dates_lenient,
    strip_dimensions,
)
from balcao.rules import STANDARD_RATES, Rates
from balcao.schema import REPORT_DIMENSIONS


def lookup_rate(
    column: str, rates: Mapping[str, float], default: float | None
) -> Column:
    """Look up the rate by exact match on ``column``, falling back to ``default`` for unmatched values and nulls."""
    fallback = "double(NULL)" if default is None else f"{float(default)!r}D"
    branches = " ".join(
        f"WHEN {sql_text(name)} THEN {float(rate)!r}D" for name, rate in rates.items()
    )
    return F.expr(
        f"CASE {column} {branches} ELSE {fallback} END" if rates else fallback
    )


def with_gross_total(sales: DataFrame) -> DataFrame:
    """Add ``total_venda``, the gross amount the customer paid."""
    return sales.withColumn("total_venda", F.expr("preco_unitario * quantidade"))


def with_tax_rate(sales: DataFrame, rates: Rates = STANDARD_RATES) -> DataFrame:
    """Add ``imposto_porcentagem``, the tax rate of the sale's category."""
    return sales.withColumn(
        "imposto_porcentagem",
        lookup_rate("categoria", rates.tax_by_category, rates.default_tax),
    )


def with_tax_paid(sales: DataFrame) -> DataFrame:
    """Add ``imposto_pago``, the tax rounded to cents."""
    return sales.withColumn(
        "imposto_pago", round_money("total_venda * imposto_porcentagem")
    )


def with_fee_rate(sales: DataFrame, rates: Rates = STANDARD_RATES) -> DataFrame:
    """Add ``taxa_pagamento_porcentagem``, the fee rate of the sale's payment method."""
    rate = lookup_rate("forma_pagamento", rates.fee_by_payment, rates.default_fee)
    return sales.withColumn("taxa_pagamento_porcentagem", rate)


def with_fee_paid(sales: DataFrame) -> DataFrame:
    """Add ``taxa_pagamento_pago``, the payment fee rounded to cents."""
    return sales.withColumn(
        "taxa_pagamento_pago", round_money("total_venda * taxa_pagamento_porcentagem")
    )


def with_goods_cost(sales: DataFrame) -> DataFrame:
    """Add ``custo_produtos``, the cost of goods sold."""
    return sales.withColumn("custo_produtos", F.expr("quantidade * custo_unitario"))


def with_sale_cost(sales: DataFrame) -> DataFrame:
    """Add ``custo_venda``, the sum of the cost of goods, tax and payment fee."""
    return sales.withColumn(
        "custo_venda", F.expr("custo_produtos + imposto_pago + taxa_pagamento_pago")
    )


def with_profit(sales: DataFrame) -> DataFrame:
    """Add ``lucro_venda``, the profit, which is negative for a loss."""
    return sales.withColumn("lucro_venda", F.expr("total_venda - custo_venda"))


def with_net_revenue(sales: DataFrame) -> DataFrame:
    """Add ``faturamento``, the gross amount less tax."""
    return sales.withColumn("faturamento", round_money("total_venda - imposto_pago"))


def price_sales(sales: DataFrame, rates: Rates = STANDARD_RATES) -> DataFrame:
    """Add all nine rate and amount columns, recomputing any that already exist."""
    return (
        sales.transform(with_gross_total)
        .transform(with_tax_rate, rates)
        .transform(with_tax_paid)
        .transform(with_fee_rate, rates)
        .transform(with_fee_paid)
        .transform(with_goods_cost)
        .transform(with_sale_cost)
        .transform(with_profit)
        .transform(with_net_revenue)
    )


def curate_sales(
    raw_sales: DataFrame, rates: Rates = STANDARD_RATES, date_format: str | None = None
) -> DataFrame:
    """Clean and price raw sales. All rows are kept, including duplicates, and extra columns pass through."""
    return (
        raw_sales.transform(cast_text_columns)
        .transform(null_non_finite)
        .transform(parse_dates_lenient, fmt=date_format)
        .transform(normalize_region)
        .transform(price_sales, rates)
    )


def prepare_dashboard_sales(
    raw_sales: DataFrame, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Curate raw sales and strip whitespace from their dimensions for the dashboard.

    Dimensions are stripped after the rates are applied, so a sale paid by ``' Pix'`` is reported under Pix but has
    no known fee.
    """
    # No rate depends on the region, and stripping it before title-casing keeps its filter expressions small.
    curated = curate_sales(strip_dimensions(raw_sales, ["regiao"]), rates)
    return strip_dimensions(
        curated, [name for name in REPORT_DIMENSIONS if name != "regiao"]
    )
