"""Shared aggregate expressions and standard measure names for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balcao.functions.money import money_sum, percent_of

AMOUNT_COLUMNS = {
    "gross_revenue": "total_venda",
    "net_revenue": "faturamento",
    "tax": "imposto_pago",
    "fees": "taxa_pagamento_pago",
    "cost": "custo_venda",
    "profit": "lucro_venda",
}


def sum_amounts(*names: str) -> list[Column]:
    """Return exact sums over sales for the given ``AMOUNT_COLUMNS`` keys."""
    return [money_sum(AMOUNT_COLUMNS[name]).alias(name) for name in names]


def roll_up_totals(*names: str) -> list[Column]:
    """Return exact sums of totals already aggregated at a finer grain."""
    return [money_sum(name).alias(name) for name in names]


def preaggregate_sales_measures() -> list[Column]:
    """Sum units, gross and profit, keeping the source column names so reports can re-aggregate the result as sales."""
    amount_sums = (
        money_sum(name).alias(name) for name in ("total_venda", "lucro_venda")
    )
    return [F.expr("sum(quantidade) AS quantidade"), *amount_sums]


def sales_count() -> Column:
    """Count sales, including those with null amounts."""
    return F.expr("count(*) AS sales_count")


def profit_margin_pct() -> Column:
    """Return total profit as a percentage of total gross. Sales with null profit count toward gross only."""
    return percent_of("profit", "gross_revenue")


def to_decimal_sql(column: str) -> str:
    """Return SQL that casts a total to decimal, for running sums over already aggregated rows."""
    return f"try_cast({column} AS DECIMAL(38, 2))"
