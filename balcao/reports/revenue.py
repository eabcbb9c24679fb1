"""KPIs, and revenue and profit by month, year, category, region and customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import month_end
from balcao.functions.formatting import format_amount, format_plain
from balcao.functions.money import money_sum, percent_change
from balcao.operators.calendar import fill_months
from balcao.reports.measures import profit_margin_pct, sales_count, sum_amounts

BASE_YEAR = 2023
CURRENT_YEAR = 2024


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Return sales count and gross revenue for each month with sales. Undated sales are grouped under a null month."""
    return sales.groupBy(month_end("data_venda").alias("month_end")).agg(
        sales_count(), *sum_amounts("gross_revenue")
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return gross revenue per month from the first dated sale to the last, filling months without sales with 0."""
    return fill_months(monthly_totals(sales).drop("sales_count"))


def overview_kpis(sales: DataFrame) -> DataFrame:
    """Return one row with sales count, gross revenue, profit and margin."""
    return sales.agg(sales_count(), *sum_amounts("gross_revenue", "profit")).withColumn(
        "margin_pct", profit_margin_pct()
    )


def profit_yoy(
    sales: DataFrame, base_year: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return one row with each year's profit and the percent change, which is 0 if the base year has no profit."""
    return _with_change_pct(
        sales.agg(*_sum_yearly_profits("year(data_venda)", base_year, year))
    )


def profit_yoy_breakdown(
    sales: DataFrame,
    dimensions: Sequence[str] = ("loja", "categoria", "produto"),
    base_year: int = BASE_YEAR,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compare year-over-year profit for each dimension value that has a sale in either year."""
    sales_with_year = sales.selectExpr(
        *dimensions, "year(data_venda) AS sale_year", "lucro_venda"
    )
    unpivoted = sales_with_year.unpivot(
        ["sale_year", "lucro_venda"], list(dimensions), "dimension", "item"
    )
    yearly_profits = unpivoted.groupBy("dimension", "item").agg(
        *_sum_yearly_profits("sale_year", base_year, year),
        F.expr(f"bool_or(sale_year IN {base_year, year}) AS sold"),
    )
    return _with_change_pct(yearly_profits.where("sold").drop("sold"))


def kpi_report(
    sales: DataFrame, base_year: int = BASE_YEAR, year: int = CURRENT_YEAR
) -> DataFrame:
    """Build the KPI card text in one pass: profit in thousands, its year-over-year change, margin and sales count."""
    kpis = sales.agg(
        sales_count(),
        *sum_amounts("gross_revenue", "profit"),
        *_sum_yearly_profits("year(data_venda)", base_year, year),
    )
    trend_arrow = F.expr("if(change_pct < 0, '▼ ', '▲ ')")
    return (
        _with_change_pct(kpis)
        .withColumn("margin_pct", profit_margin_pct())
        .select(
            format_plain("profit / 1000", prefix="R$ ", suffix="K").alias(
                "profit_text"
            ),
            F.concat(
                trend_arrow, format_plain("abs(change_pct)", suffix=f"% vs {base_year}")
            ).alias("change_text"),
            format_plain("margin_pct", prefix="▲ ", suffix="%").alias("margin_text"),
            format_amount("sales_count", decimals=0, prefix="").alias("count_text"),
        )
    )


def category_summary(sales: DataFrame) -> DataFrame:
    """Return sales count, gross revenue and profit per category."""
    return sales.groupBy(F.expr("categoria AS category")).agg(
        sales_count(), *sum_amounts("gross_revenue", "profit")
    )


def regional_summary(sales: DataFrame) -> DataFrame:
    """Return sales count, gross revenue and profit per region and state, for the regional map."""
    grouped = sales.groupBy(F.expr("regiao AS region"), F.expr("estado AS state"))
    return grouped.agg(sales_count(), *sum_amounts("gross_revenue", "profit"))


def customer_tickets(sales: DataFrame) -> DataFrame:
    """Return purchase count, revenue, average ticket and first and last purchase dates per non-null customer."""
    grouped = sales.where("cliente IS NOT NULL").groupBy(F.expr("cliente AS customer"))
    return grouped.agg(
        sales_count(),
        *sum_amounts("gross_revenue"),
        F.try_divide(money_sum("total_venda"), F.count("total_venda")).alias(
            "average_ticket"
        ),
        F.expr("date(min(data_venda)) AS first_date"),
        F.expr("date(max(data_venda)) AS last_date"),
    )


def _sum_yearly_profits(sale_year_sql: str, base_year: int, year: int) -> list[Column]:
    return [
        money_sum(f"if({sale_year_sql} = {base_year:d}, lucro_venda, NULL)").alias(
            "base_profit"
        ),
        money_sum(f"if({sale_year_sql} = {year:d}, lucro_venda, NULL)").alias(
            "current_profit"
        ),
    ]


def _with_change_pct(yearly_profits: DataFrame) -> DataFrame:
    return yearly_profits.withColumn(
        "change_pct", percent_change("base_profit", "current_profit")
    )
