"""Format reports for display: Portuguese headings and amounts as text, sorted by the underlying numeric values."""

from pyspark.sql import DataFrame

from balcao.functions.formatting import format_amount, format_percent
from balcao.operators.cleaning import select_columns
from balcao.operators.ordering import sort_by_measure

# Maps each report column to its dashboard heading.
HEADINGS = {
    "store": "Loja",
    "product": "Produto",
    "sales_count": "Vendas",
    "selected_rows": "Registros",
    "units": "Qtd",
    "gross_revenue": "Faturamento",
    "profit": "Lucro",
    "margin_pct": "Margem",
    "average_ticket": "Ticket Médio",
}


def store_profit_table(store_totals: DataFrame) -> DataFrame:
    """Format ``stores.store_totals`` for display, sorted by profit descending."""
    formatted = _format_whole_reais(sort_by_measure(store_totals, "profit", "store"))
    return _with_headings(
        formatted.withColumn("margin_pct", format_percent("margin_pct"))
    )


def product_summary_table(product_totals: DataFrame) -> DataFrame:
    """Format ``products.product_totals`` for display, sorted by gross revenue descending."""
    return _with_headings(
        _format_whole_reais(sort_by_measure(product_totals, "gross_revenue", "product"))
    )


def selection_cards(selection_metrics: DataFrame) -> DataFrame:
    """Format ``selections.selection_metrics`` as the data page's four cards."""
    formatted_columns = {
        "selected_rows": format_amount("selected_rows", decimals=0, prefix=""),
        "average_ticket": format_amount("average_ticket"),
    }
    return _with_headings(
        _format_whole_reais(selection_metrics).withColumns(formatted_columns)
    )


def _format_whole_reais(report: DataFrame) -> DataFrame:
    return report.withColumns(
        {name: format_amount(name, decimals=0) for name in ("gross_revenue", "profit")}
    )


def _with_headings(report: DataFrame) -> DataFrame:
    return select_columns(
        report, {name: HEADINGS[name] for name in report.columns if name in HEADINGS}
    )
