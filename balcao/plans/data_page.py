"""Queries for the dashboard's data page, saved filters and single-filter dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.jobs.dashboard import publish_data_page, refresh_filter_cube
from balcao.jobs.etl import run_selection_export
from balcao.jobs.monthly_table import publish_monthly_table
from balcao.operators import filters
from balcao.operators.enrichment import prepare_dashboard_sales
from balcao.plans import inputs
from balcao.plans.shared_sql import (
    COST_SQL,
    GROSS_SQL,
    FLAGSHIP_SELECTION_PREDICATE,
    PROFIT_SQL,
    SALES_CTE,
    csv_round_trip_sql,
)
from balcao.reports import display, saved_filters, selections
from balcao.reports.revenue import CURRENT_YEAR
from balcao.sources.folders import scratch_path
from balcao.sources.tables import read_table, table_path


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct categories, stores and regions used as filter options."""
    return selections.distinct_values(inputs.sales(spark, data_dir))


FILTER_OPTIONS_SQL = SALES_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name} AS option_value,
        row_number() OVER (ORDER BY {name} NULLS LAST)::INT AS list_position FROM sales GROUP BY {name}"""
    for name in ("categoria", "loja", "regiao")
)


def sale_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max dates for the date pickers and the number of sales in that default range."""
    return selections.sale_date_bounds(inputs.sales(spark, data_dir))


SALE_DATE_BOUNDS_SQL = f"""{SALES_CTE}
SELECT min(data_venda)::DATE AS first_date, max(data_venda)::DATE AS last_date, count(*) AS row_count,
    count(data_venda) AS dated_rows,
    count(*) FILTER (data_venda <= (SELECT max(data_venda)::DATE FROM sales)) AS default_period_rows
FROM sales"""


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the dashboard sales to the current reporting year."""
    year_predicate = filters.date_pushdown_predicate(
        date(CURRENT_YEAR, 1, 1), date(CURRENT_YEAR, 12, 31)
    )
    return filters.filter_year(
        inputs.sales(spark, data_dir, year_predicate), CURRENT_YEAR
    )


FILTER_YEAR_SQL = f"{SALES_CTE} FROM sales WHERE year(data_venda) = 2024"


def selection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, revenue, profit and average ticket for the flagship selection."""
    raw_df = inputs.load_raw_sales(spark, data_dir)
    selection = inputs.FLAGSHIP_SELECTION
    return selections.selection_metrics(
        prepare_dashboard_sales(raw_df.where(selection.may_match_raw())),
        selection,
        out_of=raw_df,
    )


SELECTION_METRICS_SQL = f"""{SALES_CTE}
SELECT count(*) AS selected_rows, (SELECT count(*) FROM raw_sales) AS total_rows, {GROSS_SQL} AS gross_revenue,
    {PROFIT_SQL} AS profit, gross_revenue / nullif(count(total_venda), 0) AS average_ticket
FROM sales WHERE {FLAGSHIP_SELECTION_PREDICATE}"""


def selection_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the data page's four KPI cards for the flagship selection."""
    return display.selection_cards(selection_metrics(spark, data_dir))


SELECTION_CARDS_SQL = f"""
SELECT format('{{:,}}', selected_rows) AS "Registros", format('R$ {{:,.0f}}', gross_revenue) AS "Faturamento",
    format('R$ {{:,.0f}}', profit) AS "Lucro", format('R$ {{:,.2f}}', average_ticket) AS "Ticket Médio"
FROM ({SELECTION_METRICS_SQL})"""


def filtered_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue, cost and profit for the focus category."""
    selection = filters.Selection(category=inputs.FOCUS_CATEGORY)
    return selections.filtered_totals(
        inputs.sales(spark, data_dir, selection.may_match_raw()), selection
    )


FILTERED_TOTALS_SQL = f"""{SALES_CTE}
SELECT {GROSS_SQL} AS gross_revenue, {COST_SQL} AS cost, {PROFIT_SQL} AS profit FROM sales WHERE categoria = 'Eletrônicos'"""


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail table for all sales, with dd/MM/yyyy dates and amounts formatted as currency."""
    return selections.detail_report(inputs.sales(spark, data_dir))


DETAIL_REPORT_SQL = f"""{SALES_CTE}
SELECT row_id, strftime(data_venda, '%d/%m/%Y') AS data_venda, cliente, loja, produto, categoria, quantidade,
    format('R$ {{:,.2f}}', preco_unitario) AS preco_unitario, format('R$ {{:,.2f}}', total_venda) AS total_venda,
    format('R$ {{:,.2f}}', custo_venda) AS custo_venda, format('R$ {{:,.2f}}', lucro_venda) AS lucro_venda,
    forma_pagamento, cidade, estado, regiao
FROM sales"""


def selection_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flagship selection as CSV."""
    source_path = table_path(data_dir, "raw_sales")
    output_path = scratch_path(spark, "selection")
    return run_selection_export(
        spark, source_path, output_path, inputs.FLAGSHIP_SELECTION
    )


SELECTION_EXPORT_SQL = f"""{SALES_CTE},
    chosen AS (SELECT * EXCLUDE (row_id, received_at) FROM sales WHERE {FLAGSHIP_SELECTION_PREDICATE})
{csv_round_trip_sql("chosen")}"""


def data_page_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated sales partitioned by month, then publish the flagship selection's data page from that table."""
    monthly_table_path = scratch_path(spark, "by-month")
    publish_monthly_table(spark, table_path(data_dir, "raw_sales"), monthly_table_path)
    return publish_data_page(
        spark,
        monthly_table_path,
        scratch_path(spark, "data-page"),
        inputs.FLAGSHIP_SELECTION,
    )


DATA_PAGE_PUBLISH_SQL = f"""
FROM ({DETAIL_REPORT_SQL}) SEMI JOIN ({SALES_CTE} FROM sales WHERE {FLAGSHIP_SELECTION_PREDICATE}) USING (row_id)"""


def region_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, cost and profit for the focus region: overall, by month and by category."""
    return selections.one_filter_dashboard(
        inputs.sales(spark, data_dir), region=inputs.FOCUS_REGION
    )


REGION_DASHBOARD_SQL = SALES_CTE + " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, {item_expr} AS item, {GROSS_SQL} AS gross_revenue, {COST_SQL} AS cost, {PROFIT_SQL} AS profit
    FROM sales WHERE lower(regiao) = 'sudeste' {grouping_clause}"""
    for panel, item_expr, grouping_clause in (
        ("total", "NULL::VARCHAR", ""),
        (
            "month",
            "strftime(data_venda, '%Y-%m')",
            "AND data_venda IS NOT NULL GROUP BY item",
        ),
        ("category", "categoria", "GROUP BY item"),
    )
)

_SALE_MATCHES_FILTER = """(coalesce(f.categoria, 'Todas') = 'Todas' OR f.categoria = s.categoria)
    AND (coalesce(f.loja, 'Todas') = 'Todas' OR f.loja = s.loja)
    AND (coalesce(f.regiao, 'Todas') = 'Todas' OR f.regiao = s.regiao)
    AND (data_ini IS NULL OR data_fim IS NULL OR data_venda BETWEEN data_ini AND data_fim)"""


def saved_filter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, revenue, profit and average ticket for each saved filter."""
    saved_filters_df = read_table(spark, data_dir, "saved_filters")
    return saved_filters.saved_filter_metrics(
        inputs.sales(spark, data_dir), saved_filters_df
    )


SAVED_FILTER_METRICS_SQL = f"""{SALES_CTE}
SELECT filter_id, count(row_id) AS selected_rows, {GROSS_SQL} AS gross_revenue, {PROFIT_SQL} AS profit,
    gross_revenue / nullif(count(total_venda), 0) AS average_ticket
FROM saved_filters f LEFT JOIN sales s ON {_SALE_MATCHES_FILTER} GROUP BY filter_id"""


def saved_filter_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight products by gross revenue for each saved filter."""
    saved_filters_df = read_table(spark, data_dir, "saved_filters")
    return saved_filters.saved_filter_top_products(
        inputs.sales(spark, data_dir), saved_filters_df
    )


SAVED_FILTER_TOP_PRODUCTS_SQL = f"""{SALES_CTE}, sold AS (
    SELECT filter_id, produto AS product, coalesce(sum(quantidade), 0)::BIGINT AS units, {GROSS_SQL} AS gross_revenue
    FROM saved_filters f JOIN sales s ON {_SALE_MATCHES_FILTER} GROUP BY ALL
)
SELECT filter_id,
    row_number() OVER (PARTITION BY filter_id ORDER BY gross_revenue DESC, product NULLS LAST)::INT AS list_position,
    product, units, gross_revenue
FROM sold QUALIFY list_position <= 8"""


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cube of sales metrics by category, store, region and month, including subtotals."""
    return refresh_filter_cube(
        spark, table_path(data_dir, "raw_sales"), scratch_path(spark, "cube")
    )


FILTER_CUBE_SQL = f"""{SALES_CTE}
SELECT grouping(categoria, loja, regiao, sale_month)::INT AS all_mask, categoria AS category, loja AS store,
    regiao AS region, sale_month, count(*) AS sales_count, {GROSS_SQL} AS gross_revenue, {PROFIT_SQL} AS profit
FROM (SELECT *, date_trunc('month', data_venda)::DATE AS sale_month FROM sales)
GROUP BY CUBE (categoria, loja, regiao, sale_month) HAVING sales_count > 0"""
