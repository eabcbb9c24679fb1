"""Queries for the dashboard's overview page and its individual panels."""

from pyspark.sql import DataFrame, SparkSession

from balcao.jobs.dashboard import refresh_overview
from balcao.operators.cleaning import parse_dates_lenient
from balcao.operators.enrichment import prepare_dashboard_sales
from balcao.operators.filters import Selection, date_pushdown_predicate
from balcao.plans import inputs
from balcao.plans.shared_sql import (
    COST_SQL,
    GROSS_SQL,
    MONTH_END_SQL,
    PROFIT_SQL,
    SALES_CTE,
    percent_change_sql,
    percent_sql,
    total,
)
from balcao.reports import display, payments, products, revenue, stores
from balcao.sources.folders import scratch_path
from balcao.sources.tables import table_path


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross revenue by calendar month, filling months without sales with zero."""
    return revenue.monthly_revenue(inputs.sales(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""{SALES_CTE}, months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(data_venda)), max(data_venda), INTERVAL 1 MONTH)))
        AS month_end FROM sales
)
SELECT month_end, {GROSS_SQL} AS gross_revenue FROM months LEFT JOIN sales ON month_end = {MONTH_END_SQL} GROUP BY month_end"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count, gross revenue, total profit and overall margin."""
    return revenue.overview_kpis(inputs.sales(spark, data_dir))


OVERVIEW_KPIS_SQL = f"""{SALES_CTE}
SELECT count(*) AS sales_count, {GROSS_SQL} AS gross_revenue, {PROFIT_SQL} AS profit,
    {percent_sql("profit", "gross_revenue")} AS margin_pct
FROM sales"""


def profit_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in profit from 2023 to 2024."""
    return revenue.profit_yoy(inputs.sales(spark, data_dir))


PROFIT_YOY_SQL = f"""{SALES_CTE}
SELECT {total("lucro_venda", "FILTER (year(data_venda) = 2023)")} AS base_profit,
    {total("lucro_venda", "FILTER (year(data_venda) = 2024)")} AS current_profit,
    {percent_change_sql("base_profit", "current_profit")} AS change_pct
FROM sales"""


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the overview page's three KPI cards."""
    return revenue.kpi_report(inputs.sales(spark, data_dir))


KPI_CARDS_SQL = f"""
SELECT format('R$ {{:.0f}}K', profit / 1000) AS profit_text,
    format('{{}} {{:.0f}}% vs 2023', if(change_pct < 0, '▼', '▲'), abs(change_pct)) AS change_text,
    format('▲ {{:.0f}}%', margin_pct) AS margin_text, format('{{:,}}', sales_count) AS count_text
FROM ({OVERVIEW_KPIS_SQL}) POSITIONAL JOIN ({PROFIT_YOY_SQL})"""


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by gross revenue for the bar chart."""
    return products.revenue_by_product(inputs.sales(spark, data_dir))


REVENUE_BY_PRODUCT_SQL = f"""{SALES_CTE}
SELECT produto AS product, {GROSS_SQL} AS gross_revenue, rank() OVER (ORDER BY gross_revenue DESC) AS revenue_rank
FROM sales GROUP BY produto"""


def top_products_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight products by gross revenue."""
    return products.top_products_gross(inputs.sales(spark, data_dir))


TOP_PRODUCTS_GROSS_SQL = f"""
SELECT row_number() OVER (ORDER BY gross_revenue DESC, product NULLS LAST)::INT AS list_position, product,
    gross_revenue, format('R$ {{:,.0f}}', gross_revenue) AS revenue_text
FROM ({REVENUE_BY_PRODUCT_SQL}) QUALIFY list_position <= 8"""


def payment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross revenue by payment method, with each method's share of the total."""
    return payments.payment_revenue_share(inputs.sales(spark, data_dir))


PAYMENT_REVENUE_SHARE_SQL = f"""{SALES_CTE}
SELECT forma_pagamento AS payment_method, {GROSS_SQL} AS gross_revenue,
    {percent_sql("gross_revenue", f"(SELECT {GROSS_SQL} FROM sales)")} AS share_pct
FROM sales GROUP BY forma_pagamento"""


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and profit by product for the focus category, starting at the focus date."""
    raw_df = inputs.load_raw_sales(spark, data_dir)
    start = inputs.FOCUS_START
    category = inputs.FOCUS_CATEGORY
    filtered_df = prepare_dashboard_sales(
        raw_df.where(
            Selection(category).may_match_raw() & date_pushdown_predicate(start)
        )
    )
    # The scan for the max sale date can skip earlier rows: a max date before the start gives an empty result anyway.
    return products.product_summary(
        filtered_df,
        start,
        category,
        parse_dates_lenient(raw_df.where(date_pushdown_predicate(start))),
    )


PRODUCT_SUMMARY_SQL = f"""{SALES_CTE}
SELECT produto AS product, coalesce(sum(quantidade), 0)::BIGINT AS units, {GROSS_SQL} AS gross_revenue, {PROFIT_SQL} AS profit,
    rank() OVER (ORDER BY gross_revenue DESC) AS revenue_rank
FROM sales
WHERE categoria = 'Eletrônicos' AND data_venda BETWEEN '2024-01-01' AND (SELECT max(data_venda)::DATE FROM sales)
GROUP BY produto"""


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by profit, with their sales count, revenue, cost and margin."""
    return stores.store_scorecard(inputs.sales(spark, data_dir))


STORE_SCORECARD_SQL = f"""{SALES_CTE}
SELECT loja AS store, count(total_venda) AS sales_count, {GROSS_SQL} AS gross_revenue, {COST_SQL} AS cost, {PROFIT_SQL} AS profit,
    {percent_sql("profit", "gross_revenue")} AS margin_pct, rank() OVER (ORDER BY profit DESC) AS profit_rank
FROM sales GROUP BY loja"""


def store_profit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the store table for display: sorted by profit, with Portuguese headers and amounts as strings."""
    return display.store_profit_table(
        stores.store_totals(inputs.sales(spark, data_dir))
    )


STORE_PROFIT_TABLE_SQL = f"""
SELECT store AS "Loja", sales_count AS "Vendas", format('R$ {{:,.0f}}', gross_revenue) AS "Faturamento",
    format('R$ {{:,.0f}}', profit) AS "Lucro", format('{{:.1f}}%', margin_pct) AS "Margem"
FROM ({STORE_SCORECARD_SQL})"""


def product_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the product table for display, using the page's default filters."""
    return display.product_summary_table(
        products.default_period_totals(inputs.sales(spark, data_dir))
    )


PRODUCT_SUMMARY_TABLE_SQL = f"""{SALES_CTE}
SELECT produto AS "Produto", coalesce(sum(quantidade), 0)::BIGINT AS "Qtd",
    format('R$ {{:,.0f}}', {GROSS_SQL}) AS "Faturamento", format('R$ {{:,.0f}}', {PROFIT_SQL}) AS "Lucro"
FROM sales WHERE data_venda <= (SELECT max(data_venda)::DATE FROM sales) GROUP BY produto"""


def overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and publish every panel of the overview page in one run."""
    source_path = table_path(data_dir, "raw_sales")
    output_path = scratch_path(spark, "overview")
    return refresh_overview(
        spark, source_path, output_path, inputs.FOCUS_START, inputs.FOCUS_CATEGORY
    )


OVERVIEW_PAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, {item_expr}::VARCHAR AS item, unnest({metrics.split(", ")}) AS metric,
        unnest([{metrics}]::DOUBLE[]) AS metric_value FROM ({panel_sql})"""
    for panel, panel_sql, item_expr, metrics in (
        ("monthly_revenue", MONTHLY_REVENUE_SQL, "month_end", "gross_revenue"),
        ("overview_kpis", OVERVIEW_KPIS_SQL, "NULL", "sales_count, profit, margin_pct"),
        ("profit_yoy", PROFIT_YOY_SQL, "NULL", "change_pct"),
        ("top_products_gross", TOP_PRODUCTS_GROSS_SQL, "product", "gross_revenue"),
        ("revenue_by_product", REVENUE_BY_PRODUCT_SQL, "product", "gross_revenue"),
        (
            "payment_revenue_share",
            PAYMENT_REVENUE_SHARE_SQL,
            "payment_method",
            "gross_revenue, share_pct",
        ),
        (
            "product_summary",
            PRODUCT_SUMMARY_SQL,
            "product",
            "units, gross_revenue, profit",
        ),
        (
            "store_scorecard",
            STORE_SCORECARD_SQL,
            "store",
            "sales_count, gross_revenue, profit, margin_pct",
        ),
    )
)
