"""Queries for the product and store analysis pages, plus customer and payment breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from balcao.plans import inputs
from balcao.plans.overview import MONTHLY_REVENUE_SQL, REVENUE_BY_PRODUCT_SQL
from balcao.plans.shared_sql import (
    GROSS_SQL,
    MONTH_END_SQL,
    PROFIT_SQL,
    SALES_CTE,
    percent_change_sql,
    percent_sql,
    total,
)
from balcao.reports import payments, products, revenue, stores


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count, revenue and profit per category."""
    return revenue.category_summary(inputs.sales(spark, data_dir))


CATEGORY_SUMMARY_SQL = f"""{SALES_CTE}
SELECT categoria AS category, count(*) AS sales_count, {GROSS_SQL} AS gross_revenue, {PROFIT_SQL} AS profit
FROM sales GROUP BY ALL"""


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, profit and margin per product."""
    return products.product_margins(inputs.sales(spark, data_dir))


PRODUCT_MARGINS_SQL = f"""{SALES_CTE}
SELECT produto AS product, {GROSS_SQL} AS gross_revenue, {PROFIT_SQL} AS profit,
    {percent_sql("profit", "gross_revenue")} AS margin_pct
FROM sales GROUP BY produto"""


def product_ticket_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles of the sale amount per product."""
    return products.product_ticket_quartiles(inputs.sales(spark, data_dir))


PRODUCT_TICKET_QUARTILES_SQL = f"""{SALES_CTE}
SELECT produto AS product, count(total_venda) AS value_count, min(total_venda) AS min_value,
    quantile_cont(total_venda, 0.25) AS p25, quantile_cont(total_venda, 0.5) AS p50,
    quantile_cont(total_venda, 0.75) AS p75, max(total_venda) AS max_value
FROM sales GROUP BY ALL"""


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with each product's share and the cumulative share (Pareto analysis)."""
    return products.product_revenue_concentration(inputs.sales(spark, data_dir))


PRODUCT_REVENUE_CONCENTRATION_SQL = f"""
SELECT product, row_number() OVER ranking AS list_position, gross_revenue,
    {percent_sql("gross_revenue", total("gross_revenue", "OVER ()"))} AS share_pct,
    {percent_sql(total("gross_revenue", "OVER ranking"), total("gross_revenue", "OVER ()"))} AS cumulative_pct
FROM ({REVENUE_BY_PRODUCT_SQL}) WINDOW ranking AS (ORDER BY gross_revenue DESC, product NULLS LAST)"""


def top_products_per_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight products by revenue for each store and month."""
    return products.top_products_per_store_month(inputs.sales(spark, data_dir))


TOP_PRODUCTS_PER_STORE_MONTH_SQL = f"""{SALES_CTE}, sold AS (
    SELECT loja AS store, {MONTH_END_SQL} AS month_end, produto AS product, {GROSS_SQL} AS gross_revenue
    FROM sales WHERE data_venda IS NOT NULL GROUP BY ALL
)
SELECT store, month_end, (row_number() OVER ranking)::INT AS list_position, product, gross_revenue FROM sold
WINDOW ranking AS (PARTITION BY store, month_end ORDER BY gross_revenue DESC, product NULLS LAST)
QUALIFY list_position <= 8"""


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count, revenue and profit per region and state."""
    return revenue.regional_summary(inputs.sales(spark, data_dir))


REGIONAL_SUMMARY_SQL = f"""{SALES_CTE}
SELECT regiao AS region, estado AS state, count(*) AS sales_count, {GROSS_SQL} AS gross_revenue, {PROFIT_SQL} AS profit
FROM sales GROUP BY ALL"""


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by profit, overall and within each region."""
    return stores.store_ranking(inputs.sales(spark, data_dir))


STORE_RANKING_SQL = f"""{SALES_CTE}, regional AS (
    SELECT regiao AS region, loja AS store, {PROFIT_SQL} AS profit,
        rank() OVER (PARTITION BY regiao ORDER BY profit DESC) AS region_rank
    FROM sales GROUP BY regiao, loja
), overall AS (
    SELECT loja, {PROFIT_SQL} AS store_profit, rank() OVER (ORDER BY store_profit DESC) AS overall_rank
    FROM sales GROUP BY loja
)
SELECT * EXCLUDE (loja) FROM regional JOIN overall ON store IS NOT DISTINCT FROM loja"""


def store_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per store, with month-over-month change, YTD total and share of the month."""
    return stores.store_monthly_trend(inputs.sales(spark, data_dir))


STORE_MONTHLY_TREND_SQL = f"""{SALES_CTE}, spine AS (
    SELECT store, month_end, gross_revenue AS all_stores
    FROM (SELECT DISTINCT loja AS store FROM sales WHERE data_venda IS NOT NULL), ({MONTHLY_REVENUE_SQL})
), series AS (
    SELECT store, month_end, all_stores, {GROSS_SQL} AS gross_revenue
    FROM spine LEFT JOIN sales ON store IS NOT DISTINCT FROM loja AND month_end = {MONTH_END_SQL} GROUP BY ALL
)
SELECT store, month_end, gross_revenue,
    {percent_change_sql("lag(gross_revenue) OVER (PARTITION BY store ORDER BY month_end)", "gross_revenue")} AS change_pct,
    {total("gross_revenue", "OVER (PARTITION BY store, year(month_end) ORDER BY month_end)")} AS year_to_date,
    {percent_sql("gross_revenue", "all_stores")} AS share_pct
FROM series"""


def profit_yoy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year profit change by store, category and product."""
    return revenue.profit_yoy_breakdown(inputs.sales(spark, data_dir))


PROFIT_YOY_BREAKDOWN_SQL = SALES_CTE + " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {dimension} AS item,
        {total("lucro_venda", "FILTER (year(data_venda) = 2023)")} AS base_profit,
        {total("lucro_venda", "FILTER (year(data_venda) = 2024)")} AS current_profit,
        {percent_change_sql("base_profit", "current_profit")} AS change_pct
    FROM sales WHERE year(data_venda) IN (2023, 2024) GROUP BY {dimension}"""
    for dimension in ("loja", "categoria", "produto")
)


def customer_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count, revenue, average ticket and first and last purchase dates per customer."""
    return revenue.customer_tickets(inputs.sales(spark, data_dir))


CUSTOMER_TICKETS_SQL = f"""{SALES_CTE}
SELECT cliente AS customer, count(*) AS sales_count, {GROSS_SQL} AS gross_revenue,
    gross_revenue / nullif(count(total_venda), 0) AS average_ticket,
    min(data_venda)::DATE AS first_date, max(data_venda)::DATE AS last_date
FROM sales WHERE cliente IS NOT NULL GROUP BY cliente"""


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of the monthly sales count and revenue."""
    return payments.payment_mix_by_month(inputs.sales(spark, data_dir))


PAYMENT_MIX_BY_MONTH_SQL = f"""{SALES_CTE}, mix AS (
    SELECT {MONTH_END_SQL} AS month_end, forma_pagamento AS payment_method, count(*) AS sales_count,
        {GROSS_SQL} AS gross_revenue
    FROM sales WHERE data_venda IS NOT NULL GROUP BY ALL
)
SELECT *, {percent_sql("sales_count", "sum(sales_count) OVER monthly")} AS count_share_pct,
    {percent_sql("gross_revenue", total("gross_revenue", "OVER monthly"))} AS revenue_share_pct
FROM mix WINDOW monthly AS (PARTITION BY month_end)"""
