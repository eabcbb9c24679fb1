"""Queries for the store app, based on monthly store revenue."""

from pyspark.sql import DataFrame, SparkSession

from balcao.operators import profiling
from balcao.plans.inputs import FLAGSHIP_STORE
from balcao.plans.shared_sql import percent_sql
from balcao.reports import takings
from balcao.sources.tables import read_table

_SHARE = f"""{percent_sql("revenue", "grand_total")} AS share_pct, format('{{:.1f}}%', share_pct) AS share_text,
    format('R$ {{:,}}.00', grand_total) AS grand_total_text"""


def store_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's menu position, revenue and share of the grand total."""
    return takings.store_share_report(read_table(spark, data_dir, "store_months"))


STORE_SHARE_REPORT_SQL = f"""
SELECT *, {_SHARE} FROM (
    SELECT lojas AS store, row_number() OVER (ORDER BY min(row_id)) AS menu_position,
        coalesce(sum(vendas), 0)::BIGINT AS revenue,
        (SELECT coalesce(sum(vendas), 0)::BIGINT FROM store_months) AS grand_total
    FROM store_months WHERE lojas IS NOT NULL GROUP BY lojas
)"""


def store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flagship store's share of total revenue in a single pass, without grouping."""
    return takings.store_share(
        read_table(spark, data_dir, "store_months"), FLAGSHIP_STORE
    )


STORE_SHARE_SQL = f"""
SELECT coalesce(sum(vendas) FILTER (lojas = 'Loja Orvalume'), 0)::BIGINT AS revenue,
    coalesce(sum(vendas), 0)::BIGINT AS grand_total, {_SHARE}
FROM store_months"""


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by store, excluding null store names."""
    return takings.revenue_by_store(read_table(spark, data_dir, "store_months"))


REVENUE_BY_STORE_SQL = """
SELECT lojas AS store, coalesce(sum(vendas), 0)::BIGINT AS revenue
FROM store_months WHERE lojas IS NOT NULL GROUP BY lojas"""


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct store names in order of first occurrence."""
    return takings.distinct_first_seen(
        read_table(spark, data_dir, "store_months"), "lojas"
    )


DISTINCT_FIRST_SEEN_SQL = """
SELECT lojas, row_number() OVER (ORDER BY min(row_id)) AS list_position FROM store_months GROUP BY lojas"""


def store_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue rows for the flagship store."""
    return takings.store_month_rows(
        read_table(spark, data_dir, "store_months"), FLAGSHIP_STORE
    )


STORE_MONTH_ROWS_SQL = "SELECT row_id, meses, vendas, lojas FROM store_months WHERE lojas = 'Loja Orvalume'"


def store_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month name across all stores for the chart."""
    return takings.store_sales_by_month(read_table(spark, data_dir, "store_months"))


STORE_SALES_BY_MONTH_SQL = """
SELECT meses AS month_name, row_number() OVER (ORDER BY min(row_id)) AS list_position, count(*) AS report_count,
    coalesce(sum(vendas), 0)::BIGINT AS revenue, min(vendas) AS min_amount, max(vendas) AS max_amount
FROM store_months GROUP BY meses"""


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max reported revenue, used to scale the chart axis."""
    return profiling.column_bounds(
        read_table(spark, data_dir, "store_months"), ["vendas"]
    )


COLUMN_BOUNDS_SQL = """
SELECT 'vendas' AS column_name, min(vendas) AS min_value, max(vendas) AS max_value FROM store_months"""
