"""Queries for the raw-to-curated sales ETL, the dashboard's load of its CSV output, and its summary reports."""

from pyspark.sql import DataFrame, SparkSession

from balcao.jobs.etl import run_sales_etl
from balcao.plans import inputs
from balcao.plans.shared_sql import (
    PROFIT_SQL,
    SALES_CTE,
    format_brl_sql,
    percent_sql,
    csv_round_trip_sql,
    strip_dimensions_sql,
    total,
)
from balcao.reports import payments, products, stores
from balcao.sources.csv_files import read_curated_sales
from balcao.sources.folders import scratch_path
from balcao.sources.tables import table_path


def curate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates, normalize regions and derive tax, fee, cost, profit and net revenue, without writing output."""
    return inputs.load_curated_sales(spark, data_dir)


CURATE_SALES_SQL = f"{SALES_CTE} FROM curated"


def sales_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all sales, export them as CSV and verify that no rows were lost."""
    return run_sales_etl(
        spark, table_path(data_dir, "raw_sales"), scratch_path(spark, "curated")
    )


SALES_ETL_SQL = f"{SALES_CTE} SELECT * EXCLUDE (received_at) FROM curated"


def dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL and read its CSV output back with the dashboard's reader."""
    output_path = scratch_path(spark, "curated")
    run_sales_etl(spark, table_path(data_dir, "raw_sales"), output_path)
    return read_curated_sales(spark, output_path)


DASHBOARD_LOAD_SQL = strip_dimensions_sql(
    f"({csv_round_trip_sql(f'({SALES_ETL_SQL})')})"
)


def profit_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit by raw store name, rank it and format it as BRL."""
    return stores.profit_by_store(inputs.load_curated_sales(spark, data_dir))


PROFIT_BY_STORE_SQL = f"""{SALES_CTE}
SELECT loja AS store, {PROFIT_SQL} AS profit, rank() OVER (ORDER BY profit DESC) AS profit_rank,
    {format_brl_sql("profit")} AS profit_text
FROM curated WHERE loja IS NOT NULL GROUP BY loja"""


def payment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by raw payment method, with each method's share and rank."""
    return payments.payment_usage(inputs.load_raw_sales(spark, data_dir))


PAYMENT_USAGE_SQL = f"""
SELECT forma_pagamento AS payment_method, count(*) AS sales_count,
    {percent_sql("sales_count", "sum(sales_count) OVER ()")} AS share_pct,
    rank() OVER (ORDER BY sales_count DESC) AS usage_rank
FROM raw_sales WHERE forma_pagamento IS NOT NULL GROUP BY forma_pagamento"""


def top_products_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight products by revenue net of tax, grouped by raw product name."""
    return products.top_products_net(inputs.load_curated_sales(spark, data_dir))


TOP_PRODUCTS_NET_SQL = f"""{SALES_CTE}
SELECT row_number() OVER (ORDER BY net_revenue DESC, product)::INT AS list_position, *,
    {format_brl_sql("net_revenue")} AS revenue_text
FROM (SELECT produto AS product, {total("faturamento")} AS net_revenue FROM curated GROUP BY produto)
WHERE product IS NOT NULL QUALIFY list_position <= 8"""
