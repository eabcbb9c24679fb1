"""Streaming plans: each runs a stream over the table's currently available files and reads back its output."""

from pyspark.sql import DataFrame, SparkSession

from balcao.plans.overview import MONTHLY_REVENUE_SQL, STORE_SCORECARD_SQL
from balcao.plans.shared_sql import (
    GROSS_SQL,
    LATEST_REVISIONS_SQL,
    MONTH_END_SQL,
    SALE_FIELDS,
    CLASSIFIED_REQUESTS_CTE,
    CSV_RECORDS_CTE,
    SALES_CTE,
    curate_sales_sql,
    nullify_non_finite_sql,
    total,
)
from balcao.sources.folders import scratch_path
from balcao.sources.tables import table_path
from balcao.streaming import sales
from balcao.streaming.base import StreamJob
from balcao.streaming.beach import BeachRequestStream
from balcao.streaming.csv_ingest import CsvIngestStream, DatedDeliveryStream
from balcao.streaming.revisions import RevisionStream


def _run_stream_to_completion(
    stream: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    table: str,
    **options: str,
) -> DataFrame:
    job = stream(
        spark, table_path(data_dir, table), scratch_path(spark, "stream"), **options
    )
    job.run()
    return job.result()


def stream_sales_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate incoming sales and append them to the curated table exactly once."""
    return _run_stream_to_completion(
        sales.SalesEtlStream, spark, data_dir, "raw_sales"
    ).selectExpr(
        "row_id",
        "data_venda AS sale_date",
        "regiao AS region",
        "total_venda AS gross",
        "imposto_pago AS tax",
        "taxa_pagamento_pago AS fee",
        "custo_venda AS cost",
        "lucro_venda AS profit",
    )


STREAM_SALES_ETL_SQL = f"""{SALES_CTE}
SELECT row_id, data_venda AS sale_date, regiao AS region, total_venda AS gross, imposto_pago AS tax,
    taxa_pagamento_pago AS fee, custo_venda AS cost, lucro_venda AS profit
FROM curated"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV files and maintain a per-file ingestion log."""
    return _run_stream_to_completion(
        CsvIngestStream, spark, data_dir, "sales_csv_lines"
    )


STREAM_CSV_INGEST_SQL = f"""{CSV_RECORDS_CTE}
SELECT file_id, bool_or(line_no = 0) AS has_header, count(*) - count(DISTINCT line_no) AS repeated_lines,
    count(DISTINCT line_no) FILTER (line_no > 0 AND csv_line = '') AS empty_lines,
    (SELECT count(*) FROM accepted WHERE file_id = delivered.file_id) AS accepted_rows,
    (SELECT count(reason) FROM records WHERE file_id = delivered.file_id) AS rejected_rows
FROM sales_csv_lines delivered GROUP BY file_id"""


def stream_dated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate whole CSV files as they arrive, parsing each file's dates with the format its sender specifies."""
    return _run_stream_to_completion(
        DatedDeliveryStream, spark, data_dir, "sales_csv_files"
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly revenue series, updating past months for late-arriving sales."""
    return _run_stream_to_completion(
        sales.MonthlyRevenueStream, spark, data_dir, "raw_sales"
    )


STREAM_MONTHLY_REVENUE_SQL = f"""{SALES_CTE}
SELECT month_end, count(row_id) AS sales_count, gross_revenue
FROM ({MONTHLY_REVENUE_SQL}) LEFT JOIN sales ON month_end = {MONTH_END_SQL} GROUP BY ALL"""


def stream_store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each store's revenue, profit and margin."""
    return _run_stream_to_completion(
        sales.StoreScorecardStream, spark, data_dir, "raw_sales"
    )


STREAM_STORE_SCORECARD_SQL = (
    f"SELECT * EXCLUDE (cost, profit_rank) FROM ({STORE_SCORECARD_SQL})"
)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top eight products by gross revenue in each category."""
    return _run_stream_to_completion(
        sales.TopProductsStream, spark, data_dir, "raw_sales"
    )


STREAM_TOP_PRODUCTS_SQL = f"""{SALES_CTE}
SELECT category, (row_number() OVER ranking)::INT AS list_position, product, gross_revenue
FROM (SELECT categoria AS category, produto AS product, {GROSS_SQL} AS gross_revenue FROM sales GROUP BY ALL)
WINDOW ranking AS (PARTITION BY category ORDER BY gross_revenue DESC, product NULLS LAST) QUALIFY list_position <= 8"""


def stream_duplicate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incoming sales that duplicate any earlier sale."""
    return _run_stream_to_completion(
        sales.DuplicateMonitorStream, spark, data_dir, "raw_sales"
    ).drop("digest")


STREAM_DUPLICATE_MONITOR_SQL = f"""
SELECT min(row_id) AS first_row_id, count(*) AS occurrences, min(received_at) AS first_received,
    max(received_at) AS last_received
FROM ({nullify_non_finite_sql("raw_sales")}) GROUP BY {SALE_FIELDS} HAVING occurrences > 1"""


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per store, tracking sales that arrive after the daily close separately for adjustment."""
    return _run_stream_to_completion(
        sales.DailyCloseStream, spark, data_dir, "raw_sales"
    )


STREAM_DAILY_CLOSE_SQL = f"""{SALES_CTE}
SELECT data_venda::DATE AS sale_day, loja AS store,
    count(*) FILTER (NOT late) AS on_time_rows, {total("total_venda", "FILTER (NOT late)")} AS on_time_gross,
    count(*) FILTER (late) AS late_rows, {total("total_venda", "FILTER (late)")} AS late_gross
FROM (SELECT *, received_at::DATE - data_venda::DATE > 7 AS late FROM sales WHERE data_venda IS NOT NULL)
GROUP BY ALL"""


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each revised sale, handling duplicate and out-of-order revisions."""
    return _run_stream_to_completion(
        RevisionStream, spark, data_dir, "sale_revisions"
    ).selectExpr(
        "row_id",
        "revision_id",
        "revised_at",
        "cancelled",
        "loja",
        "data_venda AS sale_date",
        "total_venda AS gross",
    )


STREAM_REVISION_UPSERT_SQL = f"""WITH latest AS ({LATEST_REVISIONS_SQL})
SELECT row_id, revision_id, revised_at, cancelled, if(cancelled, NULL, loja) AS loja,
    if(cancelled, NULL, data_venda) AS sale_date, if(cancelled, NULL, total_venda) AS gross
FROM ({curate_sales_sql("latest")})"""


def stream_beach_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming weather readings and maintain a daily count of predicted beach visits."""
    observations_path = table_path(data_dir, "beach_observations")
    return _run_stream_to_completion(
        BeachRequestStream,
        spark,
        data_dir,
        "beach_requests",
        observations=observations_path,
    )


STREAM_BEACH_REQUESTS_SQL = f"""{CLASSIFIED_REQUESTS_CTE}
SELECT requested_at::DATE AS request_day, count(*) AS request_count, count(*) FILTER (prediction = 1) AS beach_count,
    count(prediction) - beach_count AS home_count, count(*) - count(prediction) AS unscored_count
FROM classified GROUP BY request_day"""
