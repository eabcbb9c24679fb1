"""Plans that update stored sales incrementally, without rerunning the full ETL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from balcao.jobs.dashboard import refresh_overview
from balcao.jobs.dashboard_input import CURATED_CSV, REVISED
from balcao.jobs.etl import run_sales_etl
from balcao.jobs.incremental import IncrementalLoader, plan_loads
from balcao.jobs.monthly_table import (
    compute_control_totals,
    publish_monthly_table,
    read_monthly_table,
    rebuild_month,
)
from balcao.jobs.revision_merge import run_revision_merge
from balcao.operators import revisions
from balcao.plans import inputs
from balcao.plans.etl import DASHBOARD_LOAD_SQL
from balcao.plans.overview import OVERVIEW_PAGE_SQL
from balcao.plans.shared_sql import (
    GROSS_SQL,
    LATEST_REVISIONS_SQL,
    MONTH_END_SQL,
    PROFIT_SQL,
    SALE_FIELDS,
    SALES_CTE,
    curate_sales_sql,
    strip_dimensions_sql,
    total,
)
from balcao.sources.folders import scratch_path, run_concurrently
from balcao.sources.tables import read_table, table_path

REBUILT_MONTH = "2024-11"
LOAD_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 7, 1))


def monthly_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish curated sales partitioned by month, rebuild one month, and compute the stored table's control totals."""
    source_path = table_path(data_dir, "raw_sales")
    output_path = scratch_path(spark, "by-month")
    publish_monthly_table(spark, source_path, output_path)
    rebuild_month(spark, source_path, output_path, REBUILT_MONTH)
    return compute_control_totals(read_monthly_table(spark, output_path))


MONTHLY_TABLE_PUBLISH_SQL = f"""{SALES_CTE}
SELECT coalesce(strftime(data_venda, '%Y-%m'), 'undated') AS sale_month, count(*) AS row_count,
    min(row_id) AS min_row_id, max(row_id) AS max_row_id, {GROSS_SQL} AS gross_revenue, {PROFIT_SQL} AS profit
FROM curated GROUP BY ALL"""


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales in three arrival-time windows, across two runs that both request the second window."""
    loader = IncrementalLoader(
        spark, table_path(data_dir, "raw_sales"), scratch_path(spark, "incremental")
    )
    loads = plan_loads(LOAD_CUTOFFS, take_rest=True)
    loader.run(loads[:2])
    loader.run(loads[1:])
    return loader.history()


INCREMENTAL_LOAD_SQL = f"""{SALES_CTE}, added AS (
    SELECT 1 + (received_at >= '2024-01-01')::INT + (received_at >= '2024-07-01')::INT AS load_number,
        {MONTH_END_SQL} AS month_end, count(*) AS rows_added, {GROSS_SQL} AS gross_added
    FROM curated GROUP BY ALL
)
SELECT *, (sum(rows_added) OVER so_far)::BIGINT AS rows_after, {total("gross_added", "OVER so_far")} AS gross_after
FROM added WINDOW so_far AS (PARTITION BY month_end ORDER BY load_number)"""

_WITH_REVISED_SALES = f"""{SALES_CTE}, latest AS ({LATEST_REVISIONS_SQL}), standing AS (
    SELECT row_id, NULL::BIGINT AS revision_id, {SALE_FIELDS} FROM raw_sales ANTI JOIN latest USING (row_id)
    UNION ALL SELECT row_id, revision_id, {SALE_FIELDS} FROM latest WHERE NOT cancelled
), revised AS ({curate_sales_sql("standing")})"""


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated sales, merge in corrections, cancellations and inserts, and return the merged table."""
    source_paths = table_path(data_dir, "raw_sales"), table_path(
        data_dir, "sale_revisions"
    )
    return run_revision_merge(
        spark, *source_paths, scratch_path(spark, "revised")
    ).selectExpr(
        "row_id",
        "revision_id",
        "data_venda AS sale_date",
        "loja",
        "produto",
        "total_venda AS gross",
        "custo_venda AS cost",
        "lucro_venda AS profit",
    )


REVISION_UPSERT_SQL = f"""{_WITH_REVISED_SALES}
SELECT row_id, revision_id, data_venda AS sale_date, loja, produto, total_venda AS gross, custo_venda AS cost,
    lucro_venda AS profit
FROM revised"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the overview page from both the ETL's CSV export and the stored table with revisions merged in."""
    sales_path = table_path(data_dir, "raw_sales")
    revisions_path = table_path(data_dir, "sale_revisions")

    def refresh_panels(
        source_name: str, source_path: str, source_format: str
    ) -> DataFrame:
        output_path = scratch_path(spark, "overview")
        panels = refresh_overview(
            spark,
            source_path,
            output_path,
            inputs.FOCUS_START,
            inputs.FOCUS_CATEGORY,
            source_format,
        )
        return panels.selectExpr(f"'{source_name}' AS source", "*")

    def refresh_from_csv_export() -> DataFrame:
        run_sales_etl(
            spark,
            sales_path,
            export_path := scratch_path(spark, "curated"),
            compression="gzip",
        )
        return refresh_panels("curated_csv", export_path, CURATED_CSV)

    def refresh_from_revised_table() -> DataFrame:
        run_revision_merge(
            spark,
            sales_path,
            revisions_path,
            revised_path := scratch_path(spark, "revised"),
        )
        return refresh_panels("revised_table", revised_path, REVISED)

    return DataFrame.union(
        *run_concurrently(spark, refresh_from_csv_export, refresh_from_revised_table)
    )


DASHBOARD_REFRESH_SQL = f"""WITH curated_csv AS MATERIALIZED ({DASHBOARD_LOAD_SQL}),
    revised_table AS MATERIALIZED ({_WITH_REVISED_SALES} {strip_dimensions_sql("revised")})
""" + " UNION ALL ".join(
    f"SELECT '{source}' AS source, * FROM ({OVERVIEW_PAGE_SQL.replace(SALES_CTE, f'WITH sales AS (FROM {source})')})"
    for source in ("curated_csv", "revised_table")
)


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how corrections and cancellations change each month's previously reported revenue."""
    sale_revisions = read_table(spark, data_dir, "sale_revisions")
    return revisions.monthly_revenue_restatement(
        inputs.load_raw_sales(spark, data_dir), sale_revisions
    )


MONTHLY_REVENUE_RESTATEMENT_SQL = f"""{_WITH_REVISED_SALES}
SELECT {MONTH_END_SQL} AS month_end, count(*) FILTER (side = -1) AS rows_before, count(*) FILTER (side = 1) AS rows_after,
    {total("total_venda", "FILTER (side = -1)")} AS gross_before,
    {total("total_venda", "FILTER (side = 1)")} AS gross_after, {total("total_venda * side")} AS gross_change
FROM (SELECT data_venda, total_venda, -1 AS side FROM curated UNION ALL SELECT data_venda, total_venda, 1 FROM revised)
GROUP BY ALL"""
