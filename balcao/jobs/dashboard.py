"""Jobs that refresh the dashboard tables.

Every job accepts any of the ``dashboard_input.SOURCE_FORMATS`` and leaves its source unchanged. Source files are
listed once, so all outputs of a run reflect the same snapshot even if new data arrives during the run.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from balcao.jobs.dashboard_input import CURATED_CSV, MONTHLY, DashboardSales
from balcao.operators.filters import ALL_SALES, Selection, filter_sales
from balcao.reports.overview import overview_panels
from balcao.reports.pages import build_dashboard_panels
from balcao.reports.selections import (
    detail_report,
    distinct_values,
    filter_cube,
    selection_metrics,
)
from balcao.rules import STANDARD_RATES, Rates
from balcao.sources.csv_files import write_csv
from balcao.sources.folders import (
    Folder,
    checkpoint,
    resolve_output_folder,
    run_concurrently,
)
from balcao.sources.sales import PARQUET
from balcao.sources.tables import replace_table, write_scratch_table, write_table
from balcao.sources.versions import new_version


def refresh_overview(
    spark: SparkSession,
    source: str,
    output: str,
    start: date | None = None,
    category: str | None = None,
    source_format: str = PARQUET,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
) -> DataFrame:
    """Publish the overview page to ``output/panels``, curating the sales first if they are raw.

    The panels are partitions of a single write, so they are committed together. Returns the published panels.
    """
    folder = resolve_output_folder(spark, output, source)
    sales = DashboardSales(spark, source, source_format, rates, date_format).select()
    panels_df = overview_panels(sales, start, category)
    return replace_table(panels_df, folder / "panels", partition_by="panel").select(
        *panels_df.columns
    )


def publish_data_page(
    spark: SparkSession,
    source: str,
    output: str,
    selection: Selection = ALL_SALES,
    source_format: str = MONTHLY,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
) -> DataFrame:
    """Publish the data page for a selection, replacing the previous version. Returns the published detail table.

    Writes four datasets under ``output``: ``menus`` (filter options across all sales), ``figures`` (the selection's
    metrics), ``detail`` (all selected rows, formatted for display) and ``download`` (the selection as CSV). They are
    committed atomically, so readers see either all four or the previous version.
    """
    folder = resolve_output_folder(spark, output, source)
    snapshot = DashboardSales(spark, source, source_format, rates, date_format)
    with new_version(folder) as version_folder:
        return _write_data_page(
            snapshot.select(), snapshot.select(selection), version_folder
        )


def publish_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    selection: Selection = ALL_SALES,
    summary_start: date | None = None,
    summary_category: str | None = None,
    source_format: str = CURATED_CSV,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
) -> DataFrame:
    """Publish all four pages atomically, replacing the previous version. Returns the published panels."""
    folder = resolve_output_folder(spark, output, source)
    sales = DashboardSales(spark, source, source_format, rates, date_format).select()
    with new_version(folder) as version_folder:
        return write_pages(
            sales, version_folder, selection, summary_start, summary_category
        )


def write_pages(
    sales: DataFrame,
    folder: Folder,
    selection: Selection,
    summary_start: date | None,
    summary_category: str | None,
) -> DataFrame:
    """Write every page's ``panels`` and the data page's tables to a version folder, and return the panels.

    The sales are materialized in a scratch table, so they are parsed or curated only once and each panel reads only
    the columns it needs.
    """
    materialized_df = write_scratch_table(sales, "dashboard-sales")

    def write_panels() -> DataFrame:
        panels_df = build_dashboard_panels(
            materialized_df, selection, summary_start, summary_category
        )
        return write_table(panels_df, folder / "panels", partition_by="page").select(
            *panels_df.columns
        )

    write_data_page = partial(
        _write_data_page,
        materialized_df,
        filter_sales(materialized_df, selection),
        folder,
    )
    return run_concurrently(folder.spark, write_panels, write_data_page)[0]


def refresh_filter_cube(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = PARQUET,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``output`` with the metrics for every combination of filters, and return it."""
    folder = resolve_output_folder(spark, output, source)
    sales = DashboardSales(spark, source, source_format, rates, date_format).select()
    return replace_table(filter_cube(sales), folder)


def _write_data_page(sales: DataFrame, selected: DataFrame, page: Folder) -> DataFrame:
    checkpointed_df = checkpoint(selected)
    detail_df, *_ = run_concurrently(
        page.spark,
        lambda: write_table(detail_report(checkpointed_df), page / "detail"),
        lambda: write_table(
            selection_metrics(checkpointed_df, out_of=sales), page / "figures"
        ),
        lambda: write_table(distinct_values(sales), page / "menus"),
        lambda: write_csv(checkpointed_df.drop("row_id"), (page / "download").path),
    )
    return detail_df
