"""End-to-end sales pipeline: ingest the delivered CSV files, write the curated CSV and publish all four dashboard pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.jobs.dashboard import write_pages
from balcao.operators.cleaning import normalize_dates_to_iso
from balcao.operators.csv_records import (
    CsvDelivery,
    accepted_sales,
    with_own_date_formats,
    with_row_index,
)
from balcao.operators.enrichment import curate_sales
from balcao.operators.filters import ALL_SALES, Selection
from balcao.rules import STANDARD_RATES, Rates
from balcao.schema import SALES_CSV_FILES
from balcao.sources.csv_deliveries import split_file_contents, read_csv_records
from balcao.sources.csv_files import read_curated_sales, write_csv
from balcao.sources.folders import Folder, resolve_output_folder
from balcao.sources.sales import CSV, PARQUET, RAW_FORMATS
from balcao.sources.tables import read_parquet, write_table
from balcao.sources.versions import new_version


def run_sales_application(
    spark: SparkSession,
    deliveries: str,
    output: str,
    selection: Selection = ALL_SALES,
    summary_start: date | None = None,
    summary_category: str | None = None,
    source_format: str = PARQUET,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
) -> DataFrame:
    """Load the deliveries, export them as curated CSV, and publish every page from that CSV. Returns the panels.

    With ``parquet``, the deliveries are a table with one row per file, each with its own date format. With ``csv``,
    they are a folder of files that share ``date_format``. ``selection`` filters the data page, while ``summary_start``
    and ``summary_category`` filter the overview's product summary.

    Each run writes ``records`` (including quarantined ones), ``curated``, ``panels``, ``menus``, ``figures``,
    ``detail`` and ``download``. They atomically replace the previous version once all of them are written.
    """
    if source_format not in RAW_FORMATS or (date_format and source_format != CSV):
        raise ValueError(
            "deliveries are a parquet table that names its own date formats, or a folder of csv files"
        )
    with new_version(
        resolve_output_folder(spark, output, deliveries)
    ) as version_folder:
        if source_format == CSV:
            raw_df = normalize_dates_to_iso(
                _load(read_csv_records(spark, deliveries), version_folder), date_format
            )
        else:
            files_df = read_parquet(spark, deliveries, SALES_CSV_FILES)
            raw_df = with_own_date_formats(
                _load(split_file_contents(files_df), version_folder), files_df
            )
        curated_path = (version_folder / "curated").path
        write_csv(curate_sales(with_row_index(raw_df), rates), curated_path)
        return write_pages(
            read_curated_sales(spark, curated_path),
            version_folder,
            selection,
            summary_start,
            summary_category,
        )


def _load(records_df: DataFrame, version_folder: Folder) -> DataFrame:
    validated_df = CsvDelivery(records_df, copies=None).judged()
    return accepted_sales(
        write_table(validated_df, version_folder / "records", partition_by="outcome")
    )
