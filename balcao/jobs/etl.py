"""The sales ETL and filtered export jobs, both of which write CSV."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from balcao.jobs.dashboard_input import DashboardSales
from balcao.operators.cleaning import normalize_dates_to_iso
from balcao.operators.date_checks import strict_date_gate
from balcao.operators.enrichment import curate_sales
from balcao.operators.filters import ALL_SALES, Selection, filter_sales
from balcao.operators.skew import repartition_if_few_splits
from balcao.rules import STANDARD_RATES, Rates
from balcao.schema import CURATED_SALES, RAW_SALES
from balcao.sources.csv_files import in_index_order, replace_csv, write_curated_sales
from balcao.sources.folders import Folder, resolve_output_folder
from balcao.sources.sales import PARQUET, read_sales
from balcao.sources.tables import (
    read_partitions,
    read_sales_received_between,
    replace_table,
)
from balcao.sources.versions import resolve_current_partitions

_DELIVERY_SCHEMA = StructType(
    [*CURATED_SALES, RAW_SALES["received_at"], StructField("received_date", DateType())]
)


class DeliveryRejectedError(ValueError):
    """Raised when a delivery contains a date that fails strict parsing."""


def run_sales_etl(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = PARQUET,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
    in_row_order: bool = False,
    compression: str = "none",
) -> DataFrame:
    """Curate the raw sales at ``source`` (``parquet`` or ``csv``) and overwrite the curated CSV at ``output``.

    The previous output is kept until every new row has been read back. Returns a lazy DataFrame of the curated sales,
    which costs nothing unless evaluated. It is built from the source because reading the CSV back cannot distinguish
    strings such as ``NA`` from null.
    """
    resolve_output_folder(spark, output, source)
    raw_df = read_sales(spark, source, source_format, date_format)
    repartitioned_df = (
        repartition_if_few_splits(raw_df, "row_id")
        if source_format == PARQUET and not in_row_order
        else raw_df
    )
    write_curated_sales(
        curate_sales(repartitioned_df, rates), output, in_row_order, compression
    )
    return curate_sales(raw_df, rates)


def run_strict_load(
    spark: SparkSession,
    source: str,
    output: str,
    day: date,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
) -> DataFrame:
    """Curate the sales received on ``day`` into that day's partition of ``output``, failing on any malformed date.

    A rejected delivery raises ``DeliveryRejectedError`` before anything is written. Returns the written sales.
    """
    folder = resolve_output_folder(spark, output, source) / f"received_date={day}"
    start = datetime.combine(day, time.min)
    delivery_df = normalize_dates_to_iso(
        read_sales_received_between(spark, source, start, start + timedelta(days=1)),
        date_format,
    )
    validation = strict_date_gate(delivery_df).first()
    if validation and not validation.accepted:
        raise DeliveryRejectedError(
            f"the delivery of {day} has {validation.bad_dates} bad dates, "
            f"the first being {validation.first_bad_value!r} in row {validation.first_bad_row_id}"
        )
    return replace_table(curate_sales(delivery_df, rates), folder)


def read_strict_loads(spark: SparkSession, output: str) -> DataFrame:
    """Read all daily partitions that ``run_strict_load`` has written to ``output``, including ``received_date``."""
    table_folder = Folder(spark, output)
    if not (partitions := resolve_current_partitions(table_folder)):
        raise FileNotFoundError(f"no delivery has been loaded into {output} yet")
    return read_partitions(table_folder, partitions.values(), _DELIVERY_SCHEMA)


def export_selection(
    sales: DataFrame,
    output: str,
    selection: Selection = ALL_SALES,
    in_row_order: bool = False,
    compression: str = "none",
) -> DataFrame:
    """Overwrite the CSV at ``output`` with the filtered dashboard sales, unformatted and without ``row_id``.

    The previous export is kept until every new row has been read back, and those rows are returned. With
    ``in_row_order``, reading the part files in filename order yields the rows in ``row_id`` order.
    """
    filtered_df = filter_sales(sales, selection)
    return replace_csv(
        (in_index_order(filtered_df) if in_row_order else filtered_df).drop("row_id"),
        output,
        compression,
    )


def run_selection_export(
    spark: SparkSession,
    source: str,
    output: str,
    selection: Selection = ALL_SALES,
    source_format: str = PARQUET,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
    in_row_order: bool = False,
    compression: str = "none",
) -> DataFrame:
    """Filter the sales at ``source`` and export them as CSV."""
    resolve_output_folder(spark, output, source)
    filtered_df = DashboardSales(
        spark, source, source_format, rates, date_format
    ).select(selection)
    return export_selection(
        filtered_df, output, in_row_order=in_row_order, compression=compression
    )
