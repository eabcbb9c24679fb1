"""Curated sales partitioned by month, so that a single month can be read or rebuilt independently.

Published partitions live under ``months``. Partitions rebuilt later live under ``rebuilt`` and take precedence on read.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from balcao.functions.dates import parse_iso_timestamp, format_month
from balcao.operators.enrichment import curate_sales
from balcao.reports.measures import sum_amounts
from balcao.rules import STANDARD_RATES, Rates
from balcao.schema import CURATED_SALES
from balcao.sources.folders import Folder, resolve_output_folder
from balcao.sources.sales import read_sales
from balcao.sources.tables import read_partitions, replace_table, write_table
from balcao.sources.versions import (
    resolve_current_partitions,
    resolve_current_version,
    has_committed_version,
    new_version,
)

UNDATED_PARTITION = "undated"

_TABLE_SCHEMA = StructType([*CURATED_SALES, StructField("sale_month", StringType())])


def publish_monthly_table(
    spark: SparkSession,
    source: str,
    output: str,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
) -> None:
    """Overwrite the table at ``output`` with all curated sales, partitioned by ``sale_month``.

    Rebalancing by month writes a small month as a single file and splits a very large one across many tasks.
    """
    folder = resolve_output_folder(spark, output, source)
    sales_df = _with_sale_month(
        read_sales(spark, source, date_format=date_format)
    ).hint("rebalance", "sale_month")
    with new_version(folder) as version_dir:
        write_table(
            curate_sales(sales_df, rates),
            version_dir / "months",
            partition_by="sale_month",
        )


def rebuild_month(
    spark: SparkSession,
    source: str,
    output: str,
    month: str,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
) -> None:
    """Rebuild one partition (``yyyy-MM`` or ``undated``) from the raw sales, leaving the others untouched."""
    if not re.fullmatch(rf"\d{{4}}-(0[1-9]|1[0-2])|{UNDATED_PARTITION}", month):
        raise ValueError(f"not a month: {month}")
    version_dir = _get_published_version(resolve_output_folder(spark, output, source))
    raw_df = read_sales(spark, source, date_format=date_format)
    if month != UNDATED_PARTITION:
        raw_df = raw_df.where(
            F.col("data_venda").startswith(month)
        )  # Parquet predicate pushdown skips other months.
    sales_df = (
        _with_sale_month(raw_df)
        .where(F.col("sale_month") == month)
        .drop("sale_month")
        .hint("rebalance")
    )
    replace_table(
        curate_sales(sales_df, rates), version_dir / "rebuilt" / f"sale_month={month}"
    )


def read_monthly_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the monthly sales table. Filters on ``sale_month`` benefit from partition pruning."""
    version_dir = _get_published_version(Folder(spark, path))
    sales_df = spark.read.schema(_TABLE_SCHEMA).parquet((version_dir / "months").path)
    if not (rebuilt_partitions := resolve_current_partitions(version_dir / "rebuilt")):
        return sales_df
    unchanged_df = sales_df.where(~F.col("sale_month").isin(*rebuilt_partitions))
    return unchanged_df.union(
        read_partitions(
            version_dir / "rebuilt", rebuilt_partitions.values(), _TABLE_SCHEMA
        )
    )


def compute_control_totals(sales_df: DataFrame) -> DataFrame:
    """Compute row count, ``row_id`` range, gross revenue and profit per month, for reconciliation with the source."""
    return sales_df.groupBy("sale_month").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(row_id) AS min_row_id"),
        F.expr("max(row_id) AS max_row_id"),
        *sum_amounts("gross_revenue", "profit"),
    )


def _with_sale_month(raw_df: DataFrame) -> DataFrame:
    parsed_df = raw_df.withColumn("sale_month", parse_iso_timestamp("data_venda"))
    return parsed_df.withColumn(
        "sale_month", F.coalesce(format_month("sale_month"), F.lit(UNDATED_PARTITION))
    )


def _get_published_version(folder: Folder) -> Folder:
    if not has_committed_version(folder):
        raise FileNotFoundError(
            f"no complete monthly table at {folder.path}; publish it first"
        )
    return resolve_current_version(folder)
