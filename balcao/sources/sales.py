"""Read raw sales from either supported input format, Parquet or CSV."""

from pyspark.sql import DataFrame, SparkSession

from balcao.operators.cleaning import normalize_dates_to_iso
from balcao.schema import INDEXED_SALES
from balcao.sources.csv_files import read_raw_sales
from balcao.sources.tables import read_parquet

PARQUET, CSV = RAW_FORMATS = ("parquet", "csv")


def read_sales(
    spark: SparkSession,
    source: str,
    source_format: str = PARQUET,
    date_format: str | None = None,
) -> DataFrame:
    """Read raw sales with a row index from Parquet or well-formed CSV, converting ``date_format`` dates to ISO text."""
    if source_format not in RAW_FORMATS:
        raise ValueError(f"raw sales can't be read from the format {source_format}")
    raw_df = (
        read_parquet(spark, source, INDEXED_SALES)
        if source_format == PARQUET
        else read_raw_sales(spark, source)
    )
    return normalize_dates_to_iso(raw_df, date_format)
