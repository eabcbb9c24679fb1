"""Input loaders and default filter values shared by the named queries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from balcao.operators.enrichment import curate_sales, prepare_dashboard_sales
from balcao.operators.filters import Selection
from balcao.sources.tables import read_table

FLAGSHIP_STORE = "Loja Orvalume"
FOCUS_CATEGORY = "Eletrônicos"
FOCUS_REGION = "Sudeste"
FOCUS_START = date(2024, 1, 1)
FLAGSHIP_SELECTION = Selection(
    FOCUS_CATEGORY, FLAGSHIP_STORE, "Centro-Oeste", date(2023, 3, 1), date(2024, 11, 29)
)


def load_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales table."""
    return read_table(spark, data_dir, "raw_sales")


def load_curated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales and apply the ETL transformations."""
    return curate_sales(load_raw_sales(spark, data_dir))


def sales(
    spark: SparkSession, data_dir: str, pushdown_predicate: Column | None = None
) -> DataFrame:
    """Load the sales prepared for the dashboard. ``pushdown_predicate`` filters the raw rows at the scan."""
    raw_df = load_raw_sales(spark, data_dir)
    return prepare_dashboard_sales(
        raw_df if pushdown_predicate is None else raw_df.where(pushdown_predicate)
    )
