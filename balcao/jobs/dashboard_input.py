"""Read the dashboard's input from raw sales or from the curated output of another job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.jobs.incremental import read_loaded_sales
from balcao.jobs.monthly_table import read_monthly_table
from balcao.jobs.revision_merge import RevisableSales
from balcao.operators.cleaning import strip_dimensions
from balcao.operators.enrichment import prepare_dashboard_sales
from balcao.operators.filters import ALL_SALES, Selection, filter_sales
from balcao.rules import STANDARD_RATES, Rates
from balcao.schema import CURATED_SALES
from balcao.sources.csv_files import read_curated_sales
from balcao.sources.folders import Folder
from balcao.sources.sales import PARQUET, RAW_FORMATS, read_sales

# Output formats of the ETL, monthly table, incremental load and revision merge jobs, respectively.
CURATED_CSV, MONTHLY, INCREMENTAL, REVISED = CURATED_FORMATS = (
    "curated-csv",
    "monthly",
    "incremental",
    "revised",
)
SOURCE_FORMATS = (*RAW_FORMATS, *CURATED_FORMATS)


class DashboardSales:
    """A snapshot of the sales at ``source``. Files are listed once and reused by every ``select`` call.

    Raw sales are curated using ``rates`` and ``date_format``. Curated sources keep their stored dates and amounts, and
    raise ``FileNotFoundError`` if they are incomplete.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        source_format: str = PARQUET,
        rates: Rates = STANDARD_RATES,
        date_format: str | None = None,
    ):
        self._format, self._rates = source_format, rates
        if source_format == CURATED_CSV:
            self._rows = read_curated_sales(spark, source)
        elif source_format == MONTHLY:
            self._rows = read_monthly_table(spark, source)
        elif source_format == INCREMENTAL:
            self._rows = read_loaded_sales(Folder(spark, source))
        elif source_format == REVISED:
            self._rows = RevisableSales(Folder(spark, source)).read()
        else:
            self._rows = read_sales(spark, source, source_format, date_format)

    def select(self, selection: Selection = ALL_SALES) -> DataFrame:
        """Return the filtered sales, prepared for the dashboard. Monthly partitions are pruned to the date range."""
        df = self._rows
        if self._format == MONTHLY and selection.start and selection.end:
            df = df.where(
                F.col("sale_month").between(
                    str(selection.start)[:7], str(selection.end)[:7]
                )
            )
        if self._format in RAW_FORMATS:
            df = prepare_dashboard_sales(
                df.where(selection.may_match_raw()), self._rates
            )
        elif self._format != CURATED_CSV:
            df = strip_dimensions(
                df.where(selection.may_match_unstripped()).selectExpr(
                    *CURATED_SALES.names
                )
            )
        return filter_sales(df, selection)
