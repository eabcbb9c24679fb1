"""Merge corrections, cancellations and new sales into a curated sales table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.operators.cleaning import normalize_dates_to_iso
from balcao.operators.enrichment import curate_sales
from balcao.operators.revisions import get_latest_revisions
from balcao.rules import STANDARD_RATES, Rates
from balcao.schema import CURATED_SALES, SALE_REVISIONS
from balcao.sources.bucketed_table import BucketedTable
from balcao.sources.folders import Folder, checkpoint, resolve_output_folder
from balcao.sources.sales import read_sales
from balcao.sources.tables import read_parquet

_STORED_COLUMNS = (*CURATED_SALES.names, "revision_id", "revised_at", "cancelled")


class RevisableSales:
    """A curated sales table keyed by ``row_id`` that tracks each row's current revision.

    A cancelled sale is kept as a tombstone, hidden from readers, so that an older revision arriving out of order
    can't restore it.
    """

    def __init__(self, folder: Folder, rates: Rates = STANDARD_RATES):
        self._table = BucketedTable(folder, ["row_id"])
        self._rates = rates

    def exists(self) -> bool:
        return self._table.exists()

    def create(self, raw_df: DataFrame) -> None:
        """Curate and write the raw sales, bucketed by id range so corrections to recent sales touch few buckets."""
        bucket_size = (
            raw_df.count()
            // int(raw_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            + 1
        )
        replace(self._table, place=f"row_id DIV {bucket_size}").create(
            raw_df, self._unrevised
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert each sale's latest revision unless the table already has the same or a newer one.

        Only revised sales are curated, and only their buckets are read and written. Merges are order-independent and
        idempotent: replaying the same revisions writes nothing.
        """
        latest_df = checkpoint(get_latest_revisions(revisions))
        current_df = self._table.read_around(latest_df).where("revision_id IS NOT NULL")
        current_df = current_df.selectExpr(
            "row_id AS shown_row", "struct(revised_at, revision_id) AS shown_revision"
        )
        is_stale = F.expr(
            "row_id = shown_row AND struct(revised_at, revision_id) <= shown_revision"
        )
        updates_df = latest_df.join(current_df, is_stale, "left_anti")
        self._table.upsert(
            curate_sales(updates_df, self._rates).selectExpr(*_STORED_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Read the non-cancelled sales. ``revision_id`` is null for sales that were never revised."""
        return self._table.read().where("NOT cancelled").drop("cancelled")

    def _unrevised(self, raw_df: DataFrame) -> DataFrame:
        return curate_sales(raw_df, self._rates).selectExpr(
            *CURATED_SALES.names,
            "bigint(NULL) AS revision_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS revised_at",
            "false AS cancelled",
        )


def run_revision_merge(
    spark: SparkSession,
    sales: str,
    revisions: str,
    output: str,
    rates: Rates = STANDARD_RATES,
    date_format: str | None = None,
) -> DataFrame:
    """Merge revisions into the table at ``output``, creating it from the raw sales if needed, and return the result."""
    table = RevisableSales(
        resolve_output_folder(spark, output, sales, revisions), rates
    )
    if not table.exists():
        table.create(read_sales(spark, sales, date_format=date_format))
    table.merge(
        normalize_dates_to_iso(
            read_parquet(spark, revisions, SALE_REVISIONS), date_format
        )
    )
    return table.read()
