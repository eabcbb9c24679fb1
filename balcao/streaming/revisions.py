"""Streaming upserts of sale corrections and cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from balcao.operators.enrichment import curate_sales
from balcao.schema import SALE_COLUMNS, SALE_REVISIONS
from balcao.sources.bucketed_table import BucketedTable
from balcao.streaming.base import PricingStream, upsert_into

# Number of consecutive ids that share a bucket. Ids are bucketed by range because most revisions affect recent sales.
SALES_PER_KEY_RANGE = 1_000_000


class RevisionStream(PricingStream):
    """Maintains the latest curated version of every revised sale in ``output/sales``.

    The state holds each sale's latest revision, so duplicate and stale revisions have no effect. A cancelled sale is
    kept as a tombstone with null sale columns, so that a late-arriving older revision can't restore it.
    """

    schema = SALE_REVISIONS
    large_state = True

    @property
    def _sales(self) -> BucketedTable:
        return BucketedTable(
            self.folder / "sales", ["row_id"], place=f"row_id DIV {SALES_PER_KEY_RANGE}"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        sale_fields = ", ".join(
            f"if(cancelled, NULL, {name}) AS {name}" for name in SALE_COLUMNS
        )
        revision_struct = f"struct(revision_id, revised_at, cancelled, {sale_fields})"
        latest_df = stream_df.groupBy("row_id").agg(
            F.expr(
                f"max_by({revision_struct}, struct(revised_at, revision_id)) AS latest"
            )
        )
        return {
            "sales": upsert_into(
                curate_sales(latest_df.select("row_id", "latest.*"), self.rates),
                self._sales,
            )
        }

    def result(self) -> DataFrame:
        return self._sales.read()
