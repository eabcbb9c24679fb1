"""Streaming jobs over raw sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from balcao.functions.money import money_sum
from balcao.operators.calendar import fill_months
from balcao.operators.cleaning import null_non_finite
from balcao.operators.duplicates import sale_bytes
from balcao.operators.enrichment import curate_sales, prepare_dashboard_sales
from balcao.operators.ordering import top_k
from balcao.reports.measures import sum_amounts
from balcao.reports.products import DEFAULT_TOP_K
from balcao.reports.revenue import monthly_totals
from balcao.reports.stores import store_totals
from balcao.schema import RAW_SALES
from balcao.sources.bucketed_table import BucketedTable
from balcao.sources.folders import checkpoint
from balcao.sources.tables import read_current_version, replace_table
from balcao.streaming.base import (
    PricingStream,
    StreamJob,
    append_to,
    publish_snapshot,
    upsert_into,
)


class SalesEtlStream(PricingStream):
    """Curates sales as they land and appends them to ``output/sales``."""

    schema = RAW_SALES

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "sales": append_to(
                curate_sales(stream_df, self.rates), self.folder / "sales"
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.parquet((self.folder / "sales").path)


class MonthlyRevenueStream(StreamJob):
    """Maintains the gap-filled monthly revenue series in ``output/monthly``. Late sales update their month of sale."""

    schema = RAW_SALES

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "monthly": publish_snapshot(
                monthly_totals(curate_sales(stream_df)),
                self.folder / "monthly",
                fill_months,
            )
        }

    def result(self) -> DataFrame:
        return read_current_version(self.folder / "monthly")


class StoreScorecardStream(PricingStream):
    """Maintains revenue, profit and margin per store in ``output/scorecard``."""

    schema = RAW_SALES

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        totals_df = store_totals(prepare_dashboard_sales(stream_df, self.rates))
        return {
            "scorecard": publish_snapshot(
                totals_df.drop("cost"), self.folder / "scorecard"
            )
        }

    def result(self) -> DataFrame:
        return read_current_version(self.folder / "scorecard")


class TopProductsStream(StreamJob):
    """Maintains each category's top products by revenue in ``output/lists``.

    Each micro-batch merges its updated products with the stored top K. A return can lower a top product's revenue and
    let any other product in, so revenue for all products is kept in ``output/products`` and read back only for the
    affected categories.
    """

    schema = RAW_SALES
    large_state = True

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        products_table = BucketedTable(
            self.folder / "products", ["category", "product"]
        )
        top_k_folder = self.folder / "lists"

        def update_top_products(updated_df: DataFrame, batch_id: int) -> None:
            products_table.upsert(candidates_df := checkpoint(updated_df))
            if (
                batch_id > 0
            ):  # On replay, the stored top K may already include this batch; the merge is idempotent.
                candidates_df = _get_top_k_candidates(
                    candidates_df, read_current_version(top_k_folder), products_table
                )
            top_k_df = top_k(
                candidates_df,
                DEFAULT_TOP_K,
                "gross_revenue",
                "product",
                per=["category"],
            )
            replace_table(
                top_k_df.select(
                    "category", "list_position", "product", "gross_revenue"
                ),
                top_k_folder,
            )

        by_product = prepare_dashboard_sales(stream_df).groupBy(
            F.expr("categoria AS category"), F.expr("produto AS product")
        )
        revenue_df = by_product.agg(*sum_amounts("gross_revenue"))
        return {
            "products": revenue_df.writeStream.outputMode("update").foreachBatch(
                update_top_products
            )
        }

    def result(self) -> DataFrame:
        return read_current_version(self.folder / "lists")


class DuplicateMonitorStream(StreamJob):
    """Maintains one row per group of duplicate sales in ``output/repeats``, however far apart they arrived.

    To detect a duplicate of any earlier sale, the state holds one entry per distinct sale. Entries are keyed by the
    sale's SHA-256 digest, so they stay small regardless of the length of its string columns.
    """

    schema = RAW_SALES
    large_state = True

    @property
    def _repeats(self) -> BucketedTable:
        return BucketedTable(self.folder / "repeats", ["digest"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        by_digest = null_non_finite(stream_df).groupBy(
            F.unhex(F.sha2(sale_bytes(), 256)).alias("digest")
        )
        occurrences_df = by_digest.agg(
            F.expr("min(row_id) AS first_row_id"),
            F.expr("count(*) AS occurrences"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
        return {
            "repeats": upsert_into(
                occurrences_df.where("occurrences > 1"), self._repeats
            )
        }

    def result(self) -> DataFrame:
        return self._repeats.read()


class DailyCloseStream(PricingStream):
    """Maintains daily revenue per store in ``output/daily``, split into on-time and late sales.

    A day closes ``days_open`` days after the sale date. Sales that arrive later, and undated sales, are also appended
    to ``output/adjustments``. Lateness is derived from each row's ``received_at``, so replays are deterministic.
    """

    schema = RAW_SALES
    days_open = 7

    @property
    def _daily(self) -> BucketedTable:
        return BucketedTable(
            self.folder / "daily",
            ["sale_day", "store"],
            place="unix_date(sale_day) DIV 7",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        timing_sql = f"""CASE
            WHEN data_venda IS NULL THEN 'undated'
            WHEN datediff(date(received_at), date(data_venda)) > {self.days_open:d} THEN 'late'
            ELSE 'on_time'
        END"""
        sales = prepare_dashboard_sales(stream_df, self.rates).withColumn(
            "timing", F.expr(timing_sql)
        )
        dated_sales = sales.where("data_venda IS NOT NULL")
        daily_totals = dated_sales.groupBy(
            F.expr("date(data_venda) AS sale_day"), F.expr("loja AS store")
        ).agg(
            F.expr("count_if(timing = 'on_time') AS on_time_rows"),
            money_sum("if(timing = 'on_time', total_venda, NULL)").alias(
                "on_time_gross"
            ),
            F.expr("count_if(timing = 'late') AS late_rows"),
            money_sum("if(timing = 'late', total_venda, NULL)").alias("late_gross"),
        )
        return {
            "daily": upsert_into(daily_totals, self._daily),
            "adjustments": append_to(
                sales.where("timing != 'on_time'"), self.folder / "adjustments"
            ),
        }

    def result(self) -> DataFrame:
        return self._daily.read()

    def adjustments(self) -> DataFrame:
        """Return the late and undated sales, distinguished by the ``timing`` column."""
        return self.spark.read.parquet((self.folder / "adjustments").path)


def _get_top_k_candidates(
    updated_df: DataFrame, top_k_df: DataFrame, products_table: BucketedTable
) -> DataFrame:
    """Return the updated products and all other products that could now rank in their category's top K."""
    previous_df = top_k_df.selectExpr("category", "product", "gross_revenue AS before")
    by_product = updated_df.unionByName(previous_df, allowMissingColumns=True).groupBy(
        "category", "product"
    )
    revenue_expr = F.expr("coalesce(max(gross_revenue), max(before)) AS gross_revenue")
    merged_df = checkpoint(
        by_product.agg(revenue_expr, F.expr("max(gross_revenue) < max(before) AS fell"))
    )
    categories_to_rerank = (
        merged_df.where("fell").selectExpr("category AS shaken").distinct()
    )
    if categories_to_rerank.isEmpty():
        return merged_df.drop("fell")
    products_to_rerank = products_table.read().join(
        categories_to_rerank, F.expr("category <=> shaken"), "left_semi"
    )
    return merged_df.drop("fell").union(products_to_rerank).distinct()
