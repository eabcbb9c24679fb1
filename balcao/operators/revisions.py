"""Corrections, cancellations and late-arriving additions to previously loaded sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import month_end
from balcao.functions.money import money_sum
from balcao.operators.enrichment import curate_sales
from balcao.operators.skew import bloom_prefilter


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each sale, breaking ties by the highest ``revision_id``.

    Each task keeps only its latest revision per sale before the shuffle, so heavily revised sales cause no skew.
    """
    recency_rank = F.expr(
        "row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC, revision_id DESC)"
    )
    return (
        revisions.withColumn("recency", recency_rank)
        .where("recency = 1")
        .drop("recency")
    )


def monthly_revenue_restatement(
    raw_sales: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Compute monthly sales counts and gross revenue before and after revisions. Undated sales get a null month.

    The original sales are aggregated without a join. Only those that may have a revision are shuffled, so that the
    superseded ones can be subtracted.
    """
    candidates = _select_month_and_gross(
        bloom_prefilter(raw_sales, revisions, "row_id")
    )
    superseded = candidates.join(
        revisions.select("row_id").distinct(), "row_id", "left_semi"
    )
    replacements = _select_month_and_gross(
        get_latest_revisions(revisions).where("NOT cancelled")
    )
    entries = (
        _select_month_and_gross(raw_sales)
        .selectExpr("month_end", "gross", "1 AS before", "0 AS change")
        .union(superseded.selectExpr("month_end", "gross", "0", "-1"))
        .union(replacements.selectExpr("month_end", "gross", "0", "1"))
    )
    return entries.groupBy("month_end").agg(
        F.expr("sum(before) AS rows_before"),
        F.expr("sum(before + change) AS rows_after"),
        money_sum("gross * before").alias("gross_before"),
        money_sum("gross * (before + change)").alias("gross_after"),
        money_sum("gross * change").alias("gross_change"),
    )


def _select_month_and_gross(raw_sales: DataFrame) -> DataFrame:
    curated = curate_sales(raw_sales).withColumn("month_end", month_end("data_venda"))
    return curated.selectExpr("row_id", "month_end", "total_venda AS gross")
