"""Validation of the free-text sale dates in raw sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import parse_day_first_date, is_malformed_date


def strict_date_gate(raw_sales: DataFrame) -> DataFrame:
    """Report whether each arrival day's batch would pass strict date parsing, and its first malformed value if not."""
    # Group by the malformed value first: a string-valued aggregate would make Spark sort every sale.
    counts_by_bad_value = raw_sales.groupBy(
        F.expr("date(received_at) AS received_date"),
        F.when(is_malformed_date("data_venda"), F.col("data_venda")).alias("bad_value"),
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(coalesce(data_venda, '') = '') AS empty_dates"),
        F.expr("min(row_id) AS first_row_id"),
    )
    return counts_by_bad_value.groupBy("received_date").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(empty_dates) AS empty_dates"),
        F.expr("sum(if(bad_value IS NULL, 0, row_count)) AS bad_dates"),
        F.expr("count(bad_value) = 0 AS accepted"),
        F.expr(
            "min(first_row_id) FILTER (WHERE bad_value IS NOT NULL) AS first_bad_row_id"
        ),
        F.expr(
            "min_by(bad_value, first_row_id) FILTER (WHERE bad_value IS NOT NULL) AS first_bad_value"
        ),
    )


def recover_day_first_dates(raw_sales: DataFrame) -> DataFrame:
    """Return the sales whose date the ETL can't parse, with the recovered date if it is in ``dd/MM/yyyy`` format."""
    malformed = raw_sales.where(is_malformed_date("data_venda")).selectExpr(
        "row_id", "data_venda AS raw_value"
    )
    return malformed.withColumn("recovered_date", parse_day_first_date("raw_value"))
