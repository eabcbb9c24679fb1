"""Store app reports over monthly revenue (``meses``, ``vendas``, ``lojas``), using exact string matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.formatting import format_amount, format_percent
from balcao.functions.money import percent_of
from balcao.operators.filters import filter_equals, is_filter_active
from balcao.operators.ordering import (
    group_sum,
    group_row_number,
    running_sum,
    with_window_aggregates,
)

ALL_STORES = "Todos"  # The store app's sentinel for "no filter".

_REVENUE_SQL = "coalesce(sum(vendas), 0) AS revenue"
_FIRST_SEEN_SQL = "min(row_id) AS first_seen"


def store_month_rows(store_months: DataFrame, store: str | None = None) -> DataFrame:
    """Return the monthly rows for one store, or for all stores."""
    return filter_equals(store_months, "lojas", store, ALL_STORES)


def distinct_first_seen(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values, numbered in order of first appearance."""
    values_df = df.groupBy(column).agg(F.expr(_FIRST_SEEN_SQL))
    return with_window_aggregates(
        values_df, ["first_seen"], list_position=group_row_number()
    ).drop("first_seen")


def revenue_by_store(store_months: DataFrame, store: str | None = None) -> DataFrame:
    """Return revenue for each non-null store, or only for the selected store."""
    filtered_df = store_month_rows(store_months, store).where("lojas IS NOT NULL")
    return filtered_df.groupBy(F.expr("lojas AS store")).agg(F.expr(_REVENUE_SQL))


def store_share(store_months: DataFrame, store: str | None = None) -> DataFrame:
    """Return one row with the selected store's revenue and share of the grand total (100% for all stores)."""
    store_amount = (
        F.when(F.col("lojas") == store, F.col("vendas"))
        if is_filter_active(store, ALL_STORES)
        else F.col("vendas")
    )
    totals_df = store_months.agg(
        F.zeroifnull(F.sum(store_amount)).alias("revenue"),
        F.expr("coalesce(sum(vendas), 0) AS grand_total"),
    )
    return _with_revenue_share(totals_df)


def store_share_report(store_months: DataFrame, store: str | None = None) -> DataFrame:
    """Return menu position, revenue and share for each non-null store, or only for the selected store.

    The grand total always covers the whole table, including rows with a null store.
    """
    stores_df = store_months.groupBy(F.expr("lojas AS store")).agg(
        F.expr(_REVENUE_SQL), F.expr(_FIRST_SEEN_SQL)
    )
    ranked_df = with_window_aggregates(
        stores_df,
        ["first_seen"],
        menu_position=running_sum("int(store IS NOT NULL)"),
        grand_total=group_sum("revenue"),
    )
    filtered_df = filter_equals(
        ranked_df.where("store IS NOT NULL"), "store", store, ALL_STORES
    )
    return _with_revenue_share(
        filtered_df.select("store", "menu_position", "revenue", "grand_total")
    )


def store_sales_by_month(store_months: DataFrame) -> DataFrame:
    """Return chart data: row count, revenue and min/max amount per month name, numbered by first appearance."""
    monthly_df = store_months.groupBy(F.expr("meses AS month_name")).agg(
        F.expr("count(*) AS report_count"),
        F.expr(_REVENUE_SQL),
        F.expr("min(vendas) AS min_amount"),
        F.expr("max(vendas) AS max_amount"),
        F.expr(_FIRST_SEEN_SQL),
    )
    ranked_df = with_window_aggregates(
        monthly_df, ["first_seen"], list_position=group_row_number()
    )
    return ranked_df.select(
        "month_name",
        "list_position",
        "report_count",
        "revenue",
        "min_amount",
        "max_amount",
    )


def _with_revenue_share(revenue_df: DataFrame) -> DataFrame:
    shares_df = revenue_df.withColumn("share_pct", percent_of("revenue", "grand_total"))
    formatted_columns = {
        "share_text": format_percent("share_pct"),
        "grand_total_text": format_amount("grand_total"),
    }
    return shares_df.withColumns(formatted_columns)
