"""Reports for the data page: filter options, plus metrics and detail rows for the filtered sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import month_start, format_month
from balcao.functions.formatting import format_amount, format_day_first
from balcao.functions.money import money_sum
from balcao.operators.filters import ALL_SALES, Selection, filter_sales
from balcao.operators.ordering import group_row_number, with_window_aggregates
from balcao.reports.measures import roll_up_totals, sales_count, sum_amounts

FILTER_DIMENSIONS = ("categoria", "loja", "regiao")

_DETAIL_AMOUNTS = ("preco_unitario", "total_venda", "custo_venda", "lucro_venda")
_DETAIL_COLUMNS = (
    "row_id",
    "data_venda",
    "cliente",
    "loja",
    "produto",
    "categoria",
    "quantidade",
    *_DETAIL_AMOUNTS,
    "forma_pagamento",
    "cidade",
    "estado",
    "regiao",
)


def distinct_values(
    sales: DataFrame, columns: Sequence[str] = FILTER_DIMENSIONS
) -> DataFrame:
    """Return the distinct values of each filter column, numbered in code point order with nulls last."""
    # These columns have low cardinality, so deduplicating first is cheaper than unpivoting every sale.
    options_df = (
        sales.select(*columns)
        .distinct()
        .unpivot([], list(columns), "dimension", "option_value")
        .distinct()
    )
    ranked_df = with_window_aggregates(
        options_df,
        [F.asc_nulls_last("option_value")],
        per=["dimension"],
        list_position=group_row_number(),
    )
    return ranked_df.selectExpr(
        "dimension", "option_value", "int(list_position) AS list_position"
    )


def sale_date_bounds(sales: DataFrame) -> DataFrame:
    """Return the first and last sale dates, and the number of sales between 00:00 on each of them, inclusive."""
    daily_df = sales.groupBy(F.expr("date(data_venda) AS day")).agg(
        sales_count(),
        F.expr(
            "count_if(data_venda > CAST(date(data_venda) AS TIMESTAMP_NTZ)) AS after_midnight"
        ),
    )
    dated_rows_sql = "coalesce(sum(if(day IS NULL, 0, sales_count)), 0)"
    return daily_df.selectExpr(
        "min(day) AS first_date",
        "max(day) AS last_date",
        "coalesce(sum(sales_count), 0) AS row_count",
        f"{dated_rows_sql} AS dated_rows",
        f"{dated_rows_sql} - coalesce(max_by(after_midnight, day), 0) AS default_period_rows",
    )


def selection_metrics(
    sales: DataFrame, selection: Selection = ALL_SALES, out_of: DataFrame | None = None
) -> DataFrame:
    """Return one row with selected and total row counts, and the selection's gross revenue, profit and average ticket.

    Pass the unfiltered table as ``out_of`` when ``sales`` was prefiltered with ``Selection.may_match_raw``.
    """
    unfiltered_df = sales if out_of is None else out_of
    metrics_df = filter_sales(sales, selection).agg(
        F.expr("count(*) AS selected_rows"),
        *sum_amounts("gross_revenue", "profit"),
        F.try_divide(money_sum("total_venda"), F.count("total_venda")).alias(
            "average_ticket"
        ),
    )
    with_total_df = metrics_df.withColumn(
        "total_rows", unfiltered_df.selectExpr("count(*)").scalar()
    )
    return with_total_df.select(
        "selected_rows", "total_rows", "gross_revenue", "profit", "average_ticket"
    )


def selection_coverage(sales: DataFrame, selection: Selection = ALL_SALES) -> DataFrame:
    """Return one row with the counts for the "showing X of Y sales" caption."""
    return selection_metrics(sales, selection).select("selected_rows", "total_rows")


def filtered_totals(sales: DataFrame, selection: Selection = ALL_SALES) -> DataFrame:
    """Return one row with the selection's gross revenue, cost and profit."""
    return filter_sales(sales, selection).agg(
        *sum_amounts("gross_revenue", "cost", "profit")
    )


def detail_report(sales: DataFrame, selection: Selection = ALL_SALES) -> DataFrame:
    """Return the selected sales for display, with day-first dates and amounts formatted as strings."""
    formatted_columns = {"data_venda": format_day_first("data_venda")} | {
        name: format_amount(name) for name in _DETAIL_AMOUNTS
    }
    return (
        filter_sales(sales, selection)
        .selectExpr(*_DETAIL_COLUMNS)
        .withColumns(formatted_columns)
    )


def one_filter_dashboard(
    sales: DataFrame, region: str | None = None, category: str | None = None
) -> DataFrame:
    """Return gross revenue, cost and profit for a region or category in ``total``, ``month`` and ``category`` panels.

    Sales are aggregated once by month and category, and each panel is rolled up from that result.
    """
    measures = ("gross_revenue", "cost", "profit")
    filtered_df = filter_sales(sales, Selection(category=category, region=region))
    aggregated_df = filtered_df.groupBy(
        month_start("data_venda").alias("month"), "categoria"
    ).agg(*sum_amounts(*measures))
    panels_df = aggregated_df.withColumn("month", format_month("month")).selectExpr(
        "stack(3, 'total', NULL, 'month', month, 'category', categoria) AS (panel, item)",
        *measures,
    )
    total_placeholder_df = sales.sparkSession.sql("SELECT 'total' AS panel")
    return (
        panels_df.where("panel != 'month' OR item IS NOT NULL")
        .unionByName(total_placeholder_df, allowMissingColumns=True)
        .groupBy("panel", "item")
        .agg(*roll_up_totals(*measures))
    )


def filter_cube(sales: DataFrame) -> DataFrame:
    """Return sales count, gross revenue and profit, cubed by category, store, region and month.

    The ``all_mask`` bitmask distinguishes a rolled-up dimension from a null value: 8 for category, 4 for store, 2 for
    region and 1 for month. Sales are pre-aggregated, so the cube's 16x expansion applies to groups, not raw rows.
    """
    aggregated_df = sales.groupBy(
        F.expr("categoria AS category"),
        F.expr("loja AS store"),
        F.expr("regiao AS region"),
        month_start("data_venda").alias("sale_month"),
    ).agg(sales_count(), *sum_amounts("gross_revenue", "profit"))
    cube_df = aggregated_df.cube("category", "store", "region", "sale_month").agg(
        F.expr("int(grouping_id()) AS all_mask"),
        F.expr("sum(sales_count) AS sales_count"),
        *roll_up_totals("gross_revenue", "profit"),
    )
    return cube_df.selectExpr("all_mask", "* EXCEPT (all_mask)")
