"""Product reports. Product cardinality grows with sales volume, so rankings avoid single-partition sorts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import start_of_day, month_end
from balcao.functions.formatting import format_amount, format_brl
from balcao.functions.money import percent_of
from balcao.operators.filters import Selection
from balcao.operators.ordering import (
    ranking_order,
    group_sum,
    group_row_number,
    running_sum,
    top_k,
    with_window_aggregates,
    with_rank,
)
from balcao.operators.quantiles import exact_summary
from balcao.reports.measures import (
    to_decimal_sql,
    profit_margin_pct,
    preaggregate_sales_measures,
    sum_amounts,
)
from balcao.sources.folders import checkpoint

DEFAULT_TOP_K = 8


def product_totals(sales: DataFrame) -> DataFrame:
    """Return units, gross revenue and profit per product."""
    units = F.expr("coalesce(sum(quantidade), 0) AS units")
    return sales.groupBy(F.expr("produto AS product")).agg(
        units, *sum_amounts("gross_revenue", "profit")
    )


def product_margins(sales: DataFrame) -> DataFrame:
    """Return gross revenue, profit and margin per product."""
    return (
        product_totals(sales)
        .drop("units")
        .withColumn("margin_pct", profit_margin_pct())
    )


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Rank products by gross revenue."""
    return with_rank(
        _sum_by_product(sales, "gross_revenue"),
        "revenue_rank",
        "gross_revenue",
        "product",
    )


def top_products_gross(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` products by gross revenue for the overview page, formatted in whole reais."""
    top_products = top_k(
        _sum_by_product(sales, "gross_revenue"), k, "gross_revenue", "product"
    )
    revenue_text = format_amount("gross_revenue", decimals=0)
    return top_products.selectExpr(
        "list_position", "product", "gross_revenue"
    ).withColumn("revenue_text", revenue_text)


def top_products_net(curated: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` non-null products by after-tax revenue for the ETL, formatted as Brazilian currency."""
    top_products = top_k(
        _sum_by_product(curated.where("produto IS NOT NULL"), "net_revenue"),
        k,
        "net_revenue",
        "product",
    )
    revenue_text = format_brl("net_revenue")
    return top_products.selectExpr(
        "list_position", "product", "net_revenue"
    ).withColumn("revenue_text", revenue_text)


def product_summary_predicate(
    start: date | None, category: str | None, all_sales: DataFrame
) -> Column:
    """Build the overview page's filter: a category's sales from ``start`` to 00:00 on the last day in ``all_sales``."""
    last_day_start = all_sales.selectExpr(
        "CAST(date(max(data_venda)) AS TIMESTAMP_NTZ)"
    ).scalar()
    return Selection(category).matches() & F.col("data_venda").between(
        start_of_day(start or date.min), last_day_start
    )


def product_summary(
    sales: DataFrame,
    start: date | None = None,
    category: str | None = None,
    all_sales: DataFrame | None = None,
) -> DataFrame:
    """Return units, gross revenue and profit per product under the overview page's filter, ranked by revenue.

    Pass the unfiltered table as ``all_sales`` if ``sales`` is already filtered. Only its date column is read.
    """
    filtered_sales = sales.where(
        product_summary_predicate(
            start, category, sales if all_sales is None else all_sales
        )
    )
    return with_rank(
        product_totals(filtered_sales), "revenue_rank", "gross_revenue", "product"
    )


def default_period_totals(sales: DataFrame) -> DataFrame:
    """Compute ``product_totals`` for dated sales up to 00:00 on the last day, in one scan.

    The last day is known only after the scan, so sales later than 00:00 are first pre-aggregated separately by day.
    """
    open_day = F.expr(
        "if(data_venda > CAST(date(data_venda) AS TIMESTAMP_NTZ), date(data_venda), NULL) AS open_day"
    )
    grouped = sales.where("data_venda IS NOT NULL").groupBy("produto", open_day)
    partial_totals = checkpoint(
        grouped.agg(
            F.expr("date(max(data_venda)) AS last_day"), *preaggregate_sales_measures()
        )
    )
    return product_totals(
        partial_totals.where(
            ~F.col("open_day").eqNullSafe(
                partial_totals.selectExpr("max(last_day)").scalar()
            )
        )
    )


def top_products_per_store_month(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` products by gross revenue for each store and month."""
    group_keys = (
        F.expr("loja AS store"),
        month_end("data_venda").alias("month_end"),
        F.expr("produto AS product"),
    )
    product_revenue = (
        sales.where("data_venda IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*sum_amounts("gross_revenue"))
    )
    top_products = top_k(
        product_revenue, k, "gross_revenue", "product", per=["store", "month_end"]
    )
    return top_products.select(
        "store", "month_end", "list_position", "product", "gross_revenue"
    )


def product_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Return each product's share of gross revenue and the cumulative share in rank order."""
    ranked = with_window_aggregates(
        _sum_by_product(sales, "gross_revenue"),
        ranking_order("gross_revenue", "product"),
        list_position=group_row_number(),
        so_far=running_sum(to_decimal_sql("gross_revenue")),
        total=group_sum(to_decimal_sql("gross_revenue")),
    )
    return ranked.select(
        "product",
        "list_position",
        "gross_revenue",
        percent_of("gross_revenue", "double(total)").alias("share_pct"),
        percent_of("double(so_far)", "double(total)").alias("cumulative_pct"),
    )


def product_ticket_quartiles(sales: DataFrame) -> DataFrame:
    """Return the exact min, max and quartiles of sale amount per product, to expose mistyped prices and quantities."""
    sale_amounts = sales.selectExpr("produto AS product", "total_venda")
    return exact_summary(sale_amounts, "product", "total_venda").drop(
        "mean_value", "std_dev"
    )


def _sum_by_product(sales: DataFrame, measure: str) -> DataFrame:
    return sales.groupBy(F.expr("produto AS product")).agg(*sum_amounts(measure))
