"""Approximate aggregates from mergeable sketches: one pass, bounded memory and minimal shuffle at any input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import month_start, format_month
from balcao.operators.profiling import per_column
from balcao.operators.quantiles import QUARTILES
from balcao.schema import MEASURES

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Hash the values first: the sketch ignores empty strings, which count as values here.
_HLL_SKETCH_SQL = (
    f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {_HLL_LG_CONFIG_K})"
)


def describe_measures_approx(
    sales: DataFrame, columns: Sequence[str] = MEASURES, rank_error: float = 0.001
) -> DataFrame:
    """Compute each measure's exact count, min and max, and its quartiles to within ``rank_error`` in rank."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    summary = per_column(
        sales,
        columns,
        value_count="count({0})",
        min_value="min({0})",
        quartiles=f"percentile_approx({{0}}, array({probabilities}), {math.ceil(2 / rank_error)})",
        max_value="max({0})",
    )
    quartile_exprs = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return summary.selectExpr(
        "column_name AS measure",
        "value_count",
        "min_value",
        *quartile_exprs,
        "max_value",
    )


def column_cardinality_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of each column."""
    estimate_expr = f"hll_sketch_estimate({_HLL_SKETCH_SQL})"
    return per_column(
        df, columns, non_null_count="count({0})", distinct_estimate=estimate_expr
    )


def store_customers_approx(sales: DataFrame) -> DataFrame:
    """Estimate each store's distinct customers per month, per year and overall, excluding undated sales.

    One sketch is built per store and month; yearly and overall estimates come from merging those sketches.
    """
    monthly_sketches = sales.groupBy(
        F.expr("loja AS store"), month_start("data_venda").alias("month")
    ).agg(
        F.expr("count(*) AS sales_count"),
        F.expr(f"{_HLL_SKETCH_SQL.format('cliente')} AS customers"),
    )
    periods = F.expr(
        "explode(CASE WHEN month IS NOT NULL THEN array(month, left(month, 4), 'all') END)"
    )
    return (
        monthly_sketches.withColumn("month", format_month("month"))
        .withColumn("sale_period", periods)
        .groupBy("store", "sale_period")
        .agg(
            F.expr("sum(sales_count) AS sales_count"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(customers)) AS customer_estimate"
            ),
        )
    )


def frequent_products_approx(
    sales: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find products that appear in at least ``min_share`` of sales, with counts accurate to within ``max_error``.

    Both are fractions of the sales with a non-null product. There are no false negatives, and any false positive is
    within twice ``max_error`` of ``min_share``.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    threshold = min_share - max_error
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = math.ceil(3.5 / max_error)
    top_products = sales.agg(
        F.expr(f"approx_top_k(produto, {num_counters}, {num_counters}) AS leaders"),
        F.expr("count(produto) AS total_rows"),
    )
    return (
        top_products.selectExpr("inline(leaders)", "total_rows")
        .where(f"item IS NOT NULL AND count >= {threshold!r}D * total_rows")
        .selectExpr("item AS product", "count AS count_estimate", "total_rows")
    )
