"""Evaluate all saved dashboard filters in one pass over the sales.

A filter may use a wildcard for any of category, store and region, so direct matching would require a cross join of
sales and filters. Instead, sales are aggregated per day, exploded across the eight wildcard patterns, and matched to
filters with an equi-join. Filters with identical criteria are deduplicated and evaluated once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions.money import money_sum
from balcao.operators.ordering import top_k
from balcao.operators.skew import join_lookup
from balcao.reports.measures import roll_up_totals, sales_count, sum_amounts
from balcao.reports.products import DEFAULT_TOP_K
from balcao.reports.selections import FILTER_DIMENSIONS

_WILDCARD_VALUE = "Todas"
_DIMENSION_BITS = {name: 2**index for index, name in enumerate(FILTER_DIMENSIONS)}
_FIXED_BYTES_PER_FILTER = 96


def saved_filter_metrics(sales: DataFrame, filters: DataFrame) -> DataFrame:
    """Return sales count, gross revenue, profit and average ticket per filter, including filters with no matches."""
    measures = [
        sales_count(),
        F.expr("count(total_venda) AS priced"),
        *sum_amounts("gross_revenue", "profit"),
    ]
    distinct_filters, filter_mapping = _deduplicate_filters(filters)
    metrics = (
        _join_daily_totals(sales, distinct_filters, measures)
        .groupBy("question_id")
        .agg(
            F.expr("sum(sales_count) AS selected_rows"),
            *roll_up_totals("gross_revenue", "profit"),
            F.try_divide(money_sum("gross_revenue"), F.sum("priced")).alias(
                "average_ticket"
            ),
        )
    )
    filter_metrics = filter_mapping.join(metrics, "question_id", "left").drop(
        "question_id"
    )
    return filter_metrics.fillna(0, ["selected_rows", "gross_revenue", "profit"])


def saved_filter_top_products(
    sales: DataFrame, filters: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products by gross revenue for each filter."""
    measures = [F.expr("sum(quantidade) AS units"), *sum_amounts("gross_revenue")]
    distinct_filters, filter_mapping = _deduplicate_filters(filters)
    product_totals = (
        _join_daily_totals(sales, distinct_filters, measures, by=["produto"])
        .groupBy("question_id", F.expr("produto AS product"))
        .agg(
            F.expr("coalesce(sum(units), 0) AS units"), *roll_up_totals("gross_revenue")
        )
    )
    top_products = top_k(
        product_totals, k, "gross_revenue", "product", per=["question_id"]
    )
    return filter_mapping.join(top_products, "question_id").select(
        "filter_id", "list_position", "product", "units", "gross_revenue"
    )


def _deduplicate_filters(filters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct filter criteria, keyed by ``question_id``, and a mapping from ``filter_id`` to that key."""
    bitmask_sql = " + ".join(
        f"if({name} != '{_WILDCARD_VALUE}', {bit}, 0)"
        for name, bit in _DIMENSION_BITS.items()
    )
    period_sql = "if(data_ini IS NULL OR data_fim IS NULL, NULL, struct(data_ini, data_fim)) AS period"
    normalized_filters = _mask_wildcard_dimensions(
        filters.withColumn("pattern", F.expr(bitmask_sql))
    ).selectExpr(
        "filter_id",
        f"struct(pattern, {', '.join(FILTER_DIMENSIONS)}, {period_sql}) AS question",
    )
    distinct_filters = normalized_filters.groupBy("question").agg(
        F.expr("min(filter_id) AS question_id")
    )
    return distinct_filters.select(
        "question_id", "question.*"
    ), normalized_filters.join(distinct_filters, "question").drop("question")


def _join_daily_totals(
    sales: DataFrame,
    distinct_filters: DataFrame,
    measures: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate sales by day and join the totals to every distinct filter they match."""
    # A period ends at 00:00 on its end date, so a sale later in the day matches only if the period reaches the next day.
    day_sql = "date(data_venda) AS day"
    min_end_date_sql = "date(data_venda - INTERVAL 1 MICROSECOND) + 1 AS needs_until"
    daily_totals = sales.groupBy(
        *FILTER_DIMENSIONS, *by, F.expr(day_sql), F.expr(min_end_date_sql)
    ).agg(*measures)
    if by:
        # Co-locate each product's totals so partial aggregation reduces the join fan-out before the shuffle.
        # Rebalancing also splits a skewed product that is too large for one task.
        daily_totals = daily_totals.hint("rebalance", *by)
    exploded_totals = _mask_wildcard_dimensions(
        daily_totals.withColumn(
            "pattern", F.expr(f"explode(sequence(0, {sum(_DIMENSION_BITS.values())}))")
        )
    )

    lookup_bytes_sql = f"coalesce(sum(octet_length(concat({', '.join(FILTER_DIMENSIONS)})) + {_FIXED_BYTES_PER_FILTER}), 0)"
    joined = join_lookup(
        exploded_totals,
        distinct_filters,
        ["pattern", *FILTER_DIMENSIONS],
        lookup_bytes=distinct_filters.selectExpr(lookup_bytes_sql).first()[0],
        spread_by=["day", *by],
    )
    return joined.where(
        "period IS NULL OR (day >= period.data_ini AND needs_until <= period.data_fim)"
    )


def _mask_wildcard_dimensions(df: DataFrame) -> DataFrame:
    """Set dimensions that are wildcards in the row's ``pattern`` bitmask to an empty string so they compare equal."""
    return df.withColumns(
        {
            name: F.expr(f"if(pattern & {bit} = 0, '', {name})")
            for name, bit in _DIMENSION_BITS.items()
        }
    )
