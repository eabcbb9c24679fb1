"""All panels of the dashboard's overview page as one long-format table."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import month_start
from balcao.reports import payments, products, revenue
from balcao.reports.measures import (
    profit_margin_pct,
    preaggregate_sales_measures,
    sum_amounts,
)
from balcao.sources.folders import checkpoint, run_concurrently


def overview_panels(
    sales: DataFrame, start: date | None = None, category: str | None = None
) -> DataFrame:
    """Return one row per ``panel``, ``item`` and ``metric``. The filter applies only to the product summary.

    Sales are pre-aggregated twice: by store, payment method and month, and by product. Every panel is rolled up from
    one of those aggregates. A third scan reads only the dates, to find the product summary's end date.
    """
    grouped = sales.groupBy(
        "loja", "forma_pagamento", month_start("data_venda").alias("data_venda")
    )
    counts = F.expr("count(*) AS sales"), F.expr("count(total_venda) AS priced_sales")
    flagged_sales = sales.withColumn(
        "in_summary", products.product_summary_predicate(start, category, sales)
    )
    monthly_agg, product_agg = run_concurrently(
        sales.sparkSession,
        lambda: checkpoint(
            grouped.agg(*counts, *preaggregate_sales_measures()).drop("quantidade")
        ),
        lambda: checkpoint(
            flagged_sales.groupBy("produto", "in_summary").agg(
                *preaggregate_sales_measures()
            )
        ),
    )

    amount_sums = sum_amounts("gross_revenue", "profit")
    kpis = monthly_agg.agg(
        F.expr("coalesce(sum(sales), 0) AS sales_count"), *amount_sums
    )
    store_totals = monthly_agg.groupBy("loja").agg(
        F.expr("sum(priced_sales) AS sales_count"), *amount_sums
    )
    kpis, store_totals = (
        df.withColumn("margin_pct", profit_margin_pct()) for df in (kpis, store_totals)
    )
    payment_shares = payments.payment_revenue_share(monthly_agg)
    product_summary = products.product_totals(product_agg.where("in_summary"))
    panels = [
        unpivot_to_panel(
            "monthly_revenue",
            revenue.monthly_revenue(monthly_agg),
            ["month_end"],
            ["gross_revenue"],
        ),
        unpivot_to_panel(
            "overview_kpis", kpis, [], ["sales_count", "profit", "margin_pct"]
        ),
        unpivot_to_panel(
            "profit_yoy", revenue.profit_yoy(monthly_agg), [], ["change_pct"]
        ),
        unpivot_to_panel(
            "top_products_gross",
            products.top_products_gross(product_agg),
            ["product"],
            ["gross_revenue"],
        ),
        unpivot_to_panel(
            "revenue_by_product",
            products.product_totals(product_agg),
            ["product"],
            ["gross_revenue"],
        ),
        unpivot_to_panel(
            "payment_revenue_share",
            payment_shares,
            ["payment_method"],
            ["gross_revenue", "share_pct"],
        ),
        unpivot_to_panel("product_summary", product_summary, ["product"]),
        unpivot_to_panel("store_scorecard", store_totals, ["loja"]),
    ]
    return reduce(DataFrame.union, panels).drop("subitem")


def unpivot_to_panel(
    name: str, report: DataFrame, keys: Sequence[str], metrics: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``metrics`` (default: all non-key columns) into rows, with ``keys`` as ``item`` and ``subitem``."""
    metrics = metrics or [column for column in report.columns if column not in keys]
    item, subitem = [*keys, "NULL", "NULL"][:2]
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    return report.selectExpr(
        f"'{name}' AS panel",
        f"string({item}) AS item",
        f"string({subitem}) AS subitem",
        f"stack({len(metrics)}, {stack_args}) AS (metric, metric_value)",
    )
