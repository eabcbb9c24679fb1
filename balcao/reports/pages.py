"""The panels of all four dashboard pages as one long-format table."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions.money import money_sum
from balcao.operators.filters import ALL_SALES, Selection
from balcao.operators.ordering import with_rank
from balcao.reports import products, stores
from balcao.reports.measures import (
    profit_margin_pct,
    sales_count,
    preaggregate_sales_measures,
    sum_amounts,
)
from balcao.reports.overview import unpivot_to_panel, overview_panels
from balcao.reports.selections import selection_metrics
from balcao.sources.folders import checkpoint, run_concurrently


def product_panels(sales: DataFrame) -> DataFrame:
    """Build the product analysis page in one scan: top products, category totals and product margins."""
    product_agg = checkpoint(
        sales.groupBy("produto", "categoria").agg(
            sales_count(), *preaggregate_sales_measures()
        )
    )
    category_totals = product_agg.groupBy("categoria").agg(
        _sum_sales_counts("sales_count"), *sum_amounts("gross_revenue", "profit")
    )
    panels = [
        unpivot_to_panel(
            "top_products_gross",
            products.top_products_gross(product_agg).drop("revenue_text"),
            ["product"],
        ),
        unpivot_to_panel("category_summary", category_totals, ["categoria"]),
        unpivot_to_panel(
            "product_margins", products.product_margins(product_agg), ["product"]
        ),
    ]
    return reduce(DataFrame.union, panels)


def store_panels(sales: DataFrame) -> DataFrame:
    """Build the store analysis page in one scan: the scorecard, regional map totals and store ranking by region."""
    amount_sums = (
        money_sum(name).alias(name)
        for name in ("total_venda", "custo_venda", "lucro_venda")
    )
    priced_count = F.expr("count(total_venda) AS priced_sales")
    store_agg = checkpoint(
        sales.groupBy("loja", "regiao", "estado").agg(
            sales_count(), priced_count, *amount_sums
        )
    )
    store_totals = store_agg.groupBy("loja").agg(
        _sum_sales_counts("priced_sales"),
        *sum_amounts("gross_revenue", "cost", "profit"),
    )
    scorecard = with_rank(
        store_totals.withColumn("margin_pct", profit_margin_pct()),
        "profit_rank",
        "profit",
        "loja",
    )
    regional_totals = store_agg.groupBy("regiao", "estado").agg(
        _sum_sales_counts("sales_count"), *sum_amounts("gross_revenue", "profit")
    )
    panels = [
        unpivot_to_panel("store_scorecard", scorecard, ["loja"]),
        unpivot_to_panel("regional_summary", regional_totals, ["regiao", "estado"]),
        unpivot_to_panel(
            "store_ranking", stores.store_ranking(store_agg), ["region", "store"]
        ),
    ]
    return reduce(DataFrame.union, panels)


def build_dashboard_panels(
    sales: DataFrame,
    selection: Selection = ALL_SALES,
    summary_start: date | None = None,
    summary_category: str | None = None,
) -> DataFrame:
    """Return one row per ``page``, ``panel``, ``item``, ``subitem`` and ``metric``.

    ``selection`` filters the data page; ``summary_start`` and ``summary_category`` filter the overview's product
    summary. Each page scans only the columns it needs, so ``sales`` should be backed by a columnar table.
    """
    builders = (
        partial(overview_panels, start=summary_start, category=summary_category),
        product_panels,
        store_panels,
    )
    overview_page, product_page, store_page = run_concurrently(
        sales.sparkSession, *(partial(builder, sales) for builder in builders)
    )
    pages = {
        "overview": overview_page.selectExpr(
            "panel", "item", "string(NULL) AS subitem", "metric", "metric_value"
        ),
        "data": unpivot_to_panel(
            "selection_metrics", selection_metrics(sales, selection), []
        ),
        "products": product_page,
        "stores": store_page,
    }
    return reduce(
        DataFrame.union,
        (panels.selectExpr(f"'{name}' AS page", "*") for name, panels in pages.items()),
    )


def _sum_sales_counts(count_column: str) -> Column:
    return F.sum(count_column).alias("sales_count")
