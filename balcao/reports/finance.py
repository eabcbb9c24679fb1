"""Tax, fee and loss reports, and what-if analysis under alternative rates."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import month_end
from balcao.functions.money import null_if_not_finite, money_sum, round_money
from balcao.functions.text import strip
from balcao.operators.enrichment import (
    price_sales,
    with_fee_paid,
    with_profit,
    with_sale_cost,
    with_tax_paid,
)
from balcao.operators.ordering import group_row_number, with_window_aggregates
from balcao.operators.skew import join_lookup
from balcao.reports.measures import sales_count, sum_amounts
from balcao.rules import STANDARD_RATES, Rates
from balcao.sources.folders import checkpoint

# Maps each rule kind to the sales column it matches on and the rate column it sets.
_COLUMNS_BY_RULE_KIND = {
    "tax": ("categoria", "imposto_porcentagem"),
    "fee": ("forma_pagamento", "taxa_pagamento_porcentagem"),
}
_FIXED_BYTES_PER_RATE = 96


def monthly_tax_and_fees(sales: DataFrame) -> DataFrame:
    """Return tax and fees owed per store and month, with a count of sales that have a gross amount but a null fee."""
    return sales.groupBy(
        F.expr("loja AS store"), month_end("data_venda").alias("month_end")
    ).agg(
        *sum_amounts("gross_revenue", "tax", "fees", "profit"),
        F.expr(
            "count_if(total_venda IS NOT NULL AND taxa_pagamento_pago IS NULL) AS unknown_fee_rows"
        ),
    )


def profit_reconciliation(sales: DataFrame) -> DataFrame:
    """Group each store's sales by the reason profit is null, to explain why revenue differs from cost plus profit."""
    status_sql = """CASE
        WHEN total_venda IS NULL THEN 'no_gross'
        WHEN taxa_pagamento_pago IS NULL THEN 'no_fee'
        WHEN custo_unitario IS NULL THEN 'no_unit_cost'
        ELSE 'complete'
    END AS status"""
    grouped = sales.groupBy(F.expr("loja AS store"), F.expr(status_sql))
    return grouped.agg(sales_count(), *sum_amounts("gross_revenue", "cost", "profit"))


def loss_making_sales(curated: DataFrame) -> DataFrame:
    """Return sales that lost at least a cent, excluding returns, with the cause: priced below cost, or tax and fee."""
    losses = curated.withColumn("loss", round_money("-lucro_venda")).where(
        "quantidade > 0 AND loss > 0"
    )
    cause_sql = (
        "if(preco_unitario < custo_unitario, 'below_cost', 'tax_and_fee') AS cause"
    )
    return losses.selectExpr(
        "row_id", "loja", "produto", "total_venda AS gross", "loss", cause_sql
    )


def documented_rules_impact(
    sales: DataFrame, rates: Rates = STANDARD_RATES
) -> DataFrame:
    """Compare each store's booked profit with its profit if rates matched trimmed text and the default fee were 0."""
    repriced = price_sales(
        sales.withColumnRenamed("lucro_venda", "booked"),
        replace(rates, default_fee=0.0),
    )
    return repriced.groupBy(F.expr("loja AS store")).agg(
        money_sum("booked").alias("coded_profit"),
        money_sum("lucro_venda").alias("alternative_profit"),
        F.expr(
            "count_if(booked IS NULL AND lucro_venda IS NOT NULL) AS recovered_rows"
        ),
        F.count_if(round_money("booked") != round_money("lucro_venda")).alias(
            "changed_rows"
        ),
    )


def build_scenario_rate_lookup(curated: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a lookup of tax and fee rates per scenario for each category and payment method pair in the sales.

    Use the latest exact-match rule, falling back to the scenario's latest default rule. With neither, the rate is null.
    """
    latest_rules = (
        rules.groupBy("scenario", "kind", "applies_to")
        .agg(F.expr("max_by(rate, rule_id) AS rate"))
        .withColumn("rate", null_if_not_finite("rate"))
    )
    default_exprs = (
        f"max(if(kind = '{kind}' AND applies_to IS NULL, rate, NULL)) AS {kind}"
        for kind in _COLUMNS_BY_RULE_KIND
    )
    scenarios = with_window_aggregates(
        latest_rules.groupBy("scenario").agg(*map(F.expr, default_exprs)),
        ["scenario"],
        number=group_row_number(),
    )
    scenario_numbers = F.expr(f"explode(sequence(1L, {scenarios.count()}L))")
    distinct_keys = curated.select("categoria", "forma_pagamento").distinct()
    rate_lookup = (
        distinct_keys.withColumn("number", scenario_numbers)
        .join(scenarios, "number")
        .drop("number")
    )
    for kind, (key_column, rate_column) in _COLUMNS_BY_RULE_KIND.items():
        kind_rules = latest_rules.where(f"kind = '{kind}'")
        overrides = kind_rules.selectExpr(
            "scenario", f"applies_to AS {key_column}", "struct(rate) AS own"
        )
        rate_lookup = rate_lookup.join(overrides, ["scenario", key_column], "left")
        rate_lookup = rate_lookup.withColumn(
            rate_column, F.expr(f"if(own IS NULL, {kind}, own.rate)")
        ).drop("own", kind)
    return rate_lookup


def rate_scenarios(curated: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute tax, fees and profit per store under each scenario in the rate rules.

    Takes curated sales because rates match on untrimmed text. Rounding is per sale, so every sale is priced under
    every scenario. Pricing runs map-side, so only the partial sums per scenario and store are shuffled.
    """
    join_key = F.expr("struct(categoria, forma_pagamento)")
    rate_lookup = checkpoint(
        build_scenario_rate_lookup(curated, rules)
        .withColumn("terms", join_key)
        .drop("categoria", "forma_pagamento")
    )
    concat_sql = "concat_ws('', scenario, terms.categoria, terms.forma_pagamento)"
    lookup_bytes = rate_lookup.selectExpr(
        f"coalesce(sum(octet_length({concat_sql}) + {_FIXED_BYTES_PER_RATE}), 0)"
    ).first()[0]

    keyed_sales = curated.withColumns({"store": strip("loja"), "terms": join_key})
    sales = keyed_sales.select(
        "row_id", "store", "terms", "total_venda", "custo_produtos"
    )
    priced_sales = (
        join_lookup(
            sales,
            rate_lookup,
            ["terms"],
            lookup_bytes=lookup_bytes,
            spread_by=["row_id"],
        )
        .transform(with_tax_paid)
        .transform(with_fee_paid)
        .transform(with_sale_cost)
        .transform(with_profit)
    )
    return priced_sales.groupBy("scenario", "store").agg(
        *sum_amounts("tax", "fees", "profit"),
        F.expr("count_if(lucro_venda IS NULL) AS rows_without_profit"),
    )
