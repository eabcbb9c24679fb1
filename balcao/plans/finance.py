"""Queries for tax, fees, losses and what-if rate scenarios."""

from pyspark.sql import DataFrame, SparkSession

from balcao.plans import inputs
from balcao.plans.shared_sql import (
    COST_SQL,
    GROSS_SQL,
    MONTH_END_SQL,
    PROFIT_SQL,
    SALES_CTE,
    cents_sql,
    curate_sales_sql,
    strip_sql,
    strip_dimensions_sql,
    total,
)
from balcao.reports import finance
from balcao.sources.tables import read_table


def monthly_tax_and_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tax and payment fees by store and month."""
    return finance.monthly_tax_and_fees(inputs.sales(spark, data_dir))


MONTHLY_TAX_AND_FEES_SQL = f"""{SALES_CTE}
SELECT loja AS store, {MONTH_END_SQL} AS month_end, {GROSS_SQL} AS gross_revenue, {total("imposto_pago")} AS tax,
    {total("taxa_pagamento_pago")} AS fees, {PROFIT_SQL} AS profit,
    count(total_venda) - count(taxa_pagamento_pago) AS unknown_fee_rows
FROM sales GROUP BY ALL"""


def profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store's revenue with cost plus profit, grouping sales by which input is missing."""
    return finance.profit_reconciliation(inputs.sales(spark, data_dir))


PROFIT_RECONCILIATION_SQL = f"""{SALES_CTE}
SELECT loja AS store,
    CASE WHEN total_venda IS NULL THEN 'no_gross' WHEN taxa_pagamento_pago IS NULL THEN 'no_fee'
        WHEN custo_unitario IS NULL THEN 'no_unit_cost' ELSE 'complete' END AS status,
    count(*) AS sales_count, {GROSS_SQL} AS gross_revenue, {COST_SQL} AS cost, {PROFIT_SQL} AS profit
FROM sales GROUP BY ALL"""


def loss_making_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with negative profit and the cause of each loss."""
    return finance.loss_making_sales(inputs.load_curated_sales(spark, data_dir))


LOSS_MAKING_SALES_SQL = f"""{SALES_CTE}
SELECT row_id, loja, produto, total_venda AS gross, -{cents_sql("lucro_venda")} / 100 AS loss,
    if(preco_unitario < custo_unitario, 'below_cost', 'tax_and_fee') AS cause
FROM curated WHERE quantidade > 0 AND loss > 0"""


def documented_rules_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store profit if strings are trimmed before the rate lookup and unknown payment methods incur no fee."""
    return finance.documented_rules_impact(inputs.sales(spark, data_dir))


DOCUMENTED_RULES_IMPACT_SQL = f"""{SALES_CTE}, tidy AS ({strip_dimensions_sql("raw_sales")}), repriced AS (
    SELECT row_id, total_venda - (custo_produtos + imposto_pago + coalesce(taxa_pagamento_pago, 0)) AS alternative
    FROM ({curate_sales_sql("tidy")})
)
SELECT loja AS store, {PROFIT_SQL} AS coded_profit, {total("alternative")} AS alternative_profit,
    count(alternative) - count(lucro_venda) AS recovered_rows,
    count(*) FILTER ({cents_sql("alternative")} != {cents_sql("lucro_venda")}) AS changed_rows
FROM sales JOIN repriced USING (row_id) GROUP BY loja"""


def rate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tax, fees and profit by store for each configured rate scenario."""
    return finance.rate_scenarios(
        inputs.load_curated_sales(spark, data_dir),
        read_table(spark, data_dir, "rate_rules"),
    )


RATE_SCENARIOS_SQL = f"""{SALES_CTE}, rules AS (
    SELECT * REPLACE (if(isfinite(rate), rate, NULL) AS rate) FROM rate_rules
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY scenario, kind, applies_to)
), rated AS (
    SELECT s.scenario, loja, total_venda, custo_produtos,
        (SELECT first(rate ORDER BY applies_to NULLS LAST) FROM rules r
            WHERE r.scenario = s.scenario AND kind = 'tax' AND (applies_to IS NULL OR applies_to = categoria)
        ) AS tax_rate,
        (SELECT first(rate ORDER BY applies_to NULLS LAST) FROM rules r
            WHERE r.scenario = s.scenario AND kind = 'fee' AND (applies_to IS NULL OR applies_to = forma_pagamento)
        ) AS fee_rate
    FROM curated, (SELECT DISTINCT scenario FROM rules) s
), priced AS (
    SELECT *, {cents_sql("total_venda * tax_rate")} / 100 AS tax_paid, {cents_sql("total_venda * fee_rate")} / 100 AS fee_paid,
        total_venda - (custo_produtos + tax_paid + fee_paid) AS lucro_venda
    FROM rated
)
SELECT scenario, {strip_sql("loja")} AS store, {total("tax_paid")} AS tax, {total("fee_paid")} AS fees,
    {PROFIT_SQL} AS profit, count(*) - count(lucro_venda) AS rows_without_profit
FROM priced GROUP BY ALL"""
