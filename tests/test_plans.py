"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import io
import re

import pytest

from balcao.functions.text import WHITE_SPACE
from balcao.jobs.dashboard_input import DashboardSales
from balcao.jobs.monthly_table import publish_monthly_table, read_monthly_table
from balcao.operators.skew import bloom_prefilter
from balcao.plans import inputs
from balcao.plans.catalog import get_named_queries
from balcao.reports import overview
from balcao.sources.tables import read_table
from tests.support import settings

QUERIES = get_named_queries()


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        df.collect()
        plan = (
            df._jdf.queryExecution().executedPlan().toString().replace(WHITE_SPACE, "")
        )
    final_lines, initial_plan_indent = [], None
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if initial_plan_indent is not None and indent <= initial_plan_indent:
            initial_plan_indent = None
        if initial_plan_indent is None and "== Initial Plan ==" in line:
            initial_plan_indent = indent
        if initial_plan_indent is None:
            final_lines.append(line)
    return "\n".join(final_lines)


def test_curation_runs_in_single_codegen_stage(spark, data_dir):
    plan = get_final_plan(inputs.sales(spark, data_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert all("*(1)" in line for line in plan.splitlines() if "Project" in line)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("monthly_revenue", "data_venda quantidade preco_unitario"),
        ("top_products_gross", "produto quantidade preco_unitario"),
        ("payment_revenue_share", "quantidade preco_unitario forma_pagamento"),
        (
            "kpi_cards",
            "data_venda categoria quantidade preco_unitario custo_unitario forma_pagamento",
        ),
        ("sale_date_bounds", "data_venda"),
        ("strict_date_gate", "row_id data_venda received_at"),
        ("store_customers_approx", "data_venda cliente loja"),
    ],
)
def test_reports_scan_sales_once_with_column_pruning(spark, data_dir, name, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*?)>", get_final_plan(QUERIES[name](spark, data_dir))
    )
    assert [re.findall(r"(\w+):", schema) for schema in read_schemas] == [
        columns.split()
    ]


@pytest.mark.parametrize(
    "name, predicates",
    [
        (
            "selection_metrics",
            [
                "StringContains(loja,Loja Orvalume)",
                "GreaterThanOrEqual(data_venda,2023-03-01)",
            ],
        ),
        (
            "filter_year",
            [
                "GreaterThanOrEqual(data_venda,2024-01-01)",
                "LessThanOrEqual(data_venda,2024-12-31 23",
            ],
        ),
        ("filtered_totals", ["StringContains(categoria,Eletrônicos)"]),
        (
            "product_summary",
            [
                "StringContains(categoria,Eletrônicos)",
                "GreaterThanOrEqual(data_venda,2024-01-01)",
            ],
        ),
    ],
)
def test_filters_are_pushed_down_to_parquet_scan(
    spark, data_dir, monkeypatch, name, predicates
):
    monkeypatch.setattr(
        "balcao.operators.ordering.checkpoint", lambda df: df
    )  # Skip checkpointing to keep the scan in the plan.
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", get_final_plan(QUERIES[name](spark, data_dir))
    )
    assert any(
        all(predicate in scan_filters for predicate in predicates)
        for scan_filters in pushed_filters
    )


def test_overview_page_scans_sales_three_times(spark, data_dir, monkeypatch):
    captured_dfs = []

    def checkpoint_spy(df, checkpoint=overview.checkpoint):
        captured_dfs.append(df.select("*"))
        return checkpoint(df)

    monkeypatch.setattr(overview, "checkpoint", checkpoint_spy)
    captured_dfs.append(overview.overview_panels(inputs.sales(spark, data_dir)))
    assert sum(get_final_plan(df).count("FileScan") for df in captured_dfs) == 3


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = bloom_prefilter(spark.range(200_000), keys_df, "id")
        assert "SortMergeJoin" not in get_final_plan(filtered_df)
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 20_100


def test_month_filters_use_partition_pruning(spark, data_dir, tmp_path):
    publish_monthly_table(spark, f"{data_dir}/raw_sales.parquet", str(tmp_path))
    plan = get_final_plan(
        read_monthly_table(spark, str(tmp_path)).where("sale_month = '2024-11'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2024-11", plan)
    selected_df = DashboardSales(spark, str(tmp_path), "monthly").select(
        inputs.FLAGSHIP_SELECTION
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2023-03[^]]*<= 2024-11",
        get_final_plan(selected_df),
    )


def test_top_k_limit_is_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_final_plan(
        QUERIES["top_products_gross"](spark, data_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(QUERIES["top_products_per_store_month"](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "saved_filter_metrics",
        "rate_scenarios",
        "store_monthly_trend",
        "embedding_holdout_predictions",
    ],
)
def test_many_to_many_queries_avoid_cross_joins(spark, data_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_final_plan(QUERIES[name](spark, data_dir)),
    )
