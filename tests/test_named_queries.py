"""Compare each deterministic named query against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from balcao.learning.neighbors import InsufficientTrainingRowsError
from balcao.plans.catalog import get_named_queries, get_reference_sql
from balcao.sources.tables import TABLE_SCHEMAS
from tests.support import assert_same_table, run_sql, write_parquet

QUERIES = get_named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Queries that use a different code path for large inputs.
SIZE_DEPENDENT_QUERIES = [
    "duplicate_sales",
    "describe_measures",
    "revenue_by_product",
    "filter_options",
    "saved_filter_top_products",
    "product_ticket_quartiles",
    "product_revenue_concentration",
    "store_ranking",
    "payment_mix_by_month",
    "rate_scenarios",
    "store_share_report",
    "beach_nearest_neighbors",
    "beach_cross_validation",
    "embedding_holdout_predictions",
    "missing_category_prediction",
]

# Queries that must return rows or write tables even when the input is empty.
EMPTY_INPUT_QUERIES = [
    "dashboard_load",
    "column_profile",
    "curated_column_profile",
    "duplicate_count",
    "describe_measures",
    "text_consistency_audit",
    "kpi_cards",
    "overview_page",
    "sale_date_bounds",
    "selection_metrics",
    "selection_export",
    "region_dashboard",
    "monthly_table_publish",
    "incremental_load",
    "revision_upsert",
    "stream_sales_etl",
    "stream_monthly_revenue",
]


def check(spark, name, data_dir):
    query = QUERIES[name]
    assert_same_table(
        query(spark, str(data_dir)), run_sql(get_reference_sql(query), data_dir)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", [], schema)
    return data_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Return a completed future per selected case. Cases run concurrently as one small job leaves most cores idle."""
    data_dirs = {
        "sample": data_root / "sf0.001",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    cases = [(params["name"], params["tables"]) for params in selected]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, tables): pool.submit(check, spark, name, data_dirs[tables])
            for name, tables in cases
        }


@pytest.mark.parametrize(
    "name, tables",
    [
        *product(WITH_SQL, ["sample", "awkward"]),
        *product(EMPTY_INPUT_QUERIES, ["empty"]),
    ],
)
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_path_matches_reference_sql(
    spark, awkward_dir, at_scale, name
):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "beach_train_and_evaluate",
        "beach_classify_requests",
        "beach_k_sweep",
        "beach_cross_validation",
        "embedding_neighbors_approx",
        "missing_category_prediction",
        "stream_beach_requests",
    ],
)
def test_classifiers_raise_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(InsufficientTrainingRowsError):
        QUERIES[name](spark, str(empty_dir))
