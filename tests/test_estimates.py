"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pytest

from balcao.operators import sketches
from balcao.plans import estimates
from balcao.plans.shared_sql import SALES_CTE
from balcao.schema import MEASURES
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_root / "sf0.1"


def fetch_sql_rows(query, data_dir):
    return list(zip(*run_sql(query, data_dir).to_pydict().values()))


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (
        exact > 0 or estimate == 0
    )


def test_quartiles(spark, data_dir):
    amounts = run_sql(
        f"{SALES_CTE} SELECT {', '.join(MEASURES)} FROM curated", data_dir
    )
    actual = collect_sorted_rows(
        estimates.describe_measures_approx(spark, str(data_dir))
    )
    assert [row[0] for row in actual] == sorted(MEASURES)
    for measure, count, *statistics in actual:
        values = amounts[measure].drop_null().to_numpy()
        assert (count, statistics[0], statistics[-1]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert statistics == sorted(statistics)
        for fraction, quartile in zip((0.25, 0.5, 0.75), statistics[1:]):
            assert np.sum(values < quartile) <= (fraction + 0.001) * count + 1
            assert np.sum(values <= quartile) >= (fraction - 0.001) * count - 1


def test_column_cardinality(spark, data_dir):
    actual = collect_sorted_rows(
        estimates.column_cardinality_approx(spark, str(data_dir))
    )
    assert len(actual) == 9
    for column, non_null_count, estimate in actual:
        [(expected_non_null, expected_distinct)] = fetch_sql_rows(
            f"SELECT count({column}), count(DISTINCT {column}) FROM raw_sales", data_dir
        )
        assert non_null_count == expected_non_null and is_close_count(
            estimate, expected_distinct
        )


def test_customers_per_store_and_period(spark, data_dir):
    expected = fetch_sql_rows(
        f"""{SALES_CTE} SELECT loja, period, count(*), count(DISTINCT cliente)
        FROM (SELECT *, unnest([strftime(data_venda, '%Y-%m'), strftime(data_venda, '%Y'), 'all']) AS period FROM sales)
        WHERE data_venda IS NOT NULL GROUP BY ALL ORDER BY ALL NULLS LAST""",
        data_dir,
    )
    actual = collect_sorted_rows(estimates.store_customers_approx(spark, str(data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        is_close_count(actual_row[3], expected_row[3])
        for actual_row, expected_row in zip(actual, expected)
    )


def test_frequent_products(spark, data_dir):
    product_counts_sql = f"{SALES_CTE} SELECT produto, count(*) FROM sales WHERE produto IS NOT NULL GROUP BY produto"
    counts = dict(fetch_sql_rows(product_counts_sql, data_dir))
    total = sum(counts.values())
    actual = collect_sorted_rows(
        estimates.frequent_products_approx(spark, str(data_dir))
    )
    assert {product for product, count in counts.items() if count >= 0.01 * total} <= {
        row[0] for row in actual
    }
    for product, estimate, total_rows in actual:
        assert total_rows == total and counts[product] >= 0.008 * total
        assert abs(estimate - counts[product]) <= 0.001 * total


def test_frequent_products_at_support_threshold_with_long_tail(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 1000 BETWEEN 1 AND 7 THEN 'rare' ELSE string(id) END AS produto"
    [(name, estimate, total)] = collect_sorted_rows(
        sketches.frequent_products_approx(spark.range(500_000).selectExpr(product_expr))
    )
    assert (name, total) == ("", 500_000) and abs(estimate - 5000) <= 500


def test_all_null_columns(spark):
    null_df = spark.createDataFrame(
        [(None, None)], "produto string, total_venda double"
    )
    assert collect_sorted_rows(
        sketches.describe_measures_approx(null_df, ["total_venda"])
    ) == [("total_venda", 0, *[None] * 5)]
    assert collect_sorted_rows(
        sketches.column_cardinality_approx(null_df, ["produto"])
    ) == [("produto", 0, 0)]
    assert collect_sorted_rows(sketches.frequent_products_approx(null_df)) == []
