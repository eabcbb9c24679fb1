"""Approximate aggregations with known error bounds, for inputs where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from balcao.operators import sketches
from balcao.plans import inputs
from balcao.schema import TEXT_COLUMNS


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of gross revenue, tax, fee, cost and profit, with a relative rank error of 0.001."""
    return sketches.describe_measures_approx(inputs.load_curated_sales(spark, data_dir))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column to identify candidate filter columns."""
    return sketches.column_cardinality_approx(
        inputs.load_raw_sales(spark, data_dir), ("data_venda", *TEXT_COLUMNS)
    )


def store_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct customer count by month, by year and overall."""
    return sketches.store_customers_approx(inputs.sales(spark, data_dir))


def frequent_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear in at least 1% of sales, with approximate counts."""
    return sketches.frequent_products_approx(inputs.sales(spark, data_dir))
