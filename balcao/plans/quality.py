"""Data quality checks and profiling queries for raw and curated sales."""

from pyspark.sql import DataFrame, SparkSession

from balcao.operators import date_checks, duplicates, profiling
from balcao.operators.cleaning import null_non_finite
from balcao.plans import inputs
from balcao.plans.shared_sql import (
    SALE_FIELDS,
    TEXT_FIELDS,
    SALES_CTE,
    nullify_non_finite_sql,
    parse_sale_date_sql,
    strip_sql,
)
from balcao.schema import MEASURES, SALE, SALE_COLUMNS

# Curated columns that are null when their raw inputs are missing or invalid.
_FALLIBLE_COLUMNS = (
    "data_venda",
    "total_venda",
    "imposto_pago",
    "taxa_pagamento_porcentagem",
    "taxa_pagamento_pago",
    "custo_produtos",
    "custo_venda",
    "lucro_venda",
)


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw sales as a preview of a new load."""
    return null_non_finite(
        profiling.preview(inputs.load_raw_sales(spark, data_dir).drop("received_at"))
    )


PREVIEW_FIRST_ROWS_SQL = f"SELECT row_id, {SALE_FIELDS} FROM ({nullify_non_finite_sql('raw_sales')}) ORDER BY row_id LIMIT 10"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and non-null count of each raw sales column."""
    return profiling.column_profile(
        inputs.load_raw_sales(spark, data_dir).selectExpr(*SALE_COLUMNS)
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {position} AS column_position,
        '{field.dataType.simpleString()}' AS data_type,
        count({field.name}) AS non_null_count, count(*) - non_null_count AS null_count, count(*) AS row_count
    FROM ({nullify_non_finite_sql("raw_sales")})"""
    for position, field in enumerate(SALE)
)


def curated_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the date and derived amount columns of the curated sales."""
    return profiling.null_profile(
        inputs.load_curated_sales(spark, data_dir), _FALLIBLE_COLUMNS
    )


CURATED_COLUMN_PROFILE_SQL = SALES_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS non_null_count, count(*) - non_null_count AS null_count,
        count(*) AS row_count, min(row_id) FILTER ({name} IS NULL) AS first_null_row_id FROM curated"""
    for name in _FALLIBLE_COLUMNS
)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw sales, excluding first occurrences."""
    return duplicates.duplicate_count(inputs.load_raw_sales(spark, data_dir))


DUPLICATE_COUNT_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT ({SALE_FIELDS})) AS distinct_rows,
    row_count - distinct_rows AS duplicate_rows
FROM ({nullify_non_finite_sql("raw_sales")})"""


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate sale with the row ID of its first occurrence."""
    return duplicates.duplicate_sales(inputs.load_raw_sales(spark, data_dir))


DUPLICATE_SALES_SQL = f"""
SELECT row_id, min(row_id) OVER equal AS first_row_id, row_number() OVER (equal ORDER BY row_id) AS occurrence,
    count(*) OVER equal AS occurrences
FROM ({nullify_non_finite_sql("raw_sales")}) WINDOW equal AS (PARTITION BY {SALE_FIELDS}) QUALIFY occurrence > 1"""


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for gross revenue, tax, fee, cost and profit."""
    return profiling.describe_measures(inputs.load_curated_sales(spark, data_dir))


DESCRIBE_MEASURES_SQL = SALES_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, count({name}) AS value_count, favg({name}) AS mean_value,
        stddev_samp({name}) AS std_dev, min({name}) AS min_value, quantile_cont({name}, 0.25) AS p25,
        quantile_cont({name}, 0.5) AS p50, quantile_cont({name}, 0.75) AS p75, max({name}) AS max_value FROM curated"""
    for name in MEASURES
)


def text_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit string columns for values that differ only in case or surrounding whitespace."""
    return profiling.text_consistency_audit(inputs.load_raw_sales(spark, data_dir))


TEXT_CONSISTENCY_AUDIT_SQL = " UNION ALL ".join(
    f"""(WITH texts AS (SELECT {name} AS raw, {strip_sql(name)} AS bare FROM raw_sales WHERE {name} IS NOT NULL),
        spellings AS (SELECT bare, count(*) AS uses FROM texts GROUP BY bare),
        commonest AS (SELECT max(uses) AS uses FROM spellings GROUP BY lower(bare))
    SELECT '{name}' AS column_name, count(DISTINCT raw) AS distinct_raw, count(DISTINCT bare) AS distinct_stripped,
        count(DISTINCT lower(bare)) AS distinct_folded, count(*) FILTER (raw != bare) AS padded_rows,
        count(*) - (SELECT coalesce(sum(uses), 0)::BIGINT FROM commonest) AS case_variant_rows
    FROM texts)"""
    for name in TEXT_FIELDS
)


def strict_date_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each arrival day's batch would pass strict date parsing."""
    return date_checks.strict_date_gate(inputs.load_raw_sales(spark, data_dir))


STRICT_DATE_GATE_SQL = f"""
SELECT received_at::DATE AS received_date, count(*) AS row_count,
    count(*) FILTER (data_venda IS NULL OR data_venda = '') AS empty_dates, count(*) FILTER (bad) AS bad_dates,
    bad_dates = 0 AS accepted, min(row_id) FILTER (bad) AS first_bad_row_id,
    arg_min(data_venda, row_id) FILTER (bad) AS first_bad_value
FROM (SELECT *, data_venda != '' AND {parse_sale_date_sql("data_venda")} IS NULL AS bad FROM raw_sales) GROUP BY received_date"""


def day_first_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale dates that the ETL fails to parse, recovering those in dd/MM/yyyy format."""
    return date_checks.recover_day_first_dates(inputs.load_raw_sales(spark, data_dir))


DAY_FIRST_DATE_RECOVERY_SQL = rf"""
SELECT row_id, data_venda AS raw_value, if(
    regexp_full_match(data_venda, '\d\d/\d\d/\d{{4}}') AND data_venda NOT LIKE '%0000',
    try_strptime(data_venda, '%d/%m/%Y')::DATE, NULL
) AS recovered_date
FROM raw_sales WHERE data_venda != '' AND {parse_sale_date_sql("data_venda")} IS NULL"""
