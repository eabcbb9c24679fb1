"""Type casting and value normalization. None of these transformations adds or removes rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import SLASHED_FORMATS, to_iso_string, parse_iso_timestamp
from balcao.functions.money import null_if_not_finite
from balcao.functions.text import sql_text, strip, title_case, unique_column_name
from balcao.schema import REPORT_DIMENSIONS, TEXT_COLUMNS, UNIT_AMOUNTS

# The retail chain's sales regions.
REGIONS = ("Sudeste", "Sul", "Nordeste", "Centro-Oeste")


def cast_text_columns(
    sales: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Cast columns that arrived as another type, such as numeric store codes, to string. Nulls are preserved."""
    dtypes = dict(sales.dtypes)
    casts = {
        name: F.col(name).cast("string") for name in columns if dtypes[name] != "string"
    }
    return sales.withColumns(casts) if casts else sales


def null_non_finite(
    sales: DataFrame, columns: Sequence[str] = UNIT_AMOUNTS
) -> DataFrame:
    """Replace NaN and infinities with null, so that sums skip them instead of becoming NaN."""
    return sales.withColumns({name: null_if_not_finite(name) for name in columns})


def parse_dates_lenient(
    sales: DataFrame, column: str = "data_venda", fmt: str | None = None
) -> DataFrame:
    """Parse dates as ISO, or with the Spark pattern ``fmt``. Invalid values become null and their rows are kept.

    ISO, ``dd/MM/yyyy`` and ``MM/dd/yyyy`` dates may be followed by a time.
    """
    if fmt in (None, "yyyy-MM-dd"):
        return sales.withColumn(column, parse_iso_timestamp(column))
    if fmt in SLASHED_FORMATS:
        return parse_dates_lenient(
            sales.withColumn(column, to_iso_string(column, sql_text(fmt))), column
        )
    # Only the time-zone-aware timestamp parser is lenient. Parsing as UTC avoids daylight saving shifts.
    utc_timestamp = (
        f"try_to_timestamp(concat({column}, ' UTC'), {sql_text(f'{fmt} VV')})"
    )
    timestamp_ntz = F.expr(
        f"timestampadd(MICROSECOND, unix_micros({utc_timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return sales.withColumn(column, timestamp_ntz)


def normalize_dates_to_iso(raw_df: DataFrame, fmt: str | None) -> DataFrame:
    """Convert raw sale dates from ``fmt`` to the ISO strings that downstream steps expect.

    Empty values stay empty. Unparseable values are suffixed with the format so they can't be mistaken for ISO dates.
    """
    if fmt is None:
        return raw_df
    temp_column = unique_column_name("_moment", raw_df.columns)
    parsed_df = parse_dates_lenient(
        raw_df.withColumn(temp_column, F.col("data_venda")), temp_column, fmt
    )
    fallback = (
        f"if(data_venda = '', '', concat(data_venda, {sql_text(f' (not {fmt})')}))"
    )
    iso_string = F.expr(f"coalesce(left(string({temp_column}), 19), {fallback})")
    return parsed_df.withColumn("data_venda", iso_string).drop(temp_column)


def parse_dates_strict(sales: DataFrame, column: str = "data_venda") -> DataFrame:
    """Parse ISO dates. Empty values become null; an invalid value fails the job and is included in the error."""
    raise_if_nonempty = F.expr(
        f"""CASE WHEN {column} != '' THEN raise_error(concat('bad {column}: "', {column}, '"')) END"""
    )
    return sales.withColumn(
        column, F.coalesce(parse_iso_timestamp(column), raise_if_nonempty)
    )


def normalize_region(sales: DataFrame) -> DataFrame:
    """Title-case ``regiao``, which stores send with inconsistent casing."""
    return sales.withColumn("regiao", title_case("regiao", common=REGIONS))


def strip_dimensions(
    sales: DataFrame, columns: Sequence[str] = REPORT_DIMENSIONS
) -> DataFrame:
    """Trim the columns that reports group and filter by, so that values differing only in padding group together."""
    return sales.withColumns({name: strip(name) for name in columns})


def select_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns named by the keys of ``mapping``, in order, and rename them to its values."""
    return df.select(*(F.col(old).alias(new) for old, new in mapping.items()))
