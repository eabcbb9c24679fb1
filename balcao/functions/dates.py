"""Date expressions for sales. Sale dates are timezone-naive, so nothing here depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts '2024', '2024-1-5', padding and zone suffixes, so the format is validated first.
_ISO_PATTERN = (
    r"^(?!0000)\d{4}-(?:0[1-9]|1[0-2])-[0-3]\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_DAY_FIRST_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_SLASHED_DATE_PATTERN = r"^(\d\d)/(\d\d)/(\d{4})"

# Non-ISO date formats used by stores, each mapped to the regex replacement that converts it to ISO.
SLASHED_FORMATS = {"dd/MM/yyyy": "$3-$2-$1", "MM/dd/yyyy": "$3-$1-$2"}


def parse_iso_timestamp(text: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` as a timestamp; return null otherwise."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_ISO_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def to_iso_string(text: str, date_format: str) -> Column:
    """Normalize a date string for ``parse_iso_timestamp``, given its format as the SQL expression ``date_format``.

    For the ``SLASHED_FORMATS``, the date is reordered, any time suffix is preserved, and non-matching text becomes
    null. For any other format, or null, the text is assumed to be ISO already.
    """
    branches = " ".join(
        f"""WHEN '{format_name}' THEN
            CASE WHEN {text} RLIKE r'{_SLASHED_DATE_PATTERN}' THEN regexp_replace({text}, r'{_SLASHED_DATE_PATTERN}', '{replacement}') END"""
        for format_name, replacement in SLASHED_FORMATS.items()
    )
    return F.expr(f"CASE {date_format} {branches} ELSE {text} END")


def parse_day_first_date(text: str) -> Column:
    """Parse a valid ``dd/MM/yyyy`` as a date; return null otherwise."""
    iso_sql = f"concat_ws('-', reverse(split({text}, '/')))"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DAY_FIRST_PATTERN}' THEN try_cast({iso_sql} AS DATE) END"
    )


def is_malformed_date(text: str) -> Column:
    """Check whether the text is non-null, non-empty and not a valid ISO date."""
    return F.expr(f"coalesce({text}, '') != ''") & F.isnull(parse_iso_timestamp(text))


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.year:04}-{day.month:02}-{day.day:02}'")


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(date({timestamp}), 'month')")


def month_end(timestamp: str) -> Column:
    """Return the last day of the timestamp's month, which monthly reports use as the month label."""
    return F.expr(f"last_day(date({timestamp}))")


def format_month(timestamp: str) -> Column:
    """Format the timestamp as ``yyyy-MM``."""
    return F.expr(f"left(string(date({timestamp})), 7)")
