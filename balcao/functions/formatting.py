"""Format numbers and dates for display. Nulls are preserved.

Numbers are rounded half to even from the double's exact value, and negative numbers keep their sign even when they
round to zero. ``format_number`` behaves this way; ``format_string`` does not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balcao.functions.text import sql_text


def format_amount(amount: str, decimals: int = 2, prefix: str = "R$ ") -> Column:
    """Format with comma thousands separators: ``R$ 1,234.56``, or ``5,000`` for a count with no decimals or prefix."""
    return F.expr(f"concat({sql_text(prefix)}, format_number({amount}, {decimals:d}))")


def format_brl(amount: str) -> Column:
    """Format with Brazilian separators: ``R$ 1.234,56``."""
    return F.expr(f"concat('R$ ', translate(format_number({amount}, 2), ',.', '.,'))")


def format_plain(
    number: str, decimals: int = 0, prefix: str = "", suffix: str = ""
) -> Column:
    """Format without thousands separators: ``R$ 1234K``."""
    digits = f"replace(format_number({number}, {decimals:d}), ',', '')"
    return F.expr(f"concat({sql_text(prefix)}, {digits}, {sql_text(suffix)})")


def format_percent(percentage: str, decimals: int = 1) -> Column:
    """Format a percentage: ``21.2%``."""
    return format_plain(percentage, decimals, suffix="%")


def format_day_first(timestamp: str) -> Column:
    """Format as ``dd/MM/yyyy``. Avoids ``date_format``, which converts through the session time zone."""
    return F.expr(f"array_join(reverse(split(string(date({timestamp})), '-')), '/')")
