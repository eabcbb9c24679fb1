"""Monetary arithmetic in BRL that is exact to the cent and independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENTS_PER_BLOCK = 2**20


def null_if_not_finite(number: str) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.expr(f"CASE WHEN abs({number}) < double('Infinity') THEN {number} END")


def to_cents(amount: str) -> Column:
    """Convert the amount to cents, rounding half to even."""
    return F.expr(f"rint(({amount}) * 100)")


def round_money(amount: str) -> Column:
    """Round the amount to the nearest cent, half to even.

    This rounds the scaled double directly. ``round`` and ``bround`` use its decimal string representation instead,
    which gives a result one cent different for some amounts.
    """
    return F.expr(f"rint(({amount}) * 100) / 100")


def money_sum(amount: str, window_spec: str | None = None) -> Column:
    """Sum cent-rounded amounts exactly, returning 0 if there are none. ``window_spec`` is an optional SQL window.

    Summing doubles depends on row order, summing decimals is slow, and a 64-bit sum of cents can overflow on a single
    extreme quantity. Instead, whole blocks of cents and their remainders are summed separately, which is exact for
    trillions of sales and cannot fail on an outlier. The results can safely be re-aggregated.
    """
    over_clause = "" if window_spec is None else f" OVER ({window_spec})"
    cents = f"rint(({amount}) * 100)"
    blocks = f"rint({cents} / {_CENTS_PER_BLOCK})"
    remainder = f"try_cast({cents} - {blocks} * {_CENTS_PER_BLOCK} AS BIGINT)"
    return F.expr(
        f"coalesce((sum({blocks}){over_clause} * {_CENTS_PER_BLOCK} + sum({remainder}){over_clause}) / 100, 0)"
    )


def percent_of(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0."""
    return F.expr(f"try_divide({part}, {total}) * 100")


def percent_change(base: str, current: str) -> Column:
    """Return the percentage change from ``base`` to ``current``, or 0 if the base is 0 or either value is null."""
    return F.expr(f"coalesce(try_divide(({current}) - ({base}), {base}) * 100, 0)")
