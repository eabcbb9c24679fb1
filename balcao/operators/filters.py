"""Row filters for the dashboard."""

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions.dates import start_of_day

# Sentinel option in the dashboard's menus that means "no filter".
ALL_VALUES = "Todas"


def is_filter_active(value: str | None, all_values: str = ALL_VALUES) -> bool:
    """Return whether ``value`` is set to something other than the "no filter" sentinel ``all_values``."""
    return value is not None and value != all_values


@dataclass(frozen=True)
class Selection:
    """Filters selected on the data page. Every field is optional, and the region is case-insensitive.

    The date range runs from midnight of ``start`` to midnight of ``end``, so it excludes later times on the last day
    as well as undated sales. It is ignored unless both bounds are set.
    """

    category: str | None = None
    store: str | None = None
    region: str | None = None
    start: date | None = None
    end: date | None = None

    def matches(self) -> Column:
        """Return the filter predicate for dashboard sales."""
        # With plain equality Spark would add a null check, evaluating each cleaning expression a second time.
        conditions = [
            F.col(name).eqNullSafe(value)
            for name, value in self._exact_choices().items()
        ]
        if is_filter_active(self.region):
            conditions.append(F.col("regiao").eqNullSafe(self.region.title()))
        if self.start and self.end:
            conditions.append(_in_period(self.start, self.end))
        return reduce(operator.and_, conditions, F.lit(True))

    def may_match_raw(self) -> Column:
        """Return a looser predicate for raw sales that can be pushed down to Parquet to drop rows before curation."""
        if self.start and self.end:
            return self.may_match_unstripped() & date_pushdown_predicate(
                self.start, self.end
            )
        return self.may_match_unstripped()

    def may_match_unstripped(self) -> Column:
        """Return the category and store part of ``may_match_raw``, matching substrings to allow for whitespace."""
        conditions = (
            F.col(name).contains(value) for name, value in self._exact_choices().items()
        )
        return reduce(operator.and_, conditions, F.lit(True))

    def _exact_choices(self) -> dict[str, str]:
        filters = {"categoria": self.category, "loja": self.store}
        return {
            name: value for name, value in filters.items() if is_filter_active(value)
        }


ALL_SALES = Selection()


def date_pushdown_predicate(start: date, end: date = date.max) -> Column:
    """Build a Parquet pushdown predicate that keeps all raw sales in the date range, since ISO dates sort as text."""
    return F.col("data_venda").between(start.isoformat(), f"{end.isoformat()} 23:59:59")


def filter_equals(
    df: DataFrame, column: str, value: str | None = None, all_values: str = ALL_VALUES
) -> DataFrame:
    """Keep rows where ``column`` equals ``value``, or all rows if the filter is inactive."""
    return (
        df.where(F.col(column) == value) if is_filter_active(value, all_values) else df
    )


def filter_period(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Keep sales from midnight of ``start`` through midnight of ``end``, inclusive."""
    return sales.where(_in_period(start, end))


def filter_year(sales: DataFrame, year: int) -> DataFrame:
    """Keep sales in the given calendar year, regardless of time of day."""
    sale_ts = F.col("data_venda")
    return sales.where(
        (sale_ts >= start_of_day(date(year, 1, 1)))
        & (sale_ts < start_of_day(date(year + 1, 1, 1)))
    )


def filter_sales(sales: DataFrame, selection: Selection = ALL_SALES) -> DataFrame:
    """Keep the dashboard sales that match ``selection``."""
    return sales.where(selection.matches())


def _in_period(start: date, end: date) -> Column:
    return F.col("data_venda").between(start_of_day(start), start_of_day(end))
