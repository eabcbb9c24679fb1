"""Gap filling for monthly time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_months(monthly: DataFrame) -> DataFrame:
    """Fill in the missing months of a table with one row per ``month_end``, returning the rows in month order.

    Other columns are 0 in the added months, and rows with a null month are dropped. The number of months is bounded,
    so the series is aggregated into a single row; joining to a list of months would evaluate the input twice.
    """
    measures = [name for name in monthly.columns if name != "month_end"]
    map_entry = f"CASE WHEN month_end IS NOT NULL THEN struct(month_end, struct({', '.join(measures)})) END"
    # Stepping from the first of each month avoids the drift from February 28 to March 28.
    month_starts = "sequence(trunc(min(month_end), 'month'), trunc(max(month_end), 'month'), INTERVAL 1 MONTH)"
    series_df = monthly.agg(
        F.expr(f"{month_starts} AS starts"),
        F.expr(f"map_from_entries(collect_list({map_entry})) AS known"),
    )
    month_lookup = "day -> (last_day(day) AS month_end, known[last_day(day)] AS found)"
    months_df = series_df.selectExpr(f"inline(transform(starts, {month_lookup}))")
    return months_df.selectExpr(
        "month_end", *(f"coalesce(found.{name}, 0) AS {name}" for name in measures)
    )
