"""Row numbers, ranks and running totals that never sort a large table or group in a single task.

A plain window processes each window partition in one task. Here the rows are range-partitioned by their sort order
instead, and each range is windowed in its own task. Groups that span several ranges are then corrected from a summary
with at most two rows per range, for its first and last group. Large groups therefore cause no skew.

These functions evaluate their input eagerly and checkpoint it to the shared folder, so aggregate or filter it first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balcao.sources.folders import checkpoint

_RANGE_GROUP_KEYS = ["_range", "_group"]
_RANGE_WINDOW = "PARTITION BY _group ORDER BY _range"
_PRECEDING_RANGES_WINDOW = (
    f"{_RANGE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate for ``with_window_aggregates``. Its function must be able to merge its own partial results."""

    function: str
    value: str
    running: bool = False


def running_sum(expr: str) -> WindowAggregate:
    """Define the cumulative sum of a non-null SQL expression within the group, including the current row."""
    return WindowAggregate("sum", expr, running=True)


def group_row_number() -> WindowAggregate:
    """Define the 1-based row number within the group."""
    return running_sum("1")


def group_sum(expr: str) -> WindowAggregate:
    """Define the sum of a SQL expression over the whole group."""
    return WindowAggregate("sum", expr)


def group_min(expr: str) -> WindowAggregate:
    """Define the minimum of a SQL expression over the whole group."""
    return WindowAggregate("min", expr)


def ranking_order(measure: str, key: str) -> list[Column]:
    """Return the sort order for all rankings: ``measure`` descending, then ``key`` by code point, nulls last."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort a report for display. Reports store their rank in a column and are otherwise unordered."""
    return df.orderBy(*ranking_order(measure, key))


def top_k(
    df: DataFrame, k: int, measure: str, key: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or grouped by the ``per`` columns, numbered by ``list_position``.

    In both cases Spark keeps only ``k`` rows per task and group before the shuffle.
    """
    sort_order = ranking_order(measure, key)
    if per:
        row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*sort_order))
        return df.withColumn("list_position", row_number).where(
            f"list_position <= {k:d}"
        )
    sort_struct = (
        f"struct({measure} IS NULL, -{measure}, {key} IS NULL, {key}, struct(*) AS row)"
    )
    top_rows = (
        df.orderBy(*sort_order)
        .limit(k)
        .selectExpr(f"sort_array(collect_list({sort_struct})).row AS leaders")
    )
    return top_rows.selectExpr("posexplode(leaders)").selectExpr(
        "col.*", "pos + 1 AS list_position"
    )


def with_window_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add running and whole-group aggregates, over all rows or grouped by the ``per`` columns.

    ``order_by`` must uniquely identify each row within its group.
    """
    partitioned, num_ranges = _range_partition(df, order_by, per)
    window = Window.partitionBy(*_RANGE_GROUP_KEYS).orderBy(*order_by)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = {
        name: F.expr(f"{agg.function}({agg.value})") for name, agg in aggregates.items()
    }
    window_exprs = {
        name: agg_exprs[name].over(running_frame if agg.running else full_frame)
        for name, agg in aggregates.items()
    }
    if num_ranges == 1:
        return partitioned.withColumns(window_exprs).drop(*_RANGE_GROUP_KEYS)

    partial_results = partitioned.repartitionById(num_ranges, "_range").withColumns(
        window_exprs
    )
    cross_range_exprs, corrections = [], {}
    for name, agg in aggregates.items():
        if agg.running:
            cross_range_exprs.append(
                f"sum({name}) OVER ({_PRECEDING_RANGES_WINDOW}) AS _{name}"
            )
            corrections[name] = f"{name} + coalesce(_{name}, 0)"
        else:
            cross_range_exprs.append(
                f"{agg.function}({name}) OVER (PARTITION BY _group) AS _{name}"
            )
            corrections[name] = f"coalesce(_{name}, {name})"
    summary = partitioned.groupBy(*_RANGE_GROUP_KEYS).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return _apply_cross_range_corrections(
        partial_results, summary, cross_range_exprs, corrections
    )


def with_rank(
    df: DataFrame, rank_col: str, measure: str, key: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add a rank: 1 plus the number of rows in the group with a larger, non-null ``measure``. Ties share a rank.

    ``key`` distinguishes tied rows, so that a large tie can be split across several ranges.
    """
    partitioned, num_ranges = _range_partition(df, ranking_order(measure, key), per)
    rank = (
        F.rank()
        .over(Window.partitionBy(*_RANGE_GROUP_KEYS).orderBy(F.desc(measure)))
        .cast("bigint")
    )
    if num_ranges == 1:
        return partitioned.withColumn(rank_col, rank).drop(*_RANGE_GROUP_KEYS)

    partial_results = partitioned.repartitionById(num_ranges, "_range").withColumn(
        rank_col, rank
    )
    value_counts = partitioned.groupBy(
        *_RANGE_GROUP_KEYS, F.col(measure).alias("_value")
    ).count()
    summary = value_counts.groupBy(*_RANGE_GROUP_KEYS).agg(
        F.expr("sum(count) AS size"),
        F.expr("max(_value) AS top"),
        F.expr("min(_value) AS bottom"),
        F.expr("min_by(count, _value) AS at_bottom"),
    )
    # Running count of rows tied with a range's last row. If the tie continues into the next range, these rows must
    # not count as ranking above it.
    trailing_tie_count = F.expr(
        "sum(at_bottom) OVER (PARTITION BY _group, bottom ORDER BY _range)"
    )
    cross_range_exprs = [
        f"sum(size) OVER ({_PRECEDING_RANGES_WINDOW}) AS _before",
        f"if(top = lag(bottom) OVER ({_RANGE_WINDOW}), lag(open_tie) OVER ({_RANGE_WINDOW}), 0) AS _tied_with_top",
    ]
    corrections = {
        rank_col: f"{rank_col} + coalesce(_before - if({rank_col} = 1, _tied_with_top, 0), 0)"
    }
    return _apply_cross_range_corrections(
        partial_results,
        summary.withColumn("open_tie", trailing_tie_count),
        cross_range_exprs,
        corrections,
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], per: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the range-partitioned rows with ``_group`` and ``_range`` columns, and the number of ranges.

    Input that adaptive query execution coalesces into one partition stays a single range. Range boundaries are
    sampled, so the result is checkpointed: every consumer and every retried task must see the same ranges.
    """
    partitioned = checkpoint(df.selectExpr("*", "0 AS _range", "0 AS _group"))
    num_ranges = max(partitioned.rdd.getNumPartitions(), 1)
    if num_ranges > 1:
        # Windows cost more per byte than the partitions were sized for, so add partitions to use idle cores.
        num_ranges = max(
            num_ranges,
            min(4 * num_ranges, df.sparkSession.sparkContext.defaultParallelism),
        )
        repartitioned = partitioned.repartitionByRange(num_ranges, *per, *order_by)
        partitioned = checkpoint(
            repartitioned.withColumn("_range", F.spark_partition_id())
        )
    if per:
        partitioned = partitioned.withColumn(
            "_group", F.expr(f"struct({', '.join(per)})")
        )  # Null-safe join key.
    return partitioned, num_ranges


def _apply_cross_range_corrections(
    partial_results: DataFrame,
    summary: DataFrame,
    cross_range_exprs: Sequence[str],
    corrections: dict[str, str],
) -> DataFrame:
    """Evaluate ``cross_range_exprs`` on the summary, join them to multi-range groups and apply ``corrections``."""
    range_stats = summary.selectExpr(
        *_RANGE_GROUP_KEYS,
        *cross_range_exprs,
        "count(*) OVER (PARTITION BY _group) AS _pieces",
    )
    joined = partial_results.join(
        F.broadcast(range_stats.where("_pieces > 1")), _RANGE_GROUP_KEYS, "left"
    )
    output_cols = [
        name for name in partial_results.columns if name not in _RANGE_GROUP_KEYS
    ]
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in corrections.items()}
    ).select(*output_cols)
