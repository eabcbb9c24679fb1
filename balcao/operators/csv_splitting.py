"""Assemble the lines of CSV files into records in parallel, with the same result as a sequential parse.

Parsing rules, applied from the first line of each file:

- A well-formed record starting at the current line is consumed whole, however many lines and fields it has.
- Otherwise that line alone is a malformed record, and parsing resumes at the next line. The records that follow are
  its *fragments*, until one has at least ``MIN_PLAUSIBLE_FIELDS`` fields.
- Two records that were both truncated inside a quote can look like one multiline record that includes everything
  between them. When the header's ``width`` is known, a record is therefore rejected if its field count differs from
  that width while one of its later lines matches it on its own.

Each task processes a *chunk* of a file's lines without knowing whether the chunk starts inside a quote, or whether a
quote left open at its end will be closed. It computes all four *speculative parses* and a one-row summary. Window
functions over the summaries propagate the quote state between chunks and select the correct parse for each. Only the
summaries and the lines of multiline records are shuffled.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.functions.csv_fields import (
    RFC_4180,
    Dialect,
    closes_quote,
    is_blank,
    is_record,
    opens_quote,
    count_separators,
    strip_carriage_return_sql,
)
from balcao.operators.ordering import running_sum, with_window_aggregates
from balcao.operators.skew import join_lookup
from balcao.sources.folders import checkpoint
from balcao.sources.tables import write_scratch_table

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PLAUSIBLE_FIELDS = 6
CHUNK_LINES = 500_000

# Bit flags for a line's state in one parse: it continues a record, the record extends past it, it follows a malformed
# record, or it inherits that status from the previous chunk. The higher bits hold a running count of the chunk's lines
# that don't end a record.
_CONTINUES = 1
_GOES_ON = 2
_AFTER_CUT = 4
_AS_FOUND = 8
_FLAG_BITS = 4
_CHUNK_PARSE_SCHEMA = """chunk long, position int, leads boolean, state0 int, state1 int, state2 int, state3 int,
    summary struct<width: int, last_stop: int, head_closes: boolean, head_fields: long, head_full: long,
        tail_fields: long, tail_full: long, leader: int, starts_empty: boolean>"""
_BYTES_PER_CHUNK = 96


def split_records(
    lines: DataFrame, dialect: Dialect = RFC_4180, line_end: str = "\n"
) -> DataFrame:
    """Return one row per record, with ``file_id``, ``line_no`` (first line, zero-based), ``csv_line`` and metadata.

    ``lines`` has ``file_id``, ``file_path``, ``line`` (without its ``line_end``) and optionally the header's ``width``.
    A file's lines are ordered by ``block`` and then ``place``, which is contiguous within a block. The result does not
    depend on row order, but parsing is cheapest when consecutive lines are in adjacent rows.

    Every line belongs to exactly one record. ``is_fragment`` flags a malformed record and its fragments. ``is_header``
    flags a file's first record, after any blank lines that the ``dialect`` skips. ``record_no`` is a contiguous
    zero-based index of the non-blank, non-header records across all files, ordered by ``file_path``.
    """
    parse_result = F.arrow_udf(_parse_chunks, _CHUNK_PARSE_SCHEMA).asNondeterministic()(
        _extract_line_features(dialect, "width" in lines.columns)
    )
    passthrough_columns = "file_id", "file_path", "block", "line"
    parsed_df = write_scratch_table(
        lines.select(*passthrough_columns, parse_result.alias("read")).select(
            *passthrough_columns, "read.*"
        ),
        "csv-lines",
    )
    chunks_df = checkpoint(_resolve_chunk_states(parsed_df))
    join_keys = ["file_id", "block", "chunk"]
    estimated_bytes = chunks_df.count() * _BYTES_PER_CHUNK
    resolved_df = join_lookup(
        parsed_df,
        chunks_df,
        join_keys,
        lookup_bytes=estimated_bytes,
        spread_by=["position"],
    ).selectExpr(
        "file_id",
        "file_path",
        "line",
        "lines_before + position AS line_no",
        # This form lets a header filter be pushed down to the scan, which then skips all but one page of each chunk.
        "leads AND line_no <=> header_line AS is_header",
        f"{_line_state_sql('starts_inside')} AS state",
        f"if(state & {_AS_FOUND} = 0, state & {_AFTER_CUT} > 0, found_cut) AND state & {_GOES_ON} = 0 AS is_fragment",
        f"records_before + position - shiftright(state, {_FLAG_BITS}) + int(state & {_GOES_ON} > 0) AS record_no",
    )

    is_single_line = F.expr(f"state & {_CONTINUES | _GOES_ON} = 0")
    multiline_df = (
        resolved_df.where(~is_single_line)
        .groupBy("file_id", "file_path", "record_no")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(
                F.expr("sort_array(collect_list(struct(line_no, line))).line"), line_end
            ).alias("line"),
            *(F.max(name).alias(name) for name in ("is_fragment", "is_header")),
        )
    )
    records_df = (
        resolved_df.where(is_single_line)
        .select(multiline_df.columns)
        .union(checkpoint(multiline_df))
    )
    csv_line_expr = f"{strip_carriage_return_sql('line')} AS csv_line"
    return records_df.selectExpr(
        "file_id",
        "line_no",
        csv_line_expr,
        "is_fragment",
        "is_header",
        "file_path",
        "record_no",
    )


def _extract_line_features(dialect: Dialect, has_width: bool) -> Column:
    """Build a struct of the parsing features that can be computed from a single line.

    For a line that starts a record, ``opens`` is whether it leaves a quote open and ``fields`` is its field count (0 if
    malformed). For a line that starts inside a quote, ``more_fields`` counts the new fields it begins, and ``stops``
    marks a *stop line*: one that ends the record because it ``closes`` the quote or is malformed.

    If the dialect allows literal quotes, a line such as ``24","a`` ends inside a quote in both cases. ``relays`` flags
    such a line: it is treated as closing one span and opening the next, and a record can extend across both.
    """
    has_quote = F.col("line").contains('"')
    quote_prefixed_line = """concat('"', line)"""
    opens = has_quote & opens_quote("line", dialect)
    stays_open = opens_quote(quote_prefixed_line, dialect)
    reopens = opens & stays_open
    counts = {
        "width": F.lit(-1),
        "fields": F.lit(MIN_PLAUSIBLE_FIELDS),
        "more_fields": F.lit(0),
    }
    if has_width:
        counts = {
            "width": F.expr("coalesce(width, -1)"),
            "fields": F.when(
                opens | is_record("line"), count_separators("line") + 1
            ).otherwise(0),
            "more_fields": F.when(
                has_quote, count_separators(quote_prefixed_line)
            ).otherwise(0),
        }
    flags = {
        "opens": opens,
        "closes": has_quote & closes_quote("line", dialect) | reopens,
        "stops": has_quote & ~stays_open | reopens,
        "relays": reopens,
        "empty": is_blank("line", dialect),
        "may_lead": (
            ~is_blank("line", dialect) if dialect.skips_blank_lines else F.lit(True)
        ),
    }
    return F.struct(
        "file_id",
        "block",
        "place",
        *(value.alias(name) for name, value in (counts | flags).items()),
    )


def _line_state_sql(starts_inside: str) -> str:
    """Return SQL that selects a line's state from the parse matching the quote state at both ends of its chunk."""
    return f"if({starts_inside}, if(tail_joins, state3, state2), if(tail_joins, state1, state0))"


def _resolve_chunk_states(parsed_df: DataFrame) -> DataFrame:
    """Determine each chunk's correct parse and the state carried over from earlier chunks of the file."""
    ordered_window = "OVER (PARTITION BY file_id ORDER BY block, chunk)"
    preceding_window = "OVER (PARTITION BY file_id ORDER BY block, chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    summaries_df = parsed_df.where("summary IS NOT NULL").selectExpr(
        "* EXCEPT (line, summary)", "summary.*"
    )
    totals_df = summaries_df.selectExpr(
        "*",
        f"coalesce(sum(position + 1) {preceding_window}, 0) AS lines_before",
        f"sum(head_fields) {ordered_window} AS fields_through",
        f"sum(head_full) {ordered_window} AS full_through",
    )
    # A record opened by a chunk's last stop line extends to the first stop line of the next chunk that has one.
    head_expr = (
        "if(last_stop IS NULL, NULL, struct(head_closes, fields_through, full_through))"
    )
    spans_df = totals_df.selectExpr(
        "*", f"lead({head_expr}) IGNORE NULLS {ordered_window} AS later"
    ).selectExpr(
        "*",
        "tail_fields + later.fields_through - fields_through AS span_fields",
        "tail_full + later.full_through - full_through AS span_full",
    )
    tails_df = spans_df.selectExpr(
        "*",
        "coalesce(later.head_closes AND (span_fields = width OR span_full = 0), false) AS tail_joins",
        f"int({_line_state_sql('false')} & {_GOES_ON} > 0) AS open_from_outside",
        f"int({_line_state_sql('true')} & {_GOES_ON} > 0) AS open_from_inside",
    )
    # Each chunk sets, preserves or toggles the quote state, so the state is the last value set plus any toggles since.
    toggles_df = tails_df.selectExpr(
        "*",
        f"count_if(open_from_outside > open_from_inside) {preceding_window} AS flips",
    )
    last_set_state = f"last(if(open_from_outside = open_from_inside, open_from_inside + flips, NULL)) IGNORE NULLS {preceding_window}"
    resolved_df = toggles_df.selectExpr(
        "*", f"(coalesce({last_set_state}, 0) + flips) % 2 = 1 AS starts_inside"
    ).selectExpr(
        "*",
        f"{_line_state_sql('starts_inside')} AS state",
        f"position + 1 - shiftright(state, {_FLAG_BITS}) AS records",
        f"""CASE
            WHEN state & {_GOES_ON} > 0 AND last_stop IS NOT NULL AND span_fields >= {MIN_PLAUSIBLE_FIELDS} THEN false
            WHEN state & {_AS_FOUND} = 0 THEN state & {_AFTER_CUT} > 0
        END AS leaves_cut""",
    )
    propagated_df = resolved_df.selectExpr(
        *(
            "file_id",
            "file_path",
            "block",
            "chunk",
            "starts_inside",
            "tail_joins",
            "lines_before",
            "records",
        ),
        f"coalesce(last(leaves_cut) IGNORE NULLS {preceding_window}, false) AS found_cut",
        f"min(lines_before + leader) {ordered_window} AS header_line",
        f"int(NOT starts_empty AND count(leader) {preceding_window} = 0) AS headers",
    )
    cumulative_df = with_window_aggregates(
        propagated_df,
        ["file_path", "file_id", "block", "chunk"],
        through=running_sum("records - headers"),
    )
    return cumulative_df.selectExpr(
        "* EXCEPT (file_path, records, headers, through)",
        "through - records AS records_before",
    )


def _parse_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Group consecutive lines into chunks and yield each chunk's speculative parses as ``_CHUNK_PARSE_SCHEMA``."""
    buffer, buffered_lines, expected_key = [], 0, None
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch.field(name) for name in ("file_id", "block", "place")]
        )
        run_boundaries = (
            np.flatnonzero((np.diff(keys, axis=0) != [0, 0, 1]).any(axis=1)) + 1
        )
        for start, end in pairwise([0, *run_boundaries.tolist(), len(batch)]):
            if buffer and (
                buffered_lines >= CHUNK_LINES or (keys[start] != expected_key).any()
            ):
                yield _parse_chunk(pa.concat_arrays(buffer))
                buffer, buffered_lines = [], 0
            buffer.append(batch[start:end])
            buffered_lines = buffered_lines + end - start
            expected_key = keys[end - 1] + [0, 0, 1]
    if buffer:
        yield _parse_chunk(pa.concat_arrays(buffer))


def _parse_chunk(lines: pa.StructArray) -> pa.StructArray:
    names = (
        "place",
        "width",
        "fields",
        "more_fields",
        "opens",
        "closes",
        "stops",
        "empty",
    )
    block_position, width, fields, extra_fields, opens, closes, is_stop, is_empty = (
        np.asarray(lines.field(name)) for name in names
    )
    full_width_count = np.cumsum((fields == width) & ~opens)
    extra_fields = np.cumsum(extra_fields)
    stops = np.flatnonzero(is_stop)
    span_starts, span_ends = stops[:-1], stops[1:]
    span_fields = (
        fields[span_starts] + extra_fields[span_ends] - extra_fields[span_starts]
    )
    is_valid_span = (
        opens[span_starts]
        & closes[span_ends]
        & (
            (span_fields == width[0])
            | (full_width_count[span_ends] == full_width_count[span_starts])
        )
    )
    last_reopened = _last_true_index(
        np.append(False, np.asarray(lines.field("relays"))[stops])
    )

    states = []
    for starts_inside, tail_joins in product([False, True], repeat=2):
        # Accept every other span in a run of valid ones, since a line that closes one record can't open another.
        is_candidate = np.concatenate(
            [[starts_inside], is_valid_span, opens[stops[-1:]] & tail_joins]
        )
        is_accepted = (
            np.arange(len(is_candidate))
            - np.maximum(_last_true_index(~is_candidate), last_reopened - 1)
        ) % 2 == 1
        ends_in_quote = is_accepted[np.cumsum(is_stop)]
        is_continuation = np.append(starts_inside, ends_in_quote[:-1])
        record_fields = np.where(is_continuation | opens, 0, fields)
        record_fields[span_ends] += span_fields * is_accepted[1:-1]
        is_malformed = ~is_continuation & ~ends_in_quote & (record_fields == 0)
        last_status_line = _last_true_index(
            is_malformed | (record_fields >= MIN_PLAUSIBLE_FIELDS)
        )
        fragment_flags = np.where(
            last_status_line < 0, _AS_FOUND, _AFTER_CUT * is_malformed[last_status_line]
        )
        states.append(
            _CONTINUES * is_continuation
            | _GOES_ON * ends_in_quote
            | fragment_flags
            | np.cumsum(ends_in_quote | is_empty) << _FLAG_BITS
        )

    # The chunk's head ends at its first stop line, and its tail starts at its last stop line.
    head_end, tail_start = (stops[0], stops[-1]) if len(stops) else (-1, -1)
    # The header starts at this chunk's first candidate line (``leader``), unless an earlier chunk of the file has one.
    is_header_candidate = np.asarray(lines.field("may_lead"))
    header_index = is_header_candidate.argmax()
    summary = _to_struct_array(
        width=width[:1],
        last_stop=pa.array([tail_start if len(stops) else None], pa.int32()),
        head_closes=closes[[head_end]],
        head_fields=extra_fields[[head_end]],
        head_full=full_width_count[[head_end]],
        tail_fields=fields[[tail_start]] + extra_fields[-1] - extra_fields[tail_start],
        tail_full=full_width_count[-1:] - full_width_count[tail_start],
        leader=pa.array(
            [header_index], pa.int32(), mask=~is_header_candidate[[header_index]]
        ),
        starts_empty=is_empty[[header_index]],
    )
    position = np.arange(len(lines), dtype=np.int32)
    summary_indices = pa.array(np.zeros_like(position), mask=position < position[-1])
    return _to_struct_array(
        chunk=np.full(len(lines), block_position[0], np.int64),
        position=position,
        leads=is_header_candidate & (position == header_index),
        **{
            f"state{index}": state.astype(np.int32)
            for index, state in enumerate(states)
        },
        summary=summary.take(summary_indices),
    )


def _last_true_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position, or -1 if there is none."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), -1))


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
