"""Map CSV fields to columns when each file has its own header.

The merged schema is the union of all headers, in order of first appearance. No join is needed if all files share the
same header. Otherwise a lookup table holds each file's column positions, and only the column names are collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.functions.csv_fields import DATA_FRAME, split_record
from balcao.operators.skew import join_lookup
from balcao.schema import CURATED_SALES, SchemaError, require_columns
from balcao.sources.folders import checkpoint

MAX_COLUMNS = 20_480  # Matches the column limit of Spark's built-in CSV reader.

_BYTES_PER_FILE, _BYTES_PER_PLACE = 80, 5


def with_column_positions(
    records: DataFrame, required: Sequence[str], source: str
) -> tuple[DataFrame, list[str]]:
    """Return the records with their header's ``width`` and column positions (``places``), and the column names.

    Positions are zero-based, with -1 for a column missing from the file. Each occurrence of a duplicate header name is
    a separate column, and an unnamed first column is named ``row_id``.

    Raises ``SchemaError`` for the first file whose header is malformed or lacks a ``required`` column. If any file
    has a ``row_id`` then all must, since generated ids would collide with the supplied ones.
    """
    fields = F.when(F.is_valid_utf8("csv_line"), split_record("csv_line", DATA_FRAME))
    header_expr = "transform(fields, (name, place) -> if(place = 0 AND name = '', 'row_id', name)) AS header"
    headers = (
        records.where("is_header")
        .withColumn("fields", fields)
        .selectExpr("file_id", "file_path", header_expr)
    )
    match [
        row.header for row in headers.select("header").distinct().limit(2).collect()
    ]:
        case []:
            raise SchemaError(f"no file at {source} has a header")
        case [list(header)]:
            require_columns(header, required, source)
            identity_layout = {
                "width": F.lit(len(header)),
                "places": F.expr(f"sequence(0, {len(header) - 1})"),
            }
            return records.withColumns(identity_layout), _disambiguate_column_names(
                header
            )
    return _resolve_positions_by_file(records, checkpoint(headers), required, source)


def _resolve_positions_by_file(
    records: DataFrame, headers: DataFrame, required: Sequence[str], source: str
) -> tuple[DataFrame, list[str]]:
    file_count, has_row_id = headers.selectExpr(
        "count(*)", "bool_or(array_contains(header, 'row_id'))"
    ).first()
    _validate_headers(headers, ["row_id", *required] if has_row_id else list(required))

    # A label is a column name prefixed with the number of earlier occurrences of that name in the same header.
    occurrence_index = (
        "size(filter(slice(header, 1, place), earlier -> earlier = name))"
    )
    labelled_df = headers.withColumn(
        "labels",
        F.expr(
            f"transform(header, (name, place) -> concat({occurrence_index}, ':', name))"
        ),
    )
    exploded_df = labelled_df.selectExpr(
        "file_path", "posexplode(labels) AS (place, label)"
    )
    first_seen_df = exploded_df.groupBy("label").agg(
        F.expr("min(struct(file_path, place)) AS first")
    )
    labels = [
        row.label
        for row in first_seen_df.orderBy("first").limit(MAX_COLUMNS + 1).collect()
    ]
    if len(labels) > MAX_COLUMNS:
        raise SchemaError(f"the files at {source} name more than {MAX_COLUMNS} columns")

    positions = F.transform(
        F.lit(labels), lambda label: F.array_position("labels", label).cast("int") - 1
    )
    layouts_df = labelled_df.select(
        "file_id", F.size("header").alias("width"), positions.alias("places")
    )
    estimated_bytes = file_count * (_BYTES_PER_FILE + _BYTES_PER_PLACE * len(labels))
    joined_df = join_lookup(
        records,
        layouts_df,
        ["file_id"],
        lookup_bytes=estimated_bytes,
        spread_by=["line_no"],
    )
    return joined_df, _disambiguate_column_names(
        [label.partition(":")[2] for label in labels]
    )


def _validate_headers(headers: DataFrame, required: list[str]) -> None:
    missing_count = F.array_size(
        F.array_except(F.lit(required).cast("array<string>"), "header")
    )
    if (
        invalid_row := headers.where(~missing_count.eqNullSafe(0))
        .orderBy("file_path")
        .first()
    ):
        if invalid_row.header is None:
            raise SchemaError(
                f"{invalid_row.file_path} doesn't start with a well-formed header in UTF-8"
            )
        require_columns(invalid_row.header, required, invalid_row.file_path)


def _disambiguate_column_names(header: Sequence[str]) -> list[str]:
    """Make names case-insensitively unique for Spark. A schema column's name is reserved for its first exact match."""
    names, used_names = [], {""}
    for position, name in enumerate(header):
        while name.lower() in used_names or (
            not name.islower() and name.lower() in CURATED_SALES.names
        ):
            name += f"_c{position}"
        names.append(name)
        used_names.add(name.lower())
    return names
