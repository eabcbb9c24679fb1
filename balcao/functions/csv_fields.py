"""Strict parsing and validation of a CSV record in a string column, per RFC 4180 unless another ``Dialect`` is given.

``from_csv`` silently repairs malformed quoting and needs the field count in advance. Deliveries must be validated
exactly as received, so these expressions operate on the raw text.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from balcao.functions.text import sql_text

# Field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "null", "NULL", "None")

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|[^",\r\n]*+)'
RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_INTEGER = r"-?\d{1,18}"


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect: the ``field`` regex, and whether to skip lines of only spaces and tabs, even before the header."""

    field: str
    skips_blank_lines: bool


RFC_4180 = Dialect(_FIELD, skips_blank_lines=False)
# Matches pandas: a quote that is not at the start of a field is a literal character, as in ``Monitor 24"``.
DATA_FRAME = Dialect(rf'(?>"{_QUOTED_TEXT}"|(?!")[^,\r\n]*+)', skips_blank_lines=True)


def split_record(record: str, dialect: Dialect = RFC_4180) -> Column:
    """Split a record into an array of unquoted fields, or return null if its quoting is malformed."""
    fields_sql = f"regexp_extract_all(concat({record}, ','), r'({dialect.field}),', 1)"
    unquoted_sql = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return F.expr(rf"""CASE
            WHEN NOT (contains({record}, '"') OR contains({record}, '\n') OR contains({record}, '\r'))
                THEN split({record}, ',')
            WHEN {record} RLIKE r'^{dialect.field}(?:,{dialect.field})*+\z'
                THEN transform({fields_sql}, field -> {unquoted_sql})
        END""")


def is_record(line: str) -> Column:
    """Check whether a line is a well-formed record, ignoring a trailing carriage return."""
    is_plain = rf"""NOT contains({line}, '"') AND NOT contains({strip_carriage_return_sql(line)}, '\r')"""
    return F.expr(rf"{is_plain} OR {line} RLIKE r'^{RECORD}\r?\z'")


def is_blank(line: str, dialect: Dialect) -> Column:
    """Check whether a line is blank in the given dialect. The line must be outside any quoted field."""
    text = rf"trim(LEADING ' \t' FROM {line})" if dialect.skips_blank_lines else line
    return F.expr(rf"{text} IN ('', '\r')")


def count_separators(text: str) -> Column:
    """Count the commas outside quoted fields. The text must not start inside a quoted field."""
    unquoted_sql = f"""if(contains({text}, '"'), regexp_replace({text}, '"[^"]*+"?', ''), {text})"""
    return F.expr(
        f"octet_length({unquoted_sql}) - octet_length(replace({unquoted_sql}, ',', ''))"
    )


def strip_carriage_return_sql(line: str) -> str:
    """Return SQL that strips the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), string(substr(binary({line}), 1, octet_length({line}) - 1)), {line})"


def opens_quote(line: str, dialect: Dialect = RFC_4180) -> Column:
    """Check whether the line starts a record and ends inside a quoted field."""
    return F.expr(rf"""{line} RLIKE r'^(?:{dialect.field},)*+"{_QUOTED_TEXT}\z'""")


def closes_quote(line: str, dialect: Dialect = RFC_4180) -> Column:
    """Check whether the line starts inside a quoted field and ends a record."""
    return F.expr(rf"""{line} RLIKE r'^{_QUOTED_TEXT}"(?:,{dialect.field})*+\r?\z'""")


def null_if_missing(text: str) -> Column:
    """Return the text, or null if it is one of the ``MISSING_TOKENS``."""
    return F.expr(_null_if_missing_sql(text))


def null_missing_fields(fields: str) -> Column:
    """Apply ``null_if_missing`` to every element of an array."""
    return F.expr(f"transform({fields}, field -> {_null_if_missing_sql('field')})")


def is_integer(text: str) -> Column:
    """Check for an optional minus sign and at most 18 digits, which always fits a bigint. Null input returns null."""
    return F.expr(rf"{text} RLIKE r'^{_INTEGER}\z'")


def is_decimal(text: str) -> Column:
    """Check for an integer (see ``is_integer``) with an optional fractional part. Null input returns null."""
    return F.expr(rf"{text} RLIKE r'^{_INTEGER}(?:\.\d+)?\z'")


def _null_if_missing_sql(text: str) -> str:
    # array_contains generates far less code than IN, which matters when the check is applied to every column.
    is_token = (
        f"array_contains(array({', '.join(map(sql_text, MISSING_TOKENS))}), {text})"
    )
    return f"if(octet_length({text}) <= {max(map(len, MISSING_TOKENS))} AND {is_token}, NULL, {text})"
