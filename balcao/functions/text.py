"""Unicode-aware string cleaning and SQL quoting helpers."""

from collections.abc import Sequence
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sql_text(value: str) -> str:
    """Return ``value`` as a Spark SQL string literal, escaping quotes, backslashes and ``${...}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def quote_identifier(column: str) -> str:
    """Quote a column name for Spark SQL so that it may contain spaces, dots or quotes."""
    return "`" + column.replace("`", "``") + "`"


def unique_column_name(base_name: str, columns: Sequence[str]) -> str:
    """Return a temporary column name that does not collide with any of ``columns``, ignoring case."""
    existing_names = {column.lower() for column in columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def strip(text: str) -> Column:
    """Strip leading and trailing whitespace, including tabs and no-break spaces (``trim`` only removes spaces).

    Most values start and end with plain ASCII, and checking for that is several times cheaper than trimming a
    character set, so those values take a fast path.
    """
    ends_with_alnum = (
        f"contains(binary('{ascii_letters}{digits}'), substr(binary({text}), -1))"
    )
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {ends_with_alnum}"
    return F.expr(f"if({is_trimmed}, {text}, btrim({text}, '{WHITE_SPACE}'))")


def title_case(text: str, common: Sequence[str] = ()) -> Column:
    """Upper-case the first of every run of letters and lower-case the rest: ``CENTRO-OESTE`` to ``Centro-Oeste``.

    ``initcap`` only starts a word after a space, so one is put before each run of letters and taken out again.
    The ``common`` values are looked up instead, in any case, which spares most rows that work.
    """
    fallback_sql = rf"regexp_replace(initcap(regexp_replace({text}, r'\p{{L}}+', ' $0')), r' (?=\p{{L}})', '')"
    lookup_entries = ", ".join(
        f"{sql_text(value.lower())}, {sql_text(value.title())}" for value in common
    )
    return F.expr(
        f"coalesce(try_element_at(map({lookup_entries}), lower({text})), {fallback_sql})"
        if common
        else fallback_sql
    )
