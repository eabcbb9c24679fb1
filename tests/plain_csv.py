"""Sequential reference parser for possibly malformed CSV files, used to verify the parallel reader."""

import re
from typing import NamedTuple

_FIELD = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
_RECORD = re.compile(rf"({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\Z)")
_LINE = re.compile(r"([^\n]*?)\r?(?:\n|\Z)")


class Record(NamedTuple):
    line_no: int
    text: str
    is_fragment: bool


def width_of(text: str) -> int | None:
    """Return the number of fields in a record, or None if it is malformed."""
    match = _RECORD.fullmatch(text)
    return match and len(re.findall(f"{_FIELD},", f"{match[1]},"))


def parse_reference_records(content: str | None) -> list[Record]:
    content = (content or "").lstrip("\ufeff")
    header = _RECORD.match(content)
    header_width = width_of(header[0]) if header else -1
    records = []
    offset = 0
    line_no = 0
    is_fragment = False
    while offset < len(content):
        match = _RECORD.match(content, offset)
        if match and (
            width_of(match[0]) == header_width
            or header_width not in map(width_of, match[1].split("\n")[1:])
        ):
            is_fragment = is_fragment and width_of(match[0]) < 6
        else:
            match = _LINE.match(content, offset)
            is_fragment = True
        records.append(Record(line_no, match[1], is_fragment))
        offset = match.end()
        line_no = line_no + match[0].count("\n")
    return records
