"""Detect direct personal identifiers (PII) in text: email and IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code point offsets in a text."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Identifier:
    """A detector for one type of PII entity.

    The leftmost non-overlapping matches of ``pattern`` are candidates. ``entity`` normalises a candidate to its
    canonical value, or returns None to reject it. ``hint`` is an RE2 prefilter that must match every text containing
    such an entity; other texts are skipped.
    """

    kind: str
    pattern: re.Pattern
    hint: str
    entity: Callable[[str], str | None] = str.lower

    def find(self, text: str) -> list[Span]:
        return [
            Span(self.kind, *match.span())
            for match in self.pattern.finditer(text)
            if self.entity(match[0])
        ]


def _normalise_email(candidate: str) -> str | None:
    return candidate.lower() if "@" in candidate else None


def _normalise_ip_address(candidate: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return (
        ".".join(octets)
        if len(octets) == 4
        and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(candidate: str) -> str | None:
    digits = re.sub("[^0-9]", "", candidate)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalise_phone_number(candidate: str) -> str | None:
    digits = re.sub("[^0-9]", "", candidate)
    return digits if 9 <= len(digits) <= 15 else None


# In the first two patterns, everything after the leading character run is optional. A run that isn't an identifier is
# therefore consumed in one match; retrying from each of its characters would take quadratic time.
IDENTIFIERS = (
    Identifier(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        "@",
        _normalise_email,
    ),
    Identifier(
        "ip",
        re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?"),
        r"[0-9](\.[0-9]+){3}",
        _normalise_ip_address,
    ),
    Identifier(
        "card",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        "[0-9]([ -]?[0-9]){12}",
        _normalise_card_number,
    ),
    Identifier(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        r"\+[0-9]",
        _normalise_phone_number,
    ),
)


def may_contain_identifier(
    texts: pa.Array, identifiers: Sequence[Identifier]
) -> pa.BooleanArray:
    """Return a mask of the texts that match at least one identifier's ``hint`` prefilter."""
    return pc.match_substring_regex(
        texts, "|".join(f"(?:{identifier.hint})" for identifier in identifiers)
    )


def find_identifiers(
    texts: pa.Array, identifiers: Sequence[Identifier]
) -> dict[int, list[Span]]:
    """Map the batch index of each text that passes the prefilter to its identifier spans.

    Spans are ordered by their type's position in ``identifiers``, then by start offset.
    """
    row_indices = np.flatnonzero(may_contain_identifier(texts, identifiers))
    candidate_texts = texts.take(row_indices)
    spans_by_row = {row: [] for row in row_indices.tolist()}
    for identifier in identifiers:
        for row in row_indices[
            np.flatnonzero(pc.match_substring_regex(candidate_texts, identifier.hint))
        ].tolist():
            spans_by_row[row] += identifier.find(texts[row].as_py())
    return spans_by_row


def find_adjacent_identifiers(
    text: str, spans: list[Span], identifiers: Sequence[Identifier]
) -> list[Span]:
    """Find identifiers missing from ``spans`` because two matched as one candidate, e.g. a phone and a card number.

    The first pass searches each word separately, and the second searches the text left between the masked spans.
    """
    new_spans = []
    for separator in ("\n", " "):
        masked_text = replace_spans(
            text, {span: None for span in spans + new_spans}
        ).replace(" ", separator)
        new_spans += [
            span for identifier in identifiers for span in identifier.find(masked_text)
        ]
    return sorted(new_spans)


def replace_spans(text: str, replacements: dict[Span, str | None]) -> str:
    """Replace spans in ``text``, skipping nested ones. None masks a span with newlines, preserving its length."""
    parts, cursor = [], 0
    for span in sorted(replacements, key=lambda span: (span.start, -span.end)):
        if span.end > cursor:
            parts += [
                text[cursor : span.start],
                replacements[span] or "\n" * (span.end - max(span.start, cursor)),
            ]
            cursor = span.end
    return "".join(parts) + text[cursor:]
