"""Tests for PII sanitisation. All addresses, card numbers, phone numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from balcao.llm import queries, sanitising
from balcao.llm.identifiers import (
    IDENTIFIERS,
    Span,
    find_adjacent_identifiers,
    find_identifiers,
)
from balcao.llm.sanitising import SanitisationPolicy, find_disclosing_terms, sanitise
from balcao.operators import skew
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import sort_records, collect_sorted_rows

FRAGMENTS = [
    *"a@.-_+ (é0",
    "25",
    "256",
    ".1",
    "1.2.3",
    "b.c",
    "4111111111111111",
    "4111 1111",
    "+1 (555) 010",
]
UNCORRECTED_POLICY = SanitisationPolicy(corrected=False)


def reference_identifier_spans(text: str) -> list[tuple[str, int, int]]:
    """Find identifier spans with naive regexes, which are easy to verify but slow on long character runs."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        checksum = sum(extract_digits(match)[-1::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in extract_digits(match)[-2::-2]
        )
        return 13 <= len(extract_digits(match)) <= 19 and checksum % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )
    candidates = (
        (kind, is_valid, match)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, is_valid, match in candidates
        if is_valid(match[0])
    ]


def reference_term_spans(
    texts: list[str], policy: SanitisationPolicy = SanitisationPolicy()
) -> list[list[tuple[int, int]]]:
    """Return the spans of disclosing terms in each text by brute-force counting of all entity-term pairs."""
    normalisers = {identifier.kind: identifier.entity for identifier in IDENTIFIERS}
    parsed_texts = {}
    for text in set(texts):
        spans = [Span(*span) for span in reference_identifier_spans(text)]
        spans += find_adjacent_identifiers(text, spans, IDENTIFIERS)
        masked_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        terms = {
            term.span(): term[0].encode().lower()
            for term in re.finditer(r"[^\W_]+", text)
        }
        unmasked_terms = {
            span: term
            for span, term in terms.items()
            if masked_offsets.isdisjoint(range(*span))
        }
        entities = {
            (kind, normalisers[kind](text[start:end])) for kind, start, end in spans
        }
        parsed_texts[text] = entities, set(terms.values()), unmasked_terms

    doc_freq = Counter()
    text_freq = Counter()
    num_tests = Counter()
    num_docs = len(texts)
    for text, copies in Counter(texts).items():
        entities, terms, unmasked_terms = parsed_texts[text]
        text_freq.update(keys := [*entities, *terms, *product(entities, terms)])
        doc_freq.update(keys * copies)
        num_tests.update(dict.fromkeys(entities, len(set(unmasked_terms.values()))))

    def is_disclosing(entity: tuple, term: bytes) -> bool:
        joint_docs = doc_freq[entity, term]
        joint_texts = text_freq[entity, term]
        pmi = math.log2(joint_docs * num_docs / doc_freq[entity] / doc_freq[term])
        trials = doc_freq[term] - joint_docs + joint_texts
        observed = joint_texts / trials
        expected = text_freq[entity] / (num_docs - doc_freq[entity] + text_freq[entity])
        if (
            pmi <= 0
            or pmi * policy.strictness < math.log2(num_docs / doc_freq[entity]) - 1e-9
            or observed <= expected
        ):
            return False
        tail_bound = (expected / observed) ** joint_texts * (
            ((1 - expected) / (1 - observed)) ** (trials - joint_texts)
            if observed < 1
            else 1
        )
        return (
            tail_bound * (num_tests[entity] if policy.corrected else 1)
            <= (1 - policy.confidence) / 2
        )

    return [
        [
            span
            for span, term in unmasked_terms.items()
            if any(is_disclosing(entity, term) for entity in entities)
        ]
        for entities, _, unmasked_terms in map(parsed_texts.get, texts)
    ]


def generate_directory_corpus(seed: int) -> list[str]:
    """Generate overlapping contact lists, notes on one or two contacts, duplicates of both, and name-only notes."""
    rng = random.Random(seed)

    def make_text(person_ids: list[int]) -> str:
        contacts = (
            f"name{n if rng.random() < 0.8 else rng.randrange(200)} u{n}@example.org"
            for n in person_ids
        )
        return " ".join(
            [
                *contacts,
                *(
                    f"word{int(rng.paretovariate(0.5))}"
                    for _ in range(rng.randrange(6))
                ),
            ]
        )

    texts = [
        make_text(rng.sample(range(90), size))
        for size in [9, 12, 20, 30, 50, 8, *rng.choices([1, 2], k=110)]
    ]
    texts += rng.sample(texts[:20], 6) * 2 + [
        f"note name{rng.randrange(90)}" for _ in range(60)
    ]
    return texts + ["note today word1"] * 500


def build_clinic_corpus() -> list[tuple[int, str]]:
    """Build three notes on one person, five copies of another note, and filler that shares their common words."""
    notes = [
        "é visit Zorbania 94110 with ana@example.org today",
        "note on ZORBANIA for Ana@example.org in 94110",
        f"ana@example.org left 94110 for zorbania {'today ' * 30}zorbania",
        *["bo@example.org quuxley today"] * 5,
        "a zorbania without anyone",
    ]
    return list(
        enumerate(
            notes
            + [f"é visit with today note on for in left 941{n + 20}" for n in range(51)]
        )
    )


def create_padded_corpus(spark, texts: list[str], num_docs: int):
    """Create a DataFrame of the texts with IDs from 0, padded to `num_docs` rows with common-word filler."""
    return documents(spark, enumerate(texts + ["note today"] * (num_docs - len(texts))))


def sanitise_texts(
    spark,
    texts: list[str],
    num_docs: int,
    policy: SanitisationPolicy = SanitisationPolicy(),
) -> list[str]:
    result = collect_sorted_rows(
        sanitise(create_padded_corpus(spark, texts, num_docs), policy), "doc_id", "text"
    )
    return [text for _, text in result[: len(texts)]]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(pa.array([text]), IDENTIFIERS).get(
        0, []
    ) == reference_identifier_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    runs = ["a" * 500_000, "7" * 500_000, "1." * 9 + "9" * 9_000, "+1" + " " * 500_000]
    spans_by_row = find_identifiers(
        pa.array([f"{run}, x@y.z {'0' * 5_000}1.2.3.4" for run in runs]), IDENTIFIERS
    )
    assert [
        [span.kind for span in spans_by_row[row]].count("ip") for row in range(4)
    ] == [1, 1, 3, 1]


def test_disclosing_terms_are_generalised_or_removed(spark, at_scale, small_pieces):
    result = {
        row.doc_id: row
        for row in sanitise(
            documents(spark, build_clinic_corpus()), UNCORRECTED_POLICY
        ).collect()
    }
    assert result[0].text == "é visit [REMOVED] 941* with [EMAIL] today"
    assert list(map(tuple, result[0].spans)) == [
        ("email", 28, 43),
        ("term", 8, 16),
        ("term", 17, 22),
    ]
    assert result[1].text == "note on [REMOVED] for [EMAIL] in 941*"
    assert result[2].text == f"[EMAIL] left 941* for [REMOVED] {'today ' * 30}[REMOVED]"
    assert result[3].text == "[EMAIL] [REMOVED] today"
    assert all(
        (result[doc_id].text, result[doc_id].spans) == (text, [])
        for doc_id, text in build_clinic_corpus()[8:]
    )


@pytest.mark.parametrize("list_entities", [9, 1])
def test_pmi_and_information_content_are_computed_over_all_documents(
    spark, monkeypatch, list_entities
):
    monkeypatch.setattr(sanitising, "LIST_ENTITIES", list_entities)
    # The first email is in 3 of 60 documents. The postcode is only in those; the place name and its stem are in one more.
    # The email in the duplicated note is in 5 documents, as are the adjacent name and its stem.
    docs = documents(spark, build_clinic_corpus())
    pmi, ic = zip(
        *collect_sorted_rows(
            find_disclosing_terms(docs, UNCORRECTED_POLICY), "pmi", "ic"
        )
    )
    assert pmi == pytest.approx(
        [math.log2(12), math.log2(12), math.log2(15), math.log2(15), math.log2(20)]
    )
    assert ic == pytest.approx([math.log2(12)] * 2 + [math.log2(20)] * 3)
    full_disclosure_pmi = [
        pmi
        for (pmi,) in collect_sorted_rows(
            find_disclosing_terms(
                docs, SanitisationPolicy(strictness=1, corrected=False)
            ),
            "pmi",
        )
    ]
    assert full_disclosure_pmi == pytest.approx(
        [math.log2(12), math.log2(12), math.log2(20)]
    )


def test_entities_in_only_one_or_two_documents_are_protected(spark):
    texts = [
        "note Quuxley bo@example.org",
        "94110 ana@example.org today",
        "ana@example.org 94110",
    ]
    result = sanitise_texts(spark, texts + [f"941{n + 20}" for n in range(20)], 200)
    assert result[:3] == [
        "note [REMOVED] [EMAIL]",
        "941* [EMAIL] today",
        "[EMAIL] 941*",
    ]


def test_single_cooccurrence_with_frequent_entity_is_not_redacted(spark):
    # Both names occur only with the email. It is in 10% of documents, so a single co-occurrence is not significant.
    prefixes = [
        "Quuxley ",
        "Zorbania ",
        "note Zorbania ",
        *("note " * n for n in range(17)),
    ]
    texts = [f"{prefix}help@example.org" for prefix in prefixes]
    assert sanitise_texts(spark, texts, 200, UNCORRECTED_POLICY)[:2] == [
        "Quuxley [EMAIL]",
        "[REMOVED] [EMAIL]",
    ]


def test_long_contact_list_is_fully_sanitised(spark):
    contact_list = " ".join(f"name{n} u{n}@example.org" for n in range(20_000))
    assert sanitise_texts(spark, [contact_list], 200, UNCORRECTED_POLICY) == [
        " ".join(["[REMOVED] [EMAIL]"] * 20_000)
    ]


def test_cooccurrence_count_stays_linear_when_listed_contacts_appear_elsewhere(
    spark, monkeypatch
):
    row_counts = {}

    def stored_spy(table, label, original=sanitising.stored):
        row_counts[label] = (table := original(table, label)).count()
        return table

    monkeypatch.setattr(sanitising, "stored", stored_spy)
    contacts = [f"name{n} u{n}@example.org" for n in range(20_000)]
    texts = [" ".join(contacts), " ".join(contacts[::-1]), *contacts]
    masked = "nam* [EMAIL]"
    assert (
        sanitise_texts(spark, texts, len(texts))
        == [" ".join([masked] * 20_000)] * 2 + [masked] * 20_000
    )
    assert (
        row_counts["cooccurrences"] < 1.1 * 3 * 40_000
    )  # Each name and each email's local part is in three texts.


@pytest.mark.parametrize(
    "policy",
    [SanitisationPolicy(), UNCORRECTED_POLICY, SanitisationPolicy(strictness=2)],
    ids=["default", "each term", "strict"],
)
def test_term_spans_match_brute_force_reference(spark, monkeypatch, policy):
    monkeypatch.setattr(sanitising, "ENTITIES_PER_LANE", 10)
    texts = generate_directory_corpus(1)
    rows = collect_sorted_rows(
        sanitise(documents(spark, enumerate(texts)), policy), "doc_id", "spans"
    )
    actual = [
        [(start, end) for kind, start, end in spans if kind == "term"]
        for _, spans in rows
    ]
    assert actual == reference_term_spans(texts, policy)
    assert (
        10
        < sum(map(len, actual[:5]))
        < sum(len(text.split()) for text in texts[:5]) / 2
    )


def test_multiple_testing_correction_keeps_rare_words_in_long_text(spark):
    words = " ".join(f"rare{n}" for n in range(30))
    texts = [f"{words} bo@example.org", "note Quuxley ana@example.org"]
    assert sanitise_texts(spark, texts, 200) == [
        f"{words} [EMAIL]",
        "note [REMOVED] [EMAIL]",
    ]
    assert (
        sanitise_texts(spark, texts, 200, UNCORRECTED_POLICY)[0]
        == "[REMOVED] " * 30 + "[EMAIL]"
    )


def test_large_join_only_receives_texts_with_identifier_hints(
    spark, monkeypatch, at_scale
):
    join_input_counts = []

    def join_lookup_spy(docs, *args, original=skew.join_lookup, **kwargs):
        join_input_counts.append(docs.count())
        return original(docs, *args, **kwargs)

    monkeypatch.setattr(skew, "join_lookup", join_lookup_spy)
    assert sanitise(
        documents(spark, build_clinic_corpus())
    ).count() == 60 and join_input_counts == [8]


def test_terms_are_counted_and_redacted_at_any_distance_from_entity(spark):
    gaps = [
        "today " * num_words for num_words in (1, 2, 3, 30, 40, 50, 60, 70, 80, 5_000)
    ]
    texts = [f"Quuxley {'note ' * 30}Zorbania {gap}ana@example.org" for gap in gaps]
    assert sanitise_texts(spark, texts, 200) == [
        f"[REMOVED] {'note ' * 30}[REMOVED] {gap}[EMAIL]" for gap in gaps
    ]
    scores = [
        pmi
        for (pmi,) in collect_sorted_rows(
            find_disclosing_terms(create_padded_corpus(spark, texts, 200)), "pmi"
        )
    ]
    assert scores == pytest.approx([math.log2(20)] * 4)  # Both names and both stems.


def test_cooccurrences_include_terms_inside_identifiers_and_adjacent_identifiers(spark):
    texts = [
        "Quuxley quuxley@example.org",
        *(f"{'note ' * n}quuxley@example.org" for n in range(9)),
    ]
    texts += [
        f"Zorbania {'note ' * n}+1 (555) 010-2030 4111111111111111" for n in range(3)
    ]
    result = sanitise_texts(spark, texts, 200)
    assert (result[0], result[10]) == (
        "[REMOVED] [EMAIL]",
        "[REMOVED] [REMOVED] [REMOVED]",
    )


def test_overlapping_and_adjacent_identifiers_are_fully_redacted(spark):
    texts = [
        "pay 4111111111111111 10.0.0.1 now",
        "me@10.0.0.1 ok",
        "🙂 +1 (555) 010-2030.",
    ]
    texts.append("+1 (555) 010-2030 4111111111111111")
    result = collect_sorted_rows(
        sanitise(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in result] == [
        "pay [REMOVED] [IP] now",
        "[EMAIL] ok",
        "🙂 [PHONE].",
        "[REMOVED] [REMOVED]",
    ]


def test_handles_edge_case_rows_and_empty_input(spark, no_docs):
    rows_with_ip = [
        (doc_id, text and f"{text} 10.1.2.{len(text) % 256}", *rest)
        for doc_id, text, *rest in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(documents(spark, rows_with_ip))
    result = sanitise(docs, spans_column=None)
    assert result.columns == docs.columns
    expected = [
        (doc_id, text and f"{text} [IP]", "extra")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(result, "doc_id", "text", "spans") == sort_records(
        expected
    )
    assert sanitise(no_docs).count() == 0


def test_named_query_matches_reference_spans_and_counts(spark, data_root):
    docs = (
        pq.read_table(data_root / "sf0.1/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = []
    for doc_id, text, term_spans in zip(
        docs["doc_id"], docs["text"], reference_term_spans(docs["text"])
    ):
        spans = reference_identifier_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        all_spans = [
            *filter(None, serialised_spans.split(",")),
            *(f"term:{start}:{end}" for start, end in term_spans),
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                all_spans,
            )
        )
    actual = collect_sorted_rows(queries.personal_data(spark, str(data_root / "sf0.1")))
    assert [
        (*row[:-1], re.findall(r"\b(?!adjoining)[a-z]+:\d+:\d+", row[-1]))
        for row in actual
    ] == expected
    assert sum("term" in row[-1] for row in actual) > 50
