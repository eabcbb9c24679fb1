import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balcao.llm import queries
from balcao.llm.periodic_runs import collapse_runs, find_runs, lyndon_array
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_records, collect_sorted_rows


def reference_runs(
    words: list, min_length: int = 6, min_exponent: int = 4
) -> list[tuple[int, int, int]]:
    """Find all runs by brute force, comparing the sequence with itself shifted by each candidate period."""
    symbols = np.unique(words, return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_length, min_exponent * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            min_period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_report_row(doc_id: int, words: list[str]) -> tuple:
    """Return the expected ``queries.run_report`` row for a document."""
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    start, length, period = max(
        runs, key=lambda run: run[1], default=(None, None, None)
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    )
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate a word sequence with nested, adjacent and overlapping repeats."""
    if depth == 0:
        return rng.choices(["a", "A", "b", "é\u00a0"], k=rng.randint(1, 2))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (pattern * 6)[: rng.randint(1, 6 * len(pattern))]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-1, 2), max_size=40))
def test_lyndon_word_ends_at_next_smaller_suffix(symbols):
    positions = range(len(symbols))
    ends = [
        next(
            end for end in itertools.count(start + 1) if symbols[end:] < symbols[start:]
        )
        for start in positions
    ]
    assert lyndon_array(np.array(symbols, int)).tolist() == [
        end - start for start, end in zip(positions, ends)
    ]


@pytest.mark.parametrize("min_exponent", [2, 3])
def test_find_runs_matches_reference_on_all_short_binary_sequences(min_exponent):
    for symbols in itertools.product([0, 1], repeat=10):
        actual = find_runs(np.array([-1, *symbols, -2]), 0, min_exponent).T.tolist()
        assert sorted((start - 1, *rest) for start, *rest in actual) == sorted(
            reference_runs(symbols, 0, min_exponent)
        )


@pytest.mark.parametrize("min_length, min_exponent", [(6, 4), (2, 2), (10, 3)])
def test_runs_match_brute_force_reference(
    spark, small_pieces, min_length, min_exponent
):
    rng = random.Random(min_length)
    word_lists = [
        generate_nested_repeats(rng, 4) + generate_nested_repeats(rng, 3)
        for _ in range(300)
    ]
    word_lists.append(
        ["ab"[i.bit_count() % 2] for i in range(4096)]
    )  # Thue-Morse: its halves collide under polynomial hashing.
    result_df = collapse_runs(
        documents(spark, enumerate(map(" ".join, word_lists))), min_length, min_exponent
    )
    actual = [
        list(map(tuple, runs))
        for _, runs in collect_sorted_rows(result_df, "doc_id", "runs")
    ]
    assert actual == [
        reference_runs(words, min_length, min_exponent) for words in word_lists
    ]
    assert sum(map(len, actual)) > 500


def test_collapse_keeps_first_period_and_surrounding_whitespace(spark):
    expected_by_input = {
        " so\tno no no\nno no no \n then  ": " so\tno \n then  ",
        "x " + "a b " * 4 + "a y": "x a b y",
        "no no no no no": "no no no no no",
        "no no no NO no no no": "no no no NO no no no",
        ("ha " * 6 + "! ") * 4: "ha ! ",
    }
    assert collect_sorted_rows(
        collapse_runs(documents(spark, enumerate(expected_by_input))), "doc_id", "text"
    ) == list(enumerate(expected_by_input.values()))


def test_runs_do_not_cross_document_boundaries(spark):
    assert (
        collect_sorted_rows(
            collapse_runs(documents(spark, [(1, "a a a a")] * 5, partitions=1)), "runs"
        )
        == [([],)] * 5
    )


def test_long_runs_do_not_take_quadratic_time(spark):
    half_text = "a " * 150_000 + "b "
    result_df = collapse_runs(
        documents(spark, enumerate([half_text * 2, f"{generate_text(1, 40_000)} " * 5]))
    )
    actual = [
        list(map(tuple, runs))
        for _, runs in collect_sorted_rows(result_df, "doc_id", "runs")
    ]
    assert actual == [[(0, 150_000, 1), (150_001, 150_000, 1)], [(0, 200_000, 40_000)]]


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    docs_df = odd_docs.withColumns({"found": F.lit("extra"), "runs": F.lit("extra")})
    result_df = collapse_runs(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "found", "runs"
    ) == sort_records((*row[:2], "extra", []) for row in EDGE_CASE_ROWS)
    assert collapse_runs(no_docs).count() == 0


def test_report_breaks_longest_run_ties_by_earliest_start(spark):
    rng = random.Random(0)
    texts = [
        "a " * 8 + "b c " * 4 + "d " * 8,
        None,
        "",
        " \n",
        "\tone\x0bword  each\r\n",
    ]
    texts += [
        "".join(word + rng.choice(" \n\t") for word in generate_nested_repeats(rng, 4))
        for _ in range(100)
    ]
    report = collect_sorted_rows(queries.run_report(documents(spark, enumerate(texts))))
    assert report == [
        reference_report_row(doc_id, split(text)) for doc_id, text in enumerate(texts)
    ]
    assert report[0][1:6] == (3, 0, 8, 1, 8000)
