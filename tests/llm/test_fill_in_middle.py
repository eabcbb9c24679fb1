import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from balcao.llm import queries
from balcao.llm.fill_in_middle import (
    CODE_POINT,
    LINE,
    WORD,
    Sentinels,
    apply_fill_in_middle,
    parse_fim_segments,
    restore_original_text,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_table, sort_records, collect_sorted_rows, run_sql

# Line terminators that regex "." does not match, UTF-16 surrogate pairs, regex replacement syntax and partial sentinels.
EDGE_CASE_TEXTS = [
    "a",
    " ",
    "\n",
    "a\r\nb\n\n",
    "\x85\u2028\x00",
    "🙂𝔘é" * 43,
    "$1\\$2\\",
    "<P <S M> <",
    " x  y ",
]
EDGE_CASE_TEXTS += [
    "x" * 63,
    "x " * 64,
    "x\n" * 65,
    "has <M> inside",
    "<P>",
    "<S>",
    "",
    None,
]


def reference_fill_in_middle(
    doc_id, text, unit=CODE_POINT, seed=1
) -> tuple[int, str, str]:
    """Return the expected unit count, FIM format and transformed text, computed by list slicing."""
    text = text or ""
    units = re.findall(unit, text, re.ASCII)
    digest = hashlib.sha256(
        f"{seed}:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return len(units), "plain", text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    if hash_values[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def restore_original_texts(examples_df, sentinels=Sentinels()) -> list[tuple]:
    text = F.col("text")
    return collect_sorted_rows(
        examples_df.select(
            "doc_id",
            restore_original_text(
                text, parse_fim_segments(text, F.col("form"), sentinels)
            ),
        )
    )


@pytest.mark.parametrize("unit", [CODE_POINT, WORD, LINE])
def test_matches_reference_and_round_trips(spark, unit):
    rows = list(enumerate(EDGE_CASE_TEXTS * 30))
    examples_df = apply_fill_in_middle(documents(spark, rows), unit, seed=7)
    expected = [
        (doc_id, *reference_fill_in_middle(doc_id, text, unit, seed=7))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(examples_df, "doc_id", "n_units", "form", "text")
        == expected
    )
    assert {form for _, _, form, _ in expected} == {"plain", "psm", "spm"}
    assert restore_original_texts(examples_df) == [
        (doc_id, text or "") for doc_id, text in rows
    ]


@pytest.mark.parametrize("unit", [CODE_POINT, WORD])
def test_millions_of_units_do_not_overflow_stack(spark, unit):
    text = "é🙂 x " * 1_000_000
    examples_df = apply_fill_in_middle(documents(spark, [(1, text)]), unit, percent=100)
    assert collect_sorted_rows(examples_df, "n_units", "form", "text") == [
        reference_fill_in_middle(1, text, unit)
    ]


def test_rates_and_sentinels_are_configurable(spark):
    rows = [(doc_id, generate_text(doc_id, 5)) for doc_id in range(400)]
    sentinels = Sentinels("[$1]", "[\\s]", "[mid]")
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(
        apply_fill_in_middle(docs_df, percent=0).select("form").distinct()
    ) == [("plain",)]
    examples_df = apply_fill_in_middle(
        docs_df, percent=50, spm_percent=100, sentinels=sentinels
    )
    fim_texts = [
        text
        for form, text in collect_sorted_rows(examples_df, "form", "text")
        if form != "plain"
    ]
    assert 160 < len(fim_texts) < 240
    assert all(re.fullmatch(r"\[\\s].*\[\$1].*\[mid].*", text) for text in fim_texts)
    assert restore_original_texts(examples_df, sentinels) == rows


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("|P|", "<S>", "<M>"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_unmatched_character_becomes_its_own_unit(spark):
    rows = list(enumerate(["ab, cd;\nef " * 40, "...", "🙂ab🙂", "ab"] * 20))
    examples_df = apply_fill_in_middle(documents(spark, rows), unit="[a-z]+")
    expected = [
        (doc_id, *reference_fill_in_middle(doc_id, text, "[a-z]+|[^a-z]"))
        for doc_id, text in rows
    ]
    assert restore_original_texts(examples_df) == rows
    assert (
        collect_sorted_rows(examples_df, "doc_id", "n_units", "form", "text")
        == expected
    )


@pytest.mark.parametrize(
    "unit", ["(.)", "(?<word>[a-z]+)", "[a-z]*", "(?<=a)b+", "(?<!a)b+"]
)
def test_rejects_unit_pattern_that_would_corrupt_segments(no_docs, unit):
    with pytest.raises(ValueError, match="the unit"):
        apply_fill_in_middle(no_docs, unit)


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    docs_df = odd_docs.withColumns(
        {name: F.lit("extra") for name in ("a", "b", "digest", "form", "n_units")}
    )
    examples_df = apply_fill_in_middle(docs_df)
    assert examples_df.columns == docs_df.columns
    expected = [
        (doc_id, *reference_fill_in_middle(doc_id, text), "extra", "extra")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        examples_df, "doc_id", "n_units", "form", "text", "a", "digest"
    ) == sort_records(expected)
    assert apply_fill_in_middle(no_docs).count() == 0


def test_plan_has_no_shuffle_or_python_udf_and_evaluates_regex_once(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    plan = apply_fill_in_middle(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("((?s:.*+))") == 1
    )


def test_named_query_matches_reference_sql(spark, data_root, tmp_path):
    edge_case_records = [
        {"doc_id": doc_id - 50, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 10)
    ]
    pq.write_table(
        pa.Table.from_pylist(edge_case_records, DOCUMENTS_SCHEMA),
        tmp_path / "documents.parquet",
    )
    for data_dir in (data_root / "sf0.01", tmp_path):
        expected = run_sql(queries.INFILLING_EXAMPLES_SQL, data_dir)
        assert_same_table(queries.infilling_examples(spark, str(data_dir)), expected)
