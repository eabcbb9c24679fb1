import math
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import xxhash

from balcao.llm import queries
from balcao.llm.mixing import apply_mix, mix_sources, plan_mix, with_size_and_quality
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words_of
from tests.support import collect_sorted_rows

MEASURED_DOCS_SCHEMA = "doc_id long, source string, size long, quality double"


def reference_targets(
    sizes: dict, weights: dict, budget: float = 1.5, max_epochs: int = 2
) -> dict:
    """Compute per-source targets by capping sources and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def reference_sampling_key(doc_id: int, words: list[str], seed: int = 42) -> float:
    """Return a document's weighted sampling key: an exponential variate divided by its quality."""
    hash_value = 42
    for value in (seed, doc_id, len(words)):
        hash_value = xxhash.xxh64_intdigest(
            value.to_bytes(8, "little", signed=True), hash_value
        )
    quality = (
        len(set(pairwise(words))) / (len(words) - 1) if len(words) > 1 else len(words)
    )
    return -math.log(((hash_value >> 12) + 0.5) / 2**52) / max(quality, 1e-6)


def test_size_and_quality(spark):
    docs_df = documents(
        spark, [(1, "a b\tc\nd"), (2, "x x x x x"), (3, None), (4, "one\u00a0word")]
    )
    actual = collect_sorted_rows(
        with_size_and_quality(docs_df), "doc_id", "size", "quality"
    )
    assert actual == [(1, 4, 1.0), (2, 5, 0.25), (3, 0, 0.0), (4, 1, 1.0)]


def test_meets_targets_with_full_epochs_before_sampling(spark, at_scale):
    # Budget of 1,500 words, weights 3, 1, 2, 3: B is capped at 200, then null at 400; a and c split the other 900 1:2.
    sources = ["B"] * 10 + ["a"] * 35 + ["c"] * 35 + [None] * 20
    docs_df = spark.createDataFrame(
        [(doc_id, source, 10, 1.0) for doc_id, source in enumerate(sources)],
        MEASURED_DOCS_SCHEMA,
    )
    sampled_df = apply_mix(docs_df, plan_mix(docs_df, (3, 1, 2)))
    assert Counter(collect_sorted_rows(sampled_df, "source", "target", "copies")) == {
        ("B", 200.0, 2): 10,
        ("a", 300.0, 0): 5,
        ("a", 300.0, 1): 30,
        ("c", 600.0, 1): 10,
        ("c", 600.0, 2): 25,
        (None, 400.0, 2): 20,
    }


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = spark.range(8_000).selectExpr(
        "id AS doc_id",
        "if(id < 4000, 'wanted', 'other') AS source",
        "1L AS size",
        "if(id % 2 = 0, 1D, 2D) AS quality",
    )
    # If quality-1 documents are sampled at rate 1 - x, quality-2 documents are sampled at 1 - x^2: here 1/2 and 3/4.
    mix_options = {"weights": {"wanted": 1}, "budget": 2_500 / 8_000}
    sampled_rows = collect_sorted_rows(
        apply_mix(docs_df, plan_mix(docs_df, **mix_options)).where("copies > 0"),
        "doc_id",
        "source",
        "quality",
    )
    assert len(sampled_rows) == 2_500 and {source for _, source, _ in sampled_rows} == {
        "wanted"
    }
    assert sum(quality == 2 for *_, quality in sampled_rows) == pytest.approx(
        1_500, abs=60
    )
    rerun_df = apply_mix(
        docs_df, plan_mix(docs_df.repartition(7), **mix_options)
    ).where("copies > 0")
    assert collect_sorted_rows(rerun_df, "doc_id", "source", "quality") == sampled_rows


def test_edge_case_rows_are_upsampled_unchanged(odd_docs):
    mixed_df = mix_sources(odd_docs, (1,), budget=2)
    assert mixed_df.columns == odd_docs.columns
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", "text", "lang", "source")
    ) == Counter(EDGE_CASE_ROWS * 2)
    assert set(collect_sorted_rows(mixed_df, "size", "copies")) == {("extra", "extra")}


def test_sample_cutoff_can_fall_within_duplicate_rows(spark, at_scale):
    docs_df = documents(
        spark,
        [(1, "a b c d e f g h i j", "en", "web")] * 100
        + [(None, "k l", "en", None)] * 50,
    )
    mixed_df = mix_sources(docs_df, {"web": 10, None: 1})
    assert Counter(collect_sorted_rows(mixed_df, "source")) == {
        ("web",): 150,
        (None,): 75,
    }


def test_missing_size_or_quality_and_empty_input(spark, no_docs):
    docs_df = spark.createDataFrame(
        [(1, "a", None, 1.0), (2, "b", 4, None), (3, "b", 4, float("nan"))],
        MEASURED_DOCS_SCHEMA,
    )
    sampled_df = apply_mix(docs_df, plan_mix(docs_df, (1,)))
    assert collect_sorted_rows(sampled_df, "source", "target", "copies") == [
        ("a", 0.0, 0),
        ("b", 12.0, 1),
        ("b", 12.0, 2),
    ]
    assert mix_sources(no_docs, (1,)).count() == 0


def test_named_query_meets_redistributed_targets(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).select(
        "doc_id", "source", "text"
    )
    rows = (
        queries.source_mix(spark, str(data_root / "sf0.001"))
        .join(docs_df, "doc_id")
        .collect()
    )
    sizes = Counter()
    for row in rows:
        assert row.size == len(words_of(row.text)) and row.taken <= 2 * row.size
        sizes[row.source] += row.size
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in reference_targets(sizes, weights).items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            source_rows[0].target == pytest.approx(target)
            and source_rows[0].source_size == sizes[source]
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_named_query_samples_same_documents_as_reference(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    words_by_doc = {doc["doc_id"]: words_of(doc["text"]) for doc in docs}
    sizes = Counter()
    expected = {}
    for doc in docs:
        sizes[doc["source"]] += len(words_by_doc[doc["doc_id"]])
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in reference_targets(sizes, weights).items():
        epochs, remaining = divmod(target, sizes[source])
        source_doc_ids = (doc["doc_id"] for doc in docs if doc["source"] == source)
        for doc_id in sorted(
            source_doc_ids,
            key=lambda doc_id: reference_sampling_key(doc_id, words_by_doc[doc_id]),
        ):
            size = len(words_by_doc[doc_id])
            expected[doc_id], remaining = (
                size * (epochs + (size / 2 < remaining)),
                remaining - size,
            )
    assert (
        dict(
            collect_sorted_rows(
                queries.source_mix(spark, str(data_root / "sf0.01")), "doc_id", "taken"
            )
        )
        == expected
    )
