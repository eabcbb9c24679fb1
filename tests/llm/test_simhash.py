import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from balcao.llm import covering, queries
from balcao.llm.components import connected_components
from balcao.llm.covering import find_hamming_edges, build_covering_masks
from balcao.llm.simhash import (
    compute_document_fingerprints,
    drop_simhash_duplicates,
    cluster_fingerprints,
    compute_simhashes,
    find_simhash_groups,
)
from tests.llm.corpus import documents, generate_text, words_of
from tests.support import collect_sorted_rows


def reference_fingerprint(text: str | None, width: int) -> int:
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(
    values: np.ndarray, node_ids: list[int], radius: int
) -> list[int]:
    """Return the minimum node ID in each value's connected component, using all-pairs Hamming distances."""
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.array(node_ids)
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, max(node_ids)).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉ🙂 \n\x0b\u00a0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_fingerprints_match_reference_majority_vote(texts, width):
    actual = compute_simhashes(pa.array(texts), width).to_pylist()
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(text, width) for text in texts
    ]


def test_single_shingle_returns_its_hash_and_tied_bits_are_zero(spark):
    first, second = spark.sql("SELECT xxhash64('a b c É'), xxhash64('b c É e')").first()
    assert compute_simhashes(pa.array(["A  b\tc É", "a b c É e"]), 4).to_pylist() == [
        first,
        first & second,
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_every_bit_difference_within_radius(radius):
    differences = np.array(
        [
            sum(bits)
            for bits in itertools.combinations([1 << n for n in range(64)], radius)
        ],
        "u8",
    )
    masks = np.array(build_covering_masks(radius)).view(np.uint64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("radius", range(covering.MAX_RADIUS + 1))
def test_recursive_covering_always_splits_oversized_bucket(radius):
    for free_bits in range(covering.BUCKET_ROWS.bit_length(), 64):
        assert -(2**free_bits) not in build_covering_masks(
            radius, fixed=-(2**free_bits)
        )


def test_three_covering_levels_bound_bucket_size():
    mask = 0
    for _ in range(3):
        mask = min(
            build_covering_masks(4, mask), key=lambda mask: (mask % 2**64).bit_count()
        )
    assert 2 ** (~mask % 2**64).bit_count() <= covering.BUCKET_ROWS


@pytest.mark.parametrize("bucket_rows", [4096, 40])
def test_hamming_edge_components_match_all_pairs_reference(
    spark, at_scale, monkeypatch, bucket_rows
):
    def connect_spy(batches, radius, original=covering._connect):
        batches = list(batches)
        assert all(
            len(members) <= bucket_rows
            for batch in batches
            for members in batch["members"]
        )
        return original(batches, radius)

    monkeypatch.setattr(covering, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(covering, "_connect", connect_spy)
    rng = random.Random(0)
    centre, chain = rng.getrandbits(64), [0]
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(26, 64), rng.randint(1, 9)))
        for _ in range(1500)
    ]
    for _ in range(500):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 4, 5])))
        )
    values = np.unique(np.array(cluster + chain, np.uint64))
    signed_values = values.view(np.int64).tolist()

    edges = find_hamming_edges(
        spark.createDataFrame(pa.table({"value": signed_values})), radius=4
    )
    components = dict(collect_sorted_rows(connected_components(edges)))
    assert [
        components.get(value, value) for value in signed_values
    ] == reference_connected_components(values, signed_values, 4)
    assert (
        50 < len(set(components.values())) and len(components) < len(signed_values) - 50
    )


def test_dense_cluster_produces_few_edges(spark):
    # All 2,048 11-bit values: over half a million pairs are within the radius.
    assert find_hamming_edges(spark.range(2048), radius=4).count() < 20_000


def test_removes_exact_and_near_duplicates(spark, at_scale):
    original = generate_text("original", 3_000)
    texts = [generate_text(n, 50) for n in range(20)] + [original.upper()] * 100
    texts += [f"{original} variant{n}" for n in range(60)]
    docs = documents(spark, enumerate(texts))
    assert collect_sorted_rows(find_simhash_groups(docs), "doc_id", "component_id") == [
        (n, min(n, 20)) for n in range(180)
    ]
    assert collect_sorted_rows(drop_simhash_duplicates(docs), "doc_id", "text") == list(
        enumerate(texts[:21])
    )


def test_clusters_stored_fingerprints_across_crawls(spark, tmp_path):
    original = generate_text("original", 3_000)
    crawls = {
        "old": [(1, original), (2, generate_text(2, 50))],
        "new": [(3, f"{original} more"), (4, generate_text(4, 50))],
    }
    for name, rows in crawls.items():
        compute_document_fingerprints(documents(spark, rows)).write.parquet(
            str(tmp_path / f"crawl={name}")
        )
    null_fingerprints = spark.range(5, 7).selectExpr("id", "bigint(NULL)", "'new'")
    groups = cluster_fingerprints(
        spark.read.parquet(str(tmp_path)).union(null_fingerprints)
    )
    expected = [
        (1, "old", 1),
        (2, "old", 2),
        (3, "new", 1),
        (4, "new", 4),
        (5, "new", 5),
        (6, "new", 6),
    ]
    assert collect_sorted_rows(groups, "doc_id", "crawl", "component_id") == expected


@pytest.mark.parametrize(
    "parameters",
    [{"radius": -1}, {"radius": covering.MAX_RADIUS + 1}, {"shingle_words": 0}],
)
def test_invalid_parameters_raise_before_reading_text(spark, parameters):
    unreadable_docs = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('a text was read')) AS text"
    )
    with pytest.raises(ValueError, match="must"):
        find_simhash_groups(unreadable_docs, **parameters)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    docs = odd_docs.withColumns(
        {name: F.lit("extra") for name in ("fingerprint", "name", "component_id")}
    )
    groups = {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 1, 8: 8}
    expected = [(-9, -9), *groups.items(), (2**62, 2**62), (2**62, 2**62), (None, None)]
    actual = collect_sorted_rows(
        find_simhash_groups(docs), "doc_id", "component_id", "kept"
    )
    assert actual == [
        (doc_id, component_id, doc_id == component_id)
        for doc_id, component_id in expected
    ]
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id, component_id in expected if doc_id == component_id
    ]
    assert find_simhash_groups(no_docs).count() == 0


def test_named_query_matches_all_pairs_reference(spark, data_root):
    table = pq.read_table(data_root / "sf0.01/documents.parquet").sort_by("doc_id")
    ids = table["doc_id"].to_pylist()
    fingerprints = [
        reference_fingerprint(text, 4) for text in table["text"].to_pylist()
    ]
    components = reference_connected_components(
        np.array(fingerprints, np.uint64), ids, 4
    )
    actual = collect_sorted_rows(
        queries.simhash_components(spark, str(data_root / "sf0.01")),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == list(
        zip(ids, (f"{value:016x}" for value in fingerprints), components)
    )
    assert len(set(components)) < len(set(fingerprints)) < len(ids)
