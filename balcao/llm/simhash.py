"""Near-duplicate document detection with SimHash (Charikar, 2002).

A fingerprint is the bitwise majority of a text's shingle hashes, so similar texts have a small Hamming distance. Texts
are read once, and only ids and fingerprints are shuffled. Identical fingerprints, such as those of exact duplicates,
are deduplicated before ``covering.find_hamming_edges`` links the distinct ones. That search is exact and misses no pair.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm import ragged
from balcao.llm.components import connected_components
from balcao.llm.covering import find_hamming_edges, validate_radius
from balcao.llm.frames import (
    filter_by_doc_ids,
    doc_id,
    stored,
    unwrap_documents,
    valid_utf8_text,
    join_lookup,
)
from balcao.llm.tasks import apply_arrow_udf
from balcao.llm.words import find_word_spans

SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 5, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint``, ``component_id`` (its group's minimum id) and ``kept``.

    Groups are the connected components of documents whose fingerprints differ in at most ``radius`` bits. Null texts
    and texts without words have fingerprint 0 and are grouped like any other. Each row is fingerprinted from its own
    text, so duplicate rows are all returned. A row with a null id is kept only if every id in its group is null.
    """
    validate_radius(radius)
    return cluster_fingerprints(
        stored(compute_document_fingerprints(docs, shingle_words), "fingerprints"),
        radius,
    )


def compute_document_fingerprints(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``. Persist them to group new documents without rereading these."""
    if shingle_words < 1:
        raise ValueError(f"a shingle must have at least one word, not {shingle_words}")
    fingerprint = apply_arrow_udf(
        lambda texts: compute_simhashes(texts, shingle_words), valid_utf8_text(), "long"
    )
    return docs.select(doc_id(), fingerprint.alias("fingerprint"))


def cluster_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Compute the ``find_simhash_groups`` result from persisted ``compute_document_fingerprints`` output.

    The input may be a union of several outputs with the same shingle length. Extra columns pass through. Rows with a
    null fingerprint are not linked to any other row.
    """
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = stored(
        by_fingerprint.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        ),
        "distinct-prints",
    )

    components = connected_components(find_hamming_edges(nodes.select("node"), radius))
    duplicate_nodes = nodes.join(components, "node", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    # Materialise both sides before the join so that adaptive query execution can split a skewed component.
    members = stored(
        duplicate_nodes.selectExpr(
            "node", "first", "coalesce(component, node) AS component"
        ),
        "members",
    )
    component_ids = stored(
        members.groupBy("component").agg(F.min("first").alias("name")), "names"
    )
    component_lookup = stored(
        members.join(component_ids, "component").selectExpr("node AS key", "name"),
        "named-prints",
    )

    joined = join_lookup(
        fingerprints, F.col("fingerprint"), component_lookup
    ).withColumn("name", F.coalesce("name", "doc.doc_id"))
    return unwrap_documents(
        joined, component_id=F.col("name"), kept=F.expr("name <=> doc.doc_id")
    )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 5, radius: int = 3
) -> DataFrame:
    """Drop documents whose ``doc_id`` is not the minimum of any group from ``find_simhash_groups``.

    The remaining rows are unchanged. Rows with a null id are kept, and rows sharing an id are kept or dropped together.
    """
    keep_flags = (
        find_simhash_groups(docs, shingle_words, radius)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    return filter_by_doc_ids(
        docs, keep_flags.where("NOT kept").select("doc_id"), "left_anti"
    )


def compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's SimHash: the bits set in more than half of its shingle hashes. Ties give a 0 bit."""
    hashes, bounds = _hash_shingles(texts, shingle_words)
    bin_offsets = 256 * ragged.segment_ids(bounds)
    byte_histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in byte_histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(bounds)[:, None], bitorder="little").view(
            "<i8"
        )
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every run of ``shingle_words`` consecutive words, and the per-text offsets.

    Words are ASCII-lowercased and joined by spaces. Repeated shingles are kept, and a shorter text is a single shingle.
    """
    data, text_bounds = ragged.from_strings(texts)
    is_word_byte, starts, ends, bounds = find_word_spans(data, text_bounds)
    offsets = ragged.lengths_to_offsets(ends - starts + 1)
    normalised = (
        np.insert(data[is_word_byte], np.cumsum(ends - starts), ord(" "))
        .tobytes()
        .lower()
    )

    word_counts = np.diff(bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_starts = ragged.concat_ranges(bounds[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    shingles = map(
        normalised.__getitem__,
        map(slice, offsets[shingle_starts].data, (offsets[shingle_ends] - 1).data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingle_starts)
    )
    return hashes, ragged.lengths_to_offsets(shingle_counts)
