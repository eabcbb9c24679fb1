"""Connect 64-bit values within a small Hamming distance using covering locality-sensitive hashing (Pagh, 2016).

Each bit position gets a label of ``radius + 1`` bits. Every non-zero vector of that length defines a mask: the bits
whose label has an odd dot product with it. The labels of ``radius`` bits can't span the whole space, so some vector is
orthogonal to them all, and its mask excludes all those bits. Two values within the radius are therefore *guaranteed*
to share a bucket, while unrelated values must match in about 32 bits to collide.

A bucket with more than ``BUCKET_ROWS`` rows is split recursively on its unmasked bits. This preserves the guarantee and
halves those bits. Because the values are distinct, a bucket with 12 unmasked bits can't exceed the limit. A radius of 4
thus needs at most three levels, and no task ever holds an oversized bucket, however tightly the values cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm import ragged
from balcao.llm.components import union_edges
from balcao.llm.frames import stored
from balcao.llm.tasks import apply_arrow_udf, slice_batches

BUCKET_ROWS = 4096
MAX_RADIUS = 8  # The number of masks doubles with each increment of the radius.


def validate_radius(radius: int) -> None:
    """Raise ``ValueError`` if the radius is outside the supported range."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}, not {radius}")


def build_covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Return signed masks that all include ``fixed``, such that any ``radius`` other bits are excluded by some mask."""
    validate_radius(radius)
    free_bits = np.array(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], np.uint64
    )
    vectors = np.arange(1, 2 ** (radius + 1))
    parity = np.bitwise_count(vectors[:, None] & vectors) % 2
    masks = np.zeros(len(vectors), np.uint64)
    for bit in free_bits:
        # Greedily pick the label that adds most to the masks with the fewest set bits, as those produce large buckets.
        masks |= (
            parity[
                np.argmax(
                    parity
                    @ 2 ** (53 - np.bitwise_count(masks).astype(np.int64)).clip(0)
                )
            ]
            * bit
        )
    return sorted({mask | fixed for mask in masks.view(np.int64).tolist()})


def find_hamming_edges(values: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs of ``values`` within Hamming distance ``radius``.

    ``values`` must be a materialised single-column DataFrame of distinct values. Each bucket emits fewer edges than it
    has members, rather than all its pairs.
    """
    # Repartition first: an input split holds millions of values, too many for one task once exploded by mask.
    repartitioned_df = values.toDF("value").repartition(
        int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), "value"
    )
    return _find_bucket_edges(
        repartitioned_df.withColumn(
            "mask", F.explode(F.lit(build_covering_masks(radius)).cast("array<long>"))
        ),
        radius,
    )


def _find_bucket_edges(entries_df: DataFrame, radius: int) -> DataFrame:
    # Counting uses partial aggregation. Materialise the counts so that a join on a skewed bucket can be split.
    entries_df = entries_df.withColumn("bucket", F.expr("xxhash64(mask, value & mask)"))
    sizes_df = stored(
        entries_df.groupBy("bucket").count().where("count > 1"), "bucket-sizes"
    )
    small_df = sizes_df.where(f"count <= {BUCKET_ROWS}")
    oversized_df = sizes_df.where(f"count > {BUCKET_ROWS}")

    buckets_df = (
        entries_df.join(small_df, "bucket", "left_semi")
        .groupBy("bucket")
        .agg(F.collect_list("value").alias("members"))
    )
    edges_df = (
        buckets_df.select("members")
        .mapInArrow(lambda batches: _connect(batches, radius), "a long, b long")
        .distinct()
    )
    if oversized_df.isEmpty():
        return edges_df

    refined_masks = apply_arrow_udf(
        lambda masks: _refine_masks(masks, radius), "mask", "array<long>"
    )
    members_df = (
        entries_df.join(oversized_df, "bucket", "left_semi")
        .select("value", "mask")
        .hint("rebalance")
    )
    refined_df = stored(
        members_df.select("value", F.explode(refined_masks).alias("mask")).hint(
            "rebalance"
        ),
        "crowded-buckets",
    )
    return edges_df.union(_find_bucket_edges(refined_df, radius))


def _refine_masks(masks: pa.Array, radius: int) -> pa.ListArray:
    encoded_masks = masks.dictionary_encode()
    refined_masks = [
        build_covering_masks(radius, fixed)
        for fixed in encoded_masks.dictionary.to_pylist()
    ]
    return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded_masks.indices)


def _connect(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket, in order of increasing lag, and yield a spanning forest of the matches."""
    for batch in slice_batches(batches):
        members, offsets = ragged.from_lists(batch["members"])
        values, value_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(values))
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        positions = np.arange(len(members))
        lag = 0
        edge_buffer = []
        num_buffered = 0
        while len(positions):
            lag += 1
            positions = positions[positions + lag < bucket_ends[positions]]
            matches = positions[
                np.bitwise_count(
                    (members[positions] ^ members[positions + lag]).view(np.uint64)
                )
                <= radius
            ]
            edge_buffer.append(value_indices[np.stack([matches, matches + lag])])
            if (num_buffered := num_buffered + len(matches)) > len(members) or not len(
                positions
            ):
                roots = union_edges(roots, np.hstack(edge_buffer))
                edge_buffer = []
                num_buffered = 0
        is_non_root = values != values[roots]
        yield pa.record_batch(
            {"a": values[roots[is_non_root]], "b": values[is_non_root]}
        )
