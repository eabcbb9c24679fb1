"""Varint encoding for tables of unsigned integers, to avoid shuffling eight bytes per value.

A table is a 2D array of shape (columns, rows). Each value is encoded big-endian with seven bits per byte, and the
continuation bit is set on every byte but the last. Packed lists are in column-major order, so that Spark can compress
repeated values.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from balcao.llm import ragged

_CONTINUATION_BIT = 0x80
_VARINT_LIMITS = np.array(
    [_CONTINUATION_BIT**width for width in range(1, 10)], np.uint64
)


def pack(table: np.ndarray, sizes: np.ndarray | None = None) -> pa.ListArray:
    """Encode each segment of ``sizes`` rows (default: the whole table) as a list of longs. No segment may be empty."""
    offsets = ragged.lengths_to_offsets(table.shape[1:] if sizes is None else sizes)
    segments = [
        table[:, start:end].ravel() for start, end in pairwise([0, *offsets.tolist()])
    ]
    values, offsets = np.concatenate(segments), offsets * len(table)
    low_bits = values.astype(np.uint32)
    large_indices = np.flatnonzero(values >= _CONTINUATION_BIT**3)
    widths = (
        np.uint8(1)
        + (low_bits >= _CONTINUATION_BIT)
        + (low_bits >= _CONTINUATION_BIT**2)
    )
    widths[large_indices] = (
        np.searchsorted(_VARINT_LIMITS, values[large_indices], "right") + 1
    )
    byte_lengths = ragged.segment_sums(widths, offsets, np.int64)
    widths[offsets[:-1]] += (-byte_lengths % 8).astype(
        np.uint8
    )  # Pad each list to whole longs with leading zeros.

    positions = np.cumsum(widths, dtype=np.int64) - 1
    list_offsets = ragged.lengths_to_offsets((byte_lengths + 7) // 8)
    data = np.full(8 * list_offsets[-1], _CONTINUATION_BIT, np.uint8)
    # Write three bytes for every value. Any excess byte is overwritten by the value that owns that position.
    data[positions - 2] = (low_bits >> 14).astype(np.uint8) | _CONTINUATION_BIT
    data[positions - 1] = (low_bits >> 7).astype(np.uint8) | _CONTINUATION_BIT
    data[positions] = low_bits.astype(np.uint8) & _CONTINUATION_BIT - 1
    values = values[large_indices] >> 21
    positions = positions[large_indices] - 3
    while len(values):
        data[positions] = values.astype(np.uint8) | _CONTINUATION_BIT
        remaining = np.flatnonzero(values >= _CONTINUATION_BIT)
        values = values[remaining] >> 7
        positions = positions[remaining] - 1
    return ragged.to_lists(data.view(np.int64), list_offsets)


def unpack(
    lists: pa.ListArray | pa.ChunkedArray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed lists into a single table, and return it with the row count of each list."""
    longs, list_offsets = ragged.from_lists(pa.chunked_array(lists).combine_chunks())
    data = longs.view(np.uint8)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    low_bits = data.take(ends).astype(np.uint32)
    has_more = np.ones(len(ends), bool)
    for lookback in (1, 2, 3):
        previous_bytes = np.roll(data, lookback).take(ends)
        has_more &= previous_bytes >= _CONTINUATION_BIT
        low_bits |= ((previous_bytes ^ _CONTINUATION_BIT) * has_more).astype(
            np.uint32
        ) << 7 * lookback
    values = low_bits.astype(np.uint64)
    large_indices = np.flatnonzero(has_more)
    positions, shift = ends[large_indices] - 4, 28
    while len(remaining := np.flatnonzero(data[positions] >= _CONTINUATION_BIT)):
        large_indices = large_indices[remaining]
        positions = positions[remaining]
        values[large_indices] |= (data[positions] ^ _CONTINUATION_BIT).astype(
            np.uint64
        ) << shift
        positions, shift = positions - 1, shift + 7

    offsets = np.searchsorted(ends, 8 * list_offsets)
    segments = [
        values[start:end].reshape(num_columns, -1)
        for start, end in pairwise([0, *offsets.tolist()])
    ]
    return np.hstack(segments), np.diff(offsets) // num_columns


def pack_by_shard(
    shard_ids: np.ndarray, table: np.ndarray, **labels: int
) -> pa.RecordBatch:
    """Return one row per non-empty ``shard``, with its table rows in order as ``packed`` and a column per label."""
    sizes = np.bincount(shard_ids)
    shards = np.flatnonzero(sizes)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    columns = {
        "shard": shards.astype(np.int32),
        "packed": pack(table.take(order, 1), sizes[shards]),
    }
    return pa.record_batch(
        columns
        | {
            name: np.full(len(shards), value, np.int64)
            for name, value in labels.items()
        }
    )
