"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved coders (Giesen, 2014).

A block's tokens are distributed round-robin across 64-bit coders (lanes) that share one stream of 32-bit words. At
regular intervals, a checkpoint records every lane's state and the stream offset. Decoding can start at any checkpoint,
so intervals are decoded in parallel and those outside the requested range are skipped.

A block is self-contained apart from its frequency table, and consists of these little-endian fields:

    uint32                      CRC-32 of the rest of the block
    uint32[4]                   tokens, intervals, steps per interval, lanes
    uint32[intervals]           stream offset of each interval
    uint32[intervals]           CRC-32 of each interval's ids, as uint32
    uint64[intervals, lanes]    lane states at the start of each interval
    uint32[]                    encoded stream
"""

import struct
import zlib

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
MAX_INTERVAL_STEPS = 256

_NUM_SLOTS = 2**PRECISION_BITS
_MIN_STATE = 2**31
_SHAPE, _SHAPE_BYTES = "<4I", 16


class CorruptBlockError(ValueError):
    """Raised when a block or its decoded ids fail checksum validation."""


class FrequencyTable:
    """Token id frequencies, normalised to a total of ``2 ** PRECISION_BITS`` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.slot_owners = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64)
        )

    @classmethod
    def fit(cls, ids: np.ndarray) -> "FrequencyTable":
        """Allocate one slot to each observed id and the remaining slots in proportion to the counts."""
        counts = np.bincount(ids)
        remaining_slots = _NUM_SLOTS - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(f"more than {_NUM_SLOTS} distinct token ids")
        frequencies = (counts > 0) + counts * remaining_slots // len(ids)
        frequencies[counts.argmax()] += _NUM_SLOTS - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(zlib.decompress(data), "<u4"))

    def to_bytes(self) -> bytes:
        return zlib.compress(self.frequencies.astype("<u4").tobytes())


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Compress a non-empty array of ids, each of which must have a non-zero frequency in the table."""
    num_lanes = min(max(len(ids) // MAX_INTERVAL_STEPS, 1), MAX_LANES)
    num_intervals = -(-len(ids) // (num_lanes * MAX_INTERVAL_STEPS))
    num_steps = -(-len(ids) // (num_lanes * num_intervals))
    padded_ids = np.full(
        (num_intervals, num_steps, num_lanes), table.frequencies.argmax(), "<u4"
    )
    padded_ids.ravel()[: len(ids)] = ids

    # rANS is last-in, first-out, so encode the tokens in reverse order and reverse the stream afterwards.
    state = np.full(num_lanes, _MIN_STATE, np.uint64)
    checkpoints = np.empty((num_intervals, num_lanes), "<u8")
    words_emitted = np.empty(num_intervals, np.int64)
    stream = []
    for interval in reversed(range(num_intervals)):
        interval_ids = padded_ids[interval, ::-1].astype(np.intp)
        for frequency, first_slot in zip(
            table.frequencies[interval_ids], table.first_slots[interval_ids]
        ):
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION_BITS))
            stream.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            state += state // frequency * (_NUM_SLOTS - frequency) + first_slot
        checkpoints[interval], words_emitted[interval] = state, sum(map(len, stream))

    offsets = (words_emitted[0] - words_emitted).astype("<u4")
    checksums = np.array([zlib.crc32(interval) for interval in padded_ids], "<u4")
    fields = (offsets, checksums, checkpoints, np.concatenate(stream[::-1]))
    body = struct.pack(
        _SHAPE, len(ids), num_intervals, num_steps, num_lanes
    ) + b"".join(field.tobytes() for field in fields)
    return _checksum(body) + body


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the block's ``ids[start:stop]`` from the nearest checkpoints and verify the checksums."""
    checksum, body = block[:4], block[4:]
    if len(body) < _SHAPE_BYTES or checksum != _checksum(body):
        raise CorruptBlockError("the block doesn't match its checksum")
    num_tokens, num_intervals, num_steps, num_lanes = struct.unpack_from(_SHAPE, body)
    offsets, checksums = np.frombuffer(
        body, "<u4", 2 * num_intervals, _SHAPE_BYTES
    ).reshape(2, num_intervals)
    checkpoints = np.frombuffer(
        body, "<u8", num_intervals * num_lanes, _SHAPE_BYTES + 8 * num_intervals
    ).reshape(num_intervals, num_lanes)
    stream = np.append(
        np.frombuffer(
            body, "<u4", offset=_SHAPE_BYTES + 8 * num_intervals * (1 + num_lanes)
        ),
        np.uint32(0),
    )

    start, stop, _ = slice(start, stop).indices(num_tokens)
    interval_slice = slice(
        start // (num_steps * num_lanes), -(-stop // (num_steps * num_lanes))
    )
    state = checkpoints[interval_slice].flatten()
    read_offsets = offsets[interval_slice].astype(np.int64)
    lane_offsets = np.arange(len(read_offsets) + 1) * num_lanes
    decoded_ids = np.empty((len(read_offsets), num_steps, num_lanes), "<u4")
    for step in range(num_steps):
        slots = state & (_NUM_SLOTS - 1)
        ids = table.slot_owners[slots.view(np.int64)].astype(np.intp)
        decoded_ids[:, step] = ids.reshape(-1, num_lanes)
        state = (
            table.frequencies[ids] * (state >> PRECISION_BITS)
            + slots
            - table.first_slots[ids]
        )
        renorm_lanes = np.flatnonzero(state < _MIN_STATE)
        renorm_offsets = np.searchsorted(renorm_lanes, lane_offsets)
        word_counts = renorm_offsets[1:] - renorm_offsets[:-1]
        words = stream.take(
            np.arange(len(renorm_lanes))
            + (read_offsets - renorm_offsets[:-1]).repeat(word_counts),
            mode="clip",
        )
        state[renorm_lanes] = state[renorm_lanes] << 32 | words
        read_offsets += word_counts

    if [zlib.crc32(interval) for interval in decoded_ids] != checksums[
        interval_slice
    ].tolist():
        raise CorruptBlockError(
            "the decoded ids don't match their checksum; is this the block's own frequency table?"
        )
    skipped_tokens = interval_slice.start * num_steps * num_lanes
    return decoded_ids.ravel()[start - skipped_tokens : stop - skipped_tokens]


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")
