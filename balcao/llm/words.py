"""64-bit hashing of the words and n-grams in a batch of texts.

Words are delimited by ASCII whitespace (U+0009 to U+000D and U+0020), and A to Z are lowercased before hashing.
"""

import numpy as np
import pyarrow as pa

from balcao.llm import ragged

# SplitMix64 constants: the increment and the two finaliser multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text offsets of the true runs in ``mask``. Runs never cross a text boundary."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span, eight at a time, ignoring ASCII case."""
    byte_windows = np.ndarray(
        len(data) + 1, "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )
    lengths = ends - starts
    hashes = (
        mix64(byte_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * ragged.concat_ranges(
        np.ones_like(long_spans), extra_chunk_counts
    )
    chunks = (
        byte_windows[starts[span_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(chunks) + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the bytes that belong to words, and the starts, ends and per-text offsets of those words."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return is_word_byte, *find_runs(is_word_byte, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts, in order, with their per-text offsets."""
    data, offsets = ragged.from_strings(texts)
    _, starts, ends, word_offsets = find_word_spans(data, offsets)
    return hash_spans(data, starts, ends), word_offsets


def hash_sequences(hashes_by_position: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Return one hash per word sequence, where ``hashes_by_position[i]`` holds word ``i`` of every sequence."""
    hashes = hashes_by_position[0] + np.uint64(len(hashes_by_position))
    for word_hashes in hashes_by_position[1:]:
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes
    return mix64(hashes)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words."""
    count = max(len(word_hashes) - width + 1, 0)
    return hash_sequences(
        [word_hashes[start : start + count] for start in range(width)]
    )


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles. A shorter text has one, and a text with no words has none."""
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_lengths), 0)
    counts = np.maximum(lengths + pad_lengths - width + 1, 0)
    positions = ragged.concat_ranges(
        ragged.lengths_to_offsets(lengths + pad_lengths)[:-1], counts
    )
    return ragged.distinct(
        hash_ngrams(padded, width)[positions], ragged.lengths_to_offsets(counts)
    )
