"""A word-level token cache for byte-level tokenizers that pre-tokenize with ``SPLIT_PATTERN``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from balcao.llm import ragged

# The pre-tokenization pattern that common byte-level vocabularies apply before merging: contractions, then letters,
# digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
)


class WordCache:
    """Encodes texts to the same token ids as ``encode``, but calls it only for words that are not cached."""

    def __init__(self, encode: Callable[[list[str]], pa.ListArray], capacity: int):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > self._capacity:
            # Frequent words tend to appear first, so keep the older half and evict the rest.
            self._words, self._ids = (
                self._words[: self._capacity // 2],
                self._ids[: self._capacity // 2],
            )
        words, offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        slots = self._slots(dict_encoded.dictionary)
        ids = self._ids.take(slots).take(dict_encoded.indices)
        return ragged.to_lists(ids.values, ids.offsets.to_numpy()[offsets])

    def _slots(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        match_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        slots = np.full(len(distinct_words), -1)
        slots[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(new_words.to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return slots


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at positions where ``SPLIT_PATTERN`` always ends a match without looking further ahead.

    These boundaries fall between an ASCII letter and an ASCII non-letter, and before a space that is followed by a
    non-whitespace character.
    """
    data, offsets = ragged.from_strings(texts)
    is_letter = ((data | 0x20) - ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces] = _IS_NON_SPACE_BYTE[data[spaces + 1]]
    is_boundary[offsets[offsets > 0] - 1] = (
        False  # The byte after a text's last byte belongs to the next text.
    )
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_strings(data, boundaries), np.searchsorted(boundaries, offsets)
