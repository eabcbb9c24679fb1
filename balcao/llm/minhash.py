"""MinHash signatures by one-permutation hashing with optimal densification (Shrivastava, 2017), and LSH banding.

Each shingle is hashed once and assigned to one of the signature's bins, which keeps its minimum hash. An empty bin
copies the value of the first non-empty bin in its own pseudo-random probe sequence. The probability that two sets
match in a bin then equals their Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from balcao.llm import ragged
from balcao.llm.tasks import to_struct_array
from balcao.llm.words import (
    GOLDEN_RATIO_64,
    mix64,
    hash_sequences,
    build_shingle_sets,
    hash_words,
)

MIN_BANDS = 32
MISS_PROBABILITY = 1e-5

_MAX_BAND_BINS = 16
_MAX_PROBES_PER_BATCH = 2**16


@dataclass(frozen=True)
class Banding:
    """LSH parameters for a signature of ``bands`` times ``bins`` values. Sets matching on a band share a bucket."""

    bands: int
    bins: int

    @classmethod
    def for_similarity(cls, similarity: float) -> "Banding":
        """Return the most selective banding with a false negative rate within ``MISS_PROBABILITY`` at ``similarity``."""
        if not 0 < similarity <= 1:
            raise ValueError(
                f"the similarity must be above 0 and at most 1, not {similarity}"
            )
        bands = MIN_BANDS
        while True:
            for bins in range(_MAX_BAND_BINS, 0, -1):
                if (1 - similarity**bins) ** bands <= MISS_PROBABILITY:
                    return cls(bands, bins)
            bands *= 2

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of bucket hashes, one per band, for each shingle set. The sets must be non-empty."""
        banded = compute_signatures(shingles, offsets, self.bands * self.bins).reshape(
            -1, self.bands, self.bins
        )
        return mix64(
            hash_sequences(banded.transpose(2, 0, 1))
            + np.arange(self.bands, dtype=np.uint64)
        )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return a MinHash signature of ``bins`` values for each set of shingle hashes. The sets must be non-empty."""
    cells = ragged.segment_ids(offsets) * bins + _get_bin_indices(shingles, bins)
    signatures = np.full((len(offsets) - 1) * bins, 2**64 - 1, np.uint64)
    np.minimum.at(signatures, cells, shingles)
    is_filled = np.zeros(len(signatures), bool)
    is_filled[cells] = True

    empty_cells = np.flatnonzero(~is_filled)
    last_attempt = 0
    while len(empty_cells):
        # Make more probes per pass as fewer empty bins remain, so tiny sets don't take thousands of passes.
        attempts = (
            np.arange(
                last_attempt,
                last_attempt
                + min(max(_MAX_PROBES_PER_BATCH // len(empty_cells), 1), 64),
            )
            + 1
        )
        probe_bins = _get_bin_indices(
            mix64(
                (np.arange(bins)[:, None] + attempts * bins).view(np.uint64)
                * GOLDEN_RATIO_64
            ),
            bins,
        )
        empty_bins = empty_cells % bins
        probe_cells = (empty_cells - empty_bins)[:, None] + probe_bins[empty_bins]
        source_cells = probe_cells[
            np.arange(len(empty_cells)), is_filled[probe_cells].argmax(axis=1)
        ]
        found = is_filled[source_cells]
        signatures[empty_cells[found]] = signatures[source_cells[found]]
        empty_cells = empty_cells[~found]
        last_attempt = attempts[-1]
    return signatures.reshape(-1, bins)


def compute_sketches(
    texts: pa.Array, shingle_words: int, banding: Banding
) -> pa.StructArray:
    """Return each text's shingle count, 128-bit shingle set fingerprint and LSH buckets (none for an empty set)."""
    shingles, offsets = build_shingle_sets(*hash_words(texts), shingle_words)
    sizes = np.diff(offsets)
    high, low = (
        ragged.segment_sums(hashes, offsets, np.uint64).view(np.int64)
        for hashes in (shingles, mix64(shingles))
    )
    buckets = banding.buckets(
        shingles, ragged.lengths_to_offsets(sizes[sizes > 0])
    ).view(np.int64)
    buckets = ragged.to_lists(
        buckets.ravel(), ragged.lengths_to_offsets((sizes > 0) * banding.bands)
    )
    return to_struct_array(
        n_shingles=sizes,
        fingerprint=to_struct_array(high=high, low=low),
        buckets=buckets,
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the full set of shingle hashes for each text."""
    shingles, offsets = build_shingle_sets(*hash_words(texts), shingle_words)
    return ragged.to_lists(shingles.view(np.int64), offsets)


def _get_bin_indices(hashes: np.ndarray, bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(bins) >> 32).view(np.int64)
