"""Find and collapse runs (maximal repetitions): spans of text in which a sequence of words repeats consecutively.

A Lyndon word is lexicographically smaller than all its proper suffixes. Under either the ascending or the descending
vocabulary order, every run contains a period that is the longest Lyndon word at its position (Bannai et al., 2017).
The first phase of Baier's suffix sorting algorithm (2016) computes those words directly, without sorting any suffixes.
Each is then extended in both directions while the text matches itself shifted by one period, which yields every run
exactly once.

Words are compared exactly, never by hash. Each document is processed by the task that reads it, so there is no shuffle.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm import ragged
from balcao.llm.frames import unwrap_documents, valid_utf8_text
from balcao.llm.tasks import to_struct_array, apply_arrow_udf
from balcao.llm.words import hash_sequences, find_word_spans

_RESULT_SCHEMA = (
    "text string, runs array<struct<start: long, length: long, period: long>>"
)
_MAX_COMPARISONS_PER_BATCH = 2**20


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Collapse every run in ``text`` to its first period, and add the detected runs as ``runs``.

    A run is a maximal span of at least ``min_length`` words that contains its smallest period at least ``min_exponent``
    times. Words are split on ASCII whitespace and are case-sensitive. Runs are reported as ``(start, length, period)``
    in words, indexed from 0 in the original text and sorted by start, then period. They may overlap or nest. A word is
    removed, along with its preceding whitespace, if it lies after the first period of any run that contains it.

    A text without runs, including a null or empty one, is unchanged and gets an empty list. Rows are processed
    independently. For exponents of 3 or more, ``n`` words take ``n log n`` comparisons in the worst case; squares
    (exponent 2) can take more.
    """
    if min_exponent < 2:
        raise ValueError(
            f"a run holds its period at least twice, not {min_exponent} times"
        )
    result = apply_arrow_udf(
        lambda texts: _collapse_batch(texts, min_length, min_exponent),
        valid_utf8_text(),
        _RESULT_SCHEMA,
    )
    wrapped = docs.select(F.struct("*").alias("doc"), "text", result.alias("found"))
    return unwrap_documents(
        wrapped, text=F.coalesce("found.text", "text"), runs=F.col("found.runs")
    )


def lyndon_array(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word at each position, using Baier's grouping algorithm.

    A group holds the positions at which the same Lyndon word, initially a single symbol, is known to start. Groups are
    processed in descending lexicographic order. Each position appends its word to the word at the nearest preceding
    unprocessed position. The extended positions move to new groups just above their old ones, ordered by the number of
    copies of the word appended.
    """
    alphabet, ranks = np.unique(symbols, return_inverse=True)
    group_ids = ranks.tolist()
    members = [[] for _ in range(len(alphabet) + 1)]
    for pos, rank in enumerate(group_ids):
        members[rank].append(pos)
    prev_group = list(range(-1, len(alphabet)))
    next_group = list(range(1, len(alphabet) + 2))
    # The extra last entries are sentinels for position -1, before the text, which is never processed.
    lengths = [1] * (len(group_ids) + 1)
    parents = [None] * (len(group_ids) + 1)

    current_group = len(alphabet)
    while (current_group := prev_group[current_group]) >= 0:
        extended_positions = []
        for pos in members[current_group]:
            if group_ids[pos] == current_group:
                parent = pos - 1
                while parents[parent] is not None:
                    parent = parents[parent]
                parents[pos] = parent
                lengths[parent] += lengths[pos]
                if parent >= 0:
                    extended_positions.append(parent)
        members[current_group], subgroups = None, {}
        for pos, copies in (
            Counter(extended_positions).most_common() if extended_positions else ()
        ):
            old_group = group_ids[pos]
            new_group = group_ids[pos] = subgroups.setdefault(
                (old_group, copies), len(members)
            )
            if new_group == len(members):
                members.append([])
                prev_group.append(old_group)
                next_group.append(next_group[old_group])
                prev_group[next_group[old_group]] = new_group
                next_group[old_group] = new_group
            members[new_group].append(pos)
    return np.array(lengths[:-1], np.int64)


def find_runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Return the starts, lengths and periods of all runs as three rows. The first and last symbols must be unique."""
    results = []
    for sort_keys in (symbols, -symbols):
        lyndon_lengths = lyndon_array(sort_keys)
        roots = np.flatnonzero(np.arange(len(symbols)) + lyndon_lengths < len(symbols))
        roots = roots[roots > 0]
        period = lyndon_lengths[roots]
        left_lce = np.zeros(len(symbols), np.int64)
        left_lce[roots] = _longest_common_extension(
            symbols, roots - 1, period, -1, limit=period
        )

        is_candidate = (
            left_lce[roots] < period
        )  # Extend only the first Lyndon root of each run.
        if min_exponent > 2:  # The first root must then be followed by a second one.
            is_candidate &= (lyndon_lengths[roots + period] == period) & (
                left_lce[roots + period] == period
            )
        roots = roots[is_candidate]
        period = period[is_candidate]
        length = (
            left_lce[roots]
            + period
            + _longest_common_extension(
                symbols, roots, period, 1, limit=len(symbols) - roots
            )
        )
        runs = np.stack([roots - left_lce[roots], length, period])
        results.append(runs[:, length >= np.maximum(min_length, min_exponent * period)])
    return np.hstack(results)


def _longest_common_extension(
    symbols: np.ndarray,
    positions: np.ndarray,
    distance: np.ndarray,
    direction: int,
    limit: np.ndarray,
) -> np.ndarray:
    """Count the consecutive symbols from each position that match those ``distance`` ahead, using doubling strides."""
    match_lengths = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    stride = 1
    while len(active):
        indices = positions[active, None] + direction * (
            match_lengths[active, None] + np.arange(stride)
        )
        is_equal = symbols.take(indices, mode="clip") == symbols.take(
            indices + distance[active, None], mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        match_lengths[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
        active = active[all_equal & (match_lengths[active] < limit[active])]
        stride = min(2 * stride, _MAX_COMPARISONS_PER_BATCH // (len(active) + 1) + 1)
    return np.minimum(match_lengths, limit)


def _find_candidate_spans(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int, min_exponent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the spans that could contain a run.

    Every word bigram in a run occurs at least ``min_exponent - 1`` times, so no run crosses a bigram that is rarer in
    its text. Bigrams are counted by hash; collisions can only make a span longer.
    """
    bigram_hashes = hash_sequences(
        np.stack([ragged.segment_ids(offsets)[1:], word_ids[:-1], word_ids[1:]]).view(
            np.uint64
        )
    )
    buckets = (bigram_hashes >> (63 - len(word_ids).bit_length())).view(np.int64)
    is_boundary = np.ones(len(word_ids) + 1, bool)
    is_boundary[1:-1] = np.bincount(buckets)[buckets] < min_exponent - 1
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1])
    lengths = np.diff(np.flatnonzero(is_boundary))
    return starts[lengths >= min_length], lengths[lengths >= min_length]


def _collapse_batch(
    texts: pa.Array, min_length: int, min_exponent: int
) -> pa.StructArray:
    """Return each row's collapsed text (null if unchanged) and its runs."""
    data, text_offsets = ragged.from_strings(texts)
    in_word, word_starts, word_ends, word_offsets = find_word_spans(data, text_offsets)
    words = ragged.to_strings(
        data[in_word], ragged.lengths_to_offsets(word_ends - word_starts)
    )
    word_ids = words.dictionary_encode().indices.to_numpy()

    # Search the candidate spans of all texts as one sequence, delimited by unique separators.
    span_starts, span_lengths = _find_candidate_spans(
        word_ids, word_offsets, min_length, min_exponent
    )
    word_indices = ragged.concat_ranges(span_starts, span_lengths)
    span_offsets = ragged.lengths_to_offsets(span_lengths)
    runs = find_runs(
        np.insert(
            word_ids[word_indices], span_offsets, -1 - np.arange(len(span_offsets))
        ),
        min_length,
        min_exponent,
    )
    position, length, period = runs[:, np.lexsort(runs[[2, 0]])]
    start = np.insert(word_indices, span_offsets, 0)[position]

    removal_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(removal_deltas, word_ends[start + period - 1], 1)
    np.add.at(removal_deltas, word_ends[start + length - 1], -1)
    run_offsets = np.searchsorted(start, word_offsets)
    is_changed = np.diff(run_offsets) > 0
    keep_mask = np.repeat(is_changed, np.diff(text_offsets)) & (
        np.cumsum(removal_deltas[:-1], dtype=np.int32) == 0
    )
    collapsed = ragged.to_strings(
        data[keep_mask],
        ragged.lengths_to_offsets(
            ragged.segment_sums(keep_mask, text_offsets, np.int64)
        ),
    )

    run_structs = to_struct_array(
        start=start - word_offsets[ragged.segment_ids(run_offsets)],
        length=length,
        period=period,
    )
    changed_rows = pa.array(np.arange(len(texts)), mask=~is_changed)
    return to_struct_array(
        text=collapsed.take(changed_rows),
        runs=ragged.to_lists(run_structs, run_offsets),
    )
