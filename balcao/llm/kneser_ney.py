"""A sharded, interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998).

N-grams are partitioned by their penultimate word. This co-locates an n-gram, its suffixes and all n-grams with the same
context in one *owner* shard, which can count and interpolate every order above unigrams locally. A frequent penultimate
word would cause skew, so those n-grams are partitioned by their last word instead. If that is also frequent, they are
*spread* evenly across all shards by their full hash. N-grams with partial counts in several shards are *shared*:
unigrams, spread n-grams, and contexts that end in a frequent word. Their counts are aggregated on the owner shard and
sent back to the contributing shards.

A text's log-probability is a per-token constant plus the weights of all its n-grams that are in the model. A weight
combines the n-gram's gain over backing off with its back-off cost as the context of the next word. Scoring is therefore
a join and a sum. Hashes and weights don't compress, so only words (encoded as small integer IDs) and counts are
shuffled and stored. Each task computes a shard's weights when it loads the shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm import bloom, ragged
from balcao.llm.frames import sparing_disk, stored, valid_utf8_text
from balcao.llm.packing import pack_by_shard, pack, unpack
from balcao.llm.tasks import BroadcastValue, slice_batches
from balcao.llm.words import GOLDEN_RATIO_64, hash_words

UNITS_PER_NAT = (
    2**20
)  # Weights are fixed-point integers, so their sum doesn't depend on summation order.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MIN_SHARDS = 16
SHARD_TEXT_BYTES = 4 * 2**20
FREQUENT_WORD_COUNT = 100_000  # About a seventh of the words in a shard's text.
RANKED_WORDS = 2**20

BLANK = 0  # ID for out-of-vocabulary words, also used to left-pad shorter n-grams.
_BEGIN, _END = 1, 2  # IDs of the BOS and EOS tokens that surround each text.
_FIGURES = 6
_PART, _SUM, _SPECTRUM = 0, 1, 2
_DEALT = "shard int, packed array<long>"
_SHARED = f"{_DEALT}, length long, kind long"
_COUNTS = "shard int, keys array<long>, counts array<long>"


@dataclass(frozen=True)
class NgramModel:
    """A trained Kneser-Ney model.

    ``table`` has up to two rows per ``shard``: one with the packed ``keys`` and ``counts`` of its highest-order
    n-grams, and one with those of its ``shared`` n-grams.
    """

    layout: "Layout"
    smoothing: "Smoothing"
    vocabulary: "Shared[Vocabulary]"
    table: DataFrame

    @property
    def order(self) -> int:
        return self.layout.order

    @property
    def shards(self) -> int:
        return self.layout.shards

    @property
    def unknown_log_probability(self) -> float:
        return float(np.log(self.smoothing.unknown))


def estimate_num_shards(training_df: DataFrame) -> int:
    """Return the shard count for ``training_df``: one per ``SHARD_TEXT_BYTES`` of text, and at least ``MIN_SHARDS``."""
    text_bytes = (
        training_df.select(F.sum(F.octet_length(valid_utf8_text()))).first()[0] or 0
    )
    return max(MIN_SHARDS, text_bytes // SHARD_TEXT_BYTES + 1)


def train_ngram_model(
    training_df: DataFrame, order: int = 3, shards: int = MIN_SHARDS
) -> NgramModel:
    """Train the model on every text in ``training_df``, without deduplicating rows.

    Each task holds one shard in memory, so choose ``shards`` with ``estimate_num_shards``. The shard count doesn't
    affect the model's probabilities.
    """
    if order < 2:
        raise ValueError("a Kneser-Ney model needs an order of at least 2")
    texts_df = training_df.select(valid_utf8_text().alias("text"))
    with sparing_disk(training_df.sparkSession):
        vocab = _build_vocabulary(texts_df)
        # A word ranked below the top 16 * shards can't fill more than an eighth of an average shard.
        layout = Layout(order, shards, _END + min(vocab.frequent, 16 * shards))
        broadcast_vocab = BroadcastValue(training_df.sparkSession, vocab)
        batch_counts_df = texts_df.mapInArrow(
            lambda batches: _count_batches(batches, broadcast_vocab.get(), layout),
            _DEALT,
        )
        counts_df = stored(
            _apply_per_shard(batch_counts_df, _count_shard, layout, _COUNTS), "ngrams"
        )
        shared_df = stored(_aggregate_shared_ngrams(counts_df, layout), "ngram-model")
    model_df = counts_df.withColumn("shared", F.lit(False)).union(
        shared_df.drop("spectrum").withColumn("shared", F.lit(True))
    )
    return NgramModel(
        layout, Smoothing.measure(shared_df, order), broadcast_vocab, model_df
    )


def hash_and_pad_words(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes, padded with ``order - 1`` BOS tokens and one EOS token, and the text offsets."""
    hashes, offsets = hash_words(texts)
    padded_offsets = offsets + order * np.arange(len(offsets))
    padded = np.full(padded_offsets[-1], _BEGIN, np.uint64)
    padded[ragged.concat_ranges(padded_offsets[:-1] + order - 1, np.diff(offsets))] = (
        hashes
    )
    padded[padded_offsets[1:] - 1] = _END
    return padded, padded_offsets


def extract_ngrams(
    words: np.ndarray, end_indices: np.ndarray, length: int
) -> np.ndarray:
    """Return the n-grams ending at ``end_indices``, with one row per word position and one column per n-gram."""
    return words.take(np.arange(1 - length, 1)[:, None] + end_indices)


def hash_ngram_suffixes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the 64-bit hashes of the n-grams' suffixes: the last word, the last two words, and so on."""
    hashes = [GOLDEN_RATIO_64]
    for words in ngrams[::-1]:
        suffix_hash = hashes[-1] + words
        suffix_hash *= GOLDEN_RATIO_64
        suffix_hash ^= suffix_hash >> 32
        hashes.append(suffix_hash)
    return hashes[1:]


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return hash_ngram_suffixes(ngrams)[-1]


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Map hash keys to shard IDs by range-partitioning the hash space."""
    return ((keys >> 32) * shards >> 32).view(np.int64)


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the number of n-grams with counts 1 to 4."""
    if count_of_counts.min() > 0:
        counts = np.arange(1, 4)
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimate = (
            counts - (counts + 1) * ratio * count_of_counts[1:] / count_of_counts[:-1]
        )
        if estimate.min() > 0:
            return estimate
    return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class Vocabulary:
    """The mapping from words to IDs.

    ``ranked`` holds BOS, EOS and up to ``RANKED_WORDS`` of the most common words, ``frequent`` is the number of
    frequent words, and ``others`` is a Bloom filter of the unranked words. A ranked word's ID is its rank, which packs
    into 1 to 3 bytes. Any other word uses its hash as its ID and is counted the same way.
    """

    ranked: pd.Index
    frequent: int
    others: np.ndarray

    def framed(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``hash_and_pad_words``, but map ranked words to ranks and most out-of-vocabulary words to ``BLANK``."""
        hashes, offsets = hash_and_pad_words(texts, order)
        word_ids = (self.ranked.get_indexer(hashes) + 1).astype(np.uint64)
        unranked = np.flatnonzero(word_ids == BLANK)
        word_ids[unranked] = hashes[unranked] * bloom.may_contain(
            self.others, hashes[unranked]
        )
        return word_ids, offsets


@dataclass(frozen=True)
class Smoothing:
    """Global smoothing parameters: per-order discounts, the total unigram count, and the unknown-word probability."""

    discounts: np.ndarray
    total: int
    unknown: float

    @classmethod
    def measure(cls, shared_df: DataFrame, order: int) -> "Smoothing":
        count_of_counts = np.zeros((order, 5))
        for pos, n in (
            shared_df.selectExpr("posexplode(spectrum)")
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            count_of_counts.flat[pos] = n
        total = int(
            count_of_counts[1].sum()
        )  # Each distinct bigram adds one to its last word's continuation count.
        discounts_by_order = np.array(
            [discounts(histogram[:4]) for histogram in count_of_counts]
        )
        discount_mass = (
            discounts_by_order[0, [0, 1, 2, 2, 2]] @ count_of_counts[0] / total
            if total
            else 1.0
        )
        return cls(
            discounts_by_order, total, discount_mass / (count_of_counts[0].sum() + 1)
        )

    def taken_off(self, counts: np.ndarray, length: int) -> np.ndarray:
        return np.append(0, self.discounts[length - 1])[np.minimum(counts, 3)]


@dataclass(frozen=True)
class Layout:
    """The partitioning scheme for n-grams of up to ``order`` words. BOS and EOS are treated as frequent words."""

    order: int
    shards: int
    last_frequent_rank: int

    def is_frequent(self, words: np.ndarray) -> np.ndarray:
        return (words != BLANK) & (words <= np.uint64(self.last_frequent_rank))

    def is_spread(self, ngrams: np.ndarray) -> np.ndarray:
        return self.is_frequent(ngrams[-2:]).all(0)

    def is_partial(self, ngrams: np.ndarray) -> np.ndarray:
        """Return whether each n-gram may be a suffix of longer n-grams in several shards."""
        return self.is_spread(ngrams) & (len(ngrams) < self.order) | (len(ngrams) == 1)

    def anchors(self, penultimate: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the words used as partition keys for n-grams that are not spread."""
        return np.where(self.is_frequent(penultimate), last, penultimate)

    def home_of_word(self, words: np.ndarray) -> np.ndarray:
        return get_shard_ids(words * GOLDEN_RATIO_64, self.shards)

    def home_of(self, ngrams: np.ndarray) -> np.ndarray:
        owner_shards = self.home_of_word(self.anchors(ngrams[-2:][0], ngrams[-1]))
        is_spread = self.is_spread(ngrams)
        owner_shards[is_spread] = get_shard_ids(
            hash_ngrams(ngrams.compress(is_spread, 1)), self.shards
        )
        return owner_shards


def compute_shard_weights(
    rows: pa.Table, layout: Layout, smoothing: Smoothing, spread_only: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the keys, weights and occurrence counts of the n-grams a shard owns, given its rows of the model table.

    If an n-gram ends in a frequent word, its weight includes its back-off weight. Otherwise the back-off weight is
    stored under the bitwise-inverted key, in the shard of the n-grams that have it as their context. The entire weight
    of an infrequent unigram is stored the same way.
    """
    shard = rows["shard"][0].as_py()
    is_shared = rows["shared"].to_numpy()
    level, shared_rows = _Level.longest(
        rows.filter(~is_shared), layout.order
    ), rows.filter(is_shared)
    sums = _Level(
        unpack(shared_rows["keys"], layout.order - 1)[0],
        unpack(shared_rows["counts"], _FIGURES)[0].view(np.int64),
    )
    if spread_only:
        level, sums = level.where(layout.is_spread(level.grams)), sums.where(
            layout.is_frequent(sums.grams[-1])
        )
    higher_levels = []
    while level.length > 1:
        lower_level, suffix_idx, context_idx = level.shorter(
            sums=sums.of_length(level.length - 1)
        )
        higher_levels.append((level, suffix_idx, context_idx))
        level = lower_level

    probability = (
        level.counts - smoothing.taken_off(level.counts, 1)
    ) / smoothing.total + smoothing.unknown
    gains = _to_fixed_point_log(probability / smoothing.unknown)
    entries = []
    for higher_level, suffix_idx, context_idx in reversed(higher_levels):
        context_totals = level.figures[2]
        backoff = np.ones(len(gains))
        discount_mass = sum(
            n * discount
            for n, discount in zip(level.figures[3:], smoothing.discounts[level.length])
        )
        np.divide(discount_mass, context_totals, out=backoff, where=context_totals > 0)
        keys = hash_ngrams(level.grams)
        log_backoff = _to_fixed_point_log(backoff)
        ends_in_frequent = layout.is_frequent(level.grams[-1])
        mask = (
            layout.is_spread(level.grams)
            if spread_only
            else ends_in_frequent | (level.length > 1)
        )
        owned_idx = np.flatnonzero(mask & (layout.home_of(level.grams) == shard))
        entries.append(
            (
                keys[owned_idx],
                (gains + log_backoff * ends_in_frequent)[owned_idx],
                level.occurrences[owned_idx],
            )
        )
        if not spread_only:
            backoff_idx = np.flatnonzero(
                ~ends_in_frequent
                & (context_totals > 0)
                & (layout.home_of_word(level.grams[-1]) == shard)
            )
            entries.append(
                (
                    ~keys[backoff_idx],
                    (log_backoff + gains * (level.length == 1))[backoff_idx],
                    level.occurrences[backoff_idx],
                )
            )

        level, is_observed = higher_level, higher_level.counts > 0
        counts = level.counts[is_observed]
        backoff_probability = backoff[context_idx] * probability[suffix_idx]
        probability = np.zeros(len(is_observed))
        gains = np.zeros(len(is_observed), np.int32)
        probability[is_observed] = (
            counts - smoothing.taken_off(counts, level.length)
        ) / context_totals[context_idx] + backoff_probability
        gains[is_observed] = _to_fixed_point_log(
            probability[is_observed] / backoff_probability
        )
    mask = layout.is_spread(level.grams) | (not spread_only)
    entries.append(
        (hash_ngrams(level.grams)[mask], gains[mask], level.occurrences[mask])
    )
    return tuple(map(np.concatenate, zip(*entries)))


def _build_vocabulary(texts_df: DataFrame) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, counts = np.unique(hash_words(batch["text"])[0], return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    word_counts_df = (
        texts_df.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    word_counts_df = stored(word_counts_df, "words")
    num_unranked = 0
    count_cutoff = 0
    count_of_counts = sorted(word_counts_df.groupBy("n").count().collect())
    num_excess = sum(num_words for _, num_words in count_of_counts) - RANKED_WORDS
    for n, num_words in count_of_counts:
        if num_unranked < num_excess:
            num_unranked = num_unranked + num_words
            count_cutoff = n
    ranked = (
        word_counts_df.where(F.col("n") > count_cutoff)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    unranked_filter = bloom.build_filter(
        word_counts_df.where(F.col("n") <= count_cutoff),
        "word",
        bloom.optimal_slot_bits(num_unranked),
    )
    hashes = np.append([_BEGIN, _END], ranked["word"].to_numpy()).view(np.uint64)
    return Vocabulary(
        pd.Index(hashes),
        int(np.sum(ranked["n"].to_numpy() > FREQUENT_WORD_COUNT)),
        unranked_filter,
    )


def _to_fixed_point_log(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log(ratios) * UNITS_PER_NAT).astype(np.int32)


@dataclass(frozen=True)
class _Level:
    """Distinct n-grams of one order, with their statistics in ``figures``: the adjusted count and the raw count.

    Below the highest order, the adjusted count is the continuation count: the number of distinct preceding words. These
    n-grams also serve as contexts and have four more statistics: the total count of the n-grams that extend them, and
    how many of those have a count of 1, 2, and 3 or more.
    """

    grams: np.ndarray
    figures: np.ndarray

    @classmethod
    def longest(cls, rows: pa.Table | pa.RecordBatch, order: int) -> "_Level":
        ngrams, (occurrences,) = (
            unpack(rows["keys"], order)[0],
            unpack(rows["counts"], 1)[0],
        )
        return cls(
            ngrams, np.broadcast_to(occurrences.view(np.int64), (2, len(occurrences)))
        )

    @property
    def length(self) -> int:
        return len(self.grams)

    @property
    def counts(self) -> np.ndarray:
        return self.figures[0]

    @property
    def occurrences(self) -> np.ndarray:
        """The raw counts. BOS tokens occur only as contexts, so they use the context total instead."""
        return self.figures[1:3].max(0)

    def where(self, wanted: np.ndarray) -> "_Level":
        return _Level(self.grams.compress(wanted, 1), self.figures.compress(wanted, 1))

    def of_length(self, length: int) -> "_Level":
        """Select the n-grams with exactly ``length`` words and strip their ``BLANK`` padding."""
        return _Level(self.grams[-length:], self.figures).where(
            np.sum(self.grams != BLANK, 0) == length
        )

    def spectrum(self, wanted: np.ndarray) -> np.ndarray:
        """Return the count-of-counts (1, 2, 3, 4, and 5 or more) of the n-grams selected by the ``wanted`` mask."""
        return np.bincount(np.minimum(self.counts, 5) * wanted, minlength=6)[1:]

    def table(self, *extra_rows: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                self.grams,
                *(values.view(np.uint64) for values in (self.figures, *extra_rows)),
            ]
        )

    def shorter(
        self, unsummed: np.ndarray | bool = False, sums: "_Level | None" = None
    ) -> tuple["_Level", np.ndarray, np.ndarray]:
        """Build the next lower order from the suffixes and contexts of the n-grams with a non-zero count.

        Return the new level and the indices into it of each n-gram's suffix and context. N-grams flagged in
        ``unsummed`` add nothing to its statistics. Global totals in ``sums`` take precedence over the local statistics.
        """
        observed = _Level(self.grams, np.where(unsummed, 0, self.figures[:2])).where(
            (self.counts > 0) | unsummed
        )
        ngrams, inverse = _deduplicate_ngrams(
            np.hstack(
                [
                    observed.grams[1:],
                    observed.grams[:-1],
                    *([sums.grams] if sums else []),
                ]
            )
        )
        counts, occurrences = observed.figures
        suffix_idx, context_idx, sums_idx = np.split(
            inverse, [len(counts), 2 * len(counts)]
        )
        stats = np.empty((_FIGURES, ngrams.shape[1]), np.int64)
        for i, values in enumerate(
            [counts > 0, occurrences, counts, counts == 1, counts == 2, counts > 2]
        ):
            stats[i] = np.bincount(
                suffix_idx if i < 2 else context_idx, values, ngrams.shape[1]
            )
        if sums:
            stats[:, sums_idx] = np.maximum(stats[:, sums_idx], sums.figures)
        return _Level(ngrams, stats), suffix_idx, context_idx


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the inverse indices that map each input n-gram to one of them."""
    representatives = _find_representative_indices(hash_ngrams(ngrams))
    is_representative = representatives == np.arange(
        len(representatives), dtype=np.int32
    )
    return ngrams.compress(is_representative, 1), (
        np.cumsum(is_representative, dtype=np.int32) - 1
    ).take(representatives).astype(np.int64)


def _find_representative_indices(keys: np.ndarray) -> np.ndarray:
    """Map all equal keys to the index of one representative. The hash table is several times faster than a sort."""
    slot_bits = len(keys).bit_length() + 1
    slots = bloom.get_slot_indices(keys, slot_bits)
    hash_table = np.empty(2**slot_bits, np.int32)
    hash_table[slots] = np.arange(len(keys), dtype=np.int32)
    representatives = hash_table[slots]
    if len(collisions := np.flatnonzero(keys.take(representatives) != keys)):
        representatives[collisions] = collisions.take(
            _find_representative_indices(hash_ngrams(keys[None, collisions]))
        )
    return representatives


def _argsort_for_compression(ngrams: np.ndarray) -> np.ndarray:
    """Return sort indices that make equal words adjacent, which improves compression."""
    return np.argsort(ngrams[-2:][0] << 32 | ngrams[-1] & 2**32 - 1)


def _aggregate_ngram_counts(
    ngrams: np.ndarray, occurrences: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their total occurrence counts."""
    ngrams, inverse = _deduplicate_ngrams(ngrams)
    return ngrams, np.bincount(inverse, occurrences).astype(np.uint64)


def _iter_local_levels(level: _Level, layout: Layout) -> Iterator[_Level]:
    """Yield ``level`` and each lower order, with the counts that a shard can compute locally.

    ``_sum_partial_counts`` adds the contributions of the partial n-grams.
    """
    yield level
    while level.length > 1:
        level, *_ = level.shorter(unsummed=layout.is_partial(level.grams))
        yield level


def _apply_per_shard(
    rows: DataFrame,
    func: Callable[[pa.Table, Layout], pa.Table],
    layout: Layout,
    schema: str,
) -> DataFrame:
    # Packed rows are expensive to process for their size, so fix the partition count instead of basing it on bytes.
    grouped = rows.repartitionById(layout.shards, "shard").groupBy("shard")
    return grouped.applyInArrow(lambda parts: func(parts, layout), schema)


def _count_batches(
    batches: Iterator[pa.RecordBatch], vocab: Vocabulary, layout: Layout
) -> Iterator[pa.RecordBatch]:
    order = layout.order
    for batch in slice_batches(batches):
        word_ids, offsets = vocab.framed(batch["text"], order)
        lengths = np.diff(offsets) - order
        end_indices = ragged.concat_ranges(
            offsets[:-1] + order - 1, np.where(lengths > 0, lengths + 1, 0)
        )
        ngrams, occurrences = _aggregate_ngram_counts(
            extract_ngrams(word_ids, end_indices, order)
        )
        yield pack_by_shard(layout.home_of(ngrams), np.vstack([ngrams, occurrences]))


def _count_shard(parts: pa.Table, layout: Layout) -> pa.Table:
    unpacked, _ = unpack(parts["packed"], layout.order + 1)
    ngrams, occurrences = _aggregate_ngram_counts(unpacked[:-1], unpacked[-1])
    sort_idx = _argsort_for_compression(ngrams)
    return _build_shard_row(
        parts, ngrams.take(sort_idx, 1), occurrences[None, sort_idx]
    )


def _aggregate_shared_ngrams(counts_df: DataFrame, layout: Layout) -> DataFrame:
    """Compute global statistics for the shared n-grams and send them to the owner and every contributing shard."""
    df = counts_df.mapInArrow(
        lambda batches: _emit_partial_counts(batches, layout), _SHARED
    )
    for length in range(layout.order - 1, 0, -1):
        df = _apply_per_shard(
            df, partial(_sum_partial_counts, length=length), layout, _SHARED
        )
    return _apply_per_shard(
        df, _merge_shard_totals, layout, f"{_COUNTS}, spectrum array<long>"
    )


def _emit_partial_counts(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's partial counts of shared n-grams, and the count-of-counts of those it can count in full."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        shard = row["shard"][0].as_py()
        count_of_counts = np.zeros((5, layout.order), np.uint64)
        for level in _iter_local_levels(_Level.longest(row, layout.order), layout):
            count_of_counts[:, level.length - 1] = level.spectrum(
                ~layout.is_partial(level.grams)
            )
            if level.length < layout.order:
                yield _route_to_owner_shard(
                    level.where(
                        layout.is_frequent(level.grams[-1]) | (level.length == 1)
                    ),
                    shard,
                    layout,
                )
        yield pack_by_shard(
            np.full(layout.order, shard), count_of_counts, length=0, kind=_SPECTRUM
        )


def _route_to_owner_shard(
    level: _Level, source_shard: int, layout: Layout
) -> pa.RecordBatch:
    owner_shards = layout.home_of(level.grams)
    return pack_by_shard(
        owner_shards,
        level.table(np.full_like(owner_shards, source_shard)),
        length=level.length,
        kind=_PART,
    )


def _sum_partial_counts(rows: pa.Table, layout: Layout, length: int) -> pa.Table:
    """Sum the partial counts for one n-gram length and send the totals back to the source shards.

    Also emit the partial counts that spread n-grams contribute to lower orders.
    """
    owner_shard = rows["shard"][0].as_py()
    matches_length = rows["length"].to_numpy() == length
    if not len(partial_rows := rows.filter(matches_length)):
        return rows
    unpacked, _ = unpack(partial_rows["packed"], length + _FIGURES + 1)
    ngrams, inverse = _deduplicate_ngrams(unpacked[:length])
    totals = _Level(
        ngrams,
        np.array(
            [np.bincount(inverse, values) for values in unpacked[length:-1]], np.int64
        ),
    )

    is_remote = unpacked[-1] != owner_shard
    remote_totals = _Level(
        unpacked[:length, is_remote], totals.figures[:, inverse[is_remote]]
    )
    remote_totals.figures[1:] *= layout.is_frequent(
        remote_totals.grams[-1]
    )  # For infrequent words, remote shards need only the count.
    target_shards = np.append(
        unpacked[-1, is_remote].view(np.int64), np.full(ngrams.shape[1], owner_shard)
    )
    padded = np.pad(
        np.hstack([remote_totals.table(), totals.table()]),
        [(layout.order - 1 - length, 0), (0, 0)],
    )
    batches = [pack_by_shard(target_shards, padded, length=length, kind=_SUM)]
    if length > 1:
        lower_level, *_ = totals.where(layout.is_spread(ngrams)).shorter()
        batches += [
            _route_to_owner_shard(level, owner_shard, layout)
            for level in _iter_local_levels(lower_level, layout)
        ]
    return pa.concat_tables(
        [rows.filter(~matches_length), pa.Table.from_batches(batches).cast(rows.schema)]
    )


def _merge_shard_totals(rows: pa.Table, layout: Layout) -> pa.Table:
    """Build one row with the shard's shared n-grams and the count-of-counts of all the n-grams it owns."""
    shard = rows["shard"][0].as_py()
    kind = rows["kind"].to_numpy()
    unpacked, _ = unpack(
        rows["packed"].filter(kind == _SUM), layout.order - 1 + _FIGURES
    )
    ngrams, stats = np.split(
        unpacked.take(_argsort_for_compression(unpacked[:-_FIGURES]), 1), [-_FIGURES]
    )
    local_count_of_counts, _ = unpack(rows["packed"].filter(kind == _SPECTRUM), 5)
    count_of_counts = (
        local_count_of_counts.view(np.int64).T.reshape(-1, layout.order, 5).sum(0)
    )
    for level in map(
        _Level(ngrams, stats.view(np.int64)).of_length, range(1, layout.order)
    ):
        is_owned = layout.home_of(level.grams) == shard
        count_of_counts[level.length - 1] += level.spectrum(
            is_owned & layout.is_partial(level.grams)
        )
    return _build_shard_row(rows, ngrams, stats).append_column(
        "spectrum", pa.array([count_of_counts.ravel()])
    )


def _build_shard_row(
    parts: pa.Table, ngrams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    return pa.table(
        {"shard": parts["shard"][:1], "keys": pack(ngrams), "counts": pack(counts)}
    )
