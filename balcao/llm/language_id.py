"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts within each task and sums the counts in one shuffle. The model is a
matrix of log-probabilities, with a row per language and a column per hash bucket. It is collected and broadcast in
blocks of rows, so it supports any number of languages, at half a MiB each. A batch is scored as two sparse matrix
products, texts by words and words by n-grams, so n-grams are extracted only once per distinct word.

Naive Bayes is overconfident on long texts. The trained languages therefore also compete with a background class that
has a uniform n-gram distribution, so text in an unknown language gets a score near 0.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.llm import ragged
from balcao.llm.frames import stored, valid_utf8_text
from balcao.llm.tasks import (
    BroadcastValue,
    to_struct_array,
    apply_arrow_udf,
    slice_batches,
)
from balcao.llm.words import GOLDEN_RATIO_64

UNDETERMINED = "und"
BACKGROUND_PRIOR = 0.01
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
LANGUAGES_PER_BLOCK = 64  # Together with BUCKET_BITS, this limits a block to 32 MiB.

_NUM_BUCKETS = 2**BUCKET_BITS
_NO_NGRAM = _NUM_BUCKETS  # Index of an extra all-zero column for n-grams that would extend past the end of their word.
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageBlock:
    """A subset of the model's languages, with their log priors and n-gram log-probabilities."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with languages sorted by code point and split into blocks of ``LANGUAGES_PER_BLOCK``."""

    blocks: Sequence[LanguageBlock]

    @property
    def languages(self) -> tuple[str, ...]:
        return tuple(language for block in self.blocks for language in block.languages)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text and its posterior probability."""
        batch = _SparseBatch(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_language = np.full(len(texts), UNDETERMINED, object)
        best_log_joint = np.full(len(texts), -np.inf)
        log_evidence = batch.times(
            np.append(np.full(_NUM_BUCKETS, -np.log(_NUM_BUCKETS)), 0)
        ) + np.log(BACKGROUND_PRIOR)
        for block in self.blocks:
            for language, log_prior, log_probs in zip(
                block.languages, block.log_priors, block.log_probabilities
            ):
                log_joint = batch.times(log_probs) + log_prior
                is_better = has_letter & (log_joint > best_log_joint)
                log_evidence = np.logaddexp(log_evidence, log_joint)
                best_language[is_better], best_log_joint[is_better] = (
                    language,
                    log_joint[is_better],
                )
        return to_struct_array(
            lang_pred=pa.array(best_language, pa.string()),
            score=np.exp(best_log_joint - log_evidence),
        )


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on ``text`` and ``lang`` of all rows with a non-null ``lang``. Duplicate rows are counted each time."""
    labelled = docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).where("lang IS NOT NULL")
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(doc_counts)
    language_to_row = {language: row for row, language in enumerate(languages)}
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, language_to_row), "cell long, n long"
    )
    cell_counts = stored(
        partial_counts.groupBy("cell").agg(F.sum("n").alias("n")), "ngram-counts"
    )

    def build_block(first_row: int) -> LanguageBlock:
        block_languages = languages[first_row : first_row + LANGUAGES_PER_BLOCK]
        first_cell = first_row * _NUM_BUCKETS
        counts = np.full((len(block_languages), _NUM_BUCKETS), smoothing, np.float32)
        observed = cell_counts.where(
            F.col("cell").between(first_cell, first_cell + counts.size - 1)
        ).toArrow()
        counts.ravel()[observed["cell"].to_numpy() - first_cell] += observed[
            "n"
        ].to_numpy()
        counts /= counts.sum(axis=1, keepdims=True, dtype=np.float64)
        priors = np.array([doc_counts[language] for language in block_languages]) / sum(
            doc_counts.values()
        )
        return LanguageBlock(
            block_languages, np.log(priors), np.pad(np.log(counts), ((0, 0), (0, 1)))
        )

    return LanguageModel(
        [
            build_block(first_row)
            for first_row in range(0, len(languages), LANGUAGES_PER_BLOCK)
        ]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using only the text and without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model was trained without
    labels. Ties resolve to the language that sorts first.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the documents predicted to be in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts without letters are always dropped. If the model was
    trained without labels, no other filter is applied.
    """
    if not model.languages:
        return docs.where(valid_utf8_text().rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_blocks = [
        BroadcastValue(docs.sparkSession, block) for block in model.blocks
    ]

    def predict(texts: pa.Array) -> pa.StructArray:
        return LanguageModel([block.get() for block in broadcast_blocks]).predict(texts)

    return apply_arrow_udf(predict, valid_utf8_text(), "lang_pred string, score double")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], language_to_row: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per matrix ``cell``, buffering at most ``LANGUAGES_PER_BLOCK`` languages per task."""
    totals = {}

    def flush(row: int) -> pa.RecordBatch:
        nonzero_buckets = np.flatnonzero(counts := totals.pop(row))
        return pa.record_batch(
            {"cell": row * _NUM_BUCKETS + nonzero_buckets, "n": counts[nonzero_buckets]}
        )

    for batch in slice_batches(batches):
        for language in batch["lang"].unique():
            row, texts = language_to_row[language.as_py()], batch["text"].filter(
                pc.equal(batch["lang"], language)
            )
            totals[row] = totals.pop(row, 0) + _SparseBatch(texts).bucket_counts()
            if len(totals) > LANGUAGES_PER_BLOCK:
                yield flush(next(iter(totals)))
    yield from map(flush, list(totals))


class _SparseBatch:
    """A batch's n-gram counts as two sparse matrices: texts by distinct words, and distinct words by buckets."""

    def __init__(self, texts: pa.Array):
        data, offsets = ragged.from_strings(texts)
        letters = np.frombuffer(data.tobytes().translate(_ASCII_LETTERS_ONLY), np.uint8)
        tokens = pc.ascii_split_whitespace(ragged.to_strings(letters, offsets))
        encoded = tokens.flatten().dictionary_encode()
        self._words = encoded.indices.to_numpy().astype(np.intp)
        self._text_bounds = tokens.offsets.to_numpy()
        self._buckets, self._word_bounds = _hash_ngrams_to_buckets(
            pc.utf8_lower(encoded.dictionary)
        )

    def bucket_counts(self) -> np.ndarray:
        """Return the n-gram count of each bucket, summed over all texts."""
        word_counts = np.bincount(self._words, minlength=len(self._word_bounds) - 1)
        weights = np.repeat(word_counts, np.diff(self._word_bounds))
        return np.bincount(self._buckets, weights, _NUM_BUCKETS + 1)[
            :_NUM_BUCKETS
        ].astype(np.int64)

    def times(self, bucket_weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's n-gram counts with ``bucket_weights``."""
        word_scores = ragged.segment_sums(
            bucket_weights.astype(np.float64)[self._buckets],
            self._word_bounds,
            np.float64,
        )
        return ragged.segment_sums(
            word_scores[self._words], self._text_bounds, np.float64
        )


def _hash_ngrams_to_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams of each space-padded word, and the per-word offsets into them."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    joined = pc.binary_join(ragged.to_lists(words, np.array([0, len(words)])), " ")[
        0
    ].as_py()
    code_points = np.frombuffer(
        f" {joined}{' ' * MAX_NGRAM_LENGTH}".encode("utf-32-le"), "<u4"
    )
    offsets = ragged.lengths_to_offsets(lengths + 1)
    num_positions = offsets[-1]
    remaining_chars = np.repeat(
        np.where(lengths > 0, offsets[1:] + 1, 0), lengths + 1
    ) - np.arange(num_positions)

    buckets = np.empty((num_positions, MAX_NGRAM_LENGTH), np.intp)
    hashes = np.ones(num_positions, np.uint64)
    for i in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> 29) ^ code_points[i : i + num_positions]
        ) * GOLDEN_RATIO_64
        buckets[:, i] = np.where(
            i < remaining_chars, hashes >> (64 - BUCKET_BITS), _NO_NGRAM
        )
    return buckets.ravel(), offsets * MAX_NGRAM_LENGTH
