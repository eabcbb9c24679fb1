"""Quality classification by perplexity under a model of trusted text, with a quantile threshold per language.

The full model is never broadcast. Document n-grams are shuffled to the model's shards, joined with their weights and
summed. To avoid skew, the most frequent n-grams are looked up map-side in a size-bounded broadcast table (the digest).
A large corpus is scored in several passes, each over a subset of the shards, so that only one pass's shuffle data is on
disk at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.llm import bloom, ragged
from balcao.llm.frames import (
    doc_id,
    sample,
    sparing_disk,
    stored,
    unwrap_documents,
    valid_utf8_text,
    join_lookup,
)
from balcao.llm.kneser_ney import (
    BLANK,
    UNITS_PER_NAT,
    Layout,
    NgramModel,
    Smoothing,
    Vocabulary,
    hash_ngram_suffixes,
    extract_ngrams,
    hash_ngrams,
    get_shard_ids,
    compute_shard_weights,
)
from balcao.llm.packing import pack_by_shard, pack, unpack
from balcao.llm.tasks import BroadcastValue, slice_batches
from balcao.operators.ordering import (
    group_sum,
    group_row_number,
    with_window_aggregates,
)

DOCUMENTS_PER_LANE = 1_000_000
DIGEST_NGRAMS = 2**20
PASS_TEXT_BYTES = 48 * 2**20
MAX_PASSES = 3  # Each pass rescans the corpus.

_MODEL, _TEXTS, _NGRAMS = 0, 1, 2
_PIECES = "shard int, packed array<long>, piece long, kind long"
_SUMS = "id long, variant long, n_words long, weight long"


class TrainingSampleLimits(NamedTuple):
    """Maximum document count and total size in bytes of the training sample."""

    documents: int = 100_000
    text_bytes: int = 12 * 2**20


def sample_training_texts(
    trusted_df: DataFrame, limits: TrainingSampleLimits = TrainingSampleLimits()
) -> DataFrame:
    """Return a reproducible random sample of distinct, untruncated texts within ``limits``, or all texts if they fit.

    Training directly on ``trusted_df`` is equally valid. Sampling caps the model size, and therefore the scoring cost.
    """
    texts_df = trusted_df.select(valid_utf8_text().alias("text")).withColumn(
        "id", F.xxhash64("text")
    )
    sizes_df = stored(
        texts_df.select("id", F.octet_length("text").alias("size")).distinct(),
        "trusted-sizes",
    )
    sampled_ids = []
    remaining_bytes = limits.text_bytes
    for row in sample(sizes_df, limits.documents).to_pylist():
        if row["size"] <= remaining_bytes:
            sampled_ids.append(row["id"])
            remaining_bytes -= row["size"]
    ids_df = trusted_df.sparkSession.createDataFrame(
        pa.table({"id": pa.array(sampled_ids, pa.int64())})
    )
    return (
        texts_df.join(F.broadcast(ids_df), "id", "left_semi").select("text").distinct()
    )


def perplexities(docs: DataFrame, model: NgramModel, *columns: Column) -> DataFrame:
    """Return ``doc_id``, any extra ``columns``, ``n_words`` and ``perplexity`` for every row.

    Perplexity covers the words and the end-of-text token, and is null for a text with no words. Each row is scored on
    its own text, even if its id is duplicated or null. A model trained on no text gives a perplexity of 1.
    """
    key_columns = F.coalesce(doc_id(), F.lit(0)).alias("id"), F.xxhash64(
        valid_utf8_text()
    ).alias("variant")
    # Sort so that a retried task produces the same chunks with the same chunk ids.
    texts_df = docs.select(
        *key_columns, valid_utf8_text().alias("text")
    ).sortWithinPartitions("id", "variant")
    texts_df = texts_df.withColumn("number", F.monotonically_increasing_id())

    num_docs, total_bytes = docs.select(
        F.count("*"), F.sum(F.octet_length(F.col("text").cast("string")))
    ).first()
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_passes = min(
        (total_bytes or 0) // PASS_TEXT_BYTES + 1, MAX_PASSES, model.shards
    )
    lanes = (
        min(num_docs // DOCUMENTS_PER_LANE, num_partitions * num_passes // model.shards)
        + 1
    )
    shard_ranges = [
        range(model.shards * n // num_passes, model.shards * (n + 1) // num_passes)
        for n in range(num_passes)
    ]
    with sparing_disk(docs.sparkSession):
        digest = BroadcastValue(docs.sparkSession, _get_frequent_ngram_weights(model))
        partial_sums = [
            stored(_score_texts(texts_df, model, digest, shards, lanes), "text-weights")
            for shards in shard_ranges
        ]

    n_tokens = F.sum(F.col("n_words") + 1) / num_passes
    mean_log_prob = (
        F.sum("weight") / float(UNITS_PER_NAT) / n_tokens
        + model.unknown_log_probability
    )
    perplexity = F.when(F.sum("n_words") > 0, F.exp(-mean_log_prob))
    grouped = reduce(DataFrame.union, partial_sums).groupBy(
        F.struct("id", "variant").alias("row")
    )
    scores_df = grouped.agg(
        F.max("n_words").alias("n_words"), perplexity.alias("perplexity")
    )
    return (
        docs.select(F.struct(*key_columns).alias("row"), doc_id(), *columns)
        .join(scores_df, "row")
        .drop("row")
    )


def classify_quality(
    docs: DataFrame, model: NgramModel, quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, the language's ``threshold`` and ``kept`` for every row.

    The threshold is the exact quantile: the lowest perplexity that at least ``quantile`` of the language's scored rows
    do not exceed. Rows equal to the threshold are kept. A null language forms its own group, and texts with no words
    are never kept.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"the quantile must be above 0 and at most 1, not {quantile}")
    scored_df = stored(
        perplexities(docs, model, F.col("lang").cast("string")), "perplexities"
    )

    non_null_df = scored_df.where("perplexity IS NOT NULL").select(
        "lang", "perplexity", "doc_id"
    )
    ranked_df = with_window_aggregates(
        non_null_df,
        ["perplexity", "doc_id"],
        ["lang"],
        place=group_row_number(),
        scored=group_sum("1"),
    )
    quantile_df = ranked_df.where(
        f"place = ceil(scored * CAST({quantile} AS DECIMAL(10, 9)))"
    )
    thresholds_df = stored(
        quantile_df.selectExpr("struct(lang) AS key", "perplexity AS threshold"),
        "thresholds",
    )
    within_threshold = F.expr("coalesce(doc.perplexity <= threshold, false)")
    return unwrap_documents(
        join_lookup(scored_df, F.struct("lang"), thresholds_df),
        threshold=F.col("threshold"),
        kept=within_threshold,
    )


@dataclass(frozen=True)
class _Weights:
    """Lookup table of sorted hash keys, their weights and the start offset of each hash bucket."""

    keys: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray) -> "_Weights":
        order = np.argsort(keys)
        slot_bits = len(keys).bit_length() + 1
        keys, weights = np.append(keys[order], ~np.uint64(0)), np.append(
            weights[order], np.int32(0)
        )  # Sentinel to stop probing.
        bucket_sizes = np.bincount(bloom.get_slot_indices(keys, slot_bits) + 1)
        return cls(keys, weights, np.cumsum(bucket_sizes[:-1], dtype=np.int32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's weight (0 if missing) and a mask of the keys that were found."""
        positions = self.starts.take(
            bloom.get_slot_indices(keys, len(self.starts).bit_length() - 1)
        ).astype(np.int64)
        probed_keys = self.keys.take(positions)
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            positions[pending] = next_positions = positions.take(pending) + 1
            probed_keys[pending] = next_keys = self.keys.take(next_positions)
            pending = pending.compress(next_keys < keys.take(pending))
        found = probed_keys == keys
        return self.weights.take(positions * found) * found, found


def _get_frequent_ngram_weights(model: NgramModel) -> _Weights:
    """Collect the weights of each shard's most frequent spread n-grams, up to about ``DIGEST_NGRAMS`` in total."""
    layout = model.layout
    smoothing = model.smoothing
    ngrams_per_shard = DIGEST_NGRAMS // model.shards + 1

    def select_most_frequent(rows: pa.Table) -> pa.Table:
        keys, weights, counts = compute_shard_weights(
            rows, layout, smoothing, spread_only=True
        )
        top_indices = np.argsort(-counts)[:ngrams_per_shard]
        return pa.table(
            {"key": keys[top_indices].view(np.int64), "weight": weights[top_indices]}
        )

    frequent_df = model.table.groupBy("shard").applyInArrow(
        select_most_frequent, "key long, weight int"
    )
    keys, weights = stored(frequent_df, "frequent-ngrams").toArrow().columns
    return _Weights.of(keys.to_numpy().view(np.uint64), weights.to_numpy())


def _score_texts(
    texts_df: DataFrame,
    model: NgramModel,
    digest: BroadcastValue[_Weights],
    shards: range,
    lanes: int,
) -> DataFrame:
    """Sum each text's n-gram weights over the given range of model shards."""
    layout = model.layout
    smoothing = model.smoothing
    vocabulary = model.vocabulary
    requests_df = texts_df.mapInArrow(
        lambda batches: _build_lookup_requests(
            batches, vocabulary.get(), digest.get(), layout, shards
        ),
        _PIECES,
    )

    # Salted join: replicate each shard across `lanes` salt values, scaled to the corpus size. Each task loads its
    # shard first, then streams the requests against it.
    salted_df = requests_df.selectExpr("*", f"pmod(xxhash64(piece), {lanes}) AS lane")
    model_df = model.table.where(F.col("shard").between(shards[0], shards[-1]))
    replicated_df = model_df.selectExpr(
        "*", f"{_MODEL}L AS kind", f"explode(sequence(0L, {lanes - 1})) AS lane"
    )
    # Fill missing arrays with empty ones, because nulls are much slower to write to Arrow.
    array_columns = {
        name: F.coalesce(name, F.expr("array_repeat(0L, 0)"))
        for name in ("packed", "keys", "counts")
    }
    combined_df = salted_df.unionByName(
        replicated_df, allowMissingColumns=True
    ).withColumns(array_columns)
    partitioned_df = combined_df.repartitionById(
        len(shards) * lanes, F.expr(f"int(lane * {len(shards)} + shard - {shards[0]})")
    )
    sums_df = partitioned_df.sortWithinPartitions("kind").mapInArrow(
        lambda rows: _join_shard(rows, layout, smoothing), _PIECES
    )
    return sums_df.groupBy("piece").applyInArrow(_sum_chunk_weights, _SUMS)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    digest: _Weights,
    layout: Layout,
    shards: range,
) -> Iterator[pa.RecordBatch]:
    """For each chunk, yield one row of n-gram lookups per shard and one row of text metadata and map-side sums."""

    def is_in_current_pass(shard_ids: np.ndarray) -> np.ndarray:
        return (shard_ids >= shards.start) & (shard_ids < shards.stop)

    order = layout.order
    for chunk in slice_batches(batches):
        words, offsets = vocabulary.framed(chunk["text"], order)
        text_indices = ragged.segment_ids(offsets)
        local_sums = np.zeros(len(chunk), np.int64)
        anchors = layout.anchors(words[:-1], words[1:])
        shard_ids = layout.home_of_word(anchors)
        ends = (
            np.flatnonzero(
                is_in_current_pass(shard_ids)
                & (anchors != BLANK)
                & ~layout.is_frequent(anchors)
            )
            + 1
        )
        requests = [(shard_ids[ends - 1], ends, extract_ngrams(words, ends, order))]

        # A spread n-gram is not co-located with its suffixes, so each length is looked up separately.
        # Skip n-grams that end before the last begin-of-text marker.
        is_spread = layout.is_frequent(words)
        is_spread[(offsets[:-1, None] + np.arange(order - 2)).ravel()] = False
        ends = np.flatnonzero(is_spread)
        for length in range(1, order + 1):
            if length > 1:
                first_words = words[ends - length + 1]
                ends = ends.compress(
                    layout.is_frequent(first_words)
                    if length == 2
                    else first_words != BLANK
                )
                ends = ends.compress(ends - length + 1 >= offsets[text_indices[ends]])
            ngrams = extract_ngrams(words, ends, length)
            keys = hash_ngrams(ngrams)
            shard_ids, (weights, found) = get_shard_ids(
                keys, layout.shards
            ), digest.find(keys)
            local_sums += ragged.segment_sums(
                weights * is_in_current_pass(shard_ids),
                np.searchsorted(ends, offsets),
                np.int64,
            )
            misses = np.flatnonzero(is_in_current_pass(shard_ids) & ~found)
            requests.append(
                (
                    shard_ids[misses],
                    ends[misses],
                    np.pad(ngrams[:, misses], [(order - length, 0), (0, 0)]),
                )
            )

        shard_ids, ends, ngrams = map(np.hstack, zip(*requests))
        chunk_id = chunk["number"][0].as_py()
        yield pack_by_shard(
            shard_ids,
            np.vstack([ngrams, text_indices[ends].view(np.uint64)]),
            piece=chunk_id,
            kind=_NGRAMS,
        )
        metadata = np.vstack(
            [
                chunk["id"].to_numpy(),
                chunk["variant"].to_numpy(),
                np.diff(offsets) - order,
                local_sums,
            ]
        )
        metadata_shard = shards[chunk["variant"][0].as_py() % len(shards)]
        yield pack_by_shard(
            np.full(len(chunk), metadata_shard),
            metadata.view(np.uint64),
            piece=chunk_id,
            kind=_TEXTS,
        )


def _join_shard(
    batches: Iterator[pa.RecordBatch], layout: Layout, smoothing: Smoothing
) -> Iterator[pa.RecordBatch]:
    """Look up the n-gram weights for each request row and sum them by text. The shard's model rows must come first."""
    model_batches, weights = [], None
    for batch in slice_batches(batches):
        kind = batch["kind"].to_numpy()
        rows = batch.select(["shard", "packed", "piece", "kind"])
        if kind[0] == _MODEL:
            model_batches.append(batch.filter(kind == _MODEL))
        yield rows.filter(kind == _TEXTS)
        if not model_batches or not len(requests := rows.filter(kind == _NGRAMS)):
            continue
        if weights is None:
            weights = _Weights.of(
                *compute_shard_weights(
                    pa.Table.from_batches(model_batches), layout, smoothing
                )[:2]
            )
        lookups, sizes = unpack(requests["packed"], layout.order + 1)
        offsets = ragged.lengths_to_offsets(sizes)
        is_group_start = np.append(True, lookups[-1, 1:] != lookups[-1, :-1])
        is_group_start[offsets[:-1]] = True
        group_starts = np.flatnonzero(is_group_start)
        sums = np.add.reduceat(
            _lookup_ngram_weights(lookups[:-1], weights, layout), group_starts
        )
        responses = np.vstack(
            [lookups[-1, group_starts], np.abs(sums).view(np.uint64), sums < 0]
        )
        packed = pack(responses, np.diff(np.searchsorted(group_starts, offsets)))
        yield requests.set_column(1, "packed", packed).cast(rows.schema)


def _lookup_ngram_weights(
    ngrams: np.ndarray, weights: _Weights, layout: Layout
) -> np.ndarray:
    """Return each n-gram's weight, plus the weights of its suffixes and contexts unless it is a spread n-gram."""
    suffix_keys = hash_ngram_suffixes(ngrams)
    is_colocated = ~layout.is_spread(ngrams)
    sums = np.zeros(ngrams.shape[1], np.int64)
    unigram_indices = np.flatnonzero(ngrams[-2] == BLANK)
    sums[unigram_indices] = weights.find(suffix_keys[0][unigram_indices])[0]
    # The model contains a longer n-gram only if it contains the shorter one, so lookups stop at the first miss.
    # This shard can't check that for a spread n-gram, whose suffixes may be on other shards.
    active_indices = np.arange(len(sums))
    backoff_indices = np.flatnonzero(~layout.is_frequent(ngrams[-2]))
    for length, context_keys in enumerate(hash_ngram_suffixes(ngrams[:-1]), 2):
        suffix_weights, found = weights.find(
            suffix_keys[length - 1].take(active_indices)
        )
        skip_suffix = (
            (~is_colocated & (ngrams[-length - 1] != BLANK)).take(active_indices)
            if length < layout.order
            else np.False_
        )
        sums[active_indices] += suffix_weights * ~skip_suffix
        active_indices = active_indices.compress(found | skip_suffix)
        backoff_weights, found = weights.find(~context_keys.take(backoff_indices))
        sums[backoff_indices] += backoff_weights
        backoff_indices = backoff_indices.compress(found)
    return sums


def _sum_chunk_weights(rows: pa.Table) -> pa.Table:
    kind = rows["kind"].to_numpy()
    ids, variants, n_words, weights = unpack(rows["packed"].filter(kind == _TEXTS), 4)[
        0
    ].view(np.int64)
    text_indices, magnitudes, is_negative = unpack(
        rows["packed"].filter(kind == _NGRAMS), 3
    )[0].view(np.int64)
    np.add.at(weights, text_indices, np.where(is_negative, -magnitudes, magnitudes))
    return pa.table(
        {"id": ids, "variant": variants, "n_words": n_words, "weight": weights}
    )
