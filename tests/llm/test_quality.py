import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from balcao.llm import bloom, kneser_ney, quality, queries
from balcao.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    discounts,
    estimate_num_shards,
    train_ngram_model,
)
from balcao.llm.quality import (
    TrainingSampleLimits,
    classify_quality,
    perplexities,
    sample_training_texts,
)
from balcao.llm.words import mix64
from balcao.sources.folders import Folder, get_checkpoint_root
from tests.llm.corpus import documents, generate_text, words_of
from tests.support import collect_sorted_rows


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the textbook Kneser-Ney recursion."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *discounts(
                    np.array([counts_of_counts[count] for count in (1, 2, 3, 4)])
                ),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.vocabulary = [*self.following[()], "<UNKNOWN>"]

    def ngrams(self, text: str) -> list[tuple]:
        tokens = ["<BEGIN>"] * (self.order - 1) + words_of(text) + ["<END>"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / len(self.vocabulary)
        )
        if not (counts := self.following.get(ngram[:-1])):
            return lower_order_prob
        order_discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(order_discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - order_discounts[min(ngram_count, 3)]
            + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text: str) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.ngrams(text)])
        )


def generate_zipf_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(num_words))


TRUSTED_TEXTS = [generate_zipf_text(seed, 1 + 3 * seed) for seed in range(40)]


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(documents(spark, enumerate(TRUSTED_TEXTS)), shards=3)


def test_discounts_are_derived_from_counts_of_counts():
    assert discounts(np.array([100, 50, 20, 10])) == pytest.approx([0.5, 1.4, 2.0])
    assert tuple(discounts(np.array([9, 0, 1, 1]))) == FALLBACK_DISCOUNTS


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey(TRUSTED_TEXTS, 3)
    for context in (("w1", "w1"), ("<BEGIN>", "<BEGIN>"), ("unseen", "w2")):
        assert sum(
            reference.probability((*context, word)) for word in reference.vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, slot_bits, frequent", [(2, 20, 30), (3, 4, 10**6), (3, 20, 0), (4, 8, 30)]
)
def test_sharded_scores_match_reference_model(
    spark, monkeypatch, small_pieces, order, slot_bits, frequent
):
    monkeypatch.setattr(kneser_ney, "FREQUENT_WORD_COUNT", frequent)
    # With few Bloom filter slots, most n-grams have to be looked up in the shards.
    monkeypatch.setattr("balcao.llm.bloom.SLOT_BITS", slot_bits)
    monkeypatch.setattr("balcao.llm.quality.DOCUMENTS_PER_LANE", 8)
    texts = [
        *TRUSTED_TEXTS[::8],
        *(generate_zipf_text(seed, 150) for seed in range(100, 106)),
        "never SEEN",
        "W1",
    ]
    trained_model = train_ngram_model(
        documents(spark, enumerate([*TRUSTED_TEXTS, None, " "])), order, shards=5
    )
    actual = collect_sorted_rows(
        perplexities(documents(spark, enumerate(texts)), trained_model),
        "doc_id",
        "perplexity",
    )
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order)
    assert [value for _, value in actual] == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-5
    )


def test_frequent_word_does_not_skew_shard_sizes(spark, monkeypatch):
    tables = {}

    def stored_spy(table, label, original=kneser_ney.stored):
        return tables.setdefault(label, original(table, label))

    monkeypatch.setattr(kneser_ney, "stored", stored_spy)
    monkeypatch.setattr(kneser_ney, "FREQUENT_WORD_COUNT", 200)
    rng = random.Random(0)
    words = [
        "the" if rng.random() < 1 / 3 else f"w{rng.getrandbits(20)}"
        for _ in range(30_000)
    ]
    texts = (" ".join(words[start : start + 50]) for start in range(0, len(words), 50))
    train_ngram_model(documents(spark, enumerate(texts)), shards=32)
    for label, column in (("ngrams", "counts"), ("ngram-model", "keys")):
        sizes = np.array(
            collect_sorted_rows(tables[label].selectExpr(f"size({column})"))
        )
        assert len(sizes) == 32 and sizes.max() < 1.2 * np.median(sizes)


@pytest.mark.parametrize("order, ranked, frequent", [(3, 6, 60), (5, 40, 30)])
def test_multi_pass_scores_with_few_ranked_words_match_reference_model(
    spark, monkeypatch, order, ranked, frequent
):
    monkeypatch.setattr(kneser_ney, "RANKED_WORDS", ranked)
    monkeypatch.setattr(kneser_ney, "FREQUENT_WORD_COUNT", frequent)
    monkeypatch.setattr(quality, "DIGEST_NGRAMS", 0)
    monkeypatch.setattr(quality, "PASS_TEXT_BYTES", 100)
    texts = [
        *TRUSTED_TEXTS,
        *(generate_zipf_text(seed, 150) for seed in range(100, 106)),
        "never SEEN w1 w1 never w1",
    ]
    trained_model = train_ngram_model(
        documents(spark, enumerate(TRUSTED_TEXTS)), order, shards=7
    )
    actual = collect_sorted_rows(
        perplexities(documents(spark, enumerate(texts)), trained_model),
        "doc_id",
        "perplexity",
    )
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order)
    assert [value for _, value in actual] == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-5
    )


def test_training_storage_is_bounded_and_shuffle_files_are_cleaned_up(
    spark, monkeypatch, tmp_path
):
    stored_files = []

    def stored_spy(table, label, original=kneser_ney.stored):
        table = original(table, label)
        stored_files.extend(Path(urlparse(uri).path) for uri in table.inputFiles())
        return table

    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    monkeypatch.setattr(kneser_ney, "stored", stored_spy)
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(2_000)]
    docs = documents(
        spark,
        [(doc_id, " ".join(rng.choices(vocabulary, k=1_000))) for doc_id in range(300)],
    )
    docs.write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    shuffle_files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    scores = perplexities(docs, train_ngram_model(docs))
    assert sum(file.stat().st_size for file in stored_files) < 8 * 300_000
    assert scores.count() == 300 and spark.conf.getAll == conf_before
    assert (
        sum(
            file.stat().st_size
            for file in list_shuffle_files() - shuffle_files_before
            if file.exists()
        )
        < 300_000
    )


def test_bloom_filter_scales_with_model_size(monkeypatch):
    monkeypatch.setattr(bloom, "SLOT_BITS", 4)
    members, non_members = np.split(mix64(np.arange(600_000, dtype=np.uint64)), 2)
    slot_bits = bloom.optimal_slot_bits(len(members))
    bloom_filter = np.zeros(2**slot_bits, np.uint64)
    np.bitwise_or.at(
        bloom_filter,
        bloom.get_slot_indices(members, slot_bits),
        bloom.get_bit_masks(members),
    )
    assert (
        bloom.may_contain(bloom_filter, members).all()
        and bloom.may_contain(bloom_filter, non_members).mean() < 0.01
    )
    assert bloom.optimal_slot_bits(10**12) == bloom.MAX_SLOT_BITS


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark, model):
    texts = ["w1 w2 w1", "w1 w2 w1", "never seen", "w3", "w1 w1 w1 w1"]
    actual = collect_sorted_rows(
        perplexities(documents(spark, zip([7, 7, 7, None, None], texts)), model)
    )
    reference = ReferenceKneserNey(TRUSTED_TEXTS, 3)
    assert [row[:2] for row in actual] == [(7, 2), (7, 3), (7, 3), (None, 1), (None, 4)]
    assert [row[2] for row in actual] == pytest.approx(
        [reference.perplexity(texts[n]) for n in (2, 0, 1, 3, 4)], rel=1e-5
    )


def test_threshold_is_per_language_and_keeps_ties(spark, model, at_scale):
    def make_noisy_text(num_unknown_words: int) -> str:
        return " ".join(
            ["w1"] * (10 - num_unknown_words) + ["noise"] * num_unknown_words
        )

    noise_by_lang = {"en": [0, 1, 2, 3], "de": [5, 6, 6, 6, 9], None: [8, 10]}
    rows = [
        (make_noisy_text(level), lang)
        for lang, levels in noise_by_lang.items()
        for level in levels
    ]
    result = classify_quality(
        documents(spark, [(n, *row) for n, row in enumerate(rows)]), model, quantile=0.5
    )
    assert [
        doc_id for doc_id, kept in collect_sorted_rows(result, "doc_id", "kept") if kept
    ] == [0, 1, 4, 5, 6, 7, 9]


def test_handles_edge_case_rows(odd_docs):
    result = classify_quality(
        odd_docs, train_ngram_model(odd_docs, shards=40), quantile=1
    )
    scored = collect_sorted_rows(result, "doc_id", "kept", "perplexity")
    assert [doc_id for doc_id, kept, _ in scored if kept] == [
        -9,
        1,
        5,
        6,
        7,
        8,
        2**62,
        2**62,
        None,
    ]
    assert [(doc_id, value) for doc_id, kept, value in scored if not kept] == [
        (2, None),
        (3, None),
        (4, None),
    ]


def test_handles_empty_input(spark, model, no_docs):
    assert classify_quality(no_docs, model).count() == 0
    empty_model = train_ngram_model(sample_training_texts(no_docs))
    assert collect_sorted_rows(
        perplexities(documents(spark, [(1, "some words")]), empty_model)
    ) == [(1, 2, 1.0)]


def test_training_sample_respects_limits(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id % 30, 20)) for doc_id in range(60)]
    )
    assert sample_training_texts(docs).count() == 30
    assert sample_training_texts(docs, TrainingSampleLimits(documents=7)).count() == 7
    assert (
        800
        < sum(
            len(text)
            for (text,) in collect_sorted_rows(
                sample_training_texts(docs, TrainingSampleLimits(text_bytes=1_000))
            )
        )
        <= 1_000
    )


def test_shard_count_scales_with_text_size(spark, monkeypatch, no_docs):
    monkeypatch.setattr("balcao.llm.kneser_ney.SHARD_TEXT_BYTES", 10)
    assert (
        estimate_num_shards(no_docs),
        estimate_num_shards(documents(spark, [(1, "word " * 99), (2, None)])),
    ) == (16, 50)


def test_named_query_trains_on_all_trusted_texts_unless_limited(spark, tmp_path):
    # 16 MB of texts that differ only in one long repeated word, so their scores match if the model trained on them all.
    docs = documents(
        spark,
        [(doc_id, f"{str(doc_id) * 500} " * 1_000, "en") for doc_id in range(10, 26)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for limits, num_unseen in ((None, 0), (TrainingSampleLimits(), 4)):
        scores = [
            score
            for (score,) in collect_sorted_rows(
                queries.perplexity_filter(spark, str(tmp_path), limits), "perplexity"
            )
        ]
        assert (
            len(scores) == 16
            and sum(score != pytest.approx(scores[0]) for score in scores) == num_unseen
        )


def test_named_query_uses_all_trusted_texts_by_default(spark, tmp_path):
    # 16 MB of texts that each repeat one long word. A text left out of training would score worse and shift the threshold.
    docs = documents(
        spark,
        [(doc_id, f"{str(doc_id) * 500} " * 1_000, "en") for doc_id in range(10, 26)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    equivalent_texts = [f"w{i} " * 1_000 for i in range(16)]
    expected = pytest.approx(
        ReferenceKneserNey(equivalent_texts, 3).perplexity(equivalent_texts[0]),
        rel=1e-5,
    )
    actual = collect_sorted_rows(
        queries.perplexity_filter(spark, str(tmp_path)), "perplexity", "threshold"
    )
    assert actual == [(expected, expected)] * 16


def test_named_query_deletes_only_its_trusted_texts_checkpoint(spark, tmp_path):
    docs = documents(spark, enumerate(TRUSTED_TEXTS))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    checkpoint_root = Folder(spark, get_checkpoint_root(spark))
    before = set(checkpoint_root.names())
    assert queries.perplexity_filter(spark, str(tmp_path)).count() == len(TRUSTED_TEXTS)
    after = set(checkpoint_root.names())
    assert before < after and not any(
        name.startswith("trusted-texts") for name in after - before
    )


def test_keeps_high_quality_and_rejects_most_low_quality_held_out_documents(
    spark, data_root
):
    docs, labels = (
        spark.read.parquet(str(data_root / f"sf0.1/{name}.parquet"))
        for name in ("documents", "labels")
    )
    train_labels = labels.where("quality = 1 AND toxic = 0 AND doc_id % 4 > 0")
    result = classify_quality(
        docs, train_ngram_model(docs.join(train_labels, "doc_id", "left_semi"))
    )
    held_out = result.join(labels.subtract(train_labels), "doc_id").selectExpr(
        "quality", "int(NOT kept) AS gone"
    )
    rejection_rates = dict(held_out.groupBy("quality").avg("gone").collect())
    assert rejection_rates[1] < 0.05 and rejection_rates[0] > 0.6


def test_named_query_rejects_low_quality_documents_at_higher_rate(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.01/labels.parquet"))
    result = queries.perplexity_filter(spark, str(data_root / "sf0.01")).join(
        labels, "doc_id", "left"
    )
    rejection_rates = dict(
        result.selectExpr("quality", "int(NOT kept) AS gone")
        .groupBy("quality")
        .avg("gone")
        .collect()
    )
    # Low-quality and unlabelled documents are both excluded from training, and most unlabelled ones are high quality.
    assert rejection_rates[0] > 2.5 * rejection_rates[None]
    assert rejection_rates[1] < 0.05
