import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from balcao.llm import queries
from balcao.llm.language_id import (
    BACKGROUND_PRIOR,
    BUCKET_BITS,
    identify_language,
    filter_by_language,
    train_language_model,
)
from balcao.llm.words import GOLDEN_RATIO_64
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    return train_language_model(documents(spark, labelled_rows))


def ngrams(text: str) -> list[str]:
    padded_words = [f" {word} " for word in text.lower().split()]
    return [
        word[start : start + n]
        for word in padded_words
        for n in range(1, 5)
        for start in range(len(word) - max(n, 2) + 1)
    ]


@cache
def bucket(gram: str) -> int:
    state = 1
    for character in gram:
        state = (state ^ (state >> 29) ^ ord(character)) * int(GOLDEN_RATIO_64) % 2**64
    return state >> (64 - BUCKET_BITS)


def reference_predictions(
    training_rows: list[tuple[str, str]], texts: list[str]
) -> list[tuple]:
    """Return the expected language and score of each text, using a dictionary-based naive Bayes classifier."""

    def extract_features(text: str) -> Counter:
        return Counter(
            map(bucket, ngrams(re.sub(r"[^A-Za-z\x80-\U0010ffff]", " ", text)))
        )

    counts = defaultdict(Counter)
    doc_counts = Counter(lang for _, lang in training_rows)
    predictions = []
    for text, lang in training_rows:
        counts[lang].update(extract_features(text))
    totals = {
        lang: counts[lang].total() + 0.1 * 2**BUCKET_BITS for lang in sorted(counts)
    }
    for features in map(extract_features, texts):
        log_joint = {
            lang: math.log(doc_counts[lang] / len(training_rows))
            + sum(
                n * math.log((counts[lang][gram] + 0.1) / total)
                for gram, n in features.items()
            )
            for lang, total in totals.items()
        }
        log_background = math.log(
            BACKGROUND_PRIOR
        ) - features.total() * BUCKET_BITS * math.log(2)
        score = math.exp(
            max(log_joint.values())
            - np.logaddexp.reduce([log_background, *log_joint.values()])
        )
        predictions.append(
            (max(log_joint, key=log_joint.get), pytest.approx(score, abs=1e-4))
            if features
            else ("und", 0)
        )
    return predictions


def test_posterior_matches_naive_bayes_formula(spark):
    training_rows = [("ab abc", "x"), ("Abd é", "x"), ("bca Éb", "y")]
    trained_model = train_language_model(
        documents(spark, [(1, *row) for row in [*training_rows, ("ab ab", None)]])
    )
    joint = {}
    for lang, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = Counter(
            gram
            for text, label in training_rows
            if label == lang
            for gram in ngrams(text)
        )
        total = counts.total() + 0.1 * 2**BUCKET_BITS
        joint[lang] = prior * math.prod(
            (counts[gram] + 0.1) / total for gram in ngrams("bd")
        )
    [prediction] = trained_model.predict(pa.array(["  BD, 42"])).to_pylist()
    assert prediction["lang_pred"] == max(joint, key=joint.get)
    evidence = sum(joint.values()) + BACKGROUND_PRIOR * 2 ** (
        -BUCKET_BITS * len(ngrams("bd"))
    )
    assert prediction["score"] == pytest.approx(
        max(joint.values()) / evidence, rel=1e-4
    )


def test_rejects_text_in_unknown_language(spark, data_root):
    # Unseen n-grams of known letters only become improbable with a reasonably large training set.
    samples_df = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    model = train_language_model(samples_df)
    unknown_lang_df = documents(
        spark, enumerate(["καλημέρα σε όλους " * 50, "xqzj vkpw qqzx"])
    )
    assert {
        lang
        for (lang,) in collect_sorted_rows(
            identify_language(unknown_lang_df, model), "lang_pred"
        )
    } <= set(model.languages)
    assert filter_by_language(unknown_lang_df, model).count() == 0
    assert filter_by_language(samples_df, model).count() >= 995


def test_prediction_uses_full_text(model):
    text = generate_text(1, 3_000, "en") + " " + generate_text(2, 9_000, "de")
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "de"


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    tied_model = train_language_model(docs_df)
    assert (
        collect_sorted_rows(
            identify_language(docs_df, tied_model), "lang_pred", "score"
        )
        == [("a", pytest.approx(0.5))] * 2
    )
    assert filter_by_language(docs_df, tied_model).count() == 0


def test_edge_case_rows(model, odd_docs, small_pieces):
    result_df = identify_language(odd_docs, model)
    assert result_df.columns == odd_docs.columns
    languages = [
        lang for _, lang in collect_sorted_rows(result_df, "doc_id", "lang_pred")
    ]
    assert languages == [
        "ru",
        "en",
        "und",
        "und",
        "und",
        "de",
        "ru",
        "en",
        "und",
        "en",
        "en",
        "en",
    ]
    assert set(collect_sorted_rows(result_df.where("lang_pred = 'und'"), "score")) == {
        (0.0,)
    }
    assert collect_sorted_rows(
        filter_by_language(odd_docs, model, languages=["de", "ru"]), "doc_id"
    ) == [(-9,), (5,), (6,)]
    assert train_language_model(odd_docs).languages == ("de", "en", "ru")


def test_empty_model_rejects_only_texts_without_letters(spark, no_docs):
    empty_model = train_language_model(no_docs)
    docs_df = documents(spark, [(1, "word"), (2, "123")])
    assert (
        collect_sorted_rows(identify_language(docs_df, empty_model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs_df, empty_model), "doc_id") == [
        (1,)
    ]
    assert identify_language(no_docs, empty_model).count() == 0


def test_trains_300_languages_with_bounded_block_size(spark):
    training_rows = [(generate_text(i % 300, 4), f"l{i % 300:03}") for i in range(340)]
    trained_model = train_language_model(
        documents(spark, [(0, *row) for row in training_rows])
    )
    assert len(trained_model.languages) == 300
    assert (
        max(block.log_probabilities.nbytes for block in trained_model.blocks)
        < 33 * 2**20
    )
    texts = [generate_text(i, 1 + i % 4) for i in range(0, 300, 7)]
    actual = collect_sorted_rows(
        identify_language(documents(spark, enumerate(texts), 1), trained_model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in actual] == reference_predictions(training_rows, texts)
    assert actual[-1][1] == "l294"


def test_named_query_matches_reference_naive_bayes(spark, data_root):
    docs = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs]
    training_rows = [
        (doc["text"], doc["lang"])
        for doc, is_held_out in zip(docs, held_out_mask)
        if not is_held_out
    ]
    predictions = reference_predictions(training_rows, [doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], is_held_out, *prediction)
        for doc, is_held_out, prediction in zip(docs, held_out_mask, predictions)
    ]
    assert (
        collect_sorted_rows(
            queries.predicted_languages(spark, str(data_root / "sf0.001"))
        )
        == expected
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    ground_truth_df = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    held_out_df = (
        queries.predicted_languages(spark, str(data_root / "sf0.01"))
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    is_correct = [
        predicted == lang
        for predicted, lang in collect_sorted_rows(held_out_df, "lang_pred", "lang")
    ]
    assert 200 < len(is_correct) < 300
    assert sum(is_correct) / len(is_correct) > 0.97
