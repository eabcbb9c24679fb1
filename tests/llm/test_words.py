import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from balcao.llm import bloom
from balcao.llm.frames import valid_utf8_text
from balcao.llm.tasks import slice_batches
from balcao.llm.words import mix64, build_shingle_sets, hash_words
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("aAbÉé \n\x00\xa0", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["cut off", *texts])[1:])
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_python_sets(texts, shingle_size):
    _, offsets = build_shingle_sets(*hash_words(pa.array(texts)), shingle_size)
    for words, set_size in zip(map(words_of, texts), np.diff(offsets)):
        assert set_size == len(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )


def test_slice_batches_limits_size_and_preserves_rows(small_pieces):
    texts = pa.array(["x" * length for length in (10, 5_000, 900, 900, 900, 0)])
    batches = list(slice_batches([texts, texts[:0]]))
    assert pa.concat_arrays(batches) == texts
    assert all(batch.nbytes <= 2_000 or len(batch) == 1 for batch in batches)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.split(mix64(np.arange(20_000, dtype=np.uint64)), 2)
    bloom_filter = bloom.build_filter(
        spark.createDataFrame(pa.table({"term": members.view(np.int64)})), "term"
    )
    assert bloom.may_contain(bloom_filter, members).all()
    assert bloom.may_contain(bloom_filter, non_members).mean() < 0.001


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed_df = spark.sql(
        "SELECT CAST(X'61FF62' AS STRING) AS text"
    )  # Intentionally invalid UTF-8.
    assert malformed_df.select(valid_utf8_text()).toArrow()[0].to_pylist() == [
        "a\ufffdb"
    ]
