import hashlib
import random
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from balcao.llm import queries
from balcao.llm.bpe_transducer import MergeTransducer
from balcao.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_ranks
from balcao.llm.utf8_stream import Utf8StreamDecoder
from balcao.llm.word_cache import SPLIT_PATTERN
from tests.llm.corpus import get_tokenizer_path
from tests.support import collect_sorted_rows

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *"ab Z'\n\t.-19é中🙂\x00\x1c\x85\xa0\u2003\u3000\u0301—",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(ranks):
    return ByteBpe(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_unicode_letter_and_digit_classes_match_tiktoken(codec, library):
    # A contraction stays intact after a letter or digit; any other preceding character absorbs the apostrophe.
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"{character}'s" for character in characters]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, actual) if ids != library.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_on_random_ranks_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    ranks = SINGLE_BYTE_VOCAB | {token: 256 + i for i, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    transducer = MergeTransducer(ranks, max_transitions=150)
    for _ in range(100):
        text = "".join(rng.choices("abc", k=rng.randint(1, 30)))
        assert transducer.encode(text.encode()) == reference.encode_ordinary(text)


def test_lookahead_is_bounded_for_long_inputs(ranks, library):
    transducer = MergeTransducer(ranks)
    for text in ("a" * 20_000, "-" * 20_001, "ab" * 9_000, "0123456789" * 900):
        assert transducer.encode(text.encode()) == library.encode_ordinary(text)
    assert transducer.lookahead <= 3 * max(map(len, ranks))


def test_full_word_cache_does_not_affect_encoding(ranks, library, monkeypatch):
    monkeypatch.setattr("balcao.llm.byte_bpe.CACHED_WORDS", 4)
    codec = ByteBpe(ranks)
    for text in (
        "one two three four five six",
        "six one seven",
        "two eight one nine ten",
    ):
        assert codec.encode(pa.array([text])).to_pylist() == [
            library.encode_ordinary(text)
        ]


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
            ),
            max_size=4,
        )
    )
)
def test_stream_decoder_matches_bytes_decode(chunks):
    decoder = Utf8StreamDecoder()
    all_bytes = b"".join(map(bytes, chunks))
    assert "".join(
        decoder.feed(bytes(chunk)) for chunk in chunks
    ) + decoder.finish() == all_bytes.decode(errors="replace")


def test_stream_decoder_emits_character_on_its_last_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


def test_decode_handles_null_and_rejects_unknown_ids(codec):
    assert codec.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        "",
        "",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[50_256]]))


def test_edge_case_rows_and_empty_input(
    codec, library, odd_docs, no_docs, small_pieces
):
    result_df = decode_ids(encode_texts(odd_docs, codec), codec)
    assert result_df.columns == odd_docs.columns
    for text, ids, decoded in result_df.select(
        "text", "token_ids", "decoded"
    ).collect():
        assert (ids, decoded) == (library.encode_ordinary(text or ""), text or "")
    assert encode_texts(no_docs, codec).count() == 0


def test_named_query_digests_match_tiktoken(spark, data_root, library):
    expected = []
    for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist():
        ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(
        queries.byte_bpe_digests(spark, str(data_root / "sf0.001"))
    ) == sorted(expected)
