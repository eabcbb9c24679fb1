import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from balcao.llm import queries
from balcao.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from balcao.llm.token_files import BatchTokenizer, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, get_tokenizer_path
from tests.llm.test_byte_bpe import TEXTS
from tests.support import sort_records, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))


@pytest.fixture(scope="module")
def tokenizer():
    return BatchTokenizer(get_tokenizer_path("byte_bpe_50k.json"))


def generate_skewed_ids(count: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


def expected_token_layout(reference_tokenizer, rows) -> list[tuple]:
    """Return (doc_id, start offset, token count, token ID bytes) for each document, written in the given order."""
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return expected


@pytest.mark.parametrize("count", [1, 2, 255, 256, 257, 513, 5_000, 600_001])
def test_blocks_round_trip_in_full_and_from_checkpoints(count):
    ids = generate_skewed_ids(count)
    block = encode_block(ids, FrequencyTable.fit(ids))
    table = FrequencyTable.from_bytes(FrequencyTable.fit(ids).to_bytes())
    for start, stop in (
        (0, None),
        (count // 2, count // 2 + 3),
        (count - 1, count + 9),
        (0, 0),
    ):
        assert np.array_equal(decode_block(block, table, start, stop), ids[start:stop])


def test_compressed_size_is_close_to_entropy():
    ids = generate_skewed_ids(2**20)
    constant_ids = np.full(2**20, 7)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    assert (
        len(encode_block(ids, FrequencyTable.fit(ids)))
        < 1.05 * len(ids) * -(probabilities @ np.log2(probabilities)) / 8
    )
    table = FrequencyTable.fit(constant_ids)
    assert np.array_equal(
        decode_block(encode_block(constant_ids, table), table), constant_ids
    )


def test_corrupt_block_or_mismatched_frequency_table_raises():
    ids = generate_skewed_ids(5_000)
    table = FrequencyTable.fit(ids)
    block = encode_block(ids, table)
    for corrupt_block in (
        block[:-4],
        block[:900] + bytes([block[900] ^ 1]) + block[901:],
        b"",
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, table)
    with pytest.raises(CorruptBlockError):
        decode_block(block, FrequencyTable.fit(ids[:-9]))


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_other_tokenizer_configs_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "It's  A well-known\nFACT."
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert BatchTokenizer(path).encode(pa.array([text])).to_pylist() == [expected]


def test_edge_case_rows_round_trip_across_ranges_segments_and_blocks(
    spark, odd_docs, tokenizer, library, tmp_path, monkeypatch, at_scale, small_pieces
):
    monkeypatch.setattr("balcao.llm.token_files.BLOCK_TOKENS", 20_000)
    monkeypatch.setattr("balcao.llm.token_files.SEGMENT_TOKENS", 100)
    path = str(tmp_path / "tokens")
    write_token_files(odd_docs, path, tokenizer)
    *rows_with_id, null_id_row = sort_records(row[:2] for row in EDGE_CASE_ROWS)
    expected = sort_records(
        expected_token_layout(library, [null_id_row, *rows_with_id])
    )
    assert collect_sorted_rows(read_token_files(spark, path)) == expected

    start, stop = expected[6][1] - 1, expected[8][1]
    assert (
        collect_sorted_rows(read_token_files(spark, path, start, stop)) == expected[6:8]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(odd_docs, path, tokenizer)


def test_handles_empty_input_and_rejects_incomplete_directory(
    spark, no_docs, tokenizer, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(no_docs, str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_named_query_round_trips_every_document(spark, data_root, library):
    source = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_token_layout(library, zip(source["doc_id"], source["text"]))
    ]
    assert (
        collect_sorted_rows(queries.token_file_index(spark, str(data_root / "sf0.001")))
        == expected
    )


def test_special_token_literal_can_be_encoded_as_plain_text(library, tokenizer):
    texts = pa.array(["one<|endoftext|> two"])
    special_token_id = library.token_to_id("<|endoftext|>")
    assert special_token_id in tokenizer.encode(texts)[0].as_py()
    [ids] = (
        BatchTokenizer(get_tokenizer_path("byte_bpe_50k.json"), special_as_text=True)
        .encode(texts)
        .to_pylist()
    )
    assert special_token_id not in ids and library.decode(ids) == texts[0].as_py()
