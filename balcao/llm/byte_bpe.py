"""Byte-level byte-pair encoding and decoding of a corpus.

The vocabulary is broadcast and each task processes its own rows, so there is no shuffle. Each Python worker keeps one
transducer with a bounded state cache. Duplicate rows are encoded independently and produce the same ids.
"""

import base64
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from balcao.llm import ragged
from balcao.llm.bpe_transducer import MergeTransducer
from balcao.llm.frames import valid_utf8_text
from balcao.llm.tasks import BroadcastValue, to_struct_array, apply_arrow_udf
from balcao.llm.utf8_stream import Utf8StreamDecoder
from balcao.llm.word_cache import SPLIT_PATTERN, WordCache

CACHED_WORDS = 500_000
DECODE_CHUNK_TOKENS = 512

# Code points of the letters and digits added after Unicode 16. The tokenizer libraries split using that version, in
# which these are unassigned, whereas ``regex`` already recognises them.
_NEWER_UNICODE_RANGES = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
    1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_PATTERN = regex.compile(
    regex.sub(
        r"(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_UNICODE_RANGES}]"
    )
)
_UNASSIGNED = "\uffff"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the vocabulary from a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """A byte-level BPE encoder and decoder for Arrow batches. No text is treated as a special token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._transducer = MergeTransducer(ranks)
        self._pattern = regex.compile(pattern)
        self._cache = (
            WordCache(self._encode_each, CACHED_WORDS)
            if pattern == SPLIT_PATTERN
            else None
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._cache.encode(texts)
            if self._cache
            else self._encode_each(texts.to_pylist())
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, streaming chunks of tokens through the UTF-8 decoder."""
        ids, offsets = ragged.from_lists(id_lists)
        ids_in_range = not len(ids) or 0 <= ids.min() and ids.max() < len(self._tokens)
        if not ids_in_range or (tokens := self._tokens.take(ids)).null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, token_offsets = ragged.from_strings(tokens)
        decoder, texts = Utf8StreamDecoder(), []
        for row_start, row_end in pairwise(offsets.tolist()):
            chunk_offsets = [
                *token_offsets[row_start:row_end:DECODE_CHUNK_TOKENS].tolist(),
                token_offsets[row_end],
            ]
            chunks = [
                decoder.feed(data[start:end].tobytes())
                for start, end in pairwise(chunk_offsets)
            ]
            texts.append("".join(chunks) + decoder.finish())
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct_array(token_ids=ids, decoded=self.decode(ids))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids, offsets = [], [0]
        for text in texts:
            for piece in self._split(text):
                ids += self._transducer.encode(piece.encode())
            offsets.append(len(ids))
        return ragged.to_lists(np.array(ids, np.int32), np.array(offsets))

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(_NEWER_UNICODE_PATTERN.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]


def encode_texts(docs_df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Add ``token_ids``, encoding each match of the split pattern separately. Null text gives an empty array."""
    broadcast_codec = BroadcastValue(docs_df.sparkSession, codec)
    return docs_df.withColumn(
        "token_ids",
        apply_arrow_udf(
            lambda texts: broadcast_codec.get().encode(texts),
            valid_utf8_text(),
            "array<int>",
        ),
    )


def decode_ids(encoded_df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. A null array gives an empty string, and an unknown id fails the job."""
    broadcast_codec = BroadcastValue(encoded_df.sparkSession, codec)
    return encoded_df.withColumn(
        "decoded",
        apply_arrow_udf(
            lambda ids: broadcast_codec.get().decode(ids), "token_ids", "string"
        ),
    )


def encode_and_decode(docs_df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass, to verify a vocabulary while encoding a corpus."""
    broadcast_codec = BroadcastValue(docs_df.sparkSession, codec)
    result_col = apply_arrow_udf(
        lambda texts: broadcast_codec.get().round_trip(texts),
        valid_utf8_text(),
        "token_ids array<int>, decoded string",
    )
    return docs_df.withColumns(
        {name: result_col[name] for name in ("token_ids", "decoded")}
    )
