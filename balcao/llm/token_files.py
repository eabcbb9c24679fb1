"""Read and write a corpus as entropy-coded token ids, in ascending ``doc_id`` order.

Documents are range-partitioned and sorted, and each task tokenises and compresses its range in one pass. Output layout:

- ``segments/``: Parquet files with one row per segment (a run of whole documents). Each row has the document ids and
  lengths, one frequency table, and the independent rANS blocks (see ``rans``) that share it. Parquet is used only as a
  container, so that any storage backend works and a failed task leaves no partial file.
- ``manifest.json``: the global token offset of each range. It is written last and marks the output as complete.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from balcao.llm import ragged
from balcao.llm.frames import doc_id, valid_utf8_text
from balcao.llm.rans import FrequencyTable, decode_block, encode_block
from balcao.llm.tasks import BroadcastValue, slice_batches
from balcao.llm.word_cache import WordCache
from balcao.sources.folders import Folder

BLOCK_TOKENS = 2**20
SEGMENT_TOKENS = 4 * BLOCK_TOKENS
CACHED_WORDS = 1_000_000

_MANIFEST = "manifest.json"
_SEGMENT_SCHEMA = """range int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,
    frequencies binary, blocks array<binary>"""
# Rows are large and already compressed, so keep row groups small and check their size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
_WORDS_PER_CALL = 256


class BatchTokenizer:
    """Tokenises Arrow batches with the ``tokenizers`` model in the JSON file ``path``, without adding special tokens.

    A special token that appears literally in a text is encoded as its id, as in the library, unless ``special_as_text``
    is set, in which case it is treated as ordinary text.
    """

    def __init__(self, path: str | Path, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer = None
        self._special_as_text = special_as_text
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        use_word_cache = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        use_word_cache = (
            use_word_cache
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
        )
        self._cache = (
            WordCache(self._encode_words, CACHED_WORDS) if use_word_cache else None
        )
        self._added = "|".join(
            rf"\Q{token['content']}\E" for token in config.get("added_tokens", [])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return self._encode_texts(texts.to_pylist())
        ids = self._cache.encode(texts)
        if self._added and len(
            added_token_rows := pc.indices_nonzero(
                pc.match_substring_regex(texts, self._added)
            )
        ):
            # An added token can span word boundaries, so re-encode the few texts containing one without the word cache.
            indices = np.arange(len(texts))
            indices[added_token_rows.to_numpy()] = len(texts) + np.arange(
                len(added_token_rows)
            )
            ids = pa.concat_arrays(
                [ids, self._encode_texts(texts.take(added_token_rows).to_pylist())]
            ).take(indices)
        return ids

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            os.environ.setdefault(
                "TOKENIZERS_PARALLELISM", "false"
            )  # Spark already runs a task on every core.
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = self._special_as_text
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        ids = [
            np.array(
                self._loaded().encode(text, add_special_tokens=False).ids, np.int32
            )
            for text in texts
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._loaded().encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(np.bincount(encoding.word_ids, minlength=len(chunk)))
        return ragged.to_lists(
            np.concatenate(ids), ragged.lengths_to_offsets(np.concatenate(lengths))
        )


def write_token_files(
    docs: DataFrame, path: str, tokenizer: BatchTokenizer, end_id: int = 0
) -> None:
    """Write each text's token ids, followed by ``end_id``, to the new folder ``path``.

    A null or empty text is written as just ``end_id``. Rows with a null ``doc_id`` come first. Rows with a duplicate
    ``doc_id`` are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    broadcast_tokenizer = BroadcastValue(spark, tokenizer)
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), valid_utf8_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with_range_id = sorted_docs.withColumn("range", F.spark_partition_id())
    segments = with_range_id.mapInArrow(
        lambda batches: _compress_range(batches, broadcast_tokenizer.get(), end_id),
        _SEGMENT_SCHEMA,
    )
    segments.write.options(**_WRITE_OPTIONS).parquet((folder / "segments").path)

    range_sizes = sorted(
        _read_segments(folder).groupBy("range").sum("n_tokens").collect()
    )  # One row per shuffle partition.
    *offsets, total_tokens = ragged.lengths_to_offsets(
        np.array([size for _, size in range_sizes], np.int64)
    ).tolist()
    range_starts = [
        [range_id, start] for (range_id, _), start in zip(range_sizes, offsets)
    ]
    manifest = {
        "n_tokens": total_tokens,
        "end_id": end_id,
        "block_tokens": BLOCK_TOKENS,
        "range_starts": range_starts,
    }
    folder.write_note(_MANIFEST, json.dumps(manifest))


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return one row per document whose global token offset is in ``[start, stop)``; by default, every document.

    The columns are ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (the token ids, including the end id, as
    little-endian uint32). Only the intervals containing those documents are decoded, and a corrupt one fails the job.
    """
    folder = Folder(spark, path)
    if not (folder / _MANIFEST).exists():
        raise FileNotFoundError(f"{path} holds no complete token files")
    manifest = json.loads(folder.read_note(_MANIFEST))
    stop, block_tokens = manifest["n_tokens"] if stop is None else stop, manifest[
        "block_tokens"
    ]
    range_ids, range_starts = (
        np.array(manifest["range_starts"], np.int64).reshape(-1, 2).T
    )
    ranges = spark.createDataFrame(
        pa.table({"range": range_ids.astype(np.int32), "range_start": range_starts})
    )
    overlapping_ranges = range_ids[
        (range_starts < stop)
        & (np.append(range_starts, manifest["n_tokens"])[1:] > start)
    ].tolist() or [-1]
    segments = (
        _read_segments(folder)
        .where(F.col("range").between(overlapping_ranges[0], overlapping_ranges[-1]))
        .join(F.broadcast(ranges), "range")
    )
    segments = segments.withColumn("start", F.expr("range_start + offset"))

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for segment in batch.to_pylist():
                yield from _decode_documents(segment, start, stop, block_tokens)

    overlapping_segments = segments.where(
        f"start < {stop:d} AND start + n_tokens > {start:d}"
    )
    return overlapping_segments.mapInArrow(
        decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_segments(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(_SEGMENT_SCHEMA).parquet((folder / "segments").path)


def _compress_range(
    batches: Iterator[pa.RecordBatch], tokenizer: BatchTokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise and buffer a range's documents, flushing a compressed segment at ``SEGMENT_TOKENS`` and at the end."""
    buffer, buffered_tokens, offset = [], 0, 0
    for batch in slice_batches(batches):
        ids, bounds = ragged.from_lists(tokenizer.encode(batch["text"]))
        terminated_ids = ragged.to_lists(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )
        buffer.append(batch.drop_columns("text").append_column("ids", terminated_ids))
        buffered_tokens += len(terminated_ids.values)
        if buffered_tokens >= SEGMENT_TOKENS:
            yield _encode_segment(pa.concat_batches(buffer), offset)
            buffer, buffered_tokens, offset = [], 0, offset + buffered_tokens
    if buffer:
        yield _encode_segment(pa.concat_batches(buffer), offset)


def _encode_segment(documents: pa.RecordBatch, offset: int) -> pa.RecordBatch:
    ids, bounds = ragged.from_lists(documents["ids"])
    table = FrequencyTable.fit(ids)
    blocks = [
        encode_block(ids[start : start + BLOCK_TOKENS], table)
        for start in range(0, len(ids), BLOCK_TOKENS)
    ]
    segment_bounds = np.array([0, len(documents)])
    return pa.record_batch(
        {
            "range": documents["range"][:1],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": ragged.to_lists(documents["doc_id"], segment_bounds),
            "lengths": ragged.to_lists(np.diff(bounds), segment_bounds),
            "frequencies": [table.to_bytes()],
            "blocks": [blocks],
        }
    )


def _decode_documents(
    segment: dict, start: int, stop: int, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Decode the segment's documents whose global token offset is in ``[start, stop)``."""
    bounds = ragged.lengths_to_offsets(np.array(segment["lengths"]))
    doc_start, doc_stop = np.searchsorted(segment["start"] + bounds[:-1], [start, stop])
    if doc_start >= doc_stop:
        return
    bounds = bounds[doc_start : doc_stop + 1]
    token_start = int(bounds[0])
    token_stop = int(bounds[-1])
    table = FrequencyTable.from_bytes(segment["frequencies"])
    decoded_blocks = []
    for block_index in range(
        token_start // block_tokens, -(-token_stop // block_tokens)
    ):
        block_start = block_index * block_tokens
        decoded_blocks.append(
            decode_block(
                segment["blocks"][block_index],
                table,
                max(token_start - block_start, 0),
                token_stop - block_start,
            )
        )
    yield pa.record_batch(
        {
            "doc_id": pa.array(segment["doc_ids"][doc_start:doc_stop], pa.int64()),
            "start": segment["start"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": ragged.to_strings(
                np.concatenate(decoded_blocks).view(np.uint8),
                4 * (bounds - token_start),
            ).view(pa.binary()),
        }
    )
