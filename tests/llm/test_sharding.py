import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from balcao.llm import queries
from balcao.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import sort_records, collect_sorted_rows, settings


def reference_jump_hash(state: int, num_shards: int) -> int:
    shard, next_shard = 0, 0
    while next_shard < num_shards:
        state = (state * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((state >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_sql_jump_hash_matches_reference(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 3, 16, 17, 1000, 2**31 - 1)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    seeds_df = spark.createDataFrame([(seed,) for seed in seeds], "seed long")
    for seed, *shards in seeds_df.select(
        "seed", *(jump_hash("seed", count) for count in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(seed, count) for count in shard_counts]


def test_adding_shards_moves_only_a_proportional_share_of_rows(spark):
    ids = spark.range(20_000).toDF("doc_id")
    moved_rows = collect_sorted_rows(find_rows_to_move(ids, 16, 20), "grown_shard")
    assert {shard for (shard,) in moved_rows} == {16, 17, 18, 19}
    assert len(moved_rows) / 20_000 == pytest.approx(4 / 20, abs=0.01)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    ids = spark.range(3_000).toDF("doc_id")
    expected = collect_sorted_rows(assign_shards(ids, 16))
    assert_contiguous_slots(assign_shards(ids, 16))
    for num_partitions in ("1", "31"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert (
                collect_sorted_rows(assign_shards(ids.repartition(5), 16)) == expected
            )


def test_hot_key_maps_to_single_shard(spark):
    pages = spark.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS host"
    )
    sharded_df = assign_shards(pages, 4, key="host")
    assert len(set(collect_sorted_rows(sharded_df.where("host = 'hot'"), "shard"))) == 1
    assert_contiguous_slots(sharded_df)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 3)
    assert sharded_df.columns == [*odd_docs.columns, "grown_shard"]
    assert collect_sorted_rows(sharded_df, "`a.b`", "order") == [
        ("extra", "extra")
    ] * len(EDGE_CASE_ROWS)
    assert_contiguous_slots(sharded_df)
    assert assign_shards(no_docs, 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(200).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    slots_by_shard = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    assert sum(map(len, slots_by_shard)) == 200 and len(slots_by_shard) == 3
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_named_query_has_native_plan_and_reports_size_and_checksum(spark, data_root):
    result = queries.document_shards(spark, str(data_root / "sf0.001"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )
    source = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], len(row["text"].encode()) + 1, zlib.crc32(row["text"].encode()))
        for row in source
    ]
    assert collect_sorted_rows(result, "doc_id", "size", "text_crc32") == sorted(
        expected
    )


def test_named_query_assignments_match_reference(spark, tmp_path):
    def hash_doc_id(doc_id: int | None, seed: int = 42) -> int:
        return (
            seed
            if doc_id is None
            else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), seed)
        )

    input_rows = [row[:2] for row in EDGE_CASE_ROWS] + [
        (doc_id, f"text {doc_id}") for doc_id in range(100, 600)
    ]
    documents(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected, next_slot = [], Counter()
    for doc_id, text in sorted(
        input_rows,
        key=lambda row: hash_doc_id(row[0], xxhash.xxh64_intdigest(b"slot", 42)),
    ):
        content, (shard, grown_shard) = (text or "").encode(), (
            reference_jump_hash(hash_doc_id(doc_id), n) for n in (16, 17)
        )
        expected.append(
            (
                doc_id,
                len(content) + 1,
                zlib.crc32(content),
                "key",
                shard,
                next_slot[shard],
                grown_shard,
            )
        )
        next_slot[shard] += 1
    assert collect_sorted_rows(
        queries.document_shards(spark, str(tmp_path))
    ) == sort_records(expected)
