"""Tests for storage folders, versioned table replacement and bucketed tables."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from balcao.schema import RAW_SALES, SALE_REVISIONS, STORE_MONTHS, SchemaError
from balcao.sources.bucketed_table import BucketedTable
from balcao.sources.folders import (
    Folder,
    resolve_output_folder,
    scratch_path,
    get_checkpoint_root,
)
from balcao.sources.ledger import CommitLog
from balcao.sources.locating import current_folders, superseded_folders
from balcao.sources.tables import (
    read_parquet,
    read_sales_received_between,
    replace_table,
    write_part_if_absent,
    write_table,
)
from balcao.sources.versions import resolve_current_path, new_version
from tests.awkward import make_sale
from tests.support import (
    sort_records,
    collect_sorted_rows,
    settings,
    stages_run,
    write_parquet,
)


def mock_cluster_session(configured_dir):
    """Return a mock cluster SparkSession that records the checkpoint directory set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def pairs(spark, *records):
    return spark.createDataFrame(records, "key string, value int")


def create_failing_df(spark):
    return spark.range(2).selectExpr(
        "'a' AS key", "if(id = 1, raise_error('power cut'), 1) AS value"
    )


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_cluster_session(None))
    assert scratch_path(mock_cluster_session("hdfs://shared/work"), "run").startswith(
        "hdfs://shared/work/run-"
    )


@pytest.mark.parametrize("output", ["in", "in/below", ".", "other/../in"])
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    with pytest.raises(ValueError, match="overlaps"):
        resolve_output_folder(
            spark, f"file://{tmp_path}/{output}", str(tmp_path / "in")
        )
    resolve_output_folder(spark, str(tmp_path / "input"), str(tmp_path / "in"))


def test_replace_table_publishes_new_version_without_deleting_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    previous_df = replace_table(pairs(spark, ("a", 1)), folder, partition_by="key")
    (tmp_path / "thesis.txt").write_text("not ours")
    paths_before = set(tmp_path.rglob("*"))
    assert collect_sorted_rows(
        replace_table(pairs(spark, ("b", 2)), folder, partition_by="key"), "key"
    ) == [("b",)]
    assert collect_sorted_rows(
        read_parquet(spark, str(tmp_path), pairs(spark).schema)
    ) == [("b", 2)]
    assert collect_sorted_rows(previous_df, "key") == [("a",)] and paths_before < set(
        tmp_path.rglob("*")
    )


@pytest.mark.parametrize("write", [replace_table, write_table])
def test_unmanaged_table_is_never_overwritten(spark, tmp_path, write):
    pairs(spark, ("a", 1)).write.parquet(unmanaged_path := str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError, match="refusing"):
        write(pairs(spark, ("b", 2)), Folder(spark, unmanaged_path))
    assert collect_sorted_rows(
        read_parquet(spark, unmanaged_path, pairs(spark).schema)
    ) == [("a", 1)]


def test_multi_table_version_is_published_atomically(spark, tmp_path):
    def publish(first_df, second_df):
        with new_version(Folder(spark, str(tmp_path / "a page"))) as version_folder:
            write_table(first_df, version_folder / "first")
            write_table(second_df, version_folder / "more" / "second")

    with pytest.raises(Exception, match="power cut"):
        publish(pairs(spark, ("a", 0)), create_failing_df(spark))
    publish(pairs(spark, ("a", 1)), pairs(spark, ("b", 1)))
    with pytest.raises(Exception, match="power cut"):
        publish(pairs(spark, ("a", 2)), create_failing_df(spark))
    paths = (
        resolve_current_path(spark, f"{tmp_path}/a page/{name}")
        for name in ("first", "more/second")
    )
    assert collect_sorted_rows(spark.read.parquet(*paths)) == [("a", 1), ("b", 1)]


def test_partition_is_written_exactly_once_after_failure_and_retries(spark, tmp_path):
    table_folder = Folder(spark, str(tmp_path))
    write_part_if_absent(pairs(spark, ("a", 0)), table_folder / "batch=0")
    with pytest.raises(Exception, match="power cut"):
        write_part_if_absent(create_failing_df(spark), table_folder / "batch=1")
    for _ in range(2):
        assert collect_sorted_rows(
            write_part_if_absent(pairs(spark, ("b", 1)), table_folder / "batch=1")
        ) == [("b", 1)]
    assert collect_sorted_rows(spark.read.parquet(table_folder.path)) == [
        ("a", 0, 0),
        ("b", 1, 1),
    ]


def test_detects_incomplete_partition_after_partial_rename(spark, tmp_path):
    partition_folder = Folder(spark, str(tmp_path / "batch=0"))
    write_table(pairs(spark, ("a", 1)), partition_folder)
    with pytest.raises(OSError, match="incomplete"):
        write_part_if_absent(pairs(spark, ("a", 1), ("b", 2)), partition_folder)


def test_detects_unmanaged_file_in_large_directory(spark, tmp_path):
    names = [f"_draft-{i:032x}" for i in range(12_000)] + ["zebra, the thesis.txt"]
    for name in names:
        (tmp_path / name).touch()
    assert sorted(Folder(spark, str(tmp_path)).names()) == names
    with pytest.raises(FileExistsError, match="zebra"):
        replace_table(pairs(spark, ("c", 3)), Folder(spark, str(tmp_path)))


@pytest.mark.parametrize(
    "absent", ["cliente", "quantidade", "preco_unitario", "revised_at", "cancelled"]
)
def test_distinguishes_column_missing_in_one_file_from_all_null_column(
    spark, tmp_path, absent
):
    revision = make_sale(
        1, revision_id=1, revised_at=datetime(2025, 1, 1), cancelled=False
    )
    write_parquet(tmp_path / "a.parquet", [revision | {absent: None}], SALE_REVISIONS)
    assert read_parquet(spark, str(tmp_path), SALE_REVISIONS).count() == 1
    write_parquet(
        tmp_path / "b c.parquet",
        [revision],
        StructType([f for f in SALE_REVISIONS if f.name != absent]),
    )
    with pytest.raises(SchemaError, match=f"c.parquet lacks the columns: {absent}"):
        read_parquet(spark, str(tmp_path), SALE_REVISIONS)


def test_read_fails_on_missing_columns(spark, tmp_path):
    spark.range(1).selectExpr("id AS row_id", "'Maio' AS meses").write.parquet(
        str(tmp_path / "table")
    )
    with pytest.raises(SchemaError, match="vendas, lojas"):
        read_parquet(spark, str(tmp_path / "table"), STORE_MONTHS)


@pytest.mark.parametrize("max_files, files_read", [(10, 2), (2, 4)])
def test_incremental_read_prunes_files_by_received_at(
    spark, tmp_path, monkeypatch, max_files, files_read
):
    monkeypatch.setattr("balcao.sources.tables._MAX_NAMED_FILES", max_files)
    for day in (1, 2, 3, 4):
        write_parquet(
            tmp_path / f"it's day {day}.parquet",
            [make_sale(day, received_at=datetime(2024, 1, day))],
            RAW_SALES,
        )
    received_df = read_sales_received_between(
        spark, str(tmp_path), datetime(2024, 1, 2), datetime(2024, 1, 4)
    )
    assert received_df.columns == RAW_SALES.names and collect_sorted_rows(
        received_df, "row_id"
    ) == [(2,), (3,)]
    with settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        assert received_df.rdd.getNumPartitions() == files_read
    assert (
        read_sales_received_between(
            spark, str(tmp_path), datetime(2025, 1, 1), None
        ).count()
        == 0
    )


def test_bucketed_table_keeps_latest_row_per_key(spark, tmp_path):
    table = BucketedTable(Folder(spark, str(tmp_path)), ["key"])
    expected = {}
    assert not table.exists()
    for batch_index, keys in enumerate(
        [[], ["a", None], ["a", "b"], [None, "b"], [], ["c"], ["a"]]
    ):
        updates = [(key, batch_index) for key in keys]
        # The first write fixes the bucket count, regardless of later session settings.
        with settings(spark, {"spark.sql.shuffle.partitions": str(2 + batch_index)}):
            table.upsert(pairs(spark, *updates))
        expected.update(updates)
        assert collect_sorted_rows(table.read()) == sort_records(expected.items())


@pytest.mark.parametrize("broadcast_bytes", [10_000, -1])
def test_upsert_rewrites_only_affected_buckets_and_read_needs_no_join(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("balcao.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    table = BucketedTable(Folder(spark, str(tmp_path)), ["id"], place="id DIV 100")
    table.upsert(spark.range(400).selectExpr("id", "0 AS value"))
    initial_files = set(table.read().inputFiles())
    table.upsert(spark.range(5).selectExpr("id", "1 AS value"))
    table.upsert(spark.range(398, 402).selectExpr("id", "2 AS value"))

    expected = [(key, 1 if key < 5 else 2 * (key >= 398)) for key in range(402)]
    assert collect_sorted_rows(table.read()) == expected
    assert "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()
    assert (
        len(initial_files) == 4
        and len(initial_files & set(table.read().inputFiles())) == 2
    )
    assert table.read_around(spark.range(150, 151)).count() == 100
    assert (
        collect_sorted_rows(
            spark.read.parquet(
                *(folder.path for folder in current_folders(table.folder))
            )
        )
        == expected
    )
    superseded_paths = [folder.path for folder in superseded_folders(table.folder)]
    assert superseded_paths == [
        f"{tmp_path}/_writes/1/bucket={bucket}" for bucket in (0, 3)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1_000_000, -1])
def test_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("balcao.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    table = BucketedTable(Folder(spark, str(tmp_path)), ["id"])
    table.upsert(spark.range(500_000).selectExpr("nullif(id, 0) AS id", "0 AS value"))
    with stages_run(spark) as stages:
        table.upsert(
            spark.range(0, 510_000, 100).selectExpr("nullif(id, 0) AS id", "1 AS value")
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 50_000
    mismatch_count_expr = "count_if(value != int(coalesce(id, 0) % 100 = 0))"
    assert collect_sorted_rows(
        table.read().selectExpr("count(*)", "count(DISTINCT id)", mismatch_count_expr)
    ) == [(500_100, 500_099, 0)]


def test_small_files_do_not_accumulate(spark, tmp_path):
    table = BucketedTable(Folder(spark, str(tmp_path)), ["id"], place="id")
    table.create(
        spark.range(0, 800, numPartitions=5),
        lambda df: df.selectExpr("id", "0 AS value"),
    )
    assert len(table.read().inputFiles()) == 8
    table.upsert(spark.range(8).selectExpr("id", "1 AS value"))
    assert len(table.read().inputFiles()) == 8
    assert collect_sorted_rows(table.read()) == [
        (key, int(key < 8)) for key in range(800)
    ]


@pytest.mark.parametrize("partitions, may_sort", [(3, False), (40, True)])
def test_partitioned_write_sorts_only_with_many_partitions(
    spark, tmp_path, partitions, may_sort
):
    unsorted_df = spark.range(0, 400, numPartitions=2).selectExpr(
        "id", f"id % {partitions} AS part"
    )
    with stages_run(spark) as stages:
        written_df = write_table(
            unsorted_df, Folder(spark, str(tmp_path)), partition_by="part"
        )
    assert may_sort or not any(stage.peakExecutionMemory() for stage in stages)
    assert collect_sorted_rows(written_df) == collect_sorted_rows(unsorted_df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_versioned_and_bucketed_tables_cannot_share_a_folder(spark, tmp_path):
    versioned_folder, bucketed_folder = (
        Folder(spark, str(tmp_path / name)) for name in ("replaced", "bucketed")
    )
    replace_table(pairs(spark, ("a", 1)), versioned_folder)
    BucketedTable(bucketed_folder, ["key"]).upsert(pairs(spark, ("a", 1)))
    with pytest.raises(FileExistsError, match="refusing"):
        replace_table(pairs(spark, ("b", 2)), bucketed_folder)
    with pytest.raises(FileExistsError, match="refusing"):
        BucketedTable(versioned_folder, ["key"]).upsert(pairs(spark, ("b", 2)))


def test_commit_log_finds_latest_entry(spark, tmp_path):
    commit_log = CommitLog(Folder(spark, str(tmp_path)), "entry")
    for version in range(20):
        assert commit_log.last() == version
        commit_log.write(version + 1, {"n": version})
    assert commit_log.read(7) == {"n": 6}


def test_bucketed_table_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = BucketedTable(Folder(spark, str(tmp_path)), ["key"])
    with pytest.raises(Exception, match="power cut"):
        table.upsert(create_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(pairs(spark, ("a", 0), ("b", 0)))
    with pytest.raises(Exception, match="power cut"):
        table.upsert(create_failing_df(spark))
    # Simulate a write that failed while committing its files.
    for bucket in range(8):
        write_parquet(
            tmp_path / f"_writes/9/bucket={bucket}/part-0.parquet",
            [{"key": "z"}],
            pairs(spark).schema,
        )
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 0)]
    for _ in range(2):
        table.upsert(pairs(spark, ("a", 1)))
        assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 0)]
