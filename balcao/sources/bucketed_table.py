"""A Parquet table bucketed by key, so that an upsert rewrites only the affected buckets.

This works like dynamic partition overwrite, except that nothing is deleted: each write goes to a new numbered directory
under ``_writes``, and each bucket is read from the latest committed write that contains it. An interrupted write
therefore leaves the table unchanged.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balcao.operators import skew
from balcao.sources.folders import Folder, checkpoint
from balcao.sources.tables import COMPACT_CODEC, MAX_OPEN_FILES, write_files
from balcao.sources.versions import initialize_output

MIN_FILE_ROWS = (
    50_000  # Below this average row count per file, compaction is worth a shuffle.
)

_BYTES_PER_KEY = (
    48  # Per-key overhead in a broadcast join's hash table, excluding the key itself.
)
_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class BucketedTable:
    """A table with one row per key. The bucket count is the session's shuffle partition count at the first write.

    ``place`` is an integer SQL expression that determines the bucket. It must depend only on the keys and defaults to
    their hash. Choose one that co-locates keys that are updated together. Concurrent writers are not supported.
    """

    folder: Folder
    keys: Sequence[str] = ()
    place: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return any(self._finished_writes())

    def read(self) -> DataFrame:
        """Read all rows with a plain Parquet scan."""
        return self._scan(range(self._layout()["buckets"]))

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in ``keys_df`` map to."""
        bucket_rows = keys_df.selectExpr(self._layout()["bucket"]).distinct().collect()
        return self._scan({bucket for (bucket,) in bucket_rows})

    def create(
        self, source_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Load the table from a scan. ``transform`` must map it row by row to the table schema, preserving the keys.

        If each scan task touches only a few buckets, it writes them without a shuffle. Otherwise the rows are shuffled
        before ``transform`` is applied. If the table already exists, the rows are upserted.
        """
        if self.exists():
            return self.upsert(transform(source_df))
        self._lay_out(transform(source_df).schema)
        file_stats_df = (
            source_df.select(F.spark_partition_id().alias("task"), self._bucket())
            .groupBy("task", "bucket")
            .count()
        )
        task_stats_df = file_stats_df.groupBy("task").agg(
            F.expr("count(*) AS files"), F.expr("sum(count) AS size")
        )
        skip_shuffle_df = task_stats_df.selectExpr(
            f"max(files) < {MAX_OPEN_FILES} AND sum(size) >= sum(files) * {MIN_FILE_ROWS}"
        )
        self._write(
            transform(
                source_df if skip_shuffle_df.first()[0] else self._dealt(source_df)
            )
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. ``updates_df`` must have at most one row per key. This is idempotent.

        Unchanged rows are copied without a shuffle, unless their files are small enough to need compaction. If the
        changed keys are too large to broadcast, a Bloom filter limits the shuffle join to rows that might match.
        """
        if not self.exists():
            self._lay_out(updates_df.schema)
            return self._write(self._dealt(updates_df))
        updates_df, join_key = checkpoint(updates_df), F.struct(
            *self.keys
        )  # Struct equality is null-safe.
        changed_keys_df = updates_df.select(join_key.alias("_changed"))
        join_condition = join_key == F.col("_changed")
        key_count, key_bytes = changed_keys_df.selectExpr(
            "count(*)", f"sum({_BYTES_PER_KEY} + octet_length(string(_changed)))"
        ).first()
        if not key_count:
            return
        existing_df = self.read_around(updates_df)
        if key_bytes <= skew.BROADCAST_BYTES:
            unchanged_df = existing_df.join(
                F.broadcast(changed_keys_df), join_condition, "left_anti"
            )
        else:
            # Hashes depend on the data type, so cast the keys on both sides to the table's types.
            cast_keys_sql = ", ".join(
                f"CAST({name} AS {existing_df.schema[name].dataType.simpleString()})"
                for name in self.keys
            )
            candidates_df, unchanged_df = skew.split_by_bloom_filter(
                existing_df, updates_df, cast_keys_sql, key_count
            )
            updates_df = candidates_df.join(
                changed_keys_df.hint("merge"), join_condition, "left_anti"
            ).unionByName(updates_df)
        if existing_df.count() >= len(existing_df.inputFiles()) * MIN_FILE_ROWS:
            self._write(unchanged_df.unionByName(self._dealt(updates_df)))
        else:
            self._write(self._dealt(unchanged_df.unionByName(updates_df)))

    def bucket_folders(self) -> Iterator[tuple[Folder, bool]]:
        """Yield ``(folder, is_current)`` for each bucket in each committed write, newest write first."""
        seen = set()
        for write_dir in self._finished_writes():
            bucket_names = sorted(
                name for name in write_dir.names() if name.startswith("bucket=")
            )
            yield from ((write_dir / name, name not in seen) for name in bucket_names)
            seen.update(bucket_names)

    @property
    def _writes(self) -> Folder:
        return self.folder / "_writes"

    def _numbers(self) -> list[int]:
        return sorted(
            (int(name) for name in self._writes.names() if name.isdigit()), reverse=True
        )

    def _finished_writes(self) -> Iterator[Folder]:
        return filter(
            Folder.is_complete,
            (self._writes / str(version) for version in self._numbers()),
        )

    def _bucket(self) -> Column:
        return F.expr(self._layout()["bucket"]).alias("bucket")

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket, so that a small bucket produces one file and a large one is split across tasks."""
        return (
            df.withColumn("bucket", self._bucket())
            .hint("rebalance", "bucket")
            .drop("bucket")
        )

    def _write(self, df: DataFrame) -> None:
        write_dir = self._writes / str(max(self._numbers(), default=0) + 1)
        write_files(
            df.withColumn("bucket", self._bucket()), write_dir, "bucket", COMPACT_CODEC
        )

    def _lay_out(self, schema: StructType) -> None:
        """Persist the table's immutable schema and bucketing spec, unless an earlier attempt already did."""
        if (self._writes / _LAYOUT_FILE).exists():
            return
        initialize_output(self.folder, self._writes)
        num_buckets = int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
        bucket_key_sql = self.place or f"xxhash64({', '.join(self.keys)})"
        layout = {
            "bucket": f"int(pmod(coalesce({bucket_key_sql}, 0), {num_buckets}))",
            "buckets": num_buckets,
        }
        self._writes.write_note(
            _LAYOUT_FILE, json.dumps(layout | {"schema": schema.jsonValue()})
        )

    def _layout(self) -> dict:
        if not (self._writes / _LAYOUT_FILE).exists():
            raise FileNotFoundError(
                f"nothing has been stored in {self.folder.path} yet"
            )
        return json.loads(self._writes.read_note(_LAYOUT_FILE))

    def _scan(self, bucket_ids: Collection[int]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"the first write to {self.folder.path} has not finished"
            )
        paths = []
        for folder, is_current in self.bucket_folders():
            if is_current and int(folder.path.rpartition("=")[2]) in bucket_ids:
                paths.append(folder.path)
            if len(paths) == len(bucket_ids):
                break
        return self.folder.spark.read.schema(
            StructType.fromJson(self._layout()["schema"])
        ).parquet(*paths)
