"""Sharding by jump consistent hashing (Lamping and Veach, 2014), implemented in pure Spark SQL.

The shard depends only on the key and the shard count, so no hash ring or lookup table is needed. When a shard is added,
each key either stays in place or moves to the new shard, and only one in ``shards + 1`` keys moves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balcao.llm.frames import unwrap_documents

# Multiplier of the linear congruential generator (LCG) used in the published algorithm.
_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 2**32 - 1
_RANGES_PER_PARTITION = 8


def jump_hash(seed: str, shards: int) -> Column:
    """Return the shard, from 0 to ``shards - 1``, for the 64-bit value of the SQL expression ``seed``.

    The algorithm takes about ``ln(shards)`` jumps and at most ``shards``. SQL expressions have no while loop, so the
    jumps run in batches of doubling size, and the remaining batches are skipped once the shard is found.
    """
    if not 0 < shards < 2**31:
        raise ValueError(
            f"the number of shards must be from 1 to 2^31 - 1, not {shards}"
        )
    next_shard_sql = "CAST((at.next + 1) * (2147483648D / (shiftrightunsigned(state, 33) + 1)) AS BIGINT)"
    accumulator_sql = (
        f"named_struct('state', state, 'shard', at.next, 'next', {next_shard_sql})"
    )
    jump_sql = f"transform(array({_next_lcg_state_sql('at.state')}), state -> {accumulator_sql})[0]"
    batch_sql = f"aggregate(sequence(1, shiftleft(1, power)), walk, (at, step) -> if(at.next < {shards}, {jump_sql}, at))"
    return F.expr(f"""
        aggregate(
            sequence(0, {shards.bit_length() - 1}),
            named_struct('state', CAST({seed} AS BIGINT), 'shard', 0L, 'next', 0L),
            (walk, power) -> if(walk.next < {shards}, {batch_sql}, walk),
            walk -> CAST(walk.shard AS INT))""")


def assign_shards(
    df: DataFrame, shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless 0-based position in the shard) and ``grown_shard`` (shard with ``shards + 1``).

    Rows with the same value in the ``key`` column share a shard, and null is treated as an ordinary key. Slots are
    ordered by a hash of ``row_id``, giving a deterministic shuffle in which duplicate rows get adjacent slots. Each
    shard is numbered in parallel over ranges of that hash, so a low shard count or a hot key does not cause task skew.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (
        _RANGES_PER_PARTITION * shuffle_partitions // max(shards, 1)
    ).bit_length()
    sharded = df.select(
        F.struct("*").alias("doc"),
        F.xxhash64(key).alias("seed"),
        F.shiftrightunsigned(F.xxhash64(F.lit("slot"), row_id), 1).alias("order"),
    ).withColumns(
        {
            "shard": jump_hash("seed", shards),
            "range": F.shiftright("order", 63 - range_bits),
        }
    )

    slot = (
        F.row_number().over(
            Window.partitionBy("shard", "range").orderBy("order", F.col("doc")[row_id])
        )
        - 1
    )
    if range_bits:
        # Safe to broadcast: at most 2 * _RANGES_PER_PARTITION rows per shuffle partition, regardless of table size.
        range_sizes = sharded.groupBy("shard", "range").count()
        range_offset_sql = (
            "sum(count) OVER (PARTITION BY shard ORDER BY range) - count AS before"
        )
        sharded = sharded.join(
            F.broadcast(range_sizes.selectExpr("shard", "range", range_offset_sql)),
            ["shard", "range"],
        )
        slot += F.col("before")
    with_slots = sharded.withColumn("slot", slot.cast("bigint"))
    return unwrap_documents(
        with_slots,
        shard=F.col("shard"),
        slot=F.col("slot"),
        grown_shard=jump_hash("seed", shards + 1),
    )


def find_rows_to_move(
    df: DataFrame, shards: int, grown_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return rows that move when resharding from ``shards`` to ``grown_shards``, with ``shard`` and ``grown_shard``."""
    seeded = df.select(F.struct("*").alias("doc"), F.xxhash64(key).alias("seed"))
    sharded = unwrap_documents(
        seeded,
        shard=jump_hash("seed", shards),
        grown_shard=jump_hash("seed", grown_shards),
    )
    return sharded.where("shard <> grown_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path, partitioned by shard and with each file sorted by slot."""
    sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def _next_lcg_state_sql(state: str) -> str:
    """Build SQL for ``state * _MULTIPLIER + 1`` modulo 2^64, in 32-bit halves because ANSI mode raises on overflow."""
    multiplier_low = (_MULTIPLIER + 2**31) % 2**32 - 2**31
    multiplier_high = (_MULTIPLIER - multiplier_low) >> 32
    low_product = f"(({state} & {_LOW_32_BITS_MASK}) * {multiplier_low}L + 1)"
    cross_terms = f"((shiftright({state}, 32) * {multiplier_low}L) & {_LOW_32_BITS_MASK}) + ({state} & {_LOW_32_BITS_MASK}) * {multiplier_high}L"
    return f"shiftleft({cross_terms} + shiftright({low_product}, 32), 32) | ({low_product} & {_LOW_32_BITS_MASK})"
