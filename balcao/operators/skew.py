"""Salted joins, Bloom filters and repartitioning for skewed keys and uneven input files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.sources.folders import checkpoint

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_LANE = 200_000
MAX_HOT_KEYS = 10_000
MAX_LANES = 10_000
FILTER_SLOT_BITS = 19
MAX_FILTER_SLOT_BITS = 21


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    lookup_bytes: int,
    spread_by: Sequence[str],
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table on a join key that may be heavily skewed.

    The lookup is broadcast if its measured size, ``lookup_bytes``, is at most ``BROADCAST_BYTES``. Otherwise this uses
    a sort-merge join with salted hot keys: their rows are hashed into salt buckets (lanes) by the ``spread_by``
    columns, and their lookup rows are replicated to every bucket. Only the ``MAX_HOT_KEYS`` most frequent keys are
    broadcast for salting; any other key holds at most ``1 / MAX_HOT_KEYS`` of the rows and is joined unsalted.

    Pass ``key_counts`` (the key columns and a row ``count``), if available, to avoid an extra scan of ``rows``.
    ``how`` is inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), keys, how)

    if key_counts is None:
        key_counts = rows.groupBy(*keys).count()
    hot_key_counts = (
        key_counts.where(f"count > {ROWS_PER_LANE}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts_expr = f"least(ceil(count / {ROWS_PER_LANE}), {MAX_LANES}) AS _lanes"
    hot_keys = F.broadcast(checkpoint(hot_key_counts.selectExpr(*keys, num_salts_expr)))

    row_salt = F.expr(f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_lanes, 1))")
    all_salts = F.expr("explode(sequence(0, coalesce(_lanes, 1) - 1))")
    salted_rows = (
        rows.join(hot_keys, keys, "left").withColumn("_lane", row_salt).drop("_lanes")
    )
    replicated_lookup = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_lane", all_salts)
        .drop("_lanes")
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_lane"], how
    ).drop("_lane")


def bloom_prefilter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``wanted``, without shuffling ``rows``. Join afterwards for exact matches.

    The Bloom filter has at most ``2 ** FILTER_SLOT_BITS`` 64-bit slots, which bounds the broadcast size. There are no
    false negatives; the false positive rate is about 3% at four million keys and rises beyond that.
    """
    return rows.join(*_build_bloom_filter(wanted, key, FILTER_SLOT_BITS), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: str, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``wanted``, as in ``bloom_prefilter``, and definite non-matches.

    The filter is sized for ``count`` keys, up to ``2 ** MAX_FILTER_SLOT_BITS`` slots, enough for 16 million keys.
    """
    bloom_filter = _build_bloom_filter(
        wanted, key, min((count // 8 + 1).bit_length(), MAX_FILTER_SLOT_BITS)
    )
    return rows.join(*bloom_filter, "left_semi"), rows.join(*bloom_filter, "left_anti")


def repartition_if_few_splits(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan across all cores if it has far fewer splits than cores. Large inputs are left unchanged.

    Use this before work that costs much more per row than a shuffle, such as writing text.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > num_cores:
        return df
    return df.repartition(num_cores, unique_key)


def _build_bloom_filter(
    wanted: DataFrame, key: str, slot_bits: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter slots for the keys in ``wanted``, and the join condition that tests membership."""
    slot_index = F.expr(f"shiftrightunsigned(xxhash64({key}), {64 - slot_bits})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    slots = wanted.groupBy(slot_index.alias("_slot")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return F.broadcast(slots), (slot_index == F.col("_slot")) & F.expr(
        f"({bitmask}) & ~_bits = 0"
    )
