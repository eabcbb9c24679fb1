"""A blocked Bloom filter of bounded size, used to drop most unmatched hashes before a join's shuffle.

There are no false negatives. A saturated filter only produces more false positives, which the join then removes.
"""

import numpy as np
from pyspark.sql import DataFrame

SLOT_BITS = 20
SLOTS = 2**SLOT_BITS  # 64 bits per slot, 8 MiB in total.
MAX_SLOT_BITS = 24

# Each hash sets four bits in its slot, indexed by four 6-bit groups of the hash. One table lookup covers two groups.
_GROUPS = 4
_TWO_BITS = np.array(
    [1 << (group_pair & 63) | 1 << (group_pair >> 6) for group_pair in range(2**12)],
    np.uint64,
)


def optimal_slot_bits(count: int) -> int:
    """Return log2 of the slot count for a false positive rate of about 1% with ``count`` hashes, up to 100 million."""
    return min(max((count // 6).bit_length(), SLOT_BITS), MAX_SLOT_BITS)


def get_slot_indices(hashes: np.ndarray, slot_bits: int | None = None) -> np.ndarray:
    return (hashes >> (64 - (slot_bits or SLOT_BITS))).view(np.int64)


def get_bit_masks(hashes: np.ndarray) -> np.ndarray:
    signed_hashes = hashes.view(np.int64)
    return _TWO_BITS[signed_hashes & 0xFFF] | _TWO_BITS[signed_hashes >> 12 & 0xFFF]


def may_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = get_bit_masks(hashes)
    return (
        bloom_filter[get_slot_indices(hashes, len(bloom_filter).bit_length() - 1)]
        & masks
        == masks
    )


def build_filter(
    rows: DataFrame, hash_col: str, slot_bits: int = SLOT_BITS
) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes, collecting at most one row per slot to the driver."""
    mask_sql = " | ".join(
        f"shiftleft(1L, CAST(shiftright({hash_col}, {6 * group}) & 63 AS INT))"
        for group in range(_GROUPS)
    )
    slot_masks_df = rows.selectExpr(
        f"shiftrightunsigned({hash_col}, {64 - slot_bits}) AS slot",
        f"{mask_sql} AS mask",
    )
    slots, masks = (
        slot_masks_df.groupBy("slot").agg({"mask": "bit_or"}).toArrow().columns
    )
    bloom_filter = np.zeros(2**slot_bits, np.uint64)
    bloom_filter[slots.to_numpy()] = masks.to_numpy().view(np.uint64)
    return bloom_filter
