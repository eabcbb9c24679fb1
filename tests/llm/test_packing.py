import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from balcao.llm.packing import pack_by_shard, pack, unpack

UINT64_VALUES = st.integers(0, 64).flatmap(
    lambda bits: st.integers(2**bits // 2, 2**bits - 1)
)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 3), UINT64_VALUES, UINT64_VALUES)))
def test_pack_by_shard_round_trips_and_preserves_order_within_shard(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 3).T
    packed_shards = pack_by_shard(columns[0].astype(np.int64), columns)
    unpacked, sizes = unpack(pa.table(packed_shards)["packed"], 3)
    assert list(map(tuple, unpacked.T.tolist())) == sorted(rows, key=lambda row: row[0])
    assert (
        np.repeat(packed_shards["shard"].to_numpy(), sizes).tolist()
        == unpacked[0].tolist()
    )


def test_pack_uses_one_byte_per_seven_bits():
    for value, num_bytes in (
        (0, 1),
        (127, 1),
        (128, 2),
        (2**21 - 1, 3),
        (2**21, 4),
        (2**32, 5),
        (2**64 - 1, 10),
    ):
        assert len(pack(np.full((1, 8), value, np.uint64))[0]) == num_bytes
