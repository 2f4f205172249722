import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lumbung.llm.packing import pack, pack_counts, unpack, unpack_counts


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 130) | st.integers(0, 2**53)), min_size=1))
def test_sliced_packed_arrays_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    sizes = np.array([len(items) for items in lists])
    packed, packed_counts = (
        pa.chunked_array([pack_fn(values, sizes)[1:]])
        for pack_fn in (pack, pack_counts)
    )
    assert (
        unpack(packed, np.int64).tolist()
        == unpack_counts(packed_counts).tolist()
        == sum(lists[1:], [])
    )
