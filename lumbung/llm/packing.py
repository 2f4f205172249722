"""Encoding of numeric arrays as binary values, which Spark copies in bulk rather than per element."""

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split an array into binary values, where value ``i`` holds ``sizes[i]`` elements."""
    return _to_binary_array(values, np.append(0, np.cumsum(sizes)) * values.itemsize)


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the binary values produced by ``pack`` into one array."""
    combined = column.combine_chunks().cast(pa.large_binary())
    _, offsets, data = combined.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data[start:end], dtype)


def pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack mostly small counts as varints: seven data bits and one continuation bit per byte."""
    widths = np.maximum((np.frexp(counts)[1] + 6) // 7, 1)
    offsets = np.append(0, np.cumsum(widths))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    remaining = counts
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining & 127 | has_more * 128
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return _to_binary_array(data, offsets[np.append(0, np.cumsum(sizes))])


def unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    """Decode the varints produced by ``pack_counts`` into one array."""
    data = unpack(column, np.uint8)
    offsets = np.append(0, np.flatnonzero(data < 128) + 1)[:-1]
    counts = (data[offsets] & 127).astype(np.int64)
    byte_index = 0
    pending = np.flatnonzero(data[offsets] > 127)
    while len(pending):
        byte_index += 1
        next_bytes = data[offsets[pending] + byte_index]
        counts[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 127]
    return counts


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
