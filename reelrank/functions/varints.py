"""Base-128 varint encoding for lists of non-negative integers. Small values take one byte, reducing shuffle size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTINUATION_BIT = 0x80


def pack_lists(lists: pa.Array) -> pa.Array:
    """Encode each list as one binary value of big-endian varints.

    ``CONTINUATION_BIT`` is set on every byte of a varint except the last.
    """
    values = lists.flatten().to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    n_bytes = 1 + (1 << np.arange(7, 63, 7)).searchsorted(values, side="right")
    end_offsets = n_bytes.cumsum()
    n_remaining = np.repeat(end_offsets, n_bytes) - np.arange(n_bytes.sum()) - 1
    data = (
        np.repeat(values, n_bytes) >> 7 * n_remaining
    ) % CONTINUATION_BIT + CONTINUATION_BIT * (n_remaining > 0)
    offsets = np.append(0, end_offsets)[np.append(0, sizes.cumsum())].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.astype(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def decode_varint_lists(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint lists, returning the flattened values and the length of each list."""
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    last_byte_idx = np.flatnonzero(data < CONTINUATION_BIT)
    values = data[last_byte_idx].astype(np.int64)
    n_bytes = np.diff(last_byte_idx, prepend=-1)
    for byte_pos in range(1, n_bytes.max(initial=0)):
        pending = np.flatnonzero(n_bytes > byte_pos)
        values[pending] += (
            data[last_byte_idx[pending] - byte_pos] - CONTINUATION_BIT
        ).astype(np.int64) << 7 * byte_pos
    return values, np.diff(
        last_byte_idx.searchsorted(pc.binary_length(encoded).to_numpy().cumsum()),
        prepend=0,
    )
