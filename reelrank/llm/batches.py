"""Helpers to view Arrow string, binary and list arrays as flat NumPy arrays and split them into bounded-size slices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 2**21


def chunked_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that processes about ``slice_size`` bytes or elements at a time.

    Each task calls ``make_transform`` once to initialise its resources and get the function to apply to each slice.
    """

    @F.arrow_udf(return_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            for row_slice in slices_by_size(np.diff(get_offsets(batch)), slice_size):
                yield transform(batch[row_slice])

    return transform_batches


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``max_size``. A larger row gets its own slice."""
    offsets, start = offsets_from_sizes(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def offsets_from_sizes(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _raw_offsets(values: pa.Array) -> np.ndarray:
    if len(values) == 0:
        return np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    count = values.offset + len(values) + 1
    return np.frombuffer(
        values.buffers()[1], np.int64 if is_large else np.int32, count
    )[values.offset :]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string, binary or list value in the flattened data, plus the final end offset."""
    offsets = _raw_offsets(values).astype(np.int64)
    return offsets - offsets[0]


def get_data_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    offsets = _raw_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(pa.array(offsets, pa.int32()).to_numpy()),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_list_groups(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of consecutive lists, delimited by ``offsets``, into a single list."""
    return build_list_array(lists.flatten(), get_offsets(lists)[offsets])
