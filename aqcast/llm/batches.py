"""Flat-array helpers for vectorised processing of Arrow text batches, avoiding per-byte loops.

Variable-length rows are stored as one array of values plus *offsets*: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

MAX_CHUNK_BYTES = 2**20
MAX_CHUNK_ROWS = 2**12


def sanitize_text(column: str) -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def make_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an iterator Arrow UDF that applies ``function`` to texts in size-limited chunks."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            for chunk_slice in iter_chunk_slices(texts, max_bytes):
                yield function(texts[chunk_slice])

    return arrow_udf(process_batches, return_type)


def make_text_metric_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Like ``make_text_udf``, for results small enough to hold a whole batch of them in memory.

    Spark evaluates several metric UDFs in one Python worker on one copy of the texts, whereas each
    ``make_text_udf`` UDF in a task needs its own worker and its own copy.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            function(texts[chunk_slice])
            for chunk_slice in iter_chunk_slices(texts, max_bytes)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, return_type)


def release_memory() -> None:
    """Release unused memory to the operating system.

    The Arrow and NumPy allocators each retain freed memory, and Spark reuses its Python workers.
    A worker would otherwise hold the sum of both allocators' peaks across all its tasks so far.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_with_memory_release[Item](items: Iterable[Item]) -> Iterator[Item]:
    """Yield the items, releasing unused memory at the start and after each one is processed."""
    release_memory()
    for item in items:
        yield item
        release_memory()


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a longer text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        stop = int(np.clip(max_stop, start + 1, start + MAX_CHUNK_ROWS))
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values. An empty row sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return values[offsets[:-1]], offsets[1:] - offsets[:-1]


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string array that contains no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets; the inverse of ``strings_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of a string array that contains no nulls."""
    joined = strings_to_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def pack_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack rows of numbers into binary values, which Spark transfers without per-element overhead.

    Without ``offsets``, all numbers are packed into a single row.
    """
    offsets = np.array([0, values.size]) if offsets is None else offsets
    return bytes_to_strings(
        np.ascontiguousarray(values).ravel(), offsets * values.itemsize
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into numbers and their offsets; the inverse of ``pack_binary``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, offsets = strings_to_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
