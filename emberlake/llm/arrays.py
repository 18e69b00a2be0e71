"""Flat NumPy views of Arrow columns, and vectorized operations on contiguous runs of their values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run, returning 0 for empty runs."""
    sums = np.zeros(len(offsets) - 1, values[:0].sum().dtype)
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums[non_empty_runs] = np.add.reduceat(
        values, offsets[non_empty_runs], dtype=sums.dtype
    )
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def bounded_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Batch consecutive runs into slices of at most ``max_elements`` elements. An oversized run gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary column without nulls."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a numeric list column without nulls."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets. Inverse of :func:`flatten_values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view with one fixed-width ``dtype`` value at every byte offset where a full value fits."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return (
        np.ndarray(count, dtype, data, strides=(1,))
        if count > 0
        else np.empty(0, dtype)
    )
