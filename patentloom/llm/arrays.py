"""NumPy and Arrow helpers used inside tasks. Nested lists are stored as flat values plus boundary ``offsets``."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one hash per row. Columns must have the same shape and contain hashes or small unsigned integers."""
    columns = iter(columns)
    combined = next(columns).astype(np.uint64)
    for column in columns:
        combined *= _HASH_MULTIPLIER
        combined += column.astype(np.uint64, copy=False)
    return mix64(combined)


def window_hashes(hashes: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """Hash the values at the given relative ``positions`` in each sliding window, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(max(positions), np.uint64)])
    return hash_rows(
        padded[position : position + len(hashes)] for position in positions
    )


def row_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Pack non-negative columns into one integer key per row, preserving equality and lexicographic order."""
    keys, upper_bound = np.zeros(1, np.int64), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if upper_bound * radix >= 2**63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            upper_bound = len(unique_keys)
        keys = keys * radix + column
        upper_bound = upper_bound * radix
    return keys


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on integers."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), to_offsets(lengths)


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat bytes and offsets."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow binary or string array. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
