"""Varint and delta encoding of integers and sorted n-grams, so that one shuffled row can hold thousands of them."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from patentloom.llm.arrays import from_binary, to_binary, to_offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each list of non-negative integers as one binary value of base-128 varints (high bit = continuation)."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    byte_offsets = to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary(data, byte_offsets[offsets])


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and offsets."""
    data, byte_offsets = from_binary(packed)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    rows = np.flatnonzero(data[end_positions - 1] > 127)
    positions = end_positions[rows] - 1
    while len(rows):
        values[rows] = values[rows] << 7 | data[positions] & 127
        pending = np.flatnonzero(data[positions - 1] > 127)
        rows = rows[pending]
        positions = positions[pending] - 1
    return values, np.searchsorted(end_positions, byte_offsets)


def pack_sorted(
    columns: Sequence[np.ndarray], offsets: np.ndarray
) -> list[pa.BinaryArray]:
    """Pack non-empty lists of ascending rows, delta-encoding values whose preceding columns match the previous row."""
    is_new_prefix = np.zeros(offsets[-1], bool)
    packed = []
    is_new_prefix[offsets[:-1]] = True
    for column in columns:
        deltas = np.where(is_new_prefix, column, np.diff(column, prepend=0))
        packed.append(pack(deltas, offsets))
        is_new_prefix |= deltas != 0
    return packed


def unpack_sorted(packed: Sequence[pa.Array]) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode the output of :func:`pack_sorted` into columns and offsets."""
    is_new_prefix, columns = None, []
    for deltas, offsets in map(unpack, packed):
        if is_new_prefix is None:
            is_new_prefix = np.zeros(len(deltas), bool)
            is_new_prefix[offsets[:-1]] = True
        running_total = deltas.cumsum()
        columns.append(
            running_total
            - np.maximum.accumulate((running_total - deltas) * is_new_prefix)
        )
        is_new_prefix |= deltas != 0
    return columns, offsets
