"""Elias-Fano encoding of non-decreasing integers, with random access and successor search.

Each value takes about 2 + log2(mean gap) bits.
"""

import numpy as np

# Lookup table of the set-bit positions of each byte value, in ascending order.
_SET_BIT_POSITIONS = (
    np.argsort(~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable")
    .astype(np.uint8)
    .ravel()
)
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as two byte arrays: the packed low bits prefixed by their width, and the unary-coded high bits."""
    width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    bits = np.unpackbits(
        values.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=width,
        bitorder="little",
    )
    low = np.concatenate(
        [np.uint8([width]), np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)]
    )
    high = np.zeros((len(values) + (values[-1] >> width) | 63) + 1, bool)
    high[(values >> width) + np.arange(len(values))] = True
    return low, np.packbits(high, bitorder="little")


class _SelectIndex:
    """Select index that locates the n-th 0 or 1 in a bit vector, using one cumulative popcount per 64-bit word."""

    def __init__(self, words: np.ndarray, bit_value: int):
        self._words = words
        self._flip = np.uint64(0 if bit_value else 2**64 - 1)
        popcounts = np.bitwise_count(words ^ self._flip)
        self._before = np.cumsum(
            np.append(0, popcounts),
            dtype=np.int32 if len(words) < 1 << 24 else np.int64,
        )
        self.total = int(self._before[-1])

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        ranks = ranks.astype(self._before.dtype)
        word_idx = np.searchsorted(self._before, ranks, "right") - 1
        word = self._words.take(word_idx) ^ self._flip
        rank = (ranks - self._before.take(word_idx)).astype(np.uint64)
        # Broadword select: compare all eight cumulative byte popcounts with the rank at once (Vigna, 2008).
        byte_sums = np.bitwise_count(word.view(np.uint8)).view("<u8") * _BYTE_LSB_MASK
        shift = 8 * np.bitwise_count(
            (rank + 128) * _BYTE_LSB_MASK - byte_sums & 128 * _BYTE_LSB_MASK
        )
        rank -= byte_sums << 8 >> shift & 255
        return 64 * word_idx + (
            shift
            + _SET_BIT_POSITIONS.take(
                ((word >> shift & 255) << 3 | rank).view(np.int64)
            )
        )

    def with_next(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit positions for ``ranks`` and ``ranks + 1``, clamping the latter to the last rank.

        The next bit is usually in the same word, which avoids a second select.
        """
        positions = self(ranks)
        rest = (
            (self._words.take(positions >> 6) ^ self._flip)
            >> (positions & 63).view(np.uint64)
            >> 1
        )
        next_positions = positions + np.bitwise_count(rest ^ rest - 1)
        fallback_idx = np.flatnonzero(rest == 0)
        next_positions[fallback_idx] = self(
            np.minimum(ranks[fallback_idx] + 1, self.total - 1)
        )
        return positions, next_positions


class EliasFano:
    """Zero-copy reader for an encoded sequence. Construction builds a select index the size of the high bits."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self._width = int(low[0])
        self._from_byte = np.ndarray(len(low) - 8, "<i8", low, offset=1, strides=1)
        self._one, self._zero = (
            _SelectIndex(high.view("<u8"), bit_value) for bit_value in (1, 0)
        )

    def _sharing(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indexes of each bucket of values with the given high bits."""
        rank = np.clip(high, 1, self._zero.total) - 1
        zero_pos, next_zero_pos = self._zero.with_next(rank)
        starts = zero_pos - rank
        return starts * (high > 0), np.maximum(
            starts, (next_zero_pos - rank - 1) * (high > 0)
        )

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._width
        return (
            self._from_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return self._one(indexes) - indexes << self._width | self._low(indexes)

    def with_next(self, indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``indexes`` and ``indexes + 1``. ``indexes`` must not include the last index."""
        pos, next_pos = self._one.with_next(indexes)
        next_idx = indexes + 1
        return pos - indexes << self._width | self._low(
            indexes
        ), next_pos - next_idx << self._width | self._low(next_idx)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        return self.search(targets)[0]

    def search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`successor` index of each target and whether it is an exact match."""
        target_low = targets & (1 << self._width) - 1
        indexes, ends = self._sharing(targets >> self._width)
        # Binary search each target's high-bits bucket. Sorting by step count keeps the active searches contiguous.
        steps = np.frexp(ends - indexes)[1].astype(np.uint8)
        order = np.argsort(steps, kind="stable")
        first_active = np.bincount(steps).cumsum()[:-1]
        left = indexes[order]
        right = ends[order] - 1
        sorted_low = target_low[order]
        for step, start in reversed(list(enumerate(first_active))):
            probe = np.minimum(left[start:] + ((1 << step) - 1), right[start:])
            left[start:] += (self._low(probe) < sorted_low[start:]) * (
                probe + 1 - left[start:]
            )
        indexes[order] = left
        return indexes, (indexes < ends) & (self._low(indexes) == target_low)
