"""Compressed integer sequences with vectorized, in-place random access. Each is stored in a single byte array."""

from functools import cached_property

import numpy as np

from table_parity.llm.arrays import sliding_uint64_view, counts_to_offsets

# Lookup table of the set bit positions for each byte value, least significant first.
SET_BIT_POSITIONS = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
).ravel()


def _prepend_header(
    first_field: int, second_field: int, *parts: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [np.array([first_field, second_field], "<i8").view(np.uint8), *parts]
    )


def _split_header(data: np.ndarray) -> tuple[int, int, np.ndarray]:
    return *np.frombuffer(data[:16].tobytes(), "<i8").tolist(), data[16:]


class PackedInts:
    """Bit-packed integers, stored at the bit width that their range requires."""

    def __init__(self, data: np.ndarray):
        self._least, self._width, body = _split_header(data)
        self._lanes = sliding_uint64_view(body)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min(initial=0))
        bit_width = (int(values.max(initial=0)) - min_value).bit_length()
        value_bytes = (values - min_value).astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=bit_width, bitorder="little")
        return _prepend_header(
            min_value,
            bit_width,
            np.packbits(bits, bitorder="little"),
            np.zeros(8, np.uint8),
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._lanes[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & ((1 << self._width) - 1)
        ) + self._least


class EliasFano:
    """Elias-Fano encoding of ``n`` non-decreasing integers up to ``u``, using about ``2 + log2(u / n)`` bits each.

    The low bits are bit-packed. The high bits are unary-coded: each bucket starts with a 0 bit, followed by a 1 bit
    for every value in that bucket.
    """

    def __init__(self, data: np.ndarray):
        self._shift, n_unary_bytes, body = _split_header(data)
        self._unary = body[:n_unary_bytes]
        self._low = PackedInts(body[n_unary_bytes:])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        shift = max(0, (max_value // max(len(values), 1)).bit_length() - 1)
        bits = np.zeros((max_value >> shift) + len(values) + 3, bool)
        bits[(values >> shift) + np.arange(1, len(values) + 1)] = True
        unary = np.packbits(bits, bitorder="little")
        return _prepend_header(
            shift, len(unary), unary, PackedInts.encode(values & ((1 << shift) - 1))
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices - 1) << self._shift | self._low[
            indices
        ]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value, return the index of the first element >= that value and whether it is an exact match."""
        high = np.minimum(values >> self._shift, self._zeros.count - 2)
        low = values & ((1 << self._shift) - 1)
        start = self._zeros.select(high) - high
        stop = self._zeros.select(high + 1) - high - 1
        is_equal = np.zeros(len(values), bool)
        pending = np.flatnonzero(start < stop)
        while len(pending):
            left, right = start[pending], stop[pending]
            mid = (left + right) >> 1
            diff = self._low[mid] - low[pending]
            is_equal[pending[diff == 0]] = True
            start[pending] = left = np.where(diff < 0, mid + 1, left)
            stop[pending] = right = np.where(diff < 0, right, mid)
            pending = pending[left < right]
        return start, is_equal

    @cached_property
    def _ones(self) -> "_SetBits":
        return _SetBits(self._unary)

    @cached_property
    def _zeros(self) -> "_SetBits":
        return _SetBits(~self._unary)


class _SetBits:
    """Select index over a bit vector: finds the n-th set bit using prefix sums of per-byte popcounts."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._before = counts_to_offsets(np.bitwise_count(bits))
        self.count = int(self._before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = np.searchsorted(self._before, ranks, "right") - 1
        return (byte_idx << 3) + SET_BIT_POSITIONS[
            (self._bits[byte_idx].astype(np.int64) << 3)
            + ranks
            - self._before[byte_idx]
        ]
