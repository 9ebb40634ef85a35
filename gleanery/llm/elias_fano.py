"""Elias-Fano encoding of sorted non-negative integers, with successor search.

Each value takes about 2 + log2(max_value / count) bits. Its low bits are stored verbatim. Its high
bits are encoded by setting one bit in a bit vector, at their value plus the element's index. See
Vigna, "Quasi-succinct indices", WSDM 2013.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER_BYTES = 24


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers as bytes."""
    count = len(values)
    max_value = int(values.max(initial=0))
    low_width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    low_bits = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
    high_bits = np.zeros((max_value >> low_width) + count + 1, bool)
    high_bits[(values >> low_width) + np.arange(count)] = True
    header = np.array([count, max_value, low_width], "<i8").tobytes()
    return (
        header
        + _pack_word_aligned(high_bits)
        + _pack_word_aligned(low_bits.ravel())
        + bytes(8)
    )


class EliasFano:
    """A view over the bytes produced by `encode`. All lookups are vectorized.

    The high-bit vector is indexed lazily on first use; low bits are read on demand.
    """

    def __init__(self, data: bytes | memoryview):
        self.count, self._largest, self._width = np.frombuffer(data, "<i8", 3).tolist()
        n_words = ((self._largest >> self._width) + self.count) // 64 + 1
        self._high = np.frombuffer(data, "<u8", n_words, _HEADER_BYTES)
        # Overlapping 8-byte windows at every byte offset, so one read fetches a value's low bits.
        low_offset = _HEADER_BYTES + self._high.nbytes
        self._low_words = np.ndarray(
            len(data) - low_offset - 7, "<i8", data, low_offset, strides=(1,)
        )

    def unpack(self) -> np.ndarray:
        """Decode all values."""
        return self.at(np.arange(self.count))

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        return (self._ones[indexes] - indexes) << self._width | self._low(indexes)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        The index is `count` if there is no such value.
        """
        in_range = targets <= self._largest
        high = np.minimum(targets, self._largest) >> self._width
        low = np.where(in_range, targets & ((1 << self._width) - 1), 1 << self._width)
        starts = self._bucket_starts[high]
        ends = self._bucket_starts[high + 1]
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < ends)
        while len(active):
            start = starts[active]
            end = ends[active]
            target_low = low[active]
            mid = (start + end) >> 1
            mid_low = self._low(mid)
            is_equal[active[mid_low == target_low]] = True
            start = starts[active] = np.where(mid_low < target_low, mid + 1, start)
            end = ends[active] = np.where(mid_low < target_low, end, mid)
            active = active[start < end]
        return starts, is_equal

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._width
        return self._low_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return _set_bit_positions(self._high)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """Start index of each bucket; values with equal high bits lie between consecutive zeros."""
        zero_positions = _set_bit_positions(~self._high)
        return np.append(0, zero_positions - np.arange(len(zero_positions)))


def _set_bit_positions(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    )


def _pack_word_aligned(bits: np.ndarray) -> bytes:
    data = np.packbits(bits, bitorder="little").tobytes()
    return data + bytes(-len(data) % 8)
