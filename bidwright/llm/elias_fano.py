"""Compressed integer sequences that support vectorized lookups without decompression.

Each sequence is stored as a few arrays of 64-bit words, which may be views of a memory-mapped file.
`encode` yields the arrays, and the constructor consumes them from an iterator in the same order.
"""

from collections.abc import Iterator

import numpy as np

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE_TABLE = (
    np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable").astype(np.uint8).ravel()
)


class PackedIntegers:
    """Integers bit-packed to the minimum width their range requires, up to 56 bits."""

    def __init__(self, arrays: Iterator[np.ndarray]):
        self._least, self._width = next(arrays).view(np.int64).tolist()
        packed_bytes = next(arrays).view(np.uint8)
        self._from_byte = np.ndarray(
            len(packed_bytes) - 7, "<i8", packed_bytes, strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the serialized arrays for a sequence of 64-bit integers."""
        min_value = int(values.min()) if len(values) else 0
        bit_width = (int(values.max(initial=min_value)) - min_value).bit_length()
        yield np.array([min_value, bit_width], np.int64).view(np.uint64)
        value_bytes = (
            (values - min_value).astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
        )
        yield _words(
            np.unpackbits(
                value_bytes[:, : -(-bit_width // 8)], 1, bit_width, "little"
            ).ravel()
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_pos = positions * self._width
        return (
            self._from_byte[bit_pos >> 3] >> (bit_pos & 7) & (1 << self._width) - 1
        ) + self._least


class EliasFano:
    """A non-decreasing sequence encoded in about `2 + log2(max_value / length)` bits per value.

    The low bits of each value are bit-packed. Values with the same high bits form a bucket, which
    is unary-coded as a 0 bit followed by a 1 bit per value.
    """

    def __init__(self, arrays: Iterator[np.ndarray]):
        self._low_width, self._n_buckets = next(arrays).tolist()
        self._low = PackedIntegers(arrays)
        self._high = next(arrays)
        self._ones_before = next(arrays).view(np.int64)
        self._zeros_before = 64 * np.arange(len(self._high)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the serialized arrays for a sorted sequence of non-negative 64-bit integers."""
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        n_buckets = (max_value >> low_width) + 1
        yield np.array([low_width, n_buckets], np.uint64)
        yield from PackedIntegers.encode(values & (1 << low_width) - 1)
        high_bits = np.zeros(len(values) + n_buckets, bool)
        high_bits[(values >> low_width) + np.arange(1, len(values) + 1)] = True
        yield (high_words := _words(high_bits))
        popcounts = np.bitwise_count(high_words)
        yield popcounts.cumsum(dtype=np.uint64) - popcounts

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        word_idx = self._ones_before.searchsorted(positions, "right") - 1
        bit_pos = 64 * word_idx + _select_set_bit(
            self._high[word_idx], positions - self._ones_before[word_idx]
        )
        return (bit_pos - positions - 1) << self._low_width | self._low[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._low_width, self._n_buckets)
        low_bits = targets & (1 << self._low_width) - 1
        left = self._bucket_start(bucket)
        bucket_end = self._bucket_start(bucket + 1)
        right = bucket_end.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._low[mid] < low_bits[active]
            left[active[is_below]] = mid[is_below] + 1
            right[active[~is_below]] = mid[~is_below]
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low[left] == low_bits)

    def _bucket_start(self, bucket: np.ndarray) -> np.ndarray:
        word_idx = self._zeros_before.searchsorted(bucket, "right") - 1
        return (
            64 * word_idx
            + _select_set_bit(
                ~self._high[word_idx], bucket - self._zeros_before[word_idx]
            )
            - bucket
        )


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with at least one all-zero word."""
    packed_bytes = np.packbits(bits, bitorder="little")
    return np.pad(packed_bytes, (0, 8 + -len(packed_bytes) % 8)).view("<u8")


def _select_set_bit(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based `rank` in each word.

    Uses binary search to locate the byte, then a lookup table within that byte.
    """
    rank = rank.astype(np.uint8)
    bit_pos = np.zeros(len(words), np.uint8)
    for half_width in (32, 16, 8):
        lower_popcount = np.bitwise_count(words >> bit_pos & (1 << half_width) - 1)
        in_upper_half = (rank >= lower_popcount).view(np.uint8)
        rank -= lower_popcount * in_upper_half
        bit_pos += half_width * in_upper_half
    return (
        bit_pos
        + _SELECT_IN_BYTE_TABLE[((words >> bit_pos & 0xFF) << 3 | rank).view(np.int64)]
    )
