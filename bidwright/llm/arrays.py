"""NumPy and Arrow helpers for executor-side processing.

Nested lists are stored flattened, with `offsets`: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for values in columns[1:]:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def iter_bounded_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of lists totalling at most `max_values` values, or a single oversized list."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets (the inverse of `byte_view`)."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_leading_bytes(windows: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Keep up to `n_bytes` leading bytes of each `sliding_uint64` value and zero the rest."""
    return windows & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    windows = sliding_uint64(data)
    seeds = lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
    hashes = splitmix64(seeds ^ mask_leading_bytes(windows[starts], lengths))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ mask_leading_bytes(windows[starts[pending] + offset], remaining)
        )
        pending = pending[remaining > 8]
    for span_idx in pending:
        hashes[span_idx] = xxhash.xxh3_64_intdigest(
            data[starts[span_idx] :][: lengths[span_idx]]
        )
    return hashes


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of non-negative integers as one binary value of LEB128 varints."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    starts = lengths_to_offsets(byte_lengths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return binary_array(data, starts[offsets])


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode LEB128 varints into values and offsets (the inverse of `encode_varints`)."""
    data, byte_offsets = byte_view(encoded)
    end_positions = np.flatnonzero(data <= 0x7F)
    values = data[end_positions].astype(np.int64)
    # Index -1 wraps to the final byte, which always ends a varint, so the backward scan also
    # terminates for the first value.
    pending = np.flatnonzero(data[end_positions - 1] > 0x7F)
    lookback = 1
    while len(pending):
        positions = end_positions[pending] - lookback
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        pending = pending[data[positions - 1] > 0x7F]
        lookback = lookback + 1
    return values, np.searchsorted(end_positions, byte_offsets)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column_name: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the column holds at most `max_bytes` bytes, or one oversized value."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_bounded_slices(byte_view(batch[column_name])[1], max_bytes)
        )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group batches by an integer key. The input must be sorted by that key."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch[key].to_numpy()))
    )
    return groupby(chunks, lambda chunk: chunk[key][0].as_py())


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so no key spans batches. Group size must be bounded."""
    buffered = None
    for batch in filter(len, batches):
        if buffered is not None:
            last_group_start = find_run_offsets(buffered[key].to_numpy())[-2]
            if last_group_start:
                yield buffered[:last_group_start]
            batch = pa.concat_batches([buffered[last_group_start:], batch])
        buffered = batch
    if buffered is not None:
        yield buffered


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach `min_rows` rows, to amortise per-batch overhead."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)
