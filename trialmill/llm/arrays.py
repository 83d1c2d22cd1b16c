"""NumPy helpers for ragged arrays, stored as flat values plus offsets marking the row boundaries."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one 64-bit hash per row. Column order matters."""
    columns = iter(columns)
    combined = next(columns).copy()
    for column in columns:
        combined *= _GOLDEN
        combined += column
    return mix64(combined)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    return hash_columns(padded[shift : shift + len(hashes)] for shift in range(width))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row with a 64-bit accumulator. Empty rows sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def pad_rows(
    values: np.ndarray, offsets: np.ndarray, before: int, after: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each row with ``before`` leading and ``after`` trailing zeros, and return the new values and offsets."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + before + after)
    padded = np.zeros(padded_offsets[-1], values.dtype)
    padded[concat_ranges(padded_offsets[:-1] + before, lengths)] = values
    return padded, padded_offsets


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, the stable sort indices, and the offsets of each hash's run in those indices.

    Packing each hash's high bits, lowest two bits and index into a single sort key is several times faster than
    ``argsort``, and the result rarely needs a second sort to correct it.
    """
    index_bits = len(hashes).bit_length()
    order = hashes >> np.uint64(index_bits)
    order &= ~np.uint64(3)
    order |= hashes.astype(np.uint8) & 3
    order <<= np.uint64(index_bits)
    order |= np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    order.sort()
    order &= np.uint64((1 << index_bits) - 1)
    order = order.view(np.int64)
    hashes = hashes[order]
    if np.any(hashes[1:] < hashes[:-1]):
        correction = np.argsort(hashes, kind="stable")
        order = order[correction]
        hashes = hashes[correction]
    runs = run_offsets(hashes)
    return hashes[runs[:-1]], order, runs


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest signed dtype that holds them all."""
    dtype = np.min_scalar_type(
        min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
    )
    return values.astype(dtype, copy=False)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, so Spark can move it without per-element processing."""
    values = np.ascontiguousarray(values)
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * item_bytes, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values.ravel())],
    )


def unpack(
    array: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string array without copying the values."""
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    array = array.cast(pa.binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(array) + 1, array.offset * 4
    ).astype(np.int64)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize
