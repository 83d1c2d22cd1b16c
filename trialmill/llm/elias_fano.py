"""Elias-Fano encoding of sorted integers, with random access by index.

For n values up to u, the low log2(u / n) bits of each value are stored verbatim. Value i sets bit i + (its
high bits) in a second bit vector of at most 3n bits. The select operation, which finds the i-th set bit, uses one
32-bit cumulative popcount per 512 bits of that vector. In total, each value takes about 2 + log2(u / n) bits.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_HEADER = struct.Struct("<IIB")
_BLOCK_BYTES = 64
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_ONES_IN_BYTE = _BITS.sum(axis=1, dtype=np.uint16)
_NTH_ONE_IN_BYTE = np.argsort(1 - _BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """An encoded ascending sequence of fewer than 2**32 unsigned 64-bit values. Duplicates are allowed."""

    size: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode ``values``, raising ``ValueError`` if they are not sorted in ascending order."""
        values = np.asarray(values, "<u8")
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must ascend")
        size = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        low = np.unpackbits(
            values.view(np.uint8).reshape(size, 8), axis=1, bitorder="little"
        )[:, :low_width]
        high = np.zeros(
            (
                (size + (max_value >> low_width)) // (8 * _BLOCK_BYTES) + 1,
                8 * _BLOCK_BYTES,
            ),
            bool,
        )
        high.ravel()[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(size)
        ] = True
        popcounts = high.sum(axis=1)
        return cls(
            size,
            low_width,
            np.packbits(low, bitorder="little"),
            np.packbits(high, axis=1, bitorder="little"),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices. Each lookup reads only one block of the high bits."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.size)):
            raise IndexError(f"there are {self.size} values")
        block_idx = (
            np.searchsorted(self.ones_before, indices.astype(np.uint32), side="right")
            - 1
        )
        rank_in_block = indices - self.ones_before[block_idx]
        popcount_cumsum = np.cumsum(
            _ONES_IN_BYTE[self.high[block_idx]], axis=1, dtype=np.int16
        )
        byte_idx = (popcount_cumsum <= rank_in_block[:, None]).sum(axis=1)
        byte = self.high[block_idx, byte_idx]
        rank_in_byte = (
            rank_in_block
            - popcount_cumsum[np.arange(len(indices)), byte_idx]
            + _ONES_IN_BYTE[byte]
        )
        position = (block_idx * _BLOCK_BYTES + byte_idx) * 8 + _NTH_ONE_IN_BYTE[
            byte, rank_in_byte
        ]
        bit_idx = indices[:, None] * self.low_width + np.arange(self.low_width)
        low = _BITS[self.low[bit_idx >> 3], bit_idx & 7].astype(np.uint64) << np.arange(
            self.low_width, dtype=np.uint64
        )
        return (position - indices).astype(np.uint64) << np.uint64(
            self.low_width
        ) | low.sum(axis=1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        """Serialize a header (size, block count, low width), then the low bits, high bits and cumulative popcounts."""
        header = _HEADER.pack(self.size, len(self.high), self.low_width)
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize a sequence written by ``to_bytes``."""
        size, n_blocks, low_width = _HEADER.unpack(stream.read(_HEADER.size))
        low = np.frombuffer(stream.read((size * low_width + 7) // 8), np.uint8)
        high = np.frombuffer(stream.read(n_blocks * _BLOCK_BYTES), np.uint8).reshape(
            n_blocks, _BLOCK_BYTES
        )
        return cls(
            size,
            low_width,
            low,
            high,
            np.frombuffer(stream.read(n_blocks * 4), "<u4", n_blocks),
        )
