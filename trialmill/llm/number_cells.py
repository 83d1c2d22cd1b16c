"""Encode integer columns as compressed binary cells, since Spark's shuffle compresses repeats but not small values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from trialmill.llm.arrays import downcast_integers, lengths_to_offsets

# Short matches are coincidental and cost more to encode than the bytes they replace.
_ZSTD_PARAMETERS = zstandard.ZstdCompressionParameters.from_level(
    1, min_match=7, hash_log=8, window_log=17
)
_MIN_ROWS_FOR_PLANE_FLUSH = 512


def encode_cells(
    columns: Sequence[np.ndarray], offsets: Sequence[int], by_first: bool = False
) -> pa.Array:
    """Compress each row range of signed integers into one cell, using zigzag encoding and byte planes.

    ``by_first`` improves compression when the first column holds small values that correlate with the other columns.
    """
    order = _argsort_within_cells(columns[0], offsets) if by_first else slice(None)
    plane_ids, planes = [], []
    for column_index, column in enumerate(columns):
        column = downcast_integers(column)[order if column_index else slice(None)]
        zigzag = (column << 1 ^ column >> 8 * column.itemsize - 1).view(
            f"<u{column.itemsize}"
        )
        for byte_index in range((int(zigzag.max(initial=1)).bit_length() + 7) // 8):
            plane_ids.append(8 * column_index + byte_index)
            planes.append(zigzag.view(np.uint8)[byte_index :: column.itemsize])
    compressor, planes = zstandard.ZstdCompressor(
        compression_params=_ZSTD_PARAMETERS
    ), np.stack(planes)
    header = bytes([len(plane_ids), *plane_ids])
    return pa.array(
        [header + _compress(compressor, planes[:, a:b]) for a, b in pairwise(offsets)],
        pa.binary(),
    )


def decode_cells(
    cells: pa.Array, by_first: bool = False
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode one or more cells from any ``encode_cells`` calls into columns (narrowest signed type) and offsets."""
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for cell in cells.to_pylist():
        planes = np.frombuffer(decompressor.decompress(cell[1 + cell[0] :]), np.uint8)
        parts.append(
            (
                np.frombuffer(cell[1 : 1 + cell[0]], np.uint8),
                planes.reshape(cell[0], -1),
            )
        )
    offsets = lengths_to_offsets([planes.shape[1] for _, planes in parts])
    all_plane_ids = np.unique(np.concatenate([plane_ids for plane_ids, _ in parts]))
    all_planes = np.zeros((len(all_plane_ids), offsets[-1]), np.uint8)
    for (plane_ids, planes), (start, end) in zip(parts, pairwise(offsets)):
        all_planes[all_plane_ids.searchsorted(plane_ids), start:end] = planes
    columns, order = [], slice(None)
    for planes in np.split(all_planes, np.flatnonzero(all_plane_ids % 8 == 0)[1:]):
        width = 1 << (len(planes) - 1).bit_length()
        zigzag = np.zeros(offsets[-1], f"<u{width}")
        column = np.empty(offsets[-1], f"<i{width}")
        for byte_index, plane in enumerate(planes):
            zigzag.view(np.uint8)[byte_index::width] = plane
        column[order] = (zigzag >> 1 ^ -(zigzag & 1)).view(f"<i{width}")
        if by_first and not columns:
            order = _argsort_within_cells(column, offsets)
        columns.append(column)
    return columns, offsets


def _argsort_within_cells(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    cell_ids = np.arange(len(offsets) - 1, dtype=np.min_scalar_type(8 * len(offsets)))
    return np.argsort(
        np.repeat(8 * cell_ids, np.diff(offsets)) + values.clip(0, 7).astype(np.uint8),
        kind="stable",
    )


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    if planes.shape[1] < _MIN_ROWS_FOR_PLANE_FLUSH:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    compressed = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*compressed, stream.flush()])
