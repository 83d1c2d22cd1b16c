"""Tests for integer column compression and hash sorting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from trialmill.llm.arrays import sort_hashes
from trialmill.llm.number_cells import decode_cells, encode_cells


@pytest.mark.parametrize("by_first", [False, True])
def test_cells_round_trip_with_mixed_bit_widths_and_lengths(by_first):
    rng, tables = np.random.default_rng(1), []
    for bits in 0, 2, 7, 8, 15, 23, 31, 40, 63:
        tables.append(rng.integers(-(1 << bits), 1 << bits, (3, 700)))
        tables[-1][:, :2] = -(1 << bits), (1 << bits) - 1
    cells = pa.concat_arrays(
        [encode_cells(table, [0, 0, 9, 700], by_first) for table in tables]
    )
    columns, offsets = decode_cells(cells, by_first)
    assert np.array_equal(columns, np.hstack(tables))
    assert np.diff(offsets).tolist() == [0, 9, 691] * len(tables)


@pytest.mark.parametrize(
    ("size", "bits"), [(0, 64), (1, 64), (5000, 2), (5000, 14), (5000, 64)]
)
def test_hash_sort_is_stable_even_when_only_low_bits_differ(size, bits):
    hashes = np.tile(
        np.random.default_rng(2).integers(0, 1 << bits, size, np.uint64), 2
    )
    distinct, order, run_offsets = sort_hashes(hashes)
    assert np.array_equal(order, np.argsort(hashes, kind="stable"))
    assert all(
        map(
            np.array_equal,
            (distinct, np.diff(run_offsets)),
            np.unique(hashes, return_counts=True),
        )
    )
