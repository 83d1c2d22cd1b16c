"""Locality-sensitive hashing for edit distance, using the embedding of Chakraborty, Goldenberg and Koucky (2016).

At each step, a random walk emits the symbol at its pointer, and a random bit derived from the step and the symbol
decides whether the pointer advances. Walks over two similar strings diverge at an edit and soon resynchronize, so a
small edit distance maps to a small Hamming distance. Sampling a few positions of the embedding gives a hash key.

Symbols are 64-bit hashes. Strings are padded with zeros, on which the pointer never advances.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np

from trialmill.llm.arrays import hash_columns, mix64

_KEYS_PER_WALK, _POSITIONS_PER_KEY = 6, 4
_TRIALS = 1000
_WALKS_AT_ONCE = 2
_MAX_WALKS = 4096
_CELLS_PER_BATCH = 1 << 19
_ROWS_PER_STRIP = 1 << 14


@dataclass(frozen=True)
class CGKHasher:
    """Hash functions for strings of ``width`` symbols: ``coins[step, walk]`` and ``positions[sample, key, walk]``."""

    width: int
    coins: np.ndarray
    positions: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> CGKHasher:
        """Sample a hasher with ``n_walks`` random walks of ``2 * width`` steps.

        A walk averages two steps per symbol, so further steps would mostly emit padding.
        """
        coins = rng.integers(0, 1 << 64, (2 * width, n_walks), np.uint64) | np.uint64(1)
        return cls(
            width,
            coins,
            rng.integers(0, 2 * width, (_POSITIONS_PER_KEY, _KEYS_PER_WALK, n_walks)),
        )

    def embed(self, strings: np.ndarray) -> np.ndarray:
        """Embed each row of ``strings``, returning symbols indexed by ``[step, walk, string]``."""
        symbols = np.pad(strings, ((0, 0), (0, 1))).ravel()
        pointers = np.tile(
            np.arange(len(strings)) * (self.width + 1), (self.coins.shape[1], 1)
        )
        embeddings = np.empty((*self.coins.shape, len(strings)), np.uint64)
        for step_symbols, coins in zip(embeddings, self.coins):
            symbols.take(pointers, out=step_symbols, mode="clip")
            pointers += (step_symbols * coins[:, None]).view(np.int64) < 0
        return embeddings

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per string. Columns are salted so that keys only match within a column."""
        embeddings = self.embed(strings)
        walk_indices = np.arange(self.coins.shape[1])
        keys = hash_columns(
            embeddings[steps, walk_indices] for steps in self.positions
        ).reshape(-1, len(strings))
        return keys.T ^ mix64(np.arange(len(keys), dtype=np.uint64))

    def chunks(self, n_strings: int) -> Iterator[slice]:
        """Return slices that split the strings into chunks whose embeddings fit in memory."""
        chunk_size = max(_CELLS_PER_BATCH // self.coins.size, 1)
        return (
            slice(start, start + chunk_size)
            for start in range(0, n_strings, chunk_size)
        )


@cache
def calibrate(width: int, length: int, edits: int, recall: float) -> CGKHasher:
    """Build a hasher over the first ``width`` symbols with enough walks to reach ``recall`` at ``edits`` random edits.

    The known bounds on the embedding's distortion are far too loose to size an index. Instead, walks are added until
    the target fraction of seeded trial strings of ``length`` symbols share a key with their edited versions.
    """
    rng = np.random.default_rng([width, length, edits])
    strings = rng.integers(1, 1 << 64, (_TRIALS, length + edits), np.uint64)
    edited = np.array(
        [
            _apply_random_edits(string.tolist(), length, edits, rng)[:width]
            for string in strings
        ],
        np.uint64,
    )
    strings, hashers = strings[:, :width], []
    while len(strings) > (1 - recall) * _TRIALS or not hashers:
        if len(hashers) * _WALKS_AT_ONCE >= _MAX_WALKS:
            raise ValueError(
                f"a recall of {recall} is out of reach at {edits} edits in {length} words"
            )
        hashers.append(CGKHasher.draw(width, _WALKS_AT_ONCE, rng))
        missed = (hashers[-1].keys(strings) != hashers[-1].keys(edited)).all(axis=1)
        strings, edited = strings[missed], edited[missed]
    return CGKHasher(
        width,
        np.hstack([h.coins for h in hashers]),
        np.dstack([h.positions for h in hashers]),
    )


def find_closest_match(
    pattern: Sequence[int], text: Sequence[int], strip_rows: int = _ROWS_PER_STRIP
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first such match's end.

    The distance matrix is computed in strips of ``strip_rows`` pattern symbols to bound memory use.
    """
    deltas = [0] * len(text)
    for start in range(0, len(pattern), strip_rows):
        deltas = list(
            _myers_horizontal_deltas(pattern[start : start + strip_rows], text, deltas)
        )
    return min(
        (distance, end)
        for end, distance in enumerate(accumulate(deltas, initial=len(pattern)))
    )


def _myers_horizontal_deltas(
    strip: Sequence[int], text: Sequence[int], prev_deltas: Sequence[int]
) -> Iterator[int]:
    """Yield the horizontal distance deltas along a strip's last row, given those of the previous strip.

    Uses the bit-parallel recurrence of Myers (1999), in which bit vectors encode the positive and negative
    vertical deltas in each column of the distance matrix.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(strip):
        match_masks[symbol] |= 1 << position
    last_row_mask = 1 << len(strip) - 1
    all_rows_mask = (1 << len(strip)) - 1
    v_pos, v_neg = all_rows_mask, 0
    for symbol, delta in zip(text, prev_deltas):
        matches = match_masks.get(symbol, 0) | (delta < 0)
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        yield bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        h_pos = h_pos << 1 | (delta > 0)
        h_neg = h_neg << 1 | (delta < 0)
        v_pos = (h_neg | ~(diag_zero | h_pos)) & all_rows_mask
        v_neg = h_pos & diag_zero & all_rows_mask


def _apply_random_edits(
    symbols: list[int], length: int, edits: int, rng: np.random.Generator
) -> list[int]:
    for position in sorted(rng.choice(length, edits, replace=False), reverse=True):
        new_symbol = int(rng.integers(1, 1 << 63))
        symbols[position : position + 1] = (
            [],
            [new_symbol],
            [symbols[position], new_symbol],
        )[rng.integers(3)]
    return symbols
