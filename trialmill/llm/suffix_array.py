"""Suffix array construction by prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with its predecessor."""
    size = len(symbols)
    # ranks[k] orders the suffixes by their first 2 ** k symbols. Rank 0 is the empty suffix at the end.
    ranks = [_dense_rank(symbols)]
    while ranks[-1].max() < size:
        second_half_ranks = ranks[-1].take(
            np.arange(size) + (1 << len(ranks) - 1), mode="clip"
        )
        ranks.append(
            _dense_rank(
                ranks[-1][:-1].astype(np.int64) * (size + 1) + second_half_ranks
            )
        )
    suffix_array = np.argsort(ranks.pop()[:-1])
    lcp = np.zeros(size, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[1:] += (
            rank[suffix_array[:-1] + lcp[1:]] == rank[suffix_array[1:] + lcp[1:]]
        ) * (1 << level)
    return suffix_array, lcp


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.append(np.unique(values, return_inverse=True)[1] + 1, 0).astype(np.int32)
