"""Improved consistent weighted sampling (Ioffe, 2010), a MinHash variant for weighted sets.

Two sets produce the same sample with probability equal to their weighted Jaccard similarity: the sum of the
per-feature minimum weights divided by the sum of the per-feature maximum weights.
"""

from __future__ import annotations

import numpy as np

from trialmill.llm.arrays import hash_columns, mix64

_UNIFORMS_PER_SAMPLE = 5
_FEATURES_PER_BATCH = 512
_UNIT_INTERVAL_SCALE = np.float32((1 - 2.0**-22) / 2**32)


class ICWSSampler:
    """Draws ``n_samples`` samples per set. Random values come from feature hashes, so no lookup tables are needed."""

    def __init__(self, n_samples: int) -> None:
        seeds = mix64(
            np.arange(_UNIFORMS_PER_SAMPLE * (n_samples + 1), dtype=np.uint64)
        ).reshape(_UNIFORMS_PER_SAMPLE, -1, 1)
        self._salts = seeds[:, :1]
        self._multipliers = _to_odd_uint32(seeds[:, 1:])

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample. ``features`` must be non-empty and ``weights`` must be positive."""
        batches = [
            slice(start, start + _FEATURES_PER_BATCH)
            for start in range(0, len(features), _FEATURES_PER_BATCH)
        ]
        min_log_a, samples = map(
            np.array,
            zip(*[self._lowest(features[batch], weights[batch]) for batch in batches]),
        )
        return samples[min_log_a.argmin(axis=0), np.arange(samples.shape[1])]

    def _lowest(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum log(a) and the hash of the corresponding (feature, t) pair for each sample.

        Notation follows the paper: r and c are Gamma(2, 1), and beta is uniform.
        """
        uniform = (
            _to_odd_uint32(mix64(features ^ self._salts)) * self._multipliers
        ).astype(np.float32)
        uniform *= _UNIT_INTERVAL_SCALE
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(weights, dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = np.arange(len(log_a)), log_a.argmin(axis=1)
        return log_a[min_indices], hash_columns(
            [features[min_indices[1]], t[min_indices].astype(np.int64).view(np.uint64)]
        )


def _to_odd_uint32(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) | np.uint32(1)
