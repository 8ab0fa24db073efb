"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from shoalmark.llm.batches import mix_hash64

TABLE_BITS = 12
FEATURE_BATCH_SIZE = 512


class WeightedSampler:
    """Draws ``n_samples`` consistent weighted samples from sets of hashed features.

    Each feature needs its own variates r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1) for every sample.
    These come from three seeded lookup tables, each indexed by a different bit range of the feature hash.
    """

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << TABLE_BITS, n_samples)
        self.r = rng.gamma(2, size=shape).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self.beta = rng.random(shape, np.float32)
        self.columns = np.arange(n_samples)

    def signature(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted MinHash signature. Each value encodes a sampled feature and its quantised log weight."""
        min_log_a = np.full(len(self.columns), np.inf, np.float32)
        signature = np.zeros(len(self.columns), np.uint64)
        for offset in range(0, len(features), FEATURE_BATCH_SIZE):
            batch = slice(offset, offset + FEATURE_BATCH_SIZE)
            log_a, weight_bins = self._draw(features[batch], weights[batch])
            min_indices = log_a.argmin(axis=0)
            batch_min = log_a[min_indices, self.columns]
            batch_signature = features[batch][min_indices] + weight_bins[
                min_indices, self.columns
            ].astype(np.int64).view(np.uint64)
            signature = np.where(batch_min < min_log_a, batch_signature, signature)
            min_log_a = np.minimum(batch_min, min_log_a)
        return signature

    def _draw(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        r, log_c, beta = (
            table.take(
                (features.view(np.int64) >> table_index * TABLE_BITS)
                & (len(table) - 1),
                axis=0,
            )
            for table_index, table in enumerate((self.r, self.log_c, self.beta))
        )
        weight_bins = np.floor(np.log(weights)[:, None] / r + beta)
        return log_c - r * (weight_bins - beta + 1), weight_bins


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, together with its band index, to a signed 64-bit integer."""
    band_hashes = np.broadcast_to(
        np.arange(n_bands, dtype=np.uint64), (len(signatures), n_bands)
    )
    for samples in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        band_hashes = mix_hash64(mix_hash64(band_hashes) + samples)
    return band_hashes.view(np.int64)
