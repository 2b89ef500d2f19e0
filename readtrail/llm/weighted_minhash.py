"""Weighted MinHash and Jaccard helpers using improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np

from readtrail.llm.hashing import deterministic_random_bits, mix64

# Features are processed in chunks so that temporary arrays fit in the CPU cache.
_FEATURES_PER_CHUNK = 256


def _hash_to_uniform(features: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash each (sample, feature) pair deterministically to five uniform values in (0, 1)."""
    seeds = (mix64(features + deterministic_random_bits(5)[:, None]) >> 32).astype(
        np.uint32
    )
    return ((multipliers * seeds[:, None, :] >> 8) | 1).astype(np.float32) * np.float32(
        2**-24
    )


def compute_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return a signature of ``num_samples`` hashes for 64-bit features with positive weights.

    Two weighted sets match on a sample with probability equal to their weighted Jaccard similarity.
    """
    multipliers = (
        (deterministic_random_bits(5 * num_samples) | 1)
        .astype(np.uint32)
        .reshape(5, num_samples, 1)
    )
    min_cost = np.full(num_samples, np.inf)
    signature = np.zeros(num_samples, np.uint64)
    sample_indices = np.arange(num_samples)
    for start in range(0, len(features), _FEATURES_PER_CHUNK):
        chunk = slice(start, start + _FEATURES_PER_CHUNK)
        u = _hash_to_uniform(features[chunk], multipliers)
        step = -np.log(u[0] * u[1])
        scale = -np.log(u[2] * u[3])
        phase = u[4]
        level = np.floor(np.log(weights[chunk], dtype=np.float32) / step + phase)
        cost = np.log(scale) - step * (level - phase + 1)
        best_indices = cost.argmin(axis=1)
        best_levels = (
            level[sample_indices, best_indices].astype(np.int64).view(np.uint64)
        )
        is_new_min = cost[sample_indices, best_indices] < min_cost
        signature[is_new_min] = mix64(
            features[chunk][best_indices] + mix64(best_levels)
        )[is_new_min]
        min_cost[is_new_min] = cost[sample_indices, best_indices][is_new_min]
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band. Equal keys indicate the same band with the same samples."""
    positional_hashes = mix64(signature + deterministic_random_bits(len(signature)))
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def common_weight(
    features: np.ndarray,
    weights: np.ndarray,
    others: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the weighted intersection of two sets: the sum of the minimum weight per feature.

    Both sets must be non-empty, with features sorted in ascending order.
    """
    indices = np.minimum(np.searchsorted(others, features), len(others) - 1)
    return np.minimum(weights, other_weights[indices]).sum(
        where=others[indices] == features, dtype=float
    )
