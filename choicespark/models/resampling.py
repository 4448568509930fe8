"""Poisson bootstrap weights, computed without materialising or shuffling the resamples."""

from __future__ import annotations

import math

import numpy as np

# Sentinel draw for the original sample, in which every chooser has weight 1.
ORIGINAL_SAMPLE_DRAWS = np.zeros(1, dtype=np.int64)

# Poisson(1) CDF of the number of times a chooser appears in a resample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def generate_resample_seeds(n_resamples: int, seed: int) -> np.ndarray:
    """Generate one seed per resample, which determines all of its weights."""
    return np.random.default_rng(seed).integers(1, 2**63, n_resamples)


def weights(chooser_hashes: np.ndarray, resample_seed: int) -> np.ndarray:
    """Return the number of times each chooser appears in a resample.

    Each weight depends only on the chooser and the seed, so it is deterministic across partitionings and task
    retries. The bit mixing is the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
    """
    if resample_seed == ORIGINAL_SAMPLE_DRAWS[0]:
        return np.ones(len(chooser_hashes))
    bits = (chooser_hashes ^ resample_seed).view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return np.searchsorted(
        _POISSON_CDF, ((bits ^ (bits >> 31)) >> 11) * 2.0**-53
    ).astype(float)
