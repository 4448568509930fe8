"""Separation checks that test candidate directions to prove a logit has no unique finite optimum.

A *feature difference* is a rejected alternative's features minus those of the chosen one. Whether an optimum exists
depends on the directions of these vectors and not on their magnitudes, so each is first scaled down to a typical size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np

from choicespark.models.newton import SeparationCheck

# Larger differences are scaled down to this so their squares stay finite. No coefficient changes by more than 1e-27.
MAX_FEATURE_DIFFERENCE = 1e30


def feature_differences(values: np.ndarray, chosen_values: np.ndarray) -> np.ndarray:
    """Compute ``values - chosen_values`` without overflow, with one row per feature."""
    half_diffs = values / 2 - chosen_values / 2
    return half_diffs * (
        MAX_FEATURE_DIFFERENCE
        / np.abs(half_diffs).max(axis=0, initial=MAX_FEATURE_DIFFERENCE / 2)
    )


def log_sizes(diffs: np.ndarray) -> np.ndarray:
    """Return the sum of log magnitudes and the count of the nonzero differences for each feature."""
    return np.stack(
        [
            np.log(np.abs(np.where(diffs == 0, 1, diffs))).sum(axis=1),
            np.count_nonzero(diffs, axis=1),
        ]
    )


def rescale_differences(diffs: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Scale down each difference vector so that no feature exceeds its typical magnitude in ``scales``."""
    return diffs / np.abs(diffs / scales[:, None]).max(axis=0, initial=1)


def largest_gains(
    directions: np.ndarray, scales: np.ndarray, diffs: np.ndarray
) -> np.ndarray:
    """Return the maximum utility gain of any rejected alternative along each direction."""
    return (directions @ rescale_differences(diffs, scales)).max(axis=1, initial=0)


def build_separation_check(
    compute_log_sizes: Callable[[], np.ndarray],
    compute_max_gains: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> SeparationCheck:
    """Combine a model's ``log_sizes`` and ``largest_gains`` passes. Neither runs unless separation is suspected."""

    @cache
    def get_feature_scales() -> np.ndarray:
        log_sums, counts = compute_log_sizes()
        return np.exp(log_sums / np.maximum(counts, 1))

    def check_directions(directions: np.ndarray) -> np.ndarray:
        scales = get_feature_scales()
        norms = np.abs(
            directions.reshape(len(directions), -1, len(scales)) * scales
        ).max(axis=(1, 2))
        return compute_max_gains(directions / norms[:, None], scales)

    return check_directions
