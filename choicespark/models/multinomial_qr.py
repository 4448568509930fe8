"""QR-based multinomial logit solver for multiple covariates, which may be badly scaled or nearly collinear.

Each block of profiles reduces its weighted design matrix to an R factor, and the factors are merged by tree
reduction; see ``curvature``. Loss and gradient are summed from per-profile residuals, because with an extreme
outlier the difference between expected and observed totals would be lost to rounding error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from choicespark.models.blocks import DistributedBlocks, LocalBlock, build_count_blocks
from choicespark.models.curvature import Curvature, triangle
from choicespark.models.newton import Evaluation, Solution, minimize
from choicespark.models.separation import (
    log_sizes,
    build_separation_check,
    rescale_differences,
)

# The weighted design matrix is factorised in chunks of about this many elements.
_NUMBERS_PER_SLICE = 1 << 21


def build_profile_blocks(
    counts_df: DataFrame,
    covariates: Sequence[str],
    alts: Sequence[str],
    centre: np.ndarray,
) -> DistributedBlocks | LocalBlock:
    """Build blocks holding each profile's design row (1 and the centred covariates) and chooser counts for ``alts``."""
    labels = list(alts)

    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        alt_counts = table["cells"].combine_chunks()
        alt, n = alt_counts.flatten().flatten()
        choosers = np.zeros((len(table), len(labels)))
        choosers[
            pc.list_parent_indices(alt_counts).to_numpy(),
            pc.index_in(alt, pa.array(labels)).to_numpy(),
        ] = n
        values = np.column_stack([table[name].to_numpy() for name in covariates])
        return np.column_stack([np.ones(len(table)), values - centre]), choosers

    profiles_df = counts_df.groupBy(*covariates).agg(
        collect_list(struct("alt", "n")).alias("cells")
    )
    return build_count_blocks(
        profiles_df, to_arrays, width=len(labels) * (1 + len(covariates))
    )


def solve_by_qr(
    blocks: DistributedBlocks | LocalBlock, initial: np.ndarray
) -> Solution:
    """Maximise the likelihood. ``initial`` has one row per alternative except the last, whose coefficients are 0."""
    # Row scaling does not affect collinearity, so normalise the rows to stop large ones dominating the rank check.
    (scaled_r,) = blocks.total(
        lambda design, _: [triangle(design / np.abs(design).max(axis=1)[:, None])],
        [triangle],
    )
    if not Curvature(scaled_r).regular:
        return Solution()

    def evaluate(point: np.ndarray) -> Evaluation:
        loss, gradient, r_factor = blocks.total(
            partial(_terms, point.reshape(initial.shape)), [np.add, np.add, triangle]
        )
        return Evaluation(loss, gradient.ravel(), Curvature(r_factor))

    def compute_max_gains(directions: np.ndarray, scales: np.ndarray) -> np.ndarray:
        return blocks.total(
            partial(_largest_gains, directions.reshape(-1, *initial.shape), scales),
            [np.maximum],
        )[0]

    compute_log_sizes = partial(blocks.total, lambda design, _: log_sizes(design.T))
    return minimize(
        evaluate,
        initial.ravel(),
        build_separation_check(compute_log_sizes, compute_max_gains),
    )


def _utilities(free: np.ndarray, design: np.ndarray) -> np.ndarray:
    """Return each profile's utilities, shifted so that the maximum is zero."""
    utility = np.pad(design @ free.T, [(0, 0), (0, 1)])
    return utility - utility.max(axis=1, keepdims=True)


def _terms(
    free: np.ndarray, design: np.ndarray, choosers: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a block's loss, its gradient and the triangular factor of its Hessian."""
    utility = _utilities(free, design)
    n = choosers.sum(axis=1)
    max_idx = np.arange(len(n)), utility.argmax(axis=1)
    # Derive the most likely alternative's terms from the others to avoid catastrophic cancellation.
    exp_utility = np.exp(utility)
    exp_utility[max_idx] = 0
    non_max_sum = exp_utility.sum(axis=1)
    p = np.exp(utility) / (1 + non_max_sum[:, None])
    residuals = n[:, None] * p - choosers
    residuals[max_idx] = 0
    residuals[max_idx] = -residuals.sum(axis=1)

    r_factor = np.zeros((0, free.size))
    chunk_size = max(design.shape[1], _NUMBERS_PER_SLICE // (len(free) * free.size))
    for rows in (
        slice(start, start + chunk_size) for start in range(0, len(n), chunk_size)
    ):
        weighted_design = np.einsum(
            "ijk,i,il->ijkl", _covariance_roots(p[rows]), np.sqrt(n[rows]), design[rows]
        )
        r_factor = triangle(r_factor, weighted_design.reshape(-1, free.size))
    return (
        n @ np.log1p(non_max_sum) - np.vdot(choosers, utility),
        residuals[:, :-1].T @ design,
        r_factor,
    )


def _covariance_roots(p: np.ndarray) -> np.ndarray:
    """Return each profile's Cholesky factor of diag(p) - outer(p, p), excluding the last alternative.

    Row j contrasts alternative j with all later ones, which avoids cancellation (Tanabe and Sagae, 1992).
    """
    p_alt = p[:, :-1]
    p_tail = np.maximum(np.cumsum(p[:, :0:-1], axis=1)[:, ::-1], np.finfo(float).tiny)
    contrasts = np.eye(p_alt.shape[1]) - np.triu(
        p_alt[:, None, :] / p_tail[:, :, None], 1
    )
    return np.sqrt(p_alt * (p_tail / (p_alt + p_tail)))[:, :, None] * contrasts


def _largest_gains(
    directions: np.ndarray, scales: np.ndarray, design: np.ndarray, choosers: np.ndarray
) -> list:
    scaled_design = rescale_differences(design.T, scales).T
    return [
        np.array(
            [
                -_utilities(direction, scaled_design)[choosers > 0].min()
                for direction in directions
            ]
        )
    ]
