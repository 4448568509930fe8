"""Eigendecomposition of a scatter matrix with high relative accuracy for every eigenvalue.

A pivoted Cholesky factor has graded columns, and orthogonalising them with Jacobi rotations never forms a product
that would square their dynamic range (Veselić and Hari, 1989). Small eigenvalues must be accurate because
whitening divides by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
# A dimension is treated as linearly dependent once its residual is at most this fraction of its original scatter.
_RANK_TOLERANCE = 1e-12
# Rotations below this angle apply even to columns that appear orthogonal, to correct a small-norm column's tiny entries.
_SMALL_ANGLE = 1e-8
_MAX_SWEEPS = 60


def compute_eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are normalised so that each eigenvector's largest-magnitude entry is positive.
    """
    rotated = orthogonalise_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(rotated, axis=0)
    order = np.argsort(-norms, kind="stable")
    signs = [np.sign(column[np.abs(column).argmax()]) for column in rotated.T]
    return norms[order] ** 2, (rotated * signs / norms)[:, order]


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a factor L with L @ L.T = scatter. L has rank(scatter) columns and is triangular in pivot order."""
    factor = np.zeros(scatter.shape)
    residual_diag = np.diag(scatter).copy()
    for rank in range(len(scatter)):
        candidates = np.where(
            residual_diag > _RANK_TOLERANCE * np.diag(scatter), residual_diag, 0
        )
        if not candidates.any():
            return factor[:, :rank]
        pivot = candidates.argmax()
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / np.sqrt(residual_diag[pivot])
        factor[:, rank] = np.where(np.isneginf(residual_diag), 0, column)
        residual_diag -= factor[:, rank] ** 2
        residual_diag[pivot] = -np.inf
    return factor


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise the columns with one-sided Jacobi rotations, preserving L @ L.T."""
    columns = factor.T.copy()
    for _ in range(_MAX_SWEEPS):
        converged = True
        for left, right in _disjoint_pairs(len(columns)):
            a, b = columns[left], columns[right]
            aa, bb, ab = (
                np.einsum("ij,ij->i", *pair) for pair in ((a, a), (b, b), (a, b))
            )
            non_orthogonal = np.abs(ab) > len(factor) * _EPSILON * np.sqrt(
                aa
            ) * np.sqrt(bb)
            converged &= not non_orthogonal.any()
            angle = np.arctan2(2 * ab * np.copysign(1, aa - bb), np.abs(aa - bb)) / 2
            angle = np.where(non_orthogonal | (np.abs(angle) < _SMALL_ANGLE), angle, 0)[
                :, None
            ]
            cosine, sine = np.cos(angle), np.sin(angle)
            columns[left], columns[right] = cosine * a + sine * b, cosine * b - sine * a
        if converged:
            return columns.T
    raise ArithmeticError(f"the columns were not orthogonal after {_MAX_SWEEPS} sweeps")


def _disjoint_pairs(n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of column indices once, in batches of disjoint pairs that can be rotated in parallel."""
    indices = np.arange(n_columns)
    for index_sum in range(n_columns):
        partners = (index_sum - indices) % n_columns
        yield indices[indices < partners], partners[indices < partners]
