"""The Hessian of a convex loss, stored as a triangular factor R such that R.T @ R is the Hessian.

Summing the Hessian directly squares the condition number of the data: a single value near a billion can cause the
curvature that typical rows contribute to a combination of covariates to be lost to rounding. Tall-skinny QR
(Demmel et al., 2012) avoids this. Each block reduces its weighted design matrix to an R factor, and the factors are
merged by stacking them and factorising again.
"""

from __future__ import annotations

import numpy as np

# Smallest fraction of a coefficient's curvature that can be resolved in a summed Hessian and in a merged R factor.
_SUMMED_RESOLUTION = 1e-14
_FACTORED_RESOLUTION = 1e-26


def triangle(*stacked: np.ndarray) -> np.ndarray:
    """Return the R factor from the QR decomposition of the vertically stacked matrices, zero-padded to be square."""
    r_factor = np.linalg.qr(np.vstack(stacked), mode="r")
    return np.pad(r_factor, [(0, r_factor.shape[1] - len(r_factor)), (0, 0)])


class Curvature:
    """A Hessian in factored form.

    ``unexplained`` is the smallest fraction of any coefficient's curvature not explained by the preceding ones.
    If it is within rounding error, ``regular`` is False and a minimal ridge term keeps the Hessian invertible.
    """

    def __init__(
        self,
        root: np.ndarray,
        resolution: float = _FACTORED_RESOLUTION,
        definite: bool = True,
    ):
        self._resolution = resolution
        self.scale = _diagonal_scale(np.square(_require_finite(root)).sum(axis=0))
        self._standard = root / self.scale
        self.unexplained = (
            np.square(np.diag(self._standard)).min(initial=1) if definite else 0.0
        )
        self.regular = self.unexplained > resolution
        if not self.regular:
            self._standard = triangle(
                self._standard, np.sqrt(resolution) * np.eye(len(root))
            )

    @classmethod
    def of(cls, hessian: np.ndarray | Curvature) -> Curvature:
        """Factorise a summed Hessian. An existing ``Curvature`` is returned unchanged."""
        if not isinstance(hessian, np.ndarray):
            return hessian
        scale = _diagonal_scale(np.diag(_require_finite(hessian)))
        correlation = hessian / np.outer(scale, scale)
        try:
            return cls(np.linalg.cholesky(correlation).T * scale, _SUMMED_RESOLUTION)
        except np.linalg.LinAlgError:
            eigvals, eigvecs = np.linalg.eigh(correlation)
            return cls(
                triangle((eigvecs * np.sqrt(eigvals.clip(0))).T) * scale,
                _SUMMED_RESOLUTION,
                definite=False,
            )

    @property
    def root(self) -> np.ndarray:
        return self._standard * self.scale

    @property
    def log_determinant(self) -> float:
        return 2 * np.log(np.abs(np.diag(self._standard)) * self.scale).sum()

    def divide(self, gradient: np.ndarray) -> np.ndarray:
        """Multiply a vector by the inverse Hessian."""
        return np.linalg.solve(self.root, self._whiten(gradient))

    def inverse(self) -> np.ndarray:
        whitening = self._whiten(np.eye(len(self.scale)))
        return whitening.T @ whitening

    def plus(self, weight: float, other: Curvature) -> Curvature:
        return Curvature(
            triangle(self.root, np.sqrt(weight) * other.root), self._resolution
        )

    def is_within(self, factor: float, previous: Curvature) -> bool:
        """Return whether each curvature is at least ``factor`` times the other in every direction."""
        relative = self._relative_to(previous)
        identity = np.eye(len(self.scale))
        try:
            np.linalg.cholesky(
                [relative - factor * identity, identity - factor * relative]
            )
        except np.linalg.LinAlgError:
            return False
        return True

    def flat_axes(self, threshold: float) -> np.ndarray:
        """Return orthonormal rows, in units of ``scale``, spanning directions with curvature below ``threshold``."""
        _, singular_values, singular_vectors = np.linalg.svd(self._standard)
        return singular_vectors[singular_values**2 < threshold]

    def fading_part(
        self, point: np.ndarray, factor: float, previous: Curvature
    ) -> np.ndarray:
        """Project a point onto the directions whose curvature fell below ``factor`` times its previous value."""
        ratios, eigvecs = np.linalg.eigh(self._relative_to(previous))
        decaying_basis = eigvecs[:, ratios < factor]
        return np.linalg.solve(
            previous.root, decaying_basis @ (decaying_basis.T @ (previous.root @ point))
        )

    def _relative_to(self, previous: Curvature) -> np.ndarray:
        whitened = previous._whiten(self.root.T)
        return whitened @ whitened.T

    def _whiten(self, values: np.ndarray) -> np.ndarray:
        """Solve R.T @ x = values.

        Reversing the system makes it upper triangular, which prevents pivoting from mixing rows of different scales.
        """
        return np.linalg.solve(self.root.T[::-1, ::-1], values[::-1])[::-1]


def _diagonal_scale(diagonal: np.ndarray) -> np.ndarray:
    return np.sqrt(np.where(diagonal > 1e-200, diagonal, 1.0))


def _require_finite(matrix: np.ndarray) -> np.ndarray:
    if not np.isfinite(matrix).all():
        raise ArithmeticError("the curvature of the loss is not finite")
    return matrix
