"""Newton's method for a possibly non-convex loss, with bound constraints on the last coefficient."""

from __future__ import annotations

from collections.abc import Callable, Generator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from choicespark.models.newton import (
    LOSS_NOISE,
    Evaluation,
    Solution,
    run_batched_searches,
)

MAX_PASSES = 200

# Stop when the predicted relative decrease in loss falls below this, unless rounding error stalls progress first.
_TOLERANCE = 1e-18
# The coefficients are not identified if the scaled Hessian has an eigenvalue below this.
_IDENTIFICATION_TOLERANCE = 1e-6
# Search results are tied if the relative difference between their losses is below this.
_TIE_TOLERANCE = 1e-10


class _SearchResult(NamedTuple):
    loss: float
    passes: int
    point: np.ndarray
    is_isolated: bool


def minimize_bounded(
    evaluate: Callable[[Mapping[int, np.ndarray]], Mapping[int, Evaluation]],
    initial_points: Sequence[np.ndarray],
    bounds: tuple[float, float],
) -> Solution:
    """Run a multi-start search and return the lowest minimum. All searches share each pass over the data.

    There is no solution if that minimum is not isolated, or if another search reaches the same loss elsewhere.
    """
    results = run_batched_searches(
        evaluate,
        {key: _search(start, bounds) for key, start in enumerate(initial_points)},
    ).values()
    best = min(results, key=lambda result: result.loss)
    passes = max(result.passes for result in results)
    tied_estimates = [
        result.point[-1]
        for result in results
        if result.loss - best.loss <= _TIE_TOLERANCE * (1 + best.loss)
    ]
    is_unique = best.is_isolated and np.allclose(
        tied_estimates, best.point[-1], rtol=1e-3
    )
    return (
        Solution(passes, best.point, float(best.loss))
        if is_unique
        else Solution(passes)
    )


def _search(
    point: np.ndarray, bounds: tuple[float, float]
) -> Generator[np.ndarray, Evaluation, _SearchResult]:
    current = yield point
    step_size, prev_decrement = 1.0, np.inf
    for passes in range(1, MAX_PASSES + 1):
        step, is_isolated = _bounded_step(point, current, bounds)
        decrement = -current.gradient @ step
        noise = LOSS_NOISE * (1 + current.loss)
        if (
            decrement <= _TOLERANCE * (1 + current.loss)
            or prev_decrement / 4 <= decrement <= noise
        ):
            return _SearchResult(current.loss, passes, point, is_isolated)

        clipped = np.clip(point[-1] + step[-1], *bounds)
        if clipped != point[-1] + step[-1]:
            step *= (clipped - point[-1]) / step[-1]
        trial_point = (
            np.append((point + step)[:-1], clipped)
            if step_size == 1
            else point + step_size * step
        )
        trial = yield trial_point
        if (
            trial.loss
            <= current.loss + step_size * current.gradient @ step / 10 + noise
        ):
            # A step truncated at a bound gives no information about the convergence rate.
            prev_decrement = (
                np.inf if clipped != point[-1] and clipped in bounds else decrement
            )
            point = trial_point
            current = trial
            step_size = 1.0
        else:
            step_size /= 3
    raise ArithmeticError(f"the fit did not converge in {MAX_PASSES} passes")


def _bounded_step(
    point: np.ndarray, current: Evaluation, bounds: tuple[float, float]
) -> tuple[np.ndarray, bool]:
    """Return a descent step and whether the loss has positive curvature in every free direction."""
    step, is_isolated = _modified_newton_step(current.gradient, current.hessian)
    if point[-1] not in bounds:
        return step, is_isolated
    outward_sign = 1 if point[-1] == bounds[1] else -1
    reduced_step, is_reduced_isolated = _modified_newton_step(
        current.gradient[:-1], current.hessian[:-1, :-1]
    )
    scaled_multiplier = (
        -outward_sign
        * point[-1]
        * (current.gradient[-1] + current.hessian[-1, :-1] @ reduced_step)
    )
    if bounds[0] == bounds[1] or scaled_multiplier > _TIE_TOLERANCE * (
        1 + current.loss
    ):
        return np.append(reduced_step, 0), is_reduced_isolated
    return (
        np.append(reduced_step, 0) if outward_sign * step[-1] > 0 else step
    ), is_isolated


def _modified_newton_step(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return the Newton step using absolute eigenvalues, and whether the Hessian is numerically positive definite."""
    scale = np.sqrt(np.where(np.diag(hessian) == 0, 1, np.abs(np.diag(hessian))))
    eigvals, eigvecs = np.linalg.eigh(hessian / np.outer(scale, scale))
    step = (
        -eigvecs
        @ (
            eigvecs.T
            @ (gradient / scale)
            / np.maximum(np.abs(eigvals), _IDENTIFICATION_TOLERANCE)
        )
        / scale
    )
    return step, bool(eigvals[0] > _IDENTIFICATION_TOLERANCE)
