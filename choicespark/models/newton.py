"""Damped Newton solver that updates coefficients from aggregated likelihood derivatives.

A fit has exactly one of three distinct outcomes:

- a converged solution, when the next step is negligible and the curvature has stabilised;
- a non-converged solution, when a direction of separation or collinearity has been verified against the data;
- an ``ArithmeticError``, as soon as the solver stalls without establishing either.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Hashable, Mapping
from typing import NamedTuple

import numpy as np

from choicespark.models.curvature import Curvature

MAX_ITERATIONS = 1000
# A fit has stalled after this many iterations without a new minimum of the loss, curvature or damping.
MAX_STALLED_ITERATIONS = 30
# Stop when the next step would reduce the loss by less than this fraction, floating-point precision permitting.
TOLERANCE = 1e-16

# Cap the loss used to scale the tolerance, or the fit would stop before the coefficients of rare alternatives converge.
_MAX_LOSS_SCALE = 1e7
# Relative changes in the loss below this value are indistinguishable from rounding error.
LOSS_NOISE = 1e-12
# The loss is considered flat when a step's predicted decrease is below this value.
_FLAT_CURVATURE_THRESHOLD = 1e-6
# A coefficient may be redundant if the others explain all but this fraction of its curvature.
_SEPARATION_CHECK_THRESHOLD = 1e-9
# Stability threshold. While an option's probability tends to 0, each step divides the curvature in that direction by e.
_STABLE_CURVATURE_RATIO = 0.8
# A rejected option's utility gain along a direction, relative to the magnitudes of both, counts as zero below this.
_GAIN_TOLERANCE = 1e-9

# Maps each direction (one per row) to the largest relative utility gain of a rejected option over the chosen one.
SeparationCheck = Callable[[np.ndarray], np.ndarray]


class Evaluation(NamedTuple):
    """Negative log-likelihood, gradient and Hessian at one point."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray | Curvature


class Solution(NamedTuple):
    """Result of a fit. If there is no unique finite optimum, every field except ``iterations`` is None."""

    iterations: int = 0
    point: np.ndarray | None = None
    loss: float | None = None
    curvature: Curvature | None = None

    @property
    def converged(self) -> bool:
        return self.point is not None


def minimize(
    evaluate: Callable[[np.ndarray], Evaluation],
    start: np.ndarray,
    separation_check: SeparationCheck | None = None,
    tolerance: float = TOLERANCE,
) -> Solution:
    """Minimise a logit loss; each call to ``evaluate`` is one pass over the data.

    Pass ``separation_check`` unless an optimum is known to exist. If no rejected option gains utility along some
    direction, the loss is non-increasing along it, so the data is separated or collinear.
    """
    return minimize_batched(
        lambda points: {0: evaluate(points[0])}, {0: start}, separation_check, tolerance
    )[0]


def minimize_batched(
    evaluate: Callable[[Mapping[Hashable, np.ndarray]], Mapping[Hashable, Evaluation]],
    starts: Mapping[Hashable, np.ndarray],
    separation_check: SeparationCheck | None = None,
    tolerance: float = TOLERANCE,
) -> dict[Hashable, Solution]:
    """Minimise several losses in lockstep, so that all active searches share each pass over the data."""
    return run_batched_searches(
        evaluate,
        {
            key: _newton_search(start, separation_check, tolerance)
            for key, start in starts.items()
        },
    )


def run_batched_searches[T](
    evaluate: Callable[[Mapping[Hashable, np.ndarray]], Mapping[Hashable, Evaluation]],
    searches: Mapping[Hashable, Generator[np.ndarray, Evaluation, T]],
) -> dict[Hashable, T]:
    """Run the search generators to completion, evaluating the points they yield in one batch per round."""
    points = {key: next(search) for key, search in searches.items()}
    solutions = {}
    while points:
        for key, evaluation in evaluate(dict(points)).items():
            try:
                points[key] = searches[key].send(evaluation)
            except StopIteration as stop:
                solutions[key] = stop.value
                del points[key]
    return solutions


def _newton_search(
    start: np.ndarray, separation_check: SeparationCheck | None, tolerance: float
) -> Generator[np.ndarray, Evaluation, Solution]:
    """Run a damped Newton search, yielding each point to evaluate.

    After a step overshoots, a multiple of the initial curvature is added as damping (Levenberg, 1944). This
    damps only the coefficients whose probabilities are close to 0 or 1.
    """
    point = start
    current = yield start
    curvature = initial_curvature = Curvature.of(current.hessian)
    noise = LOSS_NOISE * (1 + current.loss)
    damping = 0.0
    prev_curvature = None
    prev_decrement = np.inf
    best_metrics = np.full(3, np.inf)
    last_progress_iteration = 0
    for iteration in range(1, MAX_ITERATIONS + 1):
        step = -curvature.divide(current.gradient)
        decrement = -current.gradient @ step
        is_flat = decrement <= max(
            noise, _FLAT_CURVATURE_THRESHOLD, tolerance * current.loss
        )
        # A small step does not imply convergence: one extreme outlier can add curvature that vanishes in later steps.
        is_stable = (
            curvature.regular
            and is_flat
            and prev_curvature is not None
            and curvature.is_within(_STABLE_CURVATURE_RATIO, prev_curvature)
        )
        if separation_check and (
            curvature.unexplained < _SEPARATION_CHECK_THRESHOLD
            or is_flat
            and not is_stable
        ):
            directions = _candidate_divergence_directions(
                point, step, curvature, prev_curvature
            )
            if (
                len(directions)
                and separation_check(directions).min() <= _GAIN_TOLERANCE
            ):
                return Solution(iteration)
        if is_stable and (
            decrement <= tolerance * min(1 + current.loss, _MAX_LOSS_SCALE)
            or prev_decrement / 4 <= decrement <= noise
        ):
            return Solution(
                iteration, point + step, float(current.loss - decrement / 2), curvature
            )

        metrics = np.array([current.loss, curvature.log_determinant, damping or np.inf])
        if (
            improved := metrics + [noise, -np.log(_STABLE_CURVATURE_RATIO), 0]
            < best_metrics
        ).any():
            best_metrics = np.where(improved | improved[0], metrics, best_metrics)
            last_progress_iteration = iteration
        elif iteration - last_progress_iteration >= MAX_STALLED_ITERATIONS:
            break

        if damping:
            step = -curvature.plus(damping, initial_curvature).divide(current.gradient)
        trial = yield point + step
        predicted_decrease = -current.gradient @ step
        # When rounding error masks the change in loss, the directional derivative at the trial point still bounds it.
        if (
            trial.loss <= current.loss - predicted_decrease / 10 + noise
            or trial.gradient @ step
            <= min(predicted_decrease / 2, _FLAT_CURVATURE_THRESHOLD)
        ):
            prev_curvature = curvature if curvature.regular and not damping else None
            prev_decrement = decrement
            point = point + step
            current = trial
            damping = 0.0 if predicted_decrease >= 0.9 * decrement else damping / 5
            curvature = Curvature.of(current.hessian)
        else:
            damping = damping * 10 or 0.1
    raise ArithmeticError(
        f"the fit found neither an optimum nor proof that there is none in {iteration} iterations"
    )


def _candidate_divergence_directions(
    point: np.ndarray,
    step: np.ndarray,
    curvature: Curvature,
    prev_curvature: Curvature | None,
) -> np.ndarray:
    """Return directions where the loss may be non-increasing: the search path and axes of zero or vanishing curvature."""
    flat_axes = curvature.flat_axes(_SEPARATION_CHECK_THRESHOLD)
    scale = curvature.scale
    candidates = [
        point,
        step,
        flat_axes.T @ flat_axes @ (point * scale) / scale,
        *(flat_axes / scale),
        *(-flat_axes / scale),
    ]
    if prev_curvature is not None:
        candidates.append(
            curvature.fading_part(point, _STABLE_CURVATURE_RATIO, prev_curvature)
        )
    return np.array([direction for direction in candidates if direction.any()])
