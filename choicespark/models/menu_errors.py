"""Standard errors of a conditional logit with many intercepts, using conjugate gradients on Hessian-vector products.

Each variance is a diagonal entry of the inverse Hessian and requires one linear solve. The Hessian is a bordered
diagonal matrix minus a cross term (``rivalry``): the outer product of each menu's probabilities, summed over menus.
Multiplying vectors by the cross term takes one pass over the menus, without materialising pairs of offers or the
full intercept matrix.

The strategy that needs the fewest passes is used; all three give the same variances.

- If the unit vectors for all coefficients fit in one pass, compute the full Hessian and solve on the driver.
- Otherwise, if the menus are small enough to broadcast, distribute the solves across tasks.
- Otherwise, solve in batches, with one pass per iteration of each batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from choicespark.frames import create_local_dataframe
from choicespark.models.menu_intercepts import (
    MAX_BROADCAST_ALTS,
    BorderedHessian,
    InterceptFit,
)
from choicespark.models.packed_menus import PackedProbabilityOuterProduct
from choicespark.models.resampling import ORIGINAL_SAMPLE_DRAWS

# Maximum number of vector elements multiplied per pass, which also limits the size of each task's partial product.
NUMBERS_PER_PASS = 500_000
# The probabilities for this many offers take about 40 MB.
MAX_BROADCAST_OFFERS = 3_000_000
MAX_STEPS = 5_000

_SOLVES_PER_TASK_STEP = 32
# Approximate upper bound on the relative underestimation of each variance.
_TOLERANCE = 1e-9

CrossTermProduct = Callable[[np.ndarray], np.ndarray]


def summarise(fit: InterceptFit, slopes_only: bool = False) -> DataFrame:
    """Return ``term``, ``estimate``, ``std_error`` and ``z`` for each coefficient.

    The statistics are null if the fit did not converge. With ``slopes_only``, intercepts are still accounted for
    but are omitted from the output, which saves one solve per intercept.
    """
    spark = fit.menus.spark
    slope_terms = [f"g_{name}" for name in fit.menus.features]
    intercepts_df = fit.offered.selectExpr(
        "'intercept:' || alt AS term", "intercept AS estimate"
    )
    schema = "term STRING, estimate DOUBLE, std_error DOUBLE"
    if not fit.solution.converged:
        summary_df = create_local_dataframe(
            spark, [(term, None, None) for term in slope_terms], schema
        )
        summary_df = (
            summary_df
            if slopes_only
            else summary_df.unionByName(intercepts_df, allowMissingColumns=True)
        )
    elif fit.is_array:
        intercepts = intercepts_df.toArrow().sort_by("term")
        terms = intercepts["term"].to_pylist() + slope_terms
        estimates = np.append(intercepts["estimate"], fit.solution.point)
        start = len(intercepts) if slopes_only else 0
        std_errors = np.sqrt(
            _compute_variances(
                fit, estimates[: len(intercepts)], np.arange(start, len(terms))
            )
        )
        summary_df = create_local_dataframe(
            spark, zip(terms[start:], estimates[start:], std_errors), schema
        )
    else:
        raise ValueError(
            f"standard errors need vectors of all intercepts, and so at most {MAX_BROADCAST_ALTS:,}"
        )
    return summary_df.withColumn("z", col("estimate") / col("std_error"))


def inverse_diagonal(
    bordered: BorderedHessian, rivalry: CrossTermProduct, wanted: np.ndarray
) -> np.ndarray:
    """Compute the inverse Hessian's diagonal at the ``wanted`` indices using preconditioned conjugate gradients.

    ``bordered`` is the preconditioner. Shifting all intercepts equally changes only the penalty, so that direction is
    known to add 1 / n_alts to each intercept's variance. It is excluded from the solves, as it would slow convergence.
    """
    n_slopes, n_alts = bordered.border.shape
    residuals = (wanted[:, None] == np.arange(n_alts + n_slopes)).astype(float)
    variances = (wanted < n_alts) / n_alts
    active_indices = np.arange(len(wanted))
    residuals[:, :n_alts] -= variances[:, None]
    directions = np.zeros(residuals.shape)
    prev_sq_norms = np.ones(len(wanted))
    for _ in range(MAX_STEPS):
        preconditioned = bordered.divide(residuals)
        sq_norms = np.einsum("ij,ij->i", residuals, preconditioned)
        is_active = (
            sq_norms * bordered.diagonal.max() > _TOLERANCE * variances[active_indices]
        )
        if not is_active.any():
            return variances
        directions = (
            preconditioned + (sq_norms / prev_sq_norms)[:, None] * directions
        )[is_active]
        active_indices = active_indices[is_active]
        residuals = residuals[is_active]
        prev_sq_norms = sq_norms[is_active]
        products = bordered.times(directions)
        products[:, :n_alts] -= rivalry(directions[:, :n_alts])
        step_sizes = prev_sq_norms / np.einsum("ij,ij->i", directions, products)
        variances[active_indices] += step_sizes * prev_sq_norms
        residuals -= step_sizes[:, None] * products
    raise ArithmeticError(f"the variances did not settle in {MAX_STEPS} steps")


def _compute_variances(
    fit: InterceptFit, intercepts: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    menus = fit.menus
    point = (fit.solution.point, intercepts)
    bordered = BorderedHessian.of(*menus.terms(*point)[2:])
    cross_terms = [part.rivalry(*point) for part in menus.parts]

    def multiply_cross_terms(vectors: np.ndarray) -> np.ndarray:
        return sum(cross_term.times(vectors) for cross_term in cross_terms)

    vectors_per_pass = max(1, NUMBERS_PER_PASS // len(intercepts))
    if len(intercepts) <= vectors_per_pass:
        cross_term_matrix = multiply_cross_terms(np.eye(len(intercepts)))
        return inverse_diagonal(
            bordered, lambda vectors: vectors @ cross_term_matrix, wanted
        )
    if (
        len(cross_terms) == 1
        and menus.census(ORIGINAL_SAMPLE_DRAWS)[1, 0] <= MAX_BROADCAST_OFFERS
    ):
        return _solve_variances_distributed(bordered, cross_terms[0], wanted)
    batches = np.array_split(wanted, math.ceil(len(wanted) / vectors_per_pass))
    return np.concatenate(
        list(map(partial(inverse_diagonal, bordered, multiply_cross_terms), batches))
    )


def _solve_variances_distributed(
    bordered: BorderedHessian,
    rivalry: PackedProbabilityOuterProduct,
    wanted: np.ndarray,
) -> np.ndarray:
    spark = rivalry.blocks.spark
    hessian_bc = spark.sparkContext.broadcast((tuple(bordered), rivalry.blocks.fetch()))

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hessian = BorderedHessian(*hessian_bc.value[0]), partial(
            PackedProbabilityOuterProduct.times_fetched, hessian_bc.value[1]
        )
        for batch in batches:
            for start in range(0, len(batch), _SOLVES_PER_TASK_STEP):
                indices = batch["id"][start : start + _SOLVES_PER_TASK_STEP]
                yield pa.record_batch(
                    {
                        "id": indices,
                        "variance": inverse_diagonal(*hessian, indices.to_numpy()),
                    }
                )

    variances_df = spark.range(wanted[0].item(), wanted[-1].item() + 1).mapInArrow(
        solve_partition, "id LONG, variance DOUBLE"
    )
    variances = variances_df.toArrow().sort_by("id")["variance"].to_numpy()
    hessian_bc.destroy()
    return variances
