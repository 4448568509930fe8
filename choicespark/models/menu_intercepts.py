"""Conditional logit with alternative-specific intercepts, for any number of alternatives.

An L2 penalty of half the sum of squared intercepts is added to the loss. It keeps the intercepts of never-chosen
alternatives finite and removes the need for a base alternative: the intercepts sum to zero. It also means that an
optimum exists if and only if the slopes-only model has one, so that model is fitted first. No
alternative-by-alternative matrix is ever materialised.

The alternative count and total label size are checked before collecting to the driver. Within the limits, the
intercepts are broadcast to the packed menus as an array. Otherwise they stay in a DataFrame that is joined to the
offers on every pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, get, isnull, lit, octet_length

from choicespark.frames import create_local_dataframe
from choicespark.models.menus import (
    Menus,
    prepare_menus,
    fit_slopes,
    filter_valid_offers,
)
from choicespark.models.newton import Solution
from choicespark.models.quasi_newton import ArrayIterate, Iterate, descend
from choicespark.models.spread_menus import DistributedMenus
from choicespark.models.table_iterate import TableIterate
from choicespark.workspace import checkpoint, checkpoint_and_measure

# At this many alternatives, the intercepts take 2 MB and a task's partial sums about 6 MB.
MAX_BROADCAST_ALTS = 250_000
MAX_LABEL_BYTES = 32 << 20

# Stop when the next step would lower the loss by less than this fraction.
_TOLERANCE = 1e-24


@dataclass(frozen=True)
class InterceptFit:
    """Fit result: ``offered`` has ``n_chosen`` and ``intercept`` per ``alt`` in a valid menu; ``solution`` has slopes.

    After an array-based fit, ``menus`` indexes the alternatives in label order.
    """

    offered: DataFrame
    menus: Menus
    solution: Solution
    is_array: bool = False

    def coefficients(self) -> DataFrame:
        """Return ``n_chosen``, ``intercept``, ``g_<feature>`` and the unpenalised ``nll``, one row per alternative."""
        features = self.menus.features
        slopes = (
            self.solution.point.tolist()
            if self.solution.converged
            else [None] * len(features)
        )
        constants = {f"g_{name}": slope for name, slope in zip(features, slopes)} | {
            "nll": self.solution.loss
        }
        return self.offered.withColumns(
            {name: lit(value).cast("double") for name, value in constants.items()}
        )


class BorderedHessian(NamedTuple):
    """Approximate Hessian without cross-alternative terms: a ``diagonal`` intercept block bordered by slope terms.

    Methods take row vectors, with the intercepts first.
    """

    diagonal: np.ndarray
    border: np.ndarray
    corner: np.ndarray

    @classmethod
    def of(cls, slope_hessian: np.ndarray, alt_terms: np.ndarray) -> BorderedHessian:
        """Build the approximation from the last two results of ``Menus.terms``."""
        return cls(alt_terms[0] + 1, alt_terms[1:], slope_hessian)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        intercepts, slopes = np.hsplit(vectors, [len(self.diagonal)])
        intercept_product = intercepts * self.diagonal + slopes @ self.border
        return np.hstack(
            [intercept_product, intercepts @ self.border.T + slopes @ self.corner]
        )

    def divide(self, vectors: np.ndarray) -> np.ndarray:
        """Solve the linear system for each row vector, keeping the sum of the intercepts at zero."""
        intercept_rhs, slope_rhs = np.hsplit(vectors, [len(self.diagonal)])
        intercept_rhs = intercept_rhs - intercept_rhs.mean(axis=1, keepdims=True)
        multipliers = self.border / self.diagonal
        scale = np.sqrt(np.diag(self.corner))
        schur_complement = (self.corner - multipliers @ self.border.T) / np.outer(
            scale, scale
        )
        slopes = (
            np.linalg.solve(
                schur_complement,
                ((slope_rhs - intercept_rhs @ multipliers.T) / scale).T,
            ).T
            / scale
        )
        intercepts = intercept_rhs / self.diagonal - slopes @ multipliers
        return np.hstack([intercepts - intercepts.mean(axis=1, keepdims=True), slopes])


def fit_with_intercepts(
    choice_sets: DataFrame, features: Sequence[str]
) -> InterceptFit:
    """Fit one slope per feature and one intercept per alternative offered in a valid menu."""
    menus = prepare_menus(choice_sets, features)
    metrics = {"alts": count("*"), "bytes": F.sum(octet_length("alt"))}
    offered, stats = checkpoint_and_measure(
        menus.demand(0.0).select("alt", "n_chosen"), **metrics
    )
    slope_solution = fit_slopes(menus) if stats["alts"] else Solution()
    if not slope_solution.converged:
        return InterceptFit(
            offered.withColumn("intercept", lit(None).cast("double")),
            menus,
            slope_solution,
        )
    if stats["alts"] <= MAX_BROADCAST_ALTS and stats["bytes"] <= MAX_LABEL_BYTES:
        return _fit_as_array(menus, offered, slope_solution)
    return _fit_as_table(
        DistributedMenus.of(filter_valid_offers(choice_sets, features), features),
        offered,
        slope_solution,
    )


def _has_converged(at: Iterate, promised: float) -> bool:
    return promised <= _TOLERANCE * (1 + at.loss)


def _fit_as_array(
    menus: Menus, offered: DataFrame, slope_solution: Solution
) -> InterceptFit:
    alts = offered.toArrow().sort_by("alt")
    menus, n_chosen = (
        menus.numbered(alts["alt"].to_pylist()),
        alts["n_chosen"].to_numpy(),
    )
    n_passes = slope_solution.iterations

    def objective(params: np.ndarray) -> tuple:
        nonlocal n_passes
        n_passes += 1
        intercepts, slopes = np.split(params, [len(alts)])
        loss, slope_gradient, slope_hessian, alt_terms = menus.terms(slopes, intercepts)
        gradient = np.concatenate(
            [alt_terms[0] - n_chosen + intercepts, slope_gradient]
        )
        return (
            loss + intercepts @ intercepts / 2,
            gradient,
            BorderedHessian.of(slope_hessian, alt_terms).divide,
        )

    result = descend(
        ArrayIterate(
            objective, np.concatenate([np.zeros(len(alts)), slope_solution.point])
        ),
        _has_converged,
    )
    intercepts, slopes = np.split(result.point, [len(alts)])
    fitted_df = menus.spark.createDataFrame(
        alts.append_column("intercept", [intercepts])
    )
    solution = Solution(
        n_passes, slopes, float(result.loss - intercepts @ intercepts / 2)
    )
    return InterceptFit(fitted_df, menus, solution, is_array=True)


def _fit_as_table(
    menus: DistributedMenus, offered: DataFrame, slope_solution: Solution
) -> InterceptFit:
    """Fit with the intercepts in a DataFrame. Slopes are stored as extra rows, keyed by ``feature`` index."""
    spark, n_passes = offered.sparkSession, slope_solution.iterations

    def collect_slopes(state_df: DataFrame) -> np.ndarray:
        rows = state_df.filter("NOT penalised").select("feature", "value").collect()
        return np.array([value for _, value in sorted(rows)])

    def with_derivatives(state_df: DataFrame) -> DataFrame:
        nonlocal n_passes
        n_passes += 1
        intercepts_df = state_df.filter("penalised").selectExpr(
            "alt", "value AS intercept"
        )
        log_normalisers, gradient, hessian, alt_terms_df = menus.intercept_terms(
            collect_slopes(state_df), intercepts_df
        )
        derivatives = {
            "gradient": ("expected - chosen + value", gradient),
            "curvature": ("expected + 1", np.diag(hessian)),
            "loss": (
                "-chosen * value",
                np.full(len(gradient), log_normalisers / len(gradient)),
            ),
        }
        return state_df.join(alt_terms_df, "alt", "left").withColumns(
            {
                name: coalesce(
                    expr(intercept_expr), get(lit(slope_values.tolist()), "feature")
                )
                for name, (intercept_expr, slope_values) in derivatives.items()
            }
        )

    slopes_df = create_local_dataframe(
        spark, enumerate(slope_solution.point.tolist()), "feature INT, value DOUBLE"
    )
    initial_df = offered.withColumn("value", lit(0.0)).unionByName(
        slopes_df, allowMissingColumns=True
    )
    initial_df = initial_df.withColumn("penalised", isnull("feature"))
    state_df = descend(
        TableIterate.at(initial_df, with_derivatives), _has_converged
    ).state
    solution = Solution(
        n_passes, collect_slopes(state_df), state_df.agg(F.sum("loss")).first()[0]
    )
    fitted_df = state_df.filter("penalised").selectExpr(
        "alt", "n_chosen", "value AS intercept"
    )
    return InterceptFit(fitted_df, Menus(spark, menus.features, [menus]), solution)
