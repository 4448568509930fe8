"""Fit conditional logit models to long-format choice data, where each chooser has their own menu (choice set).

A menu is a chooser's distinct rows with finite features and a 0/1 label. It is valid if exactly one row is chosen.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from choicespark.frames import create_local_dataframe
from choicespark.functions.alternatives import OTHER_GROUP
from choicespark.functions.numeric import all_finite
from choicespark.models.newton import (
    Evaluation,
    SeparationCheck,
    Solution,
    minimize,
    minimize_batched,
)
from choicespark.models.packed_menus import PackedMenus
from choicespark.models.resampling import ORIGINAL_SAMPLE_DRAWS, generate_resample_seeds
from choicespark.models.separation import build_separation_check
from choicespark.models.shared_menu import Slope, compare_shares
from choicespark.models.spread_menus import DistributedMenus, split_by_length
from choicespark.session import run_concurrently

# One step after reaching this tolerance, optimisation error is negligible relative to the variation between refits.
_REFIT_TOLERANCE = 1e-8


@dataclass(frozen=True)
class Menus:
    """Valid menus, packed or distributed according to their length. Single-slope methods use the first feature."""

    spark: SparkSession
    features: Sequence[str]
    parts: Sequence[PackedMenus | DistributedMenus]

    def without(self, pattern: str) -> Menus:
        """Filter out alternatives matching ``pattern`` and the choosers who selected them."""
        return replace(self, parts=[part.without(pattern) for part in self.parts])

    def census(self, draws: np.ndarray) -> np.ndarray:
        """Count, per draw: menus, offers, and menus with a feature value below and above the chosen one."""
        return np.array(
            self._total(lambda part: part.census(draws)) or np.zeros((4, len(draws)))
        )

    def slope_terms(self, draws: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        """Return each draw's loss and its first and second derivatives at that draw's slope."""
        return np.array(self._total(lambda part: part.slope_terms(draws, slopes)))

    def numbered(self, labels: Sequence[str]) -> Menus:
        """Encode each alternative as its index in ``labels``, which must contain every alternative."""
        return replace(self, parts=[part.numbered(labels) for part in self.parts])

    def terms(self, slopes: np.ndarray, intercepts: np.ndarray | None = None) -> list:
        """Return the loss, and its gradient and Hessian with respect to the slopes.

        Given an intercept for each alternative of ``numbered`` menus, also return a matrix with one column per
        alternative: its expected chooser count and the derivative of that count with respect to each slope.
        """
        return self._total(lambda part: part.terms(slopes, intercepts))

    def demand(self, g: float) -> DataFrame:
        """Return ``n_chosen`` and the ``expected`` chooser count at slope g for each offered ``alt``."""
        offers_df = reduce(DataFrame.union, [part.demand(g) for part in self.parts])
        return offers_df.groupBy("alt").agg(
            F.sum("chosen").alias("n_chosen"), F.sum("p").alias("expected")
        )

    def opposition(self) -> SeparationCheck:
        def compute_max_gains(directions: np.ndarray, scales: np.ndarray) -> np.ndarray:
            return np.array(
                self._total(
                    lambda part: part.largest_gains(directions, scales), np.maximum
                )
            )

        return build_separation_check(
            lambda: self._total(lambda part: part.log_sizes()), compute_max_gains
        )

    def _total(self, measure_fn: Callable, merge_fn: np.ufunc = np.add) -> list:
        results = [
            result for result in map(measure_fn, self.parts) if result is not None
        ]
        return [reduce(merge_fn, items) for items in zip(*results)]


class MenuFit(NamedTuple):
    """A fitted slope, with the number of menus and offers used in the fit."""

    solution: Solution
    n_choosers: int
    n_rows: int


def filter_valid_offers(choice_sets: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep rows with finite features and a 0/1 ``chosen`` label."""
    return choice_sets.filter(all_finite(*features)).filter("chosen IN (0, 1)")


def prepare_menus(
    choice_sets: DataFrame, features: Sequence[str] = ("quality",)
) -> Menus:
    """Prepare valid menus for fitting. Short menus are packed, and only long menus stay distributed."""
    short_df, long_df = split_by_length(filter_valid_offers(choice_sets, features))
    distributed_parts = (
        [] if long_df is None else [DistributedMenus.of(long_df, features)]
    )
    return Menus(
        choice_sets.sparkSession,
        features,
        [PackedMenus.of(short_df, features), *distributed_parts],
    )


def fit_slopes(menus: Menus) -> Solution:
    """Fit unpenalised maximum-likelihood slopes on all features, without intercepts. Requires at least one menu."""
    return minimize(
        lambda slopes: Evaluation(*menus.terms(slopes)),
        np.zeros(len(menus.features)),
        menus.opposition(),
    )


def fit_slope(menus: Menus) -> MenuFit:
    """Fit a single unpenalised maximum-likelihood slope, without intercepts.

    The slope is finite if and only if some chooser rejects a lower feature value and some chooser rejects a higher one.
    """
    n_choosers, n_rows, n_with_lower, n_with_higher = menus.census(
        ORIGINAL_SAMPLE_DRAWS
    )[:, 0]
    initial_points = (
        {ORIGINAL_SAMPLE_DRAWS[0]: np.zeros(1)}
        if n_with_lower and n_with_higher
        else {}
    )
    solution = minimize_batched(partial(_evaluate, menus), initial_points).get(
        ORIGINAL_SAMPLE_DRAWS[0], Solution()
    )
    return MenuFit(solution, int(n_choosers), int(n_rows))


def refit_resamples(
    menus: Menus, g: float, n_resamples: int, seed: int = 0
) -> np.ndarray:
    """Refit on menu-level bootstrap resamples and return the finite slopes. All resamples share each data pass."""
    draws = generate_resample_seeds(n_resamples, seed)
    _, _, n_with_lower, n_with_higher = menus.census(draws)
    initial_points = {
        draw: np.array([g]) for draw in draws[(n_with_lower > 0) & (n_with_higher > 0)]
    }
    refits = minimize_batched(
        partial(_evaluate, menus), initial_points, tolerance=_REFIT_TOLERANCE
    )
    return np.array([refits[draw].point.item() for draw in initial_points])


def counterfactual_shares(menus: Menus, pattern: str = OTHER_GROUP) -> DataFrame:
    """Fit, remove the matching alternatives and their choosers, refit, and compare the mean probabilities.

    The before or after shares are null if the corresponding fit has no unique finite optimum.
    """

    def predict_shares(scenario: Menus) -> tuple[float | None, DataFrame]:
        fit = fit_slope(scenario)
        g = Slope.of(fit.solution).g
        return g, scenario.demand(g or 0.0).select(
            "alt", (col("expected") / fit.n_choosers).alias("p")
        )

    tasks = [
        partial(predict_shares, menus),
        partial(predict_shares, menus.without(pattern)),
    ]
    (g_before, before_df), (g_after, after_df) = run_concurrently(menus.spark, tasks)
    return compare_shares(before_df, after_df, g_before, g_after).withColumns(
        {
            "p_before": expr("nvl2(g_before, p_before, NULL)"),
            "p_after": expr("nvl2(g_after, p_after, NULL)"),
            "change": expr("nvl2(g_after - g_before, change, NULL)"),
        }
    )


def independence_test(menus: Menus, pattern: str = OTHER_GROUP) -> DataFrame:
    """Run the Hausman-McFadden (1984) IIA test of whether removing the matching alternatives changes the slope.

    A small ``p_value`` indicates that proportional substitution does not hold for those alternatives. The statistic
    and p-value are null if either fit fails, or if the restricted sample does not have the larger standard error.
    """
    fits = run_concurrently(
        menus.spark,
        [partial(fit_slope, menus), partial(fit_slope, menus.without(pattern))],
    )
    before, after = (Slope.of(fit.solution) for fit in fits)
    statistic = p_value = None
    if (
        before.g is not None
        and after.g is not None
        and after.std_error > before.std_error
    ):
        statistic = (after.g - before.g) ** 2 / (
            after.std_error**2 - before.std_error**2
        )
        p_value = math.erfc(math.sqrt(statistic / 2))
    row = (before.g, before.std_error, after.g, after.std_error, statistic, p_value)
    columns = ("g_before", "se_before", "g_after", "se_after", "statistic", "p_value")
    return create_local_dataframe(
        menus.spark, [row], ", ".join(f"{name} DOUBLE" for name in columns)
    )


def _evaluate(menus: Menus, slopes: dict[int, np.ndarray]) -> dict[int, Evaluation]:
    """Evaluate each draw's loss and derivatives at its own slope in a single pass."""
    terms = menus.slope_terms(
        np.array(list(slopes)), np.concatenate(list(slopes.values()))
    )
    return {
        draw: Evaluation(row[0], row[1:2], row[2:, None])
        for draw, row in zip(slopes, terms.T)
    }
