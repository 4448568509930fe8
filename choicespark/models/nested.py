"""Nested logit model (McFadden, 1978), in which alternatives in the same nest are closer substitutes.

An offer's weight is exp(utility / tau). A nest's *inclusive value* is tau times the log of its summed weights.
Choosers select a nest by a standard logit on those values, then an offer within it in proportion to its weight. At
tau = 1 this reduces to the standard logit; the smaller tau, the more of a closed alternative's demand stays in its
nest. Nests correspond to areas, parsed as the part of the label before the first space.

The gradient of an inclusive value is the within-nest mean of the features and of -ln(within-nest share), and the
Hessian is their covariance divided by tau. Both levels therefore need only a log-sum, means and covariances
(the ``figures`` statistics).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, when

from choicespark.models.bounded_newton import minimize_bounded
from choicespark.models.menus import Menus, fit_slopes
from choicespark.models.newton import Evaluation, Solution
from choicespark.models.packed_menus import MenuBlock, PackedMenus
from choicespark.models.resampling import ORIGINAL_SAMPLE_DRAWS
from choicespark.models.spread_menus import (
    DistributedMenus,
    compute_menu_moments,
    softmax,
    sum_expressions,
)
from choicespark.operators.lookup import Lookup
from choicespark.workspace import checkpoint, checkpoint_and_measure

TAU_BOUNDS = (0.1, 10.0)
# The loss is not convex in tau, so optimise from several starting values. All starts share each pass over the data.
_STARTING_TAUS = (1.0, 0.25, 4.0)


@dataclass(frozen=True)
class NestedFit:
    """Nested logit fit. ``solution.point`` holds the slopes followed by tau, or None without a unique finite MLE."""

    features: Sequence[str]
    parts: Sequence[_PackedNests | _DistributedNests]
    solution: Solution
    tau_on_bound: bool | None

    def shares(self, closed: str) -> DataFrame:
        """Return each offered ``alt``'s mean probability before and after removing alternatives matching ``closed``.

        The output includes the model parameters, which are not refitted. The mean after removal covers all menus
        with at least one remaining offer, regardless of the observed choice.
        """
        point = (
            self.solution.point
            if self.solution.converged
            else np.append(np.zeros(len(self.features)), 1)
        )
        grouped = reduce(
            DataFrame.union, [part.demand(point, closed) for part in self.parts]
        ).groupBy("alt")
        sum_exprs = {scenario: F.sum(scenario) for scenario in ("before", "after")}
        demand_df, totals = checkpoint_and_measure(
            grouped.agg(
                *(sum_exprs[scenario].alias(scenario) for scenario in sum_exprs)
            ),
            **sum_exprs,
        )
        columns = {
            f"p_{scenario}": col(scenario) / (totals[scenario] or 1)
            for scenario in sum_exprs
        }
        columns |= dict(
            zip(
                [*(f"g_{name}" for name in self.features), "tau"],
                map(lit, point.tolist()),
            )
        )
        is_fitted = lit(self.solution.converged)
        return demand_df.select(
            "alt",
            *(when(is_fitted, value).alias(name) for name, value in columns.items()),
        )


def fit_nested(menus: Menus, tau_bounds: tuple[float, float] = TAU_BOUNDS) -> NestedFit:
    """Fit one slope per feature and a shared tau by maximum likelihood, initialised from the standard logit.

    If collinearity or separation prevents fitting the standard logit, the nested logit is not fitted either.
    """
    parts = [
        _PackedNests(part) if isinstance(part, PackedMenus) else _DistributedNests(part)
        for part in menus.parts
    ]
    logit_solution = (
        fit_slopes(menus) if menus.census(ORIGINAL_SAMPLE_DRAWS)[0, 0] else Solution()
    )
    if not logit_solution.converged:
        return NestedFit(menus.features, parts, logit_solution, None)

    def evaluate(points: Mapping[int, np.ndarray]) -> dict[int, Evaluation]:
        stats = sum(part.figures(list(points.values())) for part in parts)
        return {
            key: _build_evaluation(point, *point_stats)
            for (key, point), point_stats in zip(points.items(), stats)
        }

    taus = dict.fromkeys(np.clip(_STARTING_TAUS, *tau_bounds))
    solution = minimize_bounded(
        evaluate,
        [np.append(logit_solution.point * np.sqrt(tau), tau) for tau in taus],
        tau_bounds,
    )
    on_bound = solution.point[-1] in tau_bounds if solution.converged else None
    return NestedFit(menus.features, parts, solution, on_bound)


def _build_evaluation(
    point: np.ndarray, between: np.ndarray, within: np.ndarray, chosen: np.ndarray
) -> Evaluation:
    """Build the loss and derivatives from summed between-nest, share-weighted within-nest and chosen-nest stats."""
    n_params, tau = len(point), point[-1]
    (
        (log_sum, mean, between_cov),
        (_, _, within_cov),
        (chosen_value, chosen_grad, chosen_cov),
    ) = (
        (row[0], row[1 : 1 + n_params], row[1 + n_params :].reshape(n_params, n_params))
        for row in (between, within, chosen)
    )
    chosen_coef = 1 / tau - 1
    tau_basis = np.eye(n_params)[-1]
    cross_term = (
        np.outer(tau_basis, chosen_value / tau * tau_basis - chosen_grad) / tau**2
    )
    return Evaluation(
        log_sum + chosen_coef * chosen_value,
        mean + chosen_coef * chosen_grad - chosen_value / tau**2 * tau_basis,
        between_cov
        + (within_cov + chosen_coef * chosen_cov) / tau
        + cross_term
        + cross_term.T,
    )


class _PackedNests:
    """Nested logit computations for short menus. Each block is sorted by nest once."""

    def __init__(self, menus: PackedMenus):
        self._menus = menus
        self._blocks = menus.mapped(_pack_nested_arrays)

    def figures(self, points: Sequence[np.ndarray]) -> np.ndarray:
        return np.array(
            self._blocks.total(partial(_compute_stats_from_arrays, points)) or 0
        )

    def demand(self, point: np.ndarray, closed: str) -> DataFrame:
        return self._menus.rows(
            partial(_block_demand, point, closed),
            "alt STRING, before DOUBLE, after DOUBLE",
        )


class _DistributedNests:
    """Long menus stored as rows. Both levels use partial aggregation, so no task holds an entire menu or nest."""

    def __init__(self, menus: DistributedMenus):
        self._menus = menus
        self._means = [f"mean_{index}" for index in range(len(menus.features) + 1)]
        self._offers = menus.offers.withColumn("nest", substring_index("alt", " ", 1))

    def figures(self, points: Sequence[np.ndarray]) -> np.ndarray:
        return np.array([self._figures_at(point) for point in points])

    def demand(self, point: np.ndarray, closed: str) -> DataFrame:
        def compute_probabilities(offers: DataFrame) -> DataFrame:
            weighted_offers, nests = self._levels(offers, point)
            nest_shares = softmax(nests, "chooser_id").selectExpr(
                "chooser_id", "nest", "p", "figures[0] AS log_sum"
            )
            scored_offers = Lookup(nest_shares, "chooser_id", "nest").attach(
                weighted_offers
            )
            return scored_offers.selectExpr("alt", "p * exp(utility - log_sum) AS p")

        before = compute_probabilities(self._offers)
        after = compute_probabilities(self._offers.filter(~col("alt").rlike(closed)))
        return before.selectExpr("alt", "p AS before", "0D AS after").union(
            after.selectExpr("alt", "0D", "p")
        )

    def _figures_at(self, point: np.ndarray) -> list[np.ndarray]:
        _, nests = self._levels(self._offers, point)
        moment_exprs = [
            f"figures[{index}]" for index in range(1 + len(point) + len(point) ** 2)
        ]
        nest_exprs = ["utility", *self._means, *moment_exprs[1 + len(point) :]]
        return [
            sum_expressions(
                compute_menu_moments(nests, self._means, "chooser_id"), moment_exprs
            ),
            sum_expressions(
                softmax(nests, "chooser_id"), [f"p * {expr}" for expr in nest_exprs]
            ),
            sum_expressions(
                nests.join(
                    self._offers.filter("chosen = 1"),
                    ["chooser_id", "nest"],
                    "left_semi",
                ),
                nest_exprs,
            ),
        ]

    def _levels(
        self, offers: DataFrame, point: np.ndarray
    ) -> tuple[DataFrame, DataFrame]:
        """Return the offers and nests, with ``utility`` set to the log weight and the inclusive value respectively."""
        utility = self._menus.utility(point[:-1] / point[-1])
        weighted_offers = offers.withColumns({"utility": utility, "surprise": -utility})
        nests = compute_menu_moments(
            weighted_offers, [*self._menus.features, "surprise"], "chooser_id", "nest"
        )
        log_sum, *means = (col("figures")[index] for index in range(1 + len(point)))
        means[-1] += log_sum
        nest_columns = {
            "utility": log_sum * point[-1].item(),
            **dict(zip(self._means, means)),
        }
        return weighted_offers, checkpoint(nests.withColumns(nest_columns))


def _group_by_nest(
    menus: MenuBlock, offer_mask: np.ndarray | slice = slice(None)
) -> tuple[MenuBlock, MenuBlock, np.ndarray]:
    """Return the selected offers grouped by nest, those nests grouped by menu, and a mask of the chosen nests."""
    nest_codes = pa.array(
        [label.partition(" ")[0] for label in menus.labels.to_pylist()]
    ).dictionary_encode()
    nest_codes, n_nests = nest_codes.indices.to_numpy(), len(nest_codes.dictionary)
    group_keys = (
        menus.per_offer(np.arange(len(menus.sizes))) * n_nests + nest_codes[menus.alts]
    )[offer_mask]
    order = np.arange(len(menus.alts))[offer_mask][
        np.argsort(group_keys, kind="stable")
    ]
    group_keys, sizes = np.unique(group_keys, return_counts=True)
    menu_indices, nest_indices = np.divmod(group_keys, n_nests)
    inner = menus._replace(
        sizes=sizes, alts=menus.alts[order], gaps=menus.gaps[:, order]
    )
    outer = inner._replace(sizes=np.unique(menu_indices, return_counts=True)[1])
    return inner, outer, nest_indices == nest_codes[menus.chosen_alts[menu_indices]]


def _pack_nested_arrays(menus: MenuBlock) -> tuple:
    inner, outer, is_chosen = _group_by_nest(menus)
    return outer.sizes, is_chosen, *inner


def _compute_stats_from_arrays(
    points: Sequence[np.ndarray], n_nests: np.ndarray, is_chosen: np.ndarray, *arrays
) -> list:
    inner = MenuBlock(*arrays)
    return [
        _block_statistics(point, inner, inner._replace(sizes=n_nests), is_chosen)
        for point in points
    ]


def _block_statistics(
    point: np.ndarray, inner: MenuBlock, outer: MenuBlock, is_chosen: np.ndarray
) -> np.ndarray:
    log_weight = point[:-1] / point[-1] @ inner.gaps
    within_shares, log_sums = inner.softmax(log_weight)
    values = np.vstack([inner.gaps, inner.per_offer(log_sums) - log_weight])
    nest_means = inner.per_menu(np.add, within_shares * values)
    centred = values - inner.per_offer(nest_means)
    inclusive_values = point[-1] * log_sums

    def sum_nest_stats(nest_weights: np.ndarray) -> np.ndarray:
        covariance = (
            inner.per_offer(nest_weights) * within_shares * centred
        ) @ centred.T
        return np.hstack(
            [
                inclusive_values @ nest_weights,
                nest_means @ nest_weights,
                covariance.ravel(),
            ]
        )

    nest_shares, menu_log_sums = outer.softmax(inclusive_values)
    menu_means = outer.per_menu(np.add, nest_shares * nest_means)
    deviations = nest_means - outer.per_offer(menu_means)
    menu_stats = np.hstack(
        [
            menu_log_sums.sum(),
            menu_means.sum(axis=1),
            ((nest_shares * deviations) @ deviations.T).ravel(),
        ]
    )
    return np.stack(
        [
            menu_stats,
            sum_nest_stats(nest_shares),
            sum_nest_stats(is_chosen.astype(float)),
        ]
    )


def _block_demand(point: np.ndarray, closed: str, menus: MenuBlock) -> pa.RecordBatch:
    def compute_demand(offer_mask: np.ndarray | slice) -> np.ndarray:
        inner, outer, _ = _group_by_nest(menus, offer_mask)
        within_shares, log_sums = inner.softmax(point[:-1] / point[-1] @ inner.gaps)
        nest_shares, _ = outer.softmax(point[-1] * log_sums)
        return np.bincount(
            inner.alts, within_shares * inner.per_offer(nest_shares), len(menus.labels)
        ).astype(float)

    is_open = np.array(
        [not re.search(closed, label) for label in menus.labels.to_pylist()]
    )
    columns = {
        "alt": menus.labels,
        "before": compute_demand(slice(None)),
        "after": compute_demand(is_open[menus.alts]),
    }
    return pa.record_batch(columns).take(np.unique(menus.alts))
