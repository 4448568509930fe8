"""Fit a multinomial logit in which each alternative has an intercept and one slope per chooser attribute.

The likelihood depends on the choosers only through two aggregates: totals per alternative, and counts per
distinct combination of attributes (a *profile*). Spark computes both, and the fit then scans only the
profiles, so the cost of an iteration depends on the number of profiles rather than the number of choosers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode, when

from choicespark.frames import collect_model_rows, create_local_dataframe
from choicespark.models.blocks import MeasureFn, build_count_blocks
from choicespark.models.curvature import Curvature
from choicespark.models.multinomial_qr import build_profile_blocks, solve_by_qr
from choicespark.models.newton import Evaluation, Solution, minimize_batched
from choicespark.workspace import checkpoint

# Sums a function of (covariate values, chooser counts) over all profiles of a sample.
ProfileAggregator = Callable[[MeasureFn], Sequence]


class ChoiceTotals(NamedTuple):
    """Chooser count and each covariate's sum, range and mode per chosen alternative, sorted by label."""

    alts: np.ndarray
    n: np.ndarray
    sums: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    modes: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The median of the per-alternative modes. Unlike the mean, it is robust to outliers."""
        return np.median(self.modes, axis=0)

    @property
    def anchor(self) -> int:
        """Index of the most chosen alternative. A rare reference would make the other coefficients nearly collinear."""
        return int(self.n.argmax())

    @property
    def overlap(self) -> bool:
        """Whether there are at least two alternatives and no single covariate separates them."""
        return len(self.alts) > 1 and not any(
            map(_is_separable, self.lowest.T, self.highest.T)
        )

    @property
    def plain_shares(self) -> np.ndarray:
        """Non-anchor coefficients of the intercept-only model, which predicts the overall shares for every chooser."""
        intercepts = np.log(np.delete(self.n, self.anchor) / self.n[self.anchor])
        return np.pad(intercepts[:, None], [(0, 0), (0, self.sums.shape[1])])

    def only(self, mask: np.ndarray) -> ChoiceTotals:
        return ChoiceTotals(*(values[mask] for values in self))

    def moments(self, centre: np.ndarray) -> np.ndarray:
        """Return the sufficient statistics: chooser counts and centred covariate sums."""
        return np.column_stack([self.n, self.sums - np.outer(self.n, centre)])

    def without_one_sided(self) -> ChoiceTotals:
        """Drop alternatives chosen only at the minimum or only at the maximum of a covariate.

        They have no finite slope. Dropping them and their choosers can expose others, so repeat until none remain.
        """
        remaining = self
        while len(remaining.alts):
            one_sided = (remaining.highest == remaining.lowest.min(axis=0)) | (
                remaining.lowest == remaining.highest.max(axis=0)
            )
            if not one_sided.any():
                break
            remaining = remaining.only(~one_sided.any(axis=1))
        return remaining


@dataclass(frozen=True)
class MultinomialFit:
    """A fitted model, reported on raw covariates with zero coefficients for the base alternative (smallest label).

    ``solution`` holds the same model relative to the centre and anchor of ``totals``.
    """

    totals: ChoiceTotals
    solution: Solution
    dropped: Sequence[str] = ()

    def coefficient_rows(self) -> list[tuple]:
        """Return (alt, n_choosers, intercept, slopes...) rows on the raw covariates.

        The coefficients are None if there is no finite optimum.
        """
        values = [[None] * self._width] * len(self.totals.alts)
        if self.solution.converged:
            values = ((self._anchored - self._anchored[0]) @ self._uncentre.T).tolist()
        return [
            (alt, n, *row)
            for alt, n, row in zip(self.totals.alts, self.totals.n.tolist(), values)
        ]

    def coefficients(
        self, spark: SparkSession, slope_cols: Sequence[str] = ("slope",)
    ) -> DataFrame:
        """Return ``alt``, ``n_choosers``, ``intercept``, the slope columns and the model's ``nll``."""
        columns_ddl = ", ".join(
            f"{name} DOUBLE" for name in ("intercept", *slope_cols, "nll")
        )
        rows = [(*row, self.solution.loss) for row in self.coefficient_rows()]
        return create_local_dataframe(
            spark, rows, f"alt STRING, n_choosers BIGINT, {columns_ddl}"
        )

    def standard_errors(
        self, spark: SparkSession, slope_cols: Sequence[str] = ("slope",)
    ) -> DataFrame:
        """Return standard errors for each non-base alternative, from the inverse of the full Hessian."""
        alts = self.totals.alts[1:]
        errors = [[None] * self._width] * len(alts)
        if self.solution.converged:
            covariance = self.solution.curvature.inverse().reshape(
                *self._free.shape, *self._free.shape
            )
            for axis in (0, 2):
                covariance = np.insert(covariance, self.totals.anchor, 0, axis)
                covariance = np.delete(covariance - covariance.take([0], axis), 0, axis)
            errors = np.sqrt(
                np.einsum("ka,jajb,kb->jk", self._uncentre, covariance, self._uncentre)
            ).tolist()
        columns_ddl = ", ".join(
            f"{name}_se DOUBLE" for name in ("intercept", *slope_cols)
        )
        return create_local_dataframe(
            spark,
            [(alt, *row) for alt, row in zip(alts, errors)],
            f"alt STRING, {columns_ddl}",
        )

    def loss_on(self, totals: ChoiceTotals, aggregator: ProfileAggregator) -> float:
        """Return the unclamped negative log-likelihood of another sample, which must have only fitted alternatives."""
        centre = self.totals.centre
        (log_normalisers,) = aggregator(partial(_normalisers, self._free, centre))
        chosen_coefs = self._anchored[np.isin(self.totals.alts, totals.alts)]
        return float(log_normalisers - (chosen_coefs * totals.moments(centre)).sum())

    @property
    def _width(self) -> int:
        return 1 + self.totals.sums.shape[1]

    @property
    def _free(self) -> np.ndarray:
        return self.solution.point.reshape(-1, self._width)

    @property
    def _anchored(self) -> np.ndarray:
        return np.insert(self._free, self.totals.anchor, 0, axis=0)

    @property
    def _uncentre(self) -> np.ndarray:
        """The linear map from coefficients on centred covariates to coefficients on raw ones."""
        transform = np.eye(self._width)
        transform[0, 1:] = -self.totals.centre
        return transform


def count_choices(choices_df: DataFrame, *columns: str) -> DataFrame:
    """Count choosers as ``n``, grouped by ``alt`` and the given columns, and checkpoint the result."""
    return checkpoint(choices_df.groupBy("alt", *columns).agg(count("*").alias("n")))


def fit_multinomial(
    counts_df: DataFrame, covariates: Sequence[str], drop_one_sided: bool = False
) -> MultinomialFit:
    """Fit by unpenalised maximum likelihood on ``count_choices`` output. Covariates must be non-null."""
    (all_totals,) = collect_totals(counts_df, covariates, [lit(True)])
    totals = all_totals.without_one_sided() if drop_one_sided else all_totals
    dropped_alts = sorted(set(all_totals.alts) - set(totals.alts))
    alt_filter = ~col("alt").isin(dropped_alts)
    # With one covariate, the ranges determine whether an optimum exists. Multiple covariates can also be
    # collinear or cause separation jointly.
    if covariates[1:] and totals.overlap:
        ordered_alts = [
            *np.delete(totals.alts, totals.anchor),
            totals.alts[totals.anchor],
        ]
        blocks = build_profile_blocks(
            counts_df.filter(alt_filter), covariates, ordered_alts, totals.centre
        )
        return MultinomialFit(
            totals, solve_by_qr(blocks, totals.plain_shares), dropped_alts
        )
    (aggregator,) = collect_profiles(
        counts_df, covariates, [alt_filter], len(totals.alts)
    )
    return MultinomialFit(totals, solve(totals, aggregator), dropped_alts)


def fit_on_score(counts_df: DataFrame) -> MultinomialFit:
    """Fit the study's model of choice on ``score``, dropping alternatives that have no finite slope."""
    return fit_multinomial(counts_df, ["score"], drop_one_sided=True)


def collect_totals(
    counts_df: DataFrame, covariates: Sequence[str], filters: Sequence[Column]
) -> list[ChoiceTotals]:
    """Collect totals for several samples in one aggregation. Each sample is defined by a filter on ``counts_df``."""
    samples_df = counts_df.select(
        "*", posexplode(array(*filters)).alias("sample", "belongs")
    ).filter("belongs")
    return collect_totals_per_sample(samples_df, covariates, len(filters))


def collect_totals_per_sample(
    samples_df: DataFrame, covariates: Sequence[str], n_samples: int
) -> list[ChoiceTotals]:
    """Collect per-sample totals from counts tagged with a zero-based ``sample`` index."""
    agg_templates = {
        "sums": "sum(n * double({}))",
        "lowest": "min(double({}))",
        "highest": "max(double({}))",
        "modes": "max_by(double({}), n)",
    }
    aggs = [
        f"array({', '.join(map(sql.format, covariates))}) AS {name}"
        for name, sql in agg_templates.items()
    ]
    all_rows = collect_model_rows(
        samples_df.groupBy("alt", "sample").agg(expr("sum(n) AS n"), *map(expr, aggs))
    )
    return [
        ChoiceTotals(
            np.array([row["alt"] for row in rows], dtype=object),
            np.array([row["n"] for row in rows], dtype=np.int64),
            *(
                np.array([row[name] for row in rows]).reshape(-1, len(covariates))
                for name in agg_templates
            ),
        )
        for rows in (
            [row for row in all_rows if row["sample"] == sample]
            for sample in range(n_samples)
        )
    ]


def collect_profiles(
    counts_df: DataFrame,
    covariates: Sequence[str],
    filters: Sequence[Column],
    n_alts: int,
) -> list[ProfileAggregator]:
    """Build a profile aggregator for each sample filter on ``counts_df``, using one aggregation."""
    aggs = [
        F.sum(when(cond, col("n")).otherwise(0)).alias(f"n{index}")
        for index, cond in enumerate(filters)
    ]

    def to_arrays(table: pa.Table) -> list[np.ndarray]:
        return np.hsplit(
            np.column_stack([column.to_numpy().astype(float) for column in table]),
            [len(covariates)],
        )

    blocks = build_count_blocks(
        counts_df.groupBy(*covariates).agg(*aggs),
        to_arrays,
        width=n_alts * (1 + len(covariates)),
    )

    def aggregate_sample(sample: int, measure_fn: MeasureFn) -> Sequence:
        return blocks.total(lambda values, n: measure_fn(values, n[:, sample]))

    return [partial(aggregate_sample, sample) for sample in range(len(filters))]


def solve(totals: ChoiceTotals, aggregator: ProfileAggregator) -> Solution:
    """Maximise the likelihood over the non-anchor coefficients, using centred covariates."""
    return solve_batch([totals], lambda measure_fns: {0: aggregator(measure_fns[0])})[0]


def solve_batch(
    samples: Sequence[ChoiceTotals],
    aggregator: Callable[[Mapping[int, MeasureFn]], Mapping[int, Sequence]],
) -> list[Solution]:
    """Run ``solve`` for several samples. ``aggregator`` sums a separate measure for each sample in one pass."""
    solutions, observed, initial_points = {}, {}, {}
    for sample, totals in enumerate(samples):
        if len(totals.alts) == 1:
            solutions[sample] = Solution(
                point=np.zeros(0), loss=0.0, curvature=Curvature(np.zeros((0, 0)))
            )
        elif totals.overlap:
            observed[sample] = np.delete(
                totals.moments(totals.centre), totals.anchor, axis=0
            )
            initial_points[sample] = totals.plain_shares.ravel()

    def evaluate(points: Mapping[int, np.ndarray]) -> dict[int, Evaluation]:
        free = {
            sample: point.reshape(observed[sample].shape)
            for sample, point in points.items()
        }
        sums = aggregator(
            {
                sample: partial(_normaliser_terms, free[sample], samples[sample].centre)
                for sample in free
            }
        )
        return {
            sample: Evaluation(
                loss - np.vdot(free[sample], observed[sample]),
                (expected - observed[sample]).ravel(),
                h,
            )
            for sample, (loss, expected, h) in sums.items()
        }

    solutions |= minimize_batched(evaluate, initial_points)
    return [solutions.get(sample, Solution()) for sample in range(len(samples))]


def _is_separable(lowest: np.ndarray, highest: np.ndarray) -> bool:
    """Check for separation: a split of the alternatives where no value in one set exceeds any value in the other."""
    order = np.lexsort((highest, lowest))
    return bool((np.maximum.accumulate(highest[order])[:-1] <= lowest[order][1:]).any())


def _softmax(
    free: np.ndarray, centre: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each profile's log-sum-exp of utilities, and p and 1 - p for the non-anchor alternatives.

    For the most likely alternative, 1 - p is the sum of the other probabilities, to avoid catastrophic cancellation.
    """
    utility = np.column_stack(
        [np.zeros(len(values)), free[:, 0] + (values - centre) @ free[:, 1:].T]
    )
    max_idx = np.arange(len(values)), utility.argmax(axis=1)
    exp_utility = np.exp(utility - utility[max_idx][:, None])
    exp_utility[max_idx] = 0
    non_max_sum = exp_utility.sum(axis=1)
    exp_utility[max_idx] = 1
    p = exp_utility / (1 + non_max_sum[:, None])
    one_minus_p = 1 - p
    one_minus_p[max_idx] = non_max_sum / (1 + non_max_sum)
    return utility[max_idx] + np.log1p(non_max_sum), p[:, 1:], one_minus_p[:, 1:]


def _normalisers(
    free: np.ndarray, centre: np.ndarray, values: np.ndarray, n: np.ndarray
) -> tuple[float]:
    return (n @ _softmax(free, centre, values)[0],)


def _normaliser_terms(
    free: np.ndarray, centre: np.ndarray, values: np.ndarray, n: np.ndarray
) -> Evaluation:
    """Return the log-sum-exp summed over choosers, and its derivatives with respect to the free coefficients."""
    log_normalisers, p, one_minus_p = _softmax(free, centre, values)
    design = np.column_stack([np.ones(len(n)), values - centre])
    weighted_design = (
        p[:, :, None] * (np.sqrt(n)[:, None] * design)[:, None, :]
    ).reshape(len(n), -1)
    hessian = -(weighted_design.T @ weighted_design).reshape(*free.shape, *free.shape)
    diag = np.arange(len(free))
    hessian[diag, :, diag, :] = np.tensordot(
        n[:, None] * p * one_minus_p, design[:, :, None] * design[:, None, :], (0, 0)
    )
    return Evaluation(
        n @ log_normalisers,
        (n[:, None] * p).T @ design,
        hessian.reshape(free.size, free.size),
    )
