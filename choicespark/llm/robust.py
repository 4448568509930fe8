"""Minimum covariance determinant (MCD) estimates for many pools of points at once, using only DataFrame operations.

A pool's estimate is the mean and covariance of the fraction of its points whose covariance has the smallest
determinant, so outliers cannot bias it. It is computed with the concentration steps (C-steps) of Rousseeuw and Van
Driessen (1999) from several initialisations, and then reweighted.

Two extensions give every pool a usable estimate. Variances are floored at the sampling noise of the pool's own
points, so a constant feature leaves the covariance invertible. A pool can also be shrunk towards its parent's
estimate, which acts as a normal-inverse-Wishart prior whose weight decays smoothly as the pool grows.

Vectors and matrices are array columns, with a matrix stored as the rows of its lower triangle. One column per entry
would make each step's query plan so wide that planning would take more time and memory than execution.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    flatten,
    floor,
    lit,
    log1p,
    row_number,
    when,
    xxhash64,
)

from choicespark.functions.numeric import prevent_filter_pushdown
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import first_per_key
from choicespark.workspace import checkpoint

# Points are ranked by log-scale distance buckets (shells), each about 3% wider than the previous one.
_SHELLS_PER_LOG = 32
_LOG_DET_TOLERANCE = 0.01
# Every initialisation runs for this many steps; only the best one per pool continues.
_TRIAL_STEPS = 2
_RANDOM_STARTS = 4
# The final estimate uses the points within this distance quantile of a normally distributed pool.
_INLIER_QUANTILE = 0.975
_MIN_SUPPORT = 0.5
_NOISE_EPSILON = "1e-9D"
# The key columns that identify one initialisation of one pool, and the columns that hold its estimate.
_TRIAL_KEYS = ("pool", "level", "parent", "start")
_ESTIMATE_COLUMNS = ("n", "centre", "noise", "covariance")


def chi_square_cdf(value: float, dimensions: int) -> float:
    """Return the probability that a standard normal point's squared distance from the mean is at most ``value``."""
    shape, x = dimensions / 2, value / 2
    terms = range(int(x + 10 * math.sqrt(x)) + 30)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the squared distance within which a standard normal point lies with the given probability."""
    low, high = 0.0, 100.0 + 3 * dimensions
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dimensions) < probability
            else (low, middle)
        )
    return high


class RobustEstimates:
    """A table of robust estimates with one row per ``pool``.

    Each row holds the ``centre`` and ``covariance`` of ``n`` points, their mean sampling variances as ``noise``, and
    the flattened Cholesky ``factor`` of the covariance after its diagonal is floored at that noise.
    """

    def __init__(self, table: DataFrame, features: Sequence[str]):
        self._lookup = Lookup(table, "pool")
        self._features = features
        self.table = self._lookup.table

    def with_distance(
        self, points: DataFrame, how: str = "left", noises: Sequence[str] = ()
    ) -> DataFrame:
        """Add the pool's ``centre`` and each point's squared Mahalanobis ``distance`` from it.

        If ``noises`` is given, any sampling variance a point has in excess of its pool's is added to the covariance.
        """
        points = self._lookup.attach(points, how)
        z_cols = [f"z_{i}" for i in range(len(self._features))]
        deviations = [
            f"{feature} - get(centre, {i})" for i, feature in enumerate(self._features)
        ]
        if noises:
            inflated_cov = _regularised_covariance_sql(
                f"greatest({_array(noises)}[i] - noise[i], 0)"
            )
            distance = _forward_substitution_sql(
                _cholesky_sql(inflated_cov),
                _array(deviations),
                _dot_product_sql("solved", "solved"),
            )
        else:
            # This path runs on every fit iteration, so unroll the forward substitution for Spark's code generation.
            for i, deviation in enumerate(deviations):
                *coefficients, diagonal = (
                    f"get(factor, {i * (i + 1) // 2 + j})" for j in range(i + 1)
                )
                known_terms = "".join(
                    f" - {coefficient} * {z}"
                    for coefficient, z in zip(coefficients, z_cols)
                )
                points = points.selectExpr(
                    "*", f"({deviation}{known_terms}) / {diagonal} AS {z_cols[i]}"
                )
            distance = " + ".join(f"{z} * {z}" for z in z_cols)
        scored = points.withColumn("distance", prevent_filter_pushdown(expr(distance)))
        return scored.drop(*z_cols, "noise", "covariance", "factor")


@dataclass(frozen=True)
class ShrinkageConfig:
    """Shrinkage of each pool towards its parent. ``wider`` lists the ancestor pool columns, coarsest first.

    ``centre_points`` and ``covariance_points`` are the prior's pseudo-counts for a tiny pool. Both decay by a factor
    of e per ``covariance_points`` points in the pool, since the parent's spread may be orders of magnitude larger.
    """

    wider: Sequence[str] = ()
    centre_points: float = 2
    covariance_points: float = 50

    def __post_init__(self):
        if min(self.centre_points, self.covariance_points) <= 0:
            raise ValueError("a wider pool must count for more than 0 points")


def fit_mcd(
    points: DataFrame,
    features: Sequence[str],
    support: float = 0.75,
    noises: Sequence[str] = (),
    shrinkage: ShrinkageConfig = ShrinkageConfig(),
    max_steps: int = 30,
) -> RobustEstimates:
    """Fit an MCD estimate for each ``pool`` using all of its rows. ``support`` is the assumed inlier fraction.

    ``noises`` names the columns holding each feature's sampling variance. Pool names must be unique across levels.
    Each step is a single pass with partial aggregation, so a pool of any size is distributed over all tasks. A pool
    that is still improving after ``max_steps`` has ``converged`` set to false and triggers a warning.
    """
    if not _MIN_SUPPORT <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    n_features = len(features)
    pools = _array([*shrinkage.wider, "pool"])
    members = points.selectExpr(
        *features, *noises, f"{pools} AS pools", f"posexplode({pools}) AS (level, pool)"
    )
    members = members.withColumn("parent", expr("get(pools, level - 1)")).drop("pools")
    pool_support, correction = _support_and_consistency_factor(
        support, n_features, shrinkage
    )

    # Summing these terms over a set of points gives its ``moments``.
    noises = noises or [_NOISE_EPSILON] * n_features
    terms = [
        "1D",
        *features,
        *noises,
        *(f"{a} * {b}" for i, a in enumerate(features) for b in features[: i + 1]),
    ]

    def sum_moments(summand: str = "{}") -> Column:
        return expr(_array([f"sum({summand.format(term)})" for term in terms])).alias(
            "moments"
        )

    def run_concentration_step(estimates: RobustEstimates) -> DataFrame:
        shells = (
            estimates.with_distance(members.drop("level", "parent"), "inner")
            .filter("NOT converged")
            .groupBy(
                *_TRIAL_KEYS, floor(_SHELLS_PER_LOG * log1p("distance")).alias("shell")
            )
            .agg(F.max("log_det").alias("previous"), sum_moments())
        )
        return _with_cholesky_factor(
            _estimate_from_moments(
                _trimmed_moments(shells, pool_support),
                n_features,
                correction,
                *_TRIAL_KEYS,
                "previous",
            )
        )

    initial_estimates = _initial_estimates(members, features, noises, terms)
    estimates = RobustEstimates(
        initial_estimates.withColumn("converged", lit(False)), features
    )
    for step in range(1, max(max_steps, _TRIAL_STEPS) + 1):
        converged_sql = (
            f"{step} >= {_TRIAL_STEPS} AND previous - log_det <= {_LOG_DET_TOLERANCE}"
        )
        table = (
            run_concentration_step(estimates)
            .withColumn("converged", expr(converged_sql))
            .drop("previous")
        )
        if step == _TRIAL_STEPS:
            table = first_per_key(table, ["pool"], ["log_det", "start"])
        estimates = RobustEstimates(
            table.unionByName(estimates.table.filter("converged")), features
        )
        if step >= _TRIAL_STEPS and estimates.table.filter("NOT converged").isEmpty():
            break
    else:
        warnings.warn(
            f"some robust estimates were still improving after {step} steps",
            RuntimeWarning,
            stacklevel=2,
        )

    def apply_shrinkage(pool_estimates: DataFrame) -> RobustEstimates:
        return RobustEstimates(
            _with_cholesky_factor(_shrink_estimates(pool_estimates, shrinkage)),
            features,
        )

    inlier_moments = sum_moments(
        f"if(distance <= {chi_square_quantile(_INLIER_QUANTILE, n_features)}D, {{}}, 0)"
    )
    group_cols = ("pool", "parent", "converged")
    totals = (
        apply_shrinkage(estimates.table)
        .with_distance(members, "inner")
        .groupBy(*group_cols)
        .agg(inlier_moments)
    )
    return apply_shrinkage(
        checkpoint(
            _estimate_from_moments(
                totals,
                n_features,
                lit(_consistency_factor(_INLIER_QUANTILE, n_features)),
                *group_cols,
            )
        )
    )


def _consistency_factor(fraction: float, n_features: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of the ``fraction`` nearest its centre."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_features), n_features + 2
    )


def _support_and_consistency_factor(
    support: float, n_features: int, shrinkage: ShrinkageConfig
) -> tuple[Column, Column]:
    """Return a pool's support fraction and consistency factor, based on its ``level`` and ``total`` columns.

    An ancestor pool may be a mixture, so it uses the minimum support. So does a tiny pool with a parent, since it
    may have a much higher outlier rate by chance alone; its support increases as the shrinkage decays.
    """
    decay = (
        exp(-col("total") / shrinkage.covariance_points)
        if shrinkage.wider
        else lit(0.0)
    )
    weight = when(col("level") < len(shrinkage.wider), 1.0).otherwise(decay)
    correction = weight * _consistency_factor(_MIN_SUPPORT, n_features) + (
        1 - weight
    ) * _consistency_factor(support, n_features)
    return weight * _MIN_SUPPORT + (1 - weight) * support, correction


def _initial_estimates(
    points: DataFrame,
    features: Sequence[str],
    noises: Sequence[str],
    terms: Sequence[str],
) -> DataFrame:
    """Initialise each pool once from its medians and noise, and several times from hash-sampled minimal subsets."""
    n_features = len(features)
    median_init = points.withColumn("start", lit(0)).groupBy(*_TRIAL_KEYS)
    # Quantise before taking medians to bound the number of distinct values the aggregate has to count.
    median_init = median_init.agg(
        expr("sum(1D) AS n"),
        expr(
            _array([f"median(rint(128 * {feature})) / 128" for feature in features])
        ).alias("centre"),
        expr(_array([f"avg({noise})" for noise in noises])).alias("noise"),
        expr(_array([f"array_repeat(0D, {i + 1})" for i in range(n_features)])).alias(
            "covariance"
        ),
    )

    candidates = points.withColumn(
        "start", expr(f"explode(sequence(1, {_RANDOM_STARTS}))")
    )
    sample_rank = row_number().over(
        Window.partitionBy("pool", "start").orderBy(xxhash64(*candidates.columns))
    )
    subsets = (
        candidates.withColumn("place", sample_rank)
        .filter(col("place") <= n_features + 1)
        .groupBy(*_TRIAL_KEYS)
    )
    moments_sql = f"""aggregate(collect_list({_array(terms)}), array_repeat(0D, {len(terms)}),
        (sums, more) -> zip_with(sums, more, (a, b) -> a + b)) AS moments"""
    return _with_cholesky_factor(
        median_init.unionByName(
            _estimate_from_moments(
                subsets.agg(expr(moments_sql)), n_features, lit(1.0), *_TRIAL_KEYS
            )
        )
    )


def _trimmed_moments(shells: DataFrame, support: Column) -> DataFrame:
    """Sum the moments of the nearest ``support`` fraction of each pool, weighting the boundary shell proportionally.

    The number of shells per pool is bounded by the range of a double, regardless of the number of points.
    """
    pools = shells.groupBy(*_TRIAL_KEYS).agg(
        expr("max(previous) AS previous"),
        expr("sum(moments[0]) AS total"),
        expr("sort_array(collect_list(struct(shell, moments))).moments AS shells"),
    )
    merge_sql = "zip_with(inside.taken, shell, (a, b) -> a + least(1, (quota - inside.n) / shell[0]) * b)"
    trimmed_sql = f"""aggregate(shells, named_struct('n', 0D, 'taken', array_repeat(0D, size(shells[0]))), (inside, shell)
        -> if(inside.n < quota, named_struct('n', inside.n + shell[0], 'taken', {merge_sql}), inside)).taken"""
    return pools.withColumn("quota", support * col("total")).withColumn(
        "moments", expr(trimmed_sql)
    )


def _estimate_from_moments(
    moments: DataFrame, n_features: int, correction: Column, *passthrough_cols: str
) -> DataFrame:
    """Compute the centre, noise and corrected covariance from the moments of ``n`` points, or zeros if ``n`` is 0."""
    means = expr(
        "transform(moments, moment -> if(moments[0] > 0, moment / moments[0], 0))"
    )
    entry_sql = f"widening * (means[{1 + 2 * n_features} + int(i * (i + 1) / 2) + j] - means[1 + i] * means[1 + j])"
    return moments.withColumns({"widening": correction, "means": means}).selectExpr(
        *passthrough_cols,
        "moments[0] AS n",
        f"slice(means, 2, {n_features}) AS centre",
        f"slice(means, {2 + n_features}, {n_features}) AS noise",
        f"transform(sequence(0, {n_features - 1}), i -> transform(sequence(0, i), j -> {entry_sql})) AS covariance",
    )


def _shrink_estimates(estimates: DataFrame, shrinkage: ShrinkageConfig) -> DataFrame:
    """Shrink each estimate towards that of its ``parent``, working from the top of the hierarchy down."""
    estimate_sql = f"array(struct({', '.join(_ESTIMATE_COLUMNS)}))"
    parents = estimates.selectExpr(
        "pool AS parent", "parent AS grandparent", f"{estimate_sql} AS wider"
    )
    pools = estimates.selectExpr(
        "pool", "converged", "parent", f"{estimate_sql} AS lineage"
    )
    for _ in shrinkage.wider:
        pools = pools.join(parents, "parent", "left").selectExpr(
            "pool",
            "converged",
            "grandparent AS parent",
            "coalesce(concat(wider, lineage), lineage) AS lineage",
        )

    decay = f"exp(-own.n / {shrinkage.covariance_points}D)"
    centre_weight = f"{shrinkage.centre_points}D * {decay}"
    cov_weight = f"{shrinkage.covariance_points}D * {decay}"

    def weighted_mean_sql(field: str, weight: str) -> str:
        return f"zip_with(own.{field}, prior.{field}, (a, b) -> (own.n * a + {weight} * b) / (own.n + {weight}))"

    # Inflate the covariance towards a distant parent, so shrinking the centre does not make the pool's points outliers.
    outer_product = (
        "(own.centre[i] - prior.centre[i]) * (own.centre[j] - prior.centre[j])"
    )
    prior_scatter = f"{cov_weight} * prior.covariance[i][j] + {outer_product} * own.n * {centre_weight} / (own.n + {centre_weight})"
    covariance = _map_matrix_sql(
        "own.covariance", f"(own.n * entry + {prior_scatter}) / (own.n + {cov_weight})"
    )
    posterior_sql = f"""aggregate(slice(lineage, 2, size(lineage)), lineage[0], (prior, own) -> named_struct(
        'n', own.n + {cov_weight}, 'centre', {weighted_mean_sql("centre", centre_weight)},
        'noise', {weighted_mean_sql("noise", cov_weight)}, 'covariance', {covariance}))"""
    return pools.selectExpr("pool", "converged", f"inline(array({posterior_sql}))")


def _with_cholesky_factor(estimates: DataFrame) -> DataFrame:
    log_det = expr(
        "aggregate(factor, 0D, (logs, entries) -> logs + 2 * ln(element_at(entries, -1)))"
    )
    factorised = estimates.withColumn(
        "factor", expr(_cholesky_sql(_regularised_covariance_sql()))
    )
    return factorised.withColumn("log_det", log_det).withColumn(
        "factor", flatten("factor")
    )


def _regularised_covariance_sql(extra_variance: str = "0") -> str:
    """Return SQL for the covariance with each variance i floored at the noise, then increased by ``extra_variance``.

    Each variance also gets a ridge term, a fraction of its noise that decreases with n, so the matrix stays
    invertible when features are collinear.
    """
    diagonal_sql = (
        f"greatest(entry + noise[i] / sqrt(1 + n), noise[i]) + {extra_variance}"
    )
    return _map_matrix_sql("covariance", f"if(i = j, {diagonal_sql}, entry)")


def _cholesky_sql(matrix: str) -> str:
    """Return SQL for the Cholesky factor, computing each row from the previous rows by forward substitution."""
    row_sql = f"concat(solved, array(sqrt(target[size(solved)] - {_dot_product_sql('solved', 'solved')})))"
    append_row_sql = (
        f"concat(above, array({_forward_substitution_sql('above', 'target', row_sql)}))"
    )
    return f"aggregate({matrix}, CAST(array() AS ARRAY<ARRAY<DOUBLE>>), (above, target) -> {append_row_sql})"


def _forward_substitution_sql(lower_triangle: str, rhs: str, result_sql: str) -> str:
    """Return SQL that solves a lower-triangular system and evaluates ``result_sql`` with the solution as ``solved``."""
    unknown_sql = f"({rhs}[size(known)] - {_dot_product_sql('known', 'equation')}) / equation[size(known)]"
    merge_sql = f"(known, equation) -> concat(known, array({unknown_sql}))"
    return f"aggregate({lower_triangle}, CAST(array() AS ARRAY<DOUBLE>), {merge_sql}, solved -> {result_sql})"


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(transform({left}, (term, k) -> term * {right}[k]), 0D, (a, b) -> a + b)"


def _map_matrix_sql(matrix: str, entry_sql: str) -> str:
    """Return SQL that applies ``entry_sql`` element-wise, with ``entry`` bound to the value at row i, column j."""
    return f"transform({matrix}, (entries, i) -> transform(entries, (entry, j) -> {entry_sql}))"


def _array(items: Sequence[str]) -> str:
    return f"array({', '.join(items)})"
