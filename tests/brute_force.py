"""Simple, unoptimised reference implementations of the models, for data that fits in memory.

All models share one representation: a list of choice situations, each a design matrix with one row per
alternative, paired with the index of the chosen alternative.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

from choicespark.plans.common_sql import COMMON_CTES
from tests.support import run_sql


class Fit(NamedTuple):
    coefficients: np.ndarray
    nll: float
    std_errors: np.ndarray


def select(data_dir: str, query: str) -> list[tuple]:
    return list(zip(*run_sql(data_dir, f"{COMMON_CTES} {query}").to_pydict().values()))


def group_rows(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def softmax(utility: np.ndarray) -> np.ndarray:
    return np.exp(utility - np.logaddexp.reduce(utility))


def fit(situations: list[tuple[np.ndarray, int]], penalised: int = 0) -> Fit:
    """Fit by maximum likelihood, with an L2 penalty of ``beta**2 / 2`` on the first ``penalised`` coefficients."""
    n_features = situations[0][0].shape[1]
    max_alts = max(len(features) for features, _ in situations)
    x = np.zeros((len(situations), max_alts, n_features))
    padding_mask = np.zeros((len(situations), max_alts))
    for index, (features, chosen_index) in enumerate(situations):
        x[index, : len(features)] = features - features[chosen_index]
        padding_mask[index, len(features) :] = -np.inf
    ridge = (np.arange(n_features) < penalised).astype(float)

    def nll(beta):
        return np.logaddexp.reduce(x @ beta + padding_mask, axis=1).sum()

    def loss(beta):
        return nll(beta) + ridge @ beta**2 / 2

    beta = np.zeros(n_features)
    for _ in range(200):
        utility = x @ beta + padding_mask
        p = np.exp(utility - np.logaddexp.reduce(utility, axis=1, keepdims=True))[
            :, :, None
        ]
        mean = (p * x).sum(axis=1, keepdims=True)
        weighted_deviations = (np.sqrt(p) * (x - mean)).reshape(-1, n_features)
        hessian = weighted_deviations.T @ weighted_deviations + np.diag(ridge)
        step = np.linalg.solve(hessian, mean.sum(axis=(0, 1)) + ridge * beta)
        if step @ hessian @ step < 1e-20:
            return Fit(beta, nll(beta), np.sqrt(np.diag(np.linalg.inv(hessian))))
        while loss(beta - step) > loss(beta) + 1e-9:
            step /= 2
        beta = beta - step
    raise AssertionError("the brute-force fit did not converge")


def multinomial(choosers: list[tuple]) -> tuple[list[str], list[int], Fit]:
    """Fit a multinomial logit to (alt, covariates...) rows.

    Return the labels, their counts and the fit, which has one row of coefficients per label.
    """
    counts = Counter(alt for alt, *_ in choosers)
    alts = sorted(counts)
    dummies = np.eye(len(alts))[:, 1:]
    result = fit(
        [
            (np.kron(dummies, [1.0, *covariates]), alts.index(alt))
            for alt, *covariates in choosers
        ]
    )
    coefficients = dummies @ result.coefficients.reshape(len(alts) - 1, -1)
    std_errors = dummies @ result.std_errors.reshape(len(alts) - 1, -1)
    return (
        alts,
        [counts[alt] for alt in alts],
        Fit(coefficients, result.nll, std_errors),
    )


def without_one_sided(choosers: list[tuple[str, int]]) -> list[tuple[str, int]]:
    scores = [score for _, score in choosers]
    for alt, alt_scores in group_rows(choosers).items():
        if set(alt_scores) in ({(min(scores),)}, {(max(scores),)}):
            return without_one_sided([row for row in choosers if row[0] != alt])
    return choosers


def fit_shared_menu(choosers: list[tuple[str, float]]) -> Fit:
    """Fit a conditional logit to (alt, quality) rows, using all observed alternatives as a shared choice set."""
    choice_set = sorted(set(choosers))
    qualities = np.array([[quality] for _, quality in choice_set])
    return fit([(qualities, choice_set.index(chosen)) for chosen in choosers])


def menus(data_dir: str, *features: str) -> dict[int, list[tuple]]:
    """Return the (alt, chosen, features...) choice set of each chooser with exactly one chosen alternative."""
    is_finite = " AND ".join(f"isfinite({feature})" for feature in features)
    columns = ", ".join(["chooser_id", "alt", "chosen", *features])
    rows = select(
        data_dir,
        f"SELECT DISTINCT {columns} FROM choice_sets WHERE {is_finite} AND chosen IN (0, 1)",
    )
    return {
        chooser_id: alts
        for chooser_id, alts in group_rows(rows).items()
        if sum(row[1] for row in alts) == 1
    }


def situation(menu: list[tuple]) -> tuple[np.ndarray, int]:
    return np.array([features for _, _, *features in menu]), [
        row[1] for row in menu
    ].index(1)
