"""Tests comparing the exact conditional likelihood with brute-force enumeration of all subsets."""

import json
import math
from itertools import combinations

import numpy as np
import pytest

from choicespark.models import exact_menus, spread_menus
from choicespark.models.exact_menus import fit_exact
from choicespark.models.shared_menu import Slope
from choicespark.plans.conditional import clogit_fit_exact
from tests import brute_force
from tests.support import assert_rows, create_input_df


def fit_by_enumeration(menus):
    """Fit a standard logit to menus of (quality, chosen), with one alternative per subset of the chosen set's size."""
    situations = []
    for menu in menus:
        chosen_indices = tuple(
            index for index, (_, chosen) in enumerate(menu) if chosen
        )
        subsets = list(combinations(range(len(menu)), len(chosen_indices)))
        situations.append(
            (
                np.array(menu)[subsets, 0].sum(axis=1, keepdims=True),
                subsets.index(chosen_indices),
            )
        )
    fit = brute_force.fit(situations)
    return *fit.coefficients, *fit.std_errors, fit.nll


def generate_random_menus(count=60):
    rng = np.random.default_rng(0)
    qualities_by_menu = [rng.normal(400, 40, rng.integers(1, 12)) for _ in range(count)]
    menus = [
        [(q, int(0.03 * (q - 400) > rng.logistic())) for q in qualities.tolist()]
        for qualities in qualities_by_menu
    ]
    return [menu for menu in menus if any(chosen for _, chosen in menu)]


def fitted(spark, menus):
    rows = [
        (n, str(alt), q, None, chosen)
        for n, menu in enumerate(menus)
        for alt, (q, chosen) in enumerate(menu)
    ]
    return Slope.of(
        fit_exact(create_input_df(spark, "choice_sets", rows + rows[::3])).solution
    )


def test_job_matches_enumeration_and_reports_convergence(spark, data_dir, tmp_path):
    valid_offers_sql = "SELECT DISTINCT chooser_id, alt, quality, chosen FROM choice_sets WHERE isfinite(quality)"
    offers = brute_force.select(
        data_dir,
        f"SELECT chooser_id, quality, chosen FROM ({valid_offers_sql}) WHERE chosen IN (0, 1)",
    )
    menus = [
        menu
        for menu in brute_force.group_rows(offers).values()
        if any(chosen for _, chosen in menu)
    ]
    n_multiple = sum(sum(chosen for _, chosen in menu) > 1 for menu in menus)
    expected = (
        *fit_by_enumeration(menus),
        len(menus),
        sum(map(len, menus)),
        n_multiple,
    )
    assert_rows(clogit_fit_exact(spark, data_dir, str(tmp_path)), [expected], rel=1e-7)
    assert json.loads((tmp_path / "clogit_exact_report.json").read_text())["converged"]


def test_fit_is_invariant_to_quality_shift_and_perfectly_predicted_offers(spark):
    menus = generate_random_menus()
    shifted_menus = [[(q + 2000, chosen) for q, chosen in menu] for menu in menus]
    shifted_menus[0] += [(1e18, 1)]
    shifted_menus[1] += [(-1e12, 0)]
    assert fitted(spark, shifted_menus) == pytest.approx(fit_by_enumeration(menus))


def test_tree_aggregation_of_chunked_menus_matches_enumeration(spark, monkeypatch):
    monkeypatch.setattr(spread_menus, "LONG_MENU", 5)
    monkeypatch.setattr(exact_menus, "LONG_MENU", 3)
    monkeypatch.setattr(exact_menus, "FAN_IN", 2)
    menus = [*generate_random_menus(), [(300.0 + n, 1) for n in range(9)]]
    assert fitted(spark, menus) == pytest.approx(fit_by_enumeration(menus))


def test_fits_menu_whose_subset_count_overflows_double(spark):
    g, std_error, nll = fitted(
        spark,
        [[(1.0, 1)] * 700 + [(1.0, 0)] * 500 + [(0.0, 1)] * 400 + [(0.0, 0)] * 900],
    )
    # With two quality levels, the number of high-quality offers chosen has Fisher's noncentral hypergeometric distribution.
    n_high_quality = np.arange(1101)
    log_weights = (
        np.array(
            [
                math.log(math.comb(1200, k) * math.comb(1300, 1100 - k))
                for k in range(1101)
            ]
        )
        + g * n_high_quality
    )
    p = brute_force.softmax(log_weights)
    assert (700, std_error) == pytest.approx(
        (p @ n_high_quality, (p @ (n_high_quality - 700) ** 2) ** -0.5)
    )
    assert nll == pytest.approx(np.logaddexp.reduce(log_weights) - 700 * g)


def test_slope_is_null_for_separable_or_empty_input(spark, empty_dir):
    assert fitted(
        spark, [[(3.0, 1), (2.0, 1), (2.0, 0), (1.0, 0)], [(0.0, 1), (5.0, 1)]]
    ) == (None, None, None)
    assert_rows(clogit_fit_exact(spark, empty_dir), [(None, None, None, 0, 0, 0)])
