"""Test the nested logit against its formula, the conditional logit and simulated data with known parameters."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from choicespark.models import spread_menus
from choicespark.models.menus import prepare_menus
from choicespark.models.nested import (
    NestedFit,
    _PackedNests,
    _DistributedNests,
    fit_nested,
)
from choicespark.models.newton import Solution
from choicespark.plans.conditional import nested_logit_counterfactual
from choicespark.sources.tables import load
from tests import brute_force
from tests.support import assert_rows, assert_tables_equal, create_input_df

FEATURES = ["quality", "distance"]
ALTS = ["1 Arts", "1 Others", "1 Science", "2 Arts", "2 Others", "3"]


def probabilities(menu, quality_coef, distance_coef, tau):
    weights = [
        math.exp((quality_coef * (quality - menu[0][2]) + distance_coef * miles) / tau)
        for _, _, quality, miles in menu
    ]
    nests = [alt.split(" ")[0] for alt, *_ in menu]
    nest_sums = Counter()
    for nest, weight in zip(nests, weights):
        nest_sums[nest] += weight
    total = sum(nest_sum**tau for nest_sum in nest_sums.values())
    return [
        weight and weight / nest_sums[nest] * nest_sums[nest] ** tau / total
        for nest, weight in zip(nests, weights)
    ]


def compute_mean_shares(menus, params):
    shares = Counter()
    for menu in menus:
        shares.update(
            {
                row[0]: p / len(menus)
                for row, p in zip(menu, probabilities(menu, *params))
            }
        )
    return shares


def simulate_menus(spark, tau, n_menus, alts=ALTS):
    rng, rows = np.random.default_rng(0), []
    for chooser_id in range(n_menus):
        menu = [(alt, 0, rng.normal(400, 40), rng.uniform(0, 60)) for alt in alts]
        chosen_index = rng.choice(len(menu), p=probabilities(menu, 0.02, -0.03, tau))
        rows += [
            (chooser_id, alt, quality, miles, int(index == chosen_index))
            for index, (alt, _, quality, miles) in enumerate(menu)
        ]
    return prepare_menus(create_input_df(spark, "choice_sets", rows), FEATURES)


def test_counterfactual_maximises_likelihood_and_shares_match_formula(
    spark, data_dir, tmp_path
):
    menus = list(brute_force.menus(data_dir, *FEATURES).values())
    result_df = nested_logit_counterfactual(spark, data_dir, str(tmp_path))
    params = np.array(result_df.first()[3:])

    def nll(trial_params):
        return -sum(
            math.log(probabilities(menu, *trial_params)[brute_force.situation(menu)[1]])
            for menu in menus
        )

    for step in 1e-4 * np.diag(params):
        delta_plus = nll(params + step) - nll(params)
        delta_minus = nll(params - step) - nll(params)
        assert delta_plus > 0 and delta_plus == pytest.approx(delta_minus, rel=0.01)

    restricted_menus = [
        [row for row in menu if "Others" not in row[0]] for menu in menus
    ]
    shares_before = compute_mean_shares(menus, params)
    shares_after = compute_mean_shares(list(filter(None, restricted_menus)), params)
    assert_rows(
        result_df,
        [
            (alt, p, shares_after[alt], *params)
            for alt, p in sorted(shares_before.items())
        ],
    )
    report = json.loads((tmp_path / "nested_logit_report.json").read_text())
    assert (report["converged"], report["tau_on_bound"], report["nll"]) == (
        True,
        False,
        pytest.approx(nll(params)),
    )


def test_reduces_to_conditional_logit_when_tau_is_one(spark, awkward_dir):
    clogit_fit = brute_force.fit(
        [
            brute_force.situation(menu)
            for menu in brute_force.menus(awkward_dir, *FEATURES).values()
        ]
    )
    fit = fit_nested(
        prepare_menus(load(spark, awkward_dir, "choice_sets"), FEATURES),
        tau_bounds=(1.0, 1.0),
    )
    assert (*fit.solution.point, fit.solution.loss) == pytest.approx(
        (*clogit_fit.coefficients, 1, clogit_fit.nll)
    )


@pytest.mark.parametrize("tau", [0.4, 2.0])
def test_recovers_true_parameters_from_simulated_data(spark, tau):
    assert fit_nested(simulate_menus(spark, tau, 6000)).solution.point == pytest.approx(
        [0.02, -0.03, tau], rel=0.12
    )


def test_out_of_range_tau_is_clamped_to_bound(spark):
    fit = fit_nested(simulate_menus(spark, 0.03, 500))
    assert fit.tau_on_bound and fit.solution.point[-1] == 0.1


@pytest.mark.parametrize(
    "alts", [["1 Arts", "1 Others", "1 Science"], ["1 Arts", "2 Others", "3"]]
)
def test_tau_is_unidentified_with_one_nest_or_singleton_nests(spark, alts):
    fit = fit_nested(simulate_menus(spark, 0.5, 300, alts))
    assert_rows(fit.shares("Others"), [(alt, *[None] * 5) for alt in alts])


def test_distributed_and_packed_layouts_give_same_results(spark, awkward_dir):
    choice_sets_df = load(spark, awkward_dir, "choice_sets")
    params = np.array([0.02, -0.03, 0.6])
    (packed,) = prepare_menus(choice_sets_df, FEATURES).parts
    valid_df = choice_sets_df.filter(
        "abs(quality + distance) < double('inf') AND chosen IN (0, 1)"
    )
    layouts = _DistributedNests(
        spread_menus.DistributedMenus.of(valid_df, FEATURES)
    ), _PackedNests(packed)
    np.testing.assert_allclose(
        *(layout.figures([params]) for layout in layouts), rtol=1e-8
    )
    assert_tables_equal(
        *(
            NestedFit(FEATURES, [layout], Solution(1, params), False).shares("Others")
            for layout in layouts
        )
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert nested_logit_counterfactual(spark, empty_dir).collect() == []
