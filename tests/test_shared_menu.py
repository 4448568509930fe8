"""Test the conditional logit with a shared choice set against closed-form solutions and a brute-force fit."""

import json
from collections import Counter
from math import log

import pytest

from choicespark.frames import create_local_dataframe
from choicespark.models.shared_menu import SharedMenu, Slope
from choicespark.models.top_scorers import conditional_effects, counterfactual_shares
from choicespark.plans import conditional
from tests import brute_force
from tests.brute_force import select
from tests.support import assert_rows

LN2 = log(2)
TOLERANCES = {"rel": 1e-7}
CHOICES_SQL = "SELECT alt, quality FROM choosers LEFT JOIN alt_intake USING (alt)"


def create_shared_menu(spark, alternatives):
    return SharedMenu.of(
        create_local_dataframe(
            spark, alternatives, "alt STRING, n_choosers BIGINT, quality DOUBLE"
        )
    )


@pytest.mark.parametrize("shift", [0, 2000])
def test_effects_and_shares_match_closed_form(spark, tmp_path, shift):
    """Each unit of quality doubles the chooser count, so the slope is ln 2 and no intercepts are needed."""
    alts = ["101 Arts", "101 Economics", "101 Others"]
    excluded_alts = [("100 NA", 5, None), ("100 Arts", 0, 9)]
    menu = create_shared_menu(
        spark, [*zip(alts, [1, 2, 4], [shift, shift + 1, shift + 2]), *excluded_alts]
    )
    assert Slope.of(menu.fit()).nll == pytest.approx(7 * log(7) - 10 * LN2)

    effect_numerators = [[6, -2, -4], [-2, 10, -8], [-4, -8, 12]]
    expected_effects = [
        (alt, wrt_alt, LN2, 0, 2**row / 7, effect_numerators[row][column] * LN2 / 49)
        for row, alt in enumerate(alts)
        for column, wrt_alt in enumerate(alts)
    ]
    assert_rows(conditional_effects(menu, str(tmp_path)), expected_effects)
    shares = zip(alts, [1 / 7, 2 / 7, 4 / 7], [1 / 3, 2 / 3, 0])
    expected_shares = [
        (alt, before, after, after - before, LN2, LN2) for alt, before, after in shares
    ]
    assert_rows(counterfactual_shares(menu, str(tmp_path)), expected_shares)
    for model in ("clogit", "clogit_before", "clogit_after"):
        report = json.loads((tmp_path / f"{model}_report.json").read_text())
        assert report["converged"] and report["dropped_alts"] == ["100 NA"]


def test_constant_quality_returns_shares_with_null_coefficients(spark, tmp_path):
    menu = create_shared_menu(spark, [("1 Arts", 1, 300.0), ("1 Others", 3, 300.0)])
    own_effects_df = (
        conditional_effects(menu, str(tmp_path)).filter("alt = wrt_alt").drop("wrt_alt")
    )
    assert_rows(
        own_effects_df,
        [("1 Arts", None, None, 0.25, None), ("1 Others", None, None, 0.75, None)],
    )
    assert_rows(
        counterfactual_shares(menu, str(tmp_path)),
        [
            ("1 Arts", 0.25, 0.999999, 0.749999, None, None),
            ("1 Others", 0.75, 0, -0.75, None, None),
        ],
    )


def test_fit_matches_brute_force(spark, data_dir):
    choices = select(data_dir, CHOICES_SQL)
    valid_choices = [choice for choice in choices if choice[1] is not None]
    fit = brute_force.fit_shared_menu(valid_choices)
    counts = (
        len(valid_choices),
        len(set(valid_choices)),
        len(choices) - len(valid_choices),
    )
    result_df = conditional.clogit_fit(spark, data_dir).drop("iterations")
    assert_rows(
        result_df,
        [(*fit.coefficients, *fit.std_errors, fit.nll, *counts)],
        **TOLERANCES,
    )


def test_top_scorers_match_brute_force(spark, awkward_dir):
    top_scorers = select(
        awkward_dir, f"{CHOICES_SQL} QUALIFY rank() OVER (ORDER BY score DESC) <= 100"
    )
    valid_choices = [choice for choice in top_scorers if choice[1] is not None]
    restricted_choices = [
        choice for choice in valid_choices if "Others" not in choice[0]
    ]
    (slope,), (slope_after,) = (
        brute_force.fit_shared_menu(valid_choices).coefficients,
        brute_force.fit_shared_menu(restricted_choices).coefficients,
    )
    shares = [
        (alt, quality, n / len(valid_choices))
        for (alt, quality), n in sorted(Counter(valid_choices).items())
    ]
    _, base_quality, base_p = shares[0]

    expected_effects = [
        (
            alt,
            wrt_alt,
            slope,
            log(p / base_p) - slope * (quality - base_quality),
            p,
            slope * p * ((alt == wrt_alt) - wrt_p),
        )
        for alt, quality, p in shares
        for wrt_alt, _, wrt_p in shares
    ]
    assert_rows(
        conditional.top_scorer_clogit(spark, awkward_dir, k=100),
        expected_effects,
        **TOLERANCES,
    )
    shares_after = {
        alt: restricted_choices.count((alt, quality)) / len(restricted_choices)
        for alt, quality, _ in shares
    }
    expected_shares = [
        (alt, p, shares_after[alt], shares_after[alt] - p, slope, slope_after)
        for alt, _, p in shares
    ]
    assert_rows(
        conditional.top_scorer_counterfactual(spark, awkward_dir, k=100),
        expected_shares,
        **TOLERANCES,
    )


def test_handles_empty_input(spark, empty_dir):
    assert_rows(
        conditional.clogit_fit(spark, empty_dir), [(None, None, None, 0, 0, 0, 0)]
    )
    assert conditional.top_scorer_clogit(spark, empty_dir).collect() == []
    assert conditional.top_scorer_counterfactual(spark, empty_dir).collect() == []
