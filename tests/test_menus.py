"""Tests for conditional logits on per-chooser menus, compared with brute force and across both menu layouts."""

import json
from collections import Counter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from choicespark.models import (
    blocks,
    menu_errors,
    menu_intercepts,
    menu_scoring,
    menus,
    resampling,
)
from choicespark.models.menu_intercepts import fit_with_intercepts
from choicespark.models.saved_menu_model import MenuModel
from choicespark.models.spread_menus import LONG_MENU
from choicespark.plans import conditional, conditional_sql
from choicespark.sources.tables import load
from tests import brute_force
from tests.brute_force import situation, softmax
from tests.support import (
    assert_rows,
    assert_tables_equal,
    configured,
    create_input_df,
    run_sql,
)

TOLERANCES = {"rel": 1e-6, "tol": 1e-9}


def fit_reference_model(valid_menus):
    return brute_force.fit([situation(menu) for menu in valid_menus])


def fit_with_dummies(valid_menus):
    alts = sorted({offer[0] for menu in valid_menus for offer in menu})
    dummies = dict(zip(alts, np.eye(len(alts))))
    encoded_menus = [
        [(alt, chosen, *dummies[alt], *features) for alt, chosen, *features in menu]
        for menu in valid_menus
    ]
    return alts, brute_force.fit(
        [situation(menu) for menu in encoded_menus], penalised=len(alts)
    )


def drop_others_alternatives(valid_menus):
    filtered_menus = [
        [offer for offer in menu if "Others" not in offer[0]] for menu in valid_menus
    ]
    return [menu for menu in filtered_menus if any(offer[1] for offer in menu)]


def compute_shares(valid_menus, slope):
    shares = Counter()
    for menu in valid_menus:
        for (alt, _, _), p in zip(
            menu, softmax(np.array([slope * quality for _, _, quality in menu]))
        ):
            shares[alt] += p / len(valid_menus)
    return shares


def test_slope_matches_brute_force(spark, data_dir):
    valid_menus = list(brute_force.menus(data_dir, "quality").values())
    fit = fit_reference_model(valid_menus)
    expected = (
        *fit.coefficients,
        *fit.std_errors,
        fit.nll,
        len(valid_menus),
        sum(map(len, valid_menus)),
    )
    assert_rows(
        conditional.clogit_fit_menus(spark, data_dir).drop("iterations"),
        [expected],
        **TOLERANCES,
    )


def test_intercepts_and_slopes_match_brute_force(spark, data_dir):
    valid_menus = list(brute_force.menus(data_dir, "quality", "distance").values())
    alts, fit = fit_with_dummies(valid_menus)
    n_chosen = Counter(offer[0] for menu in valid_menus for offer in menu if offer[1])
    expected = [
        (alt, n_chosen[alt], intercept, *fit.coefficients[-2:], fit.nll)
        for alt, intercept in zip(alts, fit.coefficients)
    ]
    assert_rows(
        conditional.clogit_fit_quality_distance(spark, data_dir), expected, **TOLERANCES
    )


def test_fit_is_independent_of_block_size(spark, awkward_dir, monkeypatch):
    single_block_df = conditional.clogit_fit_quality_distance(spark, awkward_dir)
    monkeypatch.setattr(blocks, "_NUMBERS_PER_BLOCK", 100)
    monkeypatch.setattr(blocks, "_WIDE_MODEL", 1)
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 11,
    }
    with configured(spark, settings):
        assert_tables_equal(
            conditional.clogit_fit_quality_distance(spark, awkward_dir), single_block_df
        )


def test_counterfactual_matches_brute_force(spark, awkward_dir):
    valid_menus = list(brute_force.menus(awkward_dir, "quality").values())
    filtered_menus = drop_others_alternatives(valid_menus)
    (g_before,), (g_after,) = (
        fit_reference_model(valid_menus).coefficients,
        fit_reference_model(filtered_menus).coefficients,
    )
    shares_before = compute_shares(valid_menus, g_before)
    shares_after = compute_shares(filtered_menus, g_after)
    expected = [
        (alt, p, shares_after[alt], shares_after[alt] - p, g_before, g_after)
        for alt, p in sorted(shares_before.items())
    ]
    assert_rows(
        conditional.menu_counterfactual_shares(spark, awkward_dir),
        expected,
        **TOLERANCES,
    )


def test_independence_test_matches_brute_force(spark, data_dir):
    valid_menus = list(brute_force.menus(data_dir, "quality").values())
    full_fit = fit_reference_model(valid_menus)
    restricted_fit = fit_reference_model(drop_others_alternatives(valid_menus))
    z = (
        abs(restricted_fit.coefficients - full_fit.coefficients)
        / np.sqrt(restricted_fit.std_errors**2 - full_fit.std_errors**2)
    ).item()
    estimates = (
        *full_fit.coefficients,
        *full_fit.std_errors,
        *restricted_fit.coefficients,
        *restricted_fit.std_errors,
    )
    expected = (*estimates, z**2, 2 * NormalDist().cdf(-z))
    assert_rows(
        conditional.menu_independence_test(spark, data_dir), [expected], **TOLERANCES
    )


def test_counterfactual_is_null_when_refit_has_no_optimum(spark):
    offers = [
        (1, "Arts", 2.0, 1),
        (1, "Others", 1.0, 0),
        (2, "Arts", 2.0, 0),
        (2, "Others", 1.0, 1),
    ]
    choice_sets_df = create_input_df(
        spark, "choice_sets", [(*offer[:3], None, offer[3]) for offer in offers]
    )
    assert_rows(
        menus.counterfactual_shares(menus.prepare_menus(choice_sets_df)),
        [("Arts", 0.5, None, None, 0, None), ("Others", 0.5, None, None, 0, None)],
    )


def test_estimates_are_null_under_separation(spark):
    choice_sets_df = create_input_df(
        spark,
        "choice_sets",
        [(1, "A", 2.0, 0.0, 1), (1, "B", 1.0, 1.0, 0), (1, "C", 2.0, -1.0, 0)],
    )
    fit = menus.fit_slope(menus.prepare_menus(choice_sets_df))
    assert (fit.solution.converged, fit.n_choosers, fit.n_rows) == (False, 1, 3)
    nulls = (None,) * 4
    expected = [("A", 1, *nulls), ("B", 0, *nulls), ("C", 0, *nulls)]
    intercept_fit = fit_with_intercepts(choice_sets_df, ["quality", "distance"])
    assert_rows(intercept_fit.coefficients(), expected)
    terms = ["g_distance", "g_quality", "intercept:A", "intercept:B", "intercept:C"]
    assert_rows(
        menu_errors.summarise(intercept_fit),
        [(term, None, None, None) for term in terms],
    )


def test_bootstrap_matches_sandwich_estimate(spark, data_dir):
    valid_menus = list(brute_force.menus(data_dir, "quality").values())
    fit = fit_reference_model(valid_menus)
    scores = [
        softmax(x @ fit.coefficients) @ x - x[chosen_index]
        for x, chosen_index in map(situation, valid_menus)
    ]
    sandwich_std_error = np.linalg.norm(scores) * fit.std_errors.item() ** 2
    result = conditional.clogit_bootstrap(spark, data_dir).first()
    assert result == (
        pytest.approx(fit.coefficients.item()),
        pytest.approx(sandwich_std_error, rel=0.2),
        len(valid_menus),
        200,
    )


def test_refits_match_fits_on_materialised_resamples(spark, awkward_dir):
    choice_sets_df = load(spark, awkward_dir, "choice_sets")
    menus_by_chooser = brute_force.menus(awkward_dir, "quality")
    hashes = dict(
        choice_sets_df.selectExpr("chooser_id", "xxhash64(chooser_id)").collect()
    )
    expected = []
    for resample_seed in resampling.generate_resample_seeds(4, seed=7):
        weights = resampling.weights(
            np.array([hashes[chooser] for chooser in menus_by_chooser]), resample_seed
        )
        resample = [
            menu
            for menu, weight in zip(menus_by_chooser.values(), weights)
            for _ in range(int(weight))
        ]
        expected.append(fit_reference_model(resample).coefficients.item())
    refits = menus.refit_resamples(
        menus.prepare_menus(choice_sets_df.repartition(5)), 0.02, 4, seed=7
    )
    np.testing.assert_allclose(refits, expected, rtol=1e-6)


def test_resample_weights_are_poisson_and_independent():
    first, second = (
        resampling.weights(np.arange(200_000), resample_seed)
        for resample_seed in resampling.generate_resample_seeds(2, seed=0)
    )
    assert (first.mean(), first.var(), (first == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.02
    )
    assert np.corrcoef(first, second)[0, 1] == pytest.approx(0, abs=0.01)


@pytest.fixture(scope="module")
def with_long_menus(spark, awkward_dir):
    """Return the choice sets with every third chooser's offers duplicated so that the menu exceeds LONG_MENU rows."""
    explode_expr = (
        f"explode(sequence(0, if(chooser_id % 3 = 0, {LONG_MENU}, 0))) AS copy"
    )
    return (
        load(spark, awkward_dir, "choice_sets")
        .selectExpr("*", explode_expr)
        .drop("copy")
    )


def test_only_long_menus_use_spread_layout_and_aggregates_match(
    spark, awkward_dir, with_long_menus
):
    features = ["quality", "distance"]
    packed = menus.prepare_menus(load(spark, awkward_dir, "choice_sets"), features)
    mixed = menus.prepare_menus(with_long_menus, features)
    assert len(packed.parts) == 1
    assert_rows(mixed.parts[1].offers.selectExpr("chooser_id % 3").distinct(), [(0,)])

    seeds = np.append(
        resampling.ORIGINAL_SAMPLE_DRAWS, resampling.generate_resample_seeds(2, seed=0)
    )
    slopes = np.array([0.02, -0.01, 30.0])
    np.testing.assert_array_equal(mixed.census(seeds), packed.census(seeds))
    np.testing.assert_allclose(
        mixed.slope_terms(seeds, slopes), packed.slope_terms(seeds, slopes), rtol=1e-6
    )
    assert_tables_equal(
        mixed.without("Others").demand(0.02), packed.without("Others").demand(0.02)
    )

    labels = packed.demand(0).toArrow()["alt"].to_pylist()
    params = (slopes[:2], np.sin(np.arange(len(labels))))
    indexed_layouts = [mixed.numbered(labels), packed.numbered(labels)]
    for actual, expected in zip(
        *(layout.terms(*params) for layout in indexed_layouts), strict=True
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-9)
    cross_products = (
        [part.rivalry(*params).times(np.eye(len(labels))) for part in layout.parts]
        for layout in indexed_layouts
    )
    np.testing.assert_allclose(*map(sum, cross_products), atol=1e-9)
    directions = np.array([[1.0, 0.3], [-1.0, 2.0]])
    np.testing.assert_allclose(
        mixed.opposition()(directions), packed.opposition()(directions)
    )


def test_long_menu_scoring_matches_reference_sql(spark, awkward_dir, with_long_menus):
    scoring_args = (
        with_long_menus,
        load(spark, awkward_dir, "clogit_coefs"),
        conditional.SUPPLIED_SLOPE,
    )
    assert_tables_equal(
        menu_scoring.menu_probabilities(*scoring_args),
        run_sql(awkward_dir, conditional_sql.MENU_PROBABILITIES),
    )
    assert_tables_equal(
        menu_scoring.menu_marginal_effects(*scoring_args),
        run_sql(awkward_dir, conditional_sql.MENU_MARGINAL_EFFECTS),
    )


def test_fit_ignores_labels_on_invalid_rows(spark, awkward_dir):
    choice_sets_df = load(spark, awkward_dir, "choice_sets")
    invalid_df = create_input_df(
        spark,
        "choice_sets",
        [(-1 - n, f"junk {n}", None, 1.0, 1) for n in range(6_000)],
    )
    actual_df = fit_with_intercepts(
        choice_sets_df.union(invalid_df), ["quality", "distance"]
    ).coefficients()
    assert_tables_equal(
        actual_df, conditional.clogit_fit_quality_distance(spark, awkward_dir)
    )


def test_fit_with_10k_intercepts_has_zero_gradient_and_adjusted_slope_std_errors(spark):
    rng = np.random.default_rng(0)
    n_menus = 20_000
    n_labels = 10_000
    offsets = np.cumsum(rng.integers(1, 2000, (n_menus, 5)) * [0, 1, 1, 1, 1], axis=1)
    alts = (np.arange(n_menus)[:, None] + offsets) % n_labels
    quality = rng.normal(400, 40, alts.shape)
    distance = rng.uniform(0, 60, alts.shape)
    features = np.stack([quality, distance], axis=2)
    chosen_indices = (
        features @ [0.02, -0.03] + np.sin(alts) + rng.gumbel(size=alts.shape)
    ).argmax(axis=1)
    chosen = np.eye(5, dtype=np.int32)[chosen_indices]
    columns = [
        np.repeat(np.arange(n_menus), 5),
        np.char.zfill(alts.astype(str), 5),
        quality,
        distance,
        chosen,
    ]
    table = pa.table(
        [column.ravel() for column in columns],
        ["chooser_id", "alt", "quality", "distance", "chosen"],
    )

    fit = fit_with_intercepts(spark.createDataFrame(table), ["quality", "distance"])
    intercepts = fit.offered.toArrow().sort_by("alt")["intercept"].to_numpy()
    slopes = fit.solution.point
    utility = intercepts[alts] + features @ slopes
    residuals = (
        np.exp(utility - np.logaddexp.reduce(utility, axis=1, keepdims=True)) - chosen
    )
    assert (
        np.abs(np.bincount(alts.ravel(), residuals.ravel()) + intercepts).max() < 1e-7
    )
    assert np.abs(np.tensordot(residuals, features)).max() < 1e-5

    # Compute the slope information matrix adjusted for the intercepts (Schur complement) by fixed-point iteration.
    p = residuals + chosen
    centred = features - (p[:, :, None] * features).sum(axis=1, keepdims=True)
    cross_information = np.array(
        [np.bincount(alts.ravel(), (p * centred[:, :, k]).ravel()) for k in range(2)]
    )
    solution, diagonal = (
        np.zeros(cross_information.shape),
        np.bincount(alts.ravel(), p.ravel()) + 1,
    )
    for _ in range(150):
        cross_products = [
            np.bincount(
                alts.ravel(), (p * (p * row[alts]).sum(axis=1)[:, None]).ravel()
            )
            for row in solution
        ]
        solution = (cross_information + cross_products) / diagonal
    std_errors = np.sqrt(
        np.diag(
            np.linalg.inv(
                np.einsum("mj,mjk,mjl->kl", p, centred, centred)
                - cross_information @ solution.T
            )
        )
    )
    expected = sorted(
        zip(["g_quality", "g_distance"], slopes, std_errors, slopes / std_errors)
    )
    assert_rows(menu_errors.summarise(fit, slopes_only=True), expected, **TOLERANCES)


def test_summary_matches_dense_inverse_for_each_solver_strategy(
    spark, data_dir, monkeypatch
):
    alts, reference_fit = fit_with_dummies(
        list(brute_force.menus(data_dir, "quality", "distance").values())
    )
    terms = [*(f"intercept:{alt}" for alt in alts), "g_quality", "g_distance"]
    expected = sorted(
        zip(
            terms,
            reference_fit.coefficients,
            reference_fit.std_errors,
            reference_fit.coefficients / reference_fit.std_errors,
        )
    )
    actual_fit = fit_with_intercepts(
        load(spark, data_dir, "choice_sets"), ["quality", "distance"]
    )
    assert_rows(menu_errors.summarise(actual_fit), expected, **TOLERANCES)
    for limit_name, value in (
        ("NUMBERS_PER_PASS", len(alts) ** 2 - 1),
        ("MAX_BROADCAST_OFFERS", 0),
    ):
        monkeypatch.setattr(menu_errors, limit_name, value)
        assert_rows(menu_errors.summarise(actual_fit), expected, **TOLERANCES)


def test_intercepts_above_broadcast_limit_stay_distributed_and_match_brute_force(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    valid_menus = [
        list(zip("ABC", rng.permutation([1, 0, 0]).tolist(), rng.normal(size=3)))
        for _ in range(40)
    ]
    rows = [
        (n, alt, quality, None, chosen)
        for n, menu in enumerate(valid_menus)
        for alt, chosen, quality in menu
    ]
    alts, reference_fit = fit_with_dummies(valid_menus)
    monkeypatch.setattr(menu_intercepts, "MAX_BROADCAST_ALTS", 2)
    actual_fit = fit_with_intercepts(
        create_input_df(spark, "choice_sets", rows), ["quality"]
    )
    assert not actual_fit.is_array
    expected = [
        (alt, intercept, reference_fit.coefficients[-1], reference_fit.nll)
        for alt, intercept in zip(alts, reference_fit.coefficients)
    ]
    assert_rows(actual_fit.coefficients().drop("n_chosen"), expected, **TOLERANCES)


def test_trained_model_is_saved_and_scores_all_menus(
    spark, awkward_dir, sample_dir, tmp_path
):
    menus_by_chooser = brute_force.menus(awkward_dir, "quality")
    alts = sorted({offer[0] for menu in menus_by_chooser.values() for offer in menu})
    dummies = dict(zip(alts, np.eye(len(alts))))
    encoded_menus = [
        [(alt, chosen, *dummies[alt], quality) for alt, chosen, quality in menu]
        for menu in menus_by_chooser.values()
    ]
    *intercept_values, g = brute_force.fit(
        [situation(menu) for menu in encoded_menus], penalised=len(alts)
    ).coefficients
    intercepts = Counter(dict(zip(alts, intercept_values)))

    def compute_expected_probabilities(data_dir):
        offers_sql = "SELECT DISTINCT chooser_id, alt, quality FROM choice_sets WHERE isfinite(quality) ORDER BY ALL"
        for chooser, menu in brute_force.group_rows(
            brute_force.select(data_dir, offers_sql)
        ).items():
            probabilities = softmax(
                np.array([intercepts[alt] + g * quality for alt, quality in menu])
            ).clip(0.000001, 0.999999)
            yield from ((chooser, alt, p) for (alt, _), p in zip(menu, probabilities))

    expected = [
        (chooser, alt, chooser in menus_by_chooser, intercepts[alt], g, p)
        for chooser, alt, p in compute_expected_probabilities(awkward_dir)
    ]
    assert_rows(
        conditional.clogit_train_and_score(spark, awkward_dir, str(tmp_path)),
        expected,
        **TOLERANCES,
    )
    assert json.loads((tmp_path / "clogit_model_report.json").read_text())["converged"]
    sample_scores_df = conditional.menu_probabilities(
        spark, sample_dir, model_dir=str(tmp_path)
    )
    assert_rows(
        sample_scores_df, list(compute_expected_probabilities(sample_dir)), **TOLERANCES
    )


def test_model_without_optimum_produces_no_scores(spark, awkward_dir, tmp_path):
    offers_df = create_input_df(
        spark,
        "choice_sets",
        [(1, "A", 2.0, None, 1), (1, "B", 1.0, None, 0), (2, "C", 1.0, None, None)],
    )
    expected = [
        (*row, None, None, None)
        for row in [(1, "A", True), (1, "B", True), (2, "C", False)]
    ]
    assert_rows(MenuModel.train(offers_df, str(tmp_path)).score(offers_df), expected)
    with pytest.raises(ValueError, match="no coefficients"):
        conditional.clogit_probabilities(spark, awkward_dir, model_dir=str(tmp_path))


def test_marginal_effects_are_independent_of_tile_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(menu_scoring, "_MAX_DENSE_ALTS", 6)
    expected = run_sql(awkward_dir, conditional_sql.MENU_MARGINAL_EFFECTS)
    assert_tables_equal(conditional.menu_marginal_effects(spark, awkward_dir), expected)


def test_empty_input(spark, empty_dir):
    assert_rows(
        conditional.clogit_fit_menus(spark, empty_dir), [(None, None, None, 0, 0, 0)]
    )
    assert_rows(conditional.clogit_bootstrap(spark, empty_dir), [(None, None, 0, 200)])
    assert_rows(conditional.menu_independence_test(spark, empty_dir), [(None,) * 6])
    assert conditional.clogit_fit_quality_distance(spark, empty_dir).collect() == []
    assert conditional.menu_counterfactual_shares(spark, empty_dir).collect() == []
    assert conditional.clogit_train_and_score(spark, empty_dir).collect() == []
    null_estimates = [(term, None, None, None) for term in ("g_distance", "g_quality")]
    assert_rows(conditional.clogit_standard_errors(spark, empty_dir), null_estimates)
