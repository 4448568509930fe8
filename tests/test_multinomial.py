"""Test the multinomial logit against closed-form solutions and a brute-force fit."""

import json
import sys
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from choicespark.frames import create_local_dataframe
from choicespark.models import blocks, multinomial_splits
from choicespark.models.multinomial import count_choices, fit_multinomial
from choicespark.models.multinomial_scoring import MultinomialModel
from choicespark.models.multinomial_splits import cross_validate, fit_per_group
from choicespark.models.top_scorers import multinomial_effects
from choicespark.plans import multinomial
from choicespark.sources.csv_export import load_coefficients
from tests import brute_force
from tests.brute_force import group_rows, select, softmax, without_one_sided
from tests.support import assert_rows, configured, create_input_df, make_student

LN2 = log(2)
# At score 0 the shares of A, B and C are 1/2, 1/4 and 1/4; at score 1 they are 1/4, 1/4 and 1/2.
TWO_SCORE_CHOOSERS = (
    [("A", 0)] * 4 + [("B", 0), ("C", 0), ("A", 1), ("B", 1)] * 2 + [("C", 1)] * 4
)
TOP_150_SUBQUERY = "(FROM choosers QUALIFY rank() OVER (ORDER BY score DESC) <= 150)"
TOLERANCES = {"rel": 1e-6, "tol": 1e-9}


def create_choice_counts(spark, choosers):
    return count_choices(
        create_local_dataframe(spark, choosers, "alt STRING, score INT"), "score"
    )


def test_effects_match_closed_form(spark, tmp_path):
    effect = 11 * LN2 / 32
    assert_rows(
        multinomial_effects(
            create_choice_counts(spark, TWO_SCORE_CHOOSERS), str(tmp_path)
        ),
        [
            ("A", 6, 0, 0, -effect, 24 * LN2),
            ("B", 4, -LN2, LN2, 0, 24 * LN2),
            ("C", 6, -LN2, 2 * LN2, effect, 24 * LN2),
        ],
    )


def test_drops_separated_alternatives_iteratively(spark, tmp_path):
    counts_df = create_choice_counts(
        spark,
        [
            *TWO_SCORE_CHOOSERS,
            ("0 top", 9),
            ("1 next", 5),
            ("1 next", 5),
            ("Z bottom", -3),
        ],
    )
    assert [
        row.alt
        for row in multinomial_effects(counts_df, str(tmp_path))
        .orderBy("alt")
        .collect()
    ] == ["A", "B", "C"]
    report = json.loads((tmp_path / "mnl_report.json").read_text())
    assert report["converged"] and report["nll"] == pytest.approx(24 * LN2)
    assert report["dropped_alts"] == ["0 top", "1 next", "Z bottom"]


@pytest.mark.parametrize(
    ("choosers", "expected"),
    [
        pytest.param([], [], id="nobody"),
        pytest.param([("A", 3), ("B", 3)], [], id="one score"),
        pytest.param(
            [("A", 3), ("A", 4)], [("A", 2, 0, 0, 0, 0)], id="one alternative"
        ),
        pytest.param(
            [("A", 1), ("A", 2), ("B", 2), ("B", 3)],
            [("A", 2, None, None, None, None), ("B", 2, None, None, None, None)],
            id="score ranges that only touch",
        ),
    ],
)
def test_degenerate_samples(spark, tmp_path, choosers, expected):
    assert_rows(
        multinomial_effects(create_choice_counts(spark, choosers), str(tmp_path)),
        expected,
    )


def test_fit_and_standard_errors_match_brute_force(spark, awkward_dir, tmp_path):
    choosers = without_one_sided(select(awkward_dir, "SELECT alt, score FROM choosers"))
    alts, counts, fit = brute_force.multinomial(choosers)
    fitted_df = multinomial.mnl_fit(spark, awkward_dir, str(tmp_path))
    expected = [
        (alt, n, *row, fit.nll) for alt, n, row in zip(alts, counts, fit.coefficients)
    ]
    assert_rows(fitted_df.drop("iterations"), expected, **TOLERANCES)
    reloaded_df = load_coefficients(spark, str(tmp_path))
    assert (
        sorted(reloaded_df.collect())
        == fitted_df.select("alt", "intercept", "slope").collect()
    )
    expected_std_errors = [
        (alt, *row) for alt, row in zip(alts[1:], fit.std_errors[1:])
    ]
    assert_rows(
        multinomial.mnl_standard_errors(spark, awkward_dir),
        expected_std_errors,
        **TOLERANCES,
    )


def test_scores_with_saved_model_and_rejects_null_coefficients(
    spark, awkward_dir, tmp_path
):
    fitted_df = multinomial.mnl_fit(spark, awkward_dir, str(tmp_path))
    calibration_df = multinomial.mnl_calibration(
        spark, awkward_dir, model_dir=str(tmp_path)
    )
    assert_rows(
        calibration_df.groupBy("alt").sum("expected"),
        fitted_df.select("alt", "n_choosers").collect(),
    )
    with pytest.raises(ValueError, match="nulls"):
        MultinomialModel(create_input_df(spark, "mnl_coefs", [("A", None, None)]))


def test_predicted_totals_match_observed_totals(spark, sample_dir):
    choosers = without_one_sided(select(sample_dir, "SELECT alt, score FROM choosers"))
    fitted_pdf = multinomial.mnl_fit(spark, sample_dir).orderBy("alt").toPandas()
    scores = np.array([score for _, score in choosers])
    p = np.array(
        [
            softmax((fitted_pdf.intercept + fitted_pdf.slope * score).to_numpy())
            for score in scores
        ]
    )
    observed = np.array([fitted_pdf.alt == alt for alt, _ in choosers])
    np.testing.assert_allclose(p.sum(axis=0), observed.sum(axis=0), rtol=1e-9)
    np.testing.assert_allclose(scores @ p, scores @ observed, rtol=1e-9)


def test_fit_is_accurate_with_rare_base_alternative_and_large_counts(spark):
    """With two distinct scores, the coefficients are log ratios of the counts."""
    large_count = 10**12
    count_rows = [
        ("A", 300, 2),
        ("A", 301, 1),
        ("B", 300, large_count),
        ("B", 301, 3 * large_count),
        ("C", 300, large_count),
        ("C", 301, 5),
    ]
    fit = fit_multinomial(
        create_local_dataframe(spark, count_rows, "alt STRING, score INT, n BIGINT"),
        ["score"],
    )
    slopes = {"B": log(6), "C": log(10 / large_count)}
    expected = [
        ("A", 0, 0),
        *(
            (alt, log(large_count / 2) - 300 * slope, slope)
            for alt, slope in slopes.items()
        ),
    ]
    assert_rows(
        fit.coefficients(spark).select("alt", "intercept", "slope"), expected, rel=1e-4
    )


def test_fit_is_stable_with_extreme_score_outlier(spark):
    fit = fit_multinomial(
        create_choice_counts(spark, [*TWO_SCORE_CHOOSERS, ("C", 2**31 - 1)]), ["score"]
    )
    expected = [("A", 0, 0), ("B", -LN2, LN2), ("C", -LN2, 2 * LN2)]
    assert_rows(
        fit.coefficients(spark).select("alt", "intercept", "slope"), expected, rel=1e-5
    )


def test_top_scorer_effects_match_brute_force(spark, awkward_dir):
    choosers = without_one_sided(
        select(awkward_dir, f"SELECT alt, score FROM {TOP_150_SUBQUERY}")
    )
    alts, counts, fit = brute_force.multinomial(choosers)
    intercepts, slopes = fit.coefficients.T
    p = np.array([softmax(intercepts + slopes * score) for _, score in choosers])
    p[:, 1:] = p[:, 1:].clip(0.000001, 0.999999)
    effects = (p * (slopes - (p @ slopes)[:, None])).mean(axis=0)
    expected = [
        (*row, fit.nll) for row in zip(alts, counts, intercepts, slopes, effects)
    ]
    assert_rows(
        multinomial.top_scorer_mnl(spark, awkward_dir, k=150), expected, **TOLERANCES
    )


def test_top_scorer_probabilities_match_brute_force(spark, awkward_dir):
    top_scorers = select(
        awkward_dir,
        f"SELECT student_id, alt, score FROM {TOP_150_SUBQUERY} ORDER BY student_id",
    )
    alts, _, fit = brute_force.multinomial(
        without_one_sided([row[1:] for row in top_scorers])
    )
    expected = [
        (student_id, alt, p if alt == alts[0] else p.clip(0.000001, 0.999999))
        for student_id, chosen_alt, score in top_scorers
        if chosen_alt in alts
        for alt, p in zip(alts, softmax(fit.coefficients @ [1, score]))
    ]
    assert_rows(
        multinomial.top_scorer_probabilities(spark, awkward_dir, k=150),
        expected,
        **TOLERANCES,
    )


def test_model_comparison_matches_brute_force(spark, awkward_dir):
    choices = select(
        awkward_dir,
        f"SELECT alt, score, quality FROM {TOP_150_SUBQUERY} JOIN alt_intake USING (alt)",
    )
    choosers = without_one_sided(
        [(alt, score) for alt, score, quality in choices if quality is not None]
    )
    alts, counts, score_fit = brute_force.multinomial(choosers)
    quality_fit = brute_force.fit_shared_menu(
        [(alt, quality) for alt, _, quality in choices if alt in alts]
    )
    _, _, intercept_only_fit = brute_force.multinomial(
        [(alt,) for alt, _, _ in choices if alt in alts]
    )
    uniform_nll = sum(counts) * log(len(alts))
    fits = [
        ("equal_shares", 0, uniform_nll),
        ("quality", 1, quality_fit.nll),
        ("score", 2 * len(alts) - 2, score_fit.nll),
        ("shares", len(alts) - 1, intercept_only_fit.nll),
    ]
    expected = [
        (model, sum(counts), n_params, nll, 2 * (nll + n_params), 1 - nll / uniform_nll)
        for model, n_params, nll in fits
    ]
    assert_rows(
        multinomial.top_scorer_model_comparison(spark, awkward_dir, k=150),
        expected,
        **TOLERANCES,
    )


@pytest.mark.parametrize("across_the_cluster", [False, True])
def test_covariates_match_brute_force(
    spark, awkward_dir, monkeypatch, across_the_cluster
):
    if across_the_cluster:
        monkeypatch.setattr(blocks, "MAX_LOCAL_ROWS", 10)
        monkeypatch.setattr(blocks, "FAN_IN", 4)
    not_null_filter = "pgm_rev IS NOT NULL AND attr1 IS NOT NULL AND attr2 IS NOT NULL"
    choosers = select(
        awkward_dir,
        f"SELECT pgm_rev, score, attr1, attr2 FROM choosers WHERE {not_null_filter}",
    )
    alts, counts, fit = brute_force.multinomial(choosers)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        fitted_df = multinomial.mnl_fit_covariates(spark, awkward_dir)
    assert_rows(
        fitted_df,
        [
            (alt, n, *row, fit.nll)
            for alt, n, row in zip(alts, counts, fit.coefficients)
        ],
        **TOLERANCES,
    )


GRID = [(x, y) for x in range(300, 306) for y in range(300, 306)]


@pytest.mark.parametrize(
    "choosers",
    [
        pytest.param(
            [("A" if x > y else "B", x, y) for x, y in GRID],
            id="separated by a combination",
        ),
        pytest.param(
            [("A", x, y) for x, y in GRID if x >= y]
            + [("B", x, y) for x, y in GRID if x <= y],
            id="overlapping only on a diagonal",
        ),
        pytest.param(
            [(alt, x, 3 * x + 7) for alt in "AAB" for x in range(5)], id="collinear"
        ),
        pytest.param([(alt, x, 1) for alt in "AB" for x in range(5)], id="constant"),
    ],
)
def test_covariate_fit_does_not_converge_without_unique_optimum(spark, choosers):
    counts_df = count_choices(
        create_local_dataframe(spark, choosers, "alt STRING, x INT, y INT"), "x", "y"
    )
    assert not fit_multinomial(counts_df, ["x", "y"]).solution.converged


def expected_per_group(choosers):
    expected = []
    for group, group_choosers in sorted(group_rows(choosers).items()):
        scores_by_alt = {
            alt: [score for (score,) in rows]
            for alt, rows in sorted(group_rows(group_choosers).items())
        }
        subsets = [
            [alt for bit, alt in enumerate(scores_by_alt) if mask >> bit & 1]
            for mask in range(1, 2 ** len(scores_by_alt) - 1)
        ]
        is_separated = any(
            max(score for alt, score in group_choosers if alt in subset)
            <= min(score for alt, score in group_choosers if alt not in subset)
            for subset in subsets
        )
        if is_separated or len(scores_by_alt) == 1:
            expected += [
                (group, alt, len(scores), False, None, None)
                for alt, scores in scores_by_alt.items()
            ]
        else:
            alts, counts, fit = brute_force.multinomial(group_choosers)
            expected += [
                (group, alt, n, True, *row)
                for alt, n, row in zip(alts, counts, fit.coefficients)
            ]
    return expected


def test_district_fits_match_brute_force(spark, data_dir):
    not_null_filter = "jssdistrict IS NOT NULL AND pgm_rev IS NOT NULL"
    choosers = select(
        data_dir,
        f"SELECT jssdistrict, pgm_rev, score FROM choosers WHERE {not_null_filter}",
    )
    assert_rows(
        multinomial.mnl_fit_by_district(spark, data_dir),
        expected_per_group(choosers),
        **TOLERANCES,
    )


def test_fit_per_group_handles_skewed_group_sizes(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_LOCAL_ROWS", 50)
    monkeypatch.setattr(multinomial_splits, "_GROUPS_PER_PASS", 3)
    rng = Random(1)
    sizes = [300, 90, 200, 120, *(rng.randint(1, 12) for _ in range(400))]
    groups = [group for group, size in enumerate(sizes) for _ in range(size)]
    choosers = [(group, rng.choice("ABCD"), rng.randint(100, 600)) for group in groups]
    choosers_df = spark.createDataFrame(
        pa.table(list(zip(*choosers)), ["home", "alt", "score"])
    )
    assert_rows(
        fit_per_group(choosers_df, "home"), expected_per_group(choosers), **TOLERANCES
    )


def test_cross_validation_matches_brute_force(spark, awkward_dir):
    choosers = select(awkward_dir, "SELECT student_id, alt, score FROM choosers")
    expected = []
    for fold in range(5):
        train = without_one_sided(
            [
                (alt, score)
                for student_id, alt, score in choosers
                if student_id % 5 != fold
            ]
        )
        alts, counts, fit = brute_force.multinomial(train)
        test = [
            (alts.index(alt), score)
            for student_id, alt, score in choosers
            if student_id % 5 == fold and alt in alts
        ]
        log_loss = np.mean(
            [-log(softmax(fit.coefficients @ [1, score])[alt]) for alt, score in test]
        )
        baseline = np.mean([-log(counts[alt] / len(train)) for alt, _ in test])
        expected.append((fold, len(train), len(test), log_loss, baseline))
    assert_rows(
        multinomial.mnl_cross_validation(spark, awkward_dir), expected, **TOLERANCES
    )


def test_cross_validation_handles_degenerate_folds(spark):
    choosers = [(0, "A", 1), (5, "A", 2), (10, "B", 3), (15, "B", 4), (1, "A", 1)]
    result_df = cross_validate(
        create_local_dataframe(
            spark, choosers, "student_id BIGINT, alt STRING, score INT"
        )
    )
    assert_rows(result_df, [(0, 0, 0, None, None), (1, 4, 1, None, LN2)])


@pytest.mark.parametrize(
    "job",
    [
        multinomial.mnl_fit,
        multinomial.mnl_standard_errors,
        multinomial.mnl_fit_covariates,
        multinomial.mnl_fit_by_district,
        multinomial.mnl_cross_validation,
        multinomial.top_scorer_probabilities,
        multinomial.top_scorer_model_comparison,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_zero_coefficients_give_uniform_probabilities(spark):
    model = MultinomialModel(
        create_input_df(spark, "mnl_coefs", [(alt, 0.0, 0.0) for alt in "ABX"])
    )
    assert_rows(
        model.neg_loglik(create_choice_counts(spark, TWO_SCORE_CHOOSERS)),
        [(10, 6, 10 * log(3))],
    )


def test_clamps_only_non_base_probabilities_even_when_utilities_overflow(spark):
    coefficients_df = create_input_df(
        spark, "mnl_coefs", [("A", 0.0, 0.0), ("B", 0.0, 1e308), ("C", 0.0, -1e308)]
    )
    students_df = create_input_df(spark, "students", [make_student(1, 400, {})])
    clamped = [(1, "A", 0), (1, "B", 0.999999), (1, "C", 0.000001)]
    assert_rows(MultinomialModel(coefficients_df).probabilities(students_df), clamped)
    unclamped = [(1, "A", 0), (1, "B", 1), (1, "C", 0)]
    assert_rows(
        MultinomialModel(coefficients_df, clamped=False).probabilities(students_df),
        unclamped,
    )


def test_loss_stays_finite_when_utilities_overflow(spark):
    model = MultinomialModel(
        create_input_df(spark, "mnl_coefs", [("A", 0.0, 0.0), ("B", 0.0, 1e306)])
    )
    assert_rows(
        model.neg_loglik(create_choice_counts(spark, [("A", 400)] * 5)),
        [(5, 0, sys.float_info.max)],
    )


def test_model_supports_high_cardinality_alternatives(spark):
    n_alts = 100_001
    model = MultinomialModel(
        spark.range(n_alts).selectExpr(
            "string(id) AS alt", "0D AS intercept", "0D AS slope"
        )
    )
    students_df = create_input_df(spark, "students", [make_student(1, 400, {})])
    counts_df = create_choice_counts(spark, [("7", 400)])
    assert_rows(model.neg_loglik(counts_df), [(1, 0, log(n_alts))])
    assert_rows(
        model.likeliest(students_df, 2),
        [(1, 1, "0", 1 / n_alts), (1, 2, "1", 1 / n_alts)],
    )
    assert_rows(
        model.probabilities(students_df).selectExpr("count(*)", "sum(p)"), [(n_alts, 1)]
    )
    assert_rows(
        model.marginal_effects(students_df).selectExpr("count(*)", "max(effect)"),
        [(n_alts, 0)],
    )
    assert_rows(
        model.calibration(counts_df).selectExpr("sum(observed)", "sum(expected)"),
        [(1, 1)],
    )
    assert_rows(
        model.shares_after_closing(students_df, "^1").selectExpr(
            "count(*)", "sum(p_after)"
        ),
        [(n_alts, 1)],
    )


def test_calibration_bins_min_int_score_without_overflow(spark):
    model = MultinomialModel(create_input_df(spark, "mnl_coefs", [("A", 0.0, 0.0)]))
    assert_rows(
        model.calibration(create_choice_counts(spark, [("A", -(2**31))])),
        [(-2_147_483_650, "A", 1, 1)],
    )
