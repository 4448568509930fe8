"""Conditional logit jobs, for a choice set (menu) shared by all students and for per-chooser ``choice_sets``.

Scoring jobs use the input table ``clogit_coefs`` with slope ``g``. If ``model_dir`` is set, they instead use the
intercepts and slope that ``clogit_train_and_score`` saved there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicespark.frames import create_local_dataframe
from choicespark.functions.alternatives import OTHER_GROUP
from choicespark.models import menu_scoring, menus, shared_menu, top_scorers
from choicespark.models.exact_menus import fit_exact
from choicespark.models.menu_errors import summarise
from choicespark.models.menu_intercepts import fit_with_intercepts
from choicespark.models.nested import fit_nested
from choicespark.models.report import report_fit
from choicespark.models.saved_menu_model import MenuModel
from choicespark.models.shared_menu import SharedMenu, Slope
from choicespark.operators.choice_data import SAMPLE_SIZE, alternatives
from choicespark.sources.tables import load
from choicespark.workspace import new_folder

# The slope on quality that corresponds to the intercepts in ``clogit_coefs``.
SUPPLIED_SLOPE = 0.02

_SLOPE_COLUMNS = "g DOUBLE, std_error DOUBLE, nll DOUBLE"


def top_scorer_clogit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Fit the top scorers' first choice on quality, and return intercepts, shares and marginal effects.

    Returns one row per (``alt``, ``wrt_alt``) pair, where ``wrt_alt`` is the alternative whose quality changes.
    All choosers are used if there are fewer than k. Alternatives with missing quality are dropped and reported.
    """
    out_dir = out_dir or new_folder(spark, "top_scorer_clogit")
    return top_scorers.conditional_effects(
        _load_shared_menu(spark, data_dir, k), out_dir
    )


def top_scorer_counterfactual(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = SAMPLE_SIZE,
    pattern: str = OTHER_GROUP,
) -> DataFrame:
    """Compute the top scorers' shares before and after removing the matching alternatives and their choosers.

    Returns one row per alternative with non-null quality. The slope on quality is fitted before and after the
    removal, and both fits are reported.
    """
    out_dir = out_dir or new_folder(spark, "top_scorer_counterfactual")
    return top_scorers.counterfactual_shares(
        _load_shared_menu(spark, data_dir, k), out_dir, pattern
    )


def clogit_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit all choosers' first choice on quality, excluding alternatives with missing quality.

    Returns one row: the slope, its standard error, the loss, and the counts of choosers used and dropped.
    """
    menu = _load_shared_menu(spark, data_dir)
    solution = menu.fit()
    report_fit(
        spark,
        out_dir or new_folder(spark, "clogit_fit"),
        "clogit",
        solution,
        list(menu.dropped),
    )
    row = (
        *Slope.of(solution),
        menu.n_choosers.sum(),
        len(menu.alts),
        sum(menu.dropped.values()),
        solution.iterations,
    )
    schema = f"{_SLOPE_COLUMNS}, n_choosers BIGINT, n_alts BIGINT, n_dropped BIGINT, iterations INT"
    return create_local_dataframe(spark, [row], schema)


def clogit_intercepts(
    spark: SparkSession, data_dir: str, g: float = SUPPLIED_SLOPE
) -> DataFrame:
    """Calibrate the intercepts to reproduce all choosers' first-choice shares at a given slope.

    Returns one row per chosen alternative with non-null quality. The smallest label is the reference category.
    """
    return _load_shared_menu(spark, data_dir).calibrated(g).drop("p")


def clogit_probabilities(
    spark: SparkSession,
    data_dir: str,
    g: float = SUPPLIED_SLOPE,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each alternative's choice probability from its observed quality and the supplied coefficients.

    Returns one row per alternative that has both a quality and an intercept. Probabilities are clamped.
    """
    scored = _scored_alternatives(
        spark, data_dir, _load_model(spark, data_dir, g, model_dir)
    )
    return scored.filter("p IS NOT NULL").select("alt", "quality", "p")


def clogit_neg_loglik(
    spark: SparkSession,
    data_dir: str,
    g: float = SUPPLIED_SLOPE,
    model_dir: str | None = None,
) -> DataFrame:
    """The negative log-likelihood of all first choices at the supplied coefficients.

    One row. Choosers of alternatives that lack a quality or an intercept are counted and skipped.
    """
    return shared_menu.neg_loglik(
        _scored_alternatives(
            spark, data_dir, _load_model(spark, data_dir, g, model_dir)
        )
    )


def clogit_marginal_effects(
    spark: SparkSession,
    data_dir: str,
    g: float = SUPPLIED_SLOPE,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute own and cross marginal effects of quality for every alternative at the supplied coefficients.

    Returns one row per (``alt``, ``wrt_alt``) pair: the effect of a one-point increase in the quality of ``wrt_alt``.
    """
    model = _load_model(spark, data_dir, g, model_dir)
    scored = _scored_alternatives(spark, data_dir, model).filter("p IS NOT NULL")
    return shared_menu.marginal_effects(scored, model.g).select(
        "alt", "wrt_alt", "effect"
    )


def clogit_fit_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit choice on quality using per-chooser choice sets.

    Returns one row: the slope, its standard error and the loss. Only choice sets with exactly one chosen
    alternative are used.
    """
    solution, n_choosers, n_rows = menus.fit_slope(_load_chooser_menus(spark, data_dir))
    schema = f"{_SLOPE_COLUMNS}, n_choosers BIGINT, n_rows BIGINT, iterations INT"
    return create_local_dataframe(
        spark, [(*Slope.of(solution), n_choosers, n_rows, solution.iterations)], schema
    )


def clogit_fit_exact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit choice on quality by exact conditional likelihood, which allows multiple chosen alternatives per chooser.

    Returns one row: the slope, its standard error, the loss, and the counts of choice sets, rows and multiple choices.
    """
    solution, *counts = fit_exact(load(spark, data_dir, "choice_sets"))
    report_fit(
        spark,
        out_dir or new_folder(spark, "clogit_fit_exact"),
        "clogit_exact",
        solution,
    )
    schema = f"{_SLOPE_COLUMNS}, n_choosers BIGINT, n_rows BIGINT, n_multiple BIGINT"
    return create_local_dataframe(spark, [(*Slope.of(solution), *counts)], schema)


def clogit_bootstrap(
    spark: SparkSession, data_dir: str, n_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate the bootstrap standard error of the slope on quality by resampling choosers.

    Returns one row. Unlike the model-based standard error, ``boot_se`` is robust to model misspecification.
    Resampling is deterministic for a given seed.
    """
    chooser_menus = _load_chooser_menus(spark, data_dir)
    fit = menus.fit_slope(chooser_menus)
    g = Slope.of(fit.solution).g
    bootstrap_slopes = (
        () if g is None else menus.refit_resamples(chooser_menus, g, n_resamples, seed)
    )
    row = (
        g,
        bootstrap_slopes.std(ddof=1) if len(bootstrap_slopes) > 1 else None,
        fit.n_choosers,
        n_resamples,
    )
    return create_local_dataframe(
        spark, [row], "g DOUBLE, boot_se DOUBLE, n_choosers BIGINT, n_resamples INT"
    )


def clogit_fit_quality_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit choice on quality, distance and alternative-specific intercepts using per-chooser choice sets.

    Returns one row per offered alternative, with both slopes repeated on each row. A small penalty keeps the
    intercepts of never-chosen alternatives finite.
    """
    return fit_with_intercepts(
        load(spark, data_dir, "choice_sets"), ["quality", "distance"]
    ).coefficients()


def clogit_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficient estimates, standard errors and z-statistics for the fit on quality, distance and intercepts.

    Returns one row per slope and per offered alternative. Standard errors come from the full penalised Hessian.
    """
    return summarise(
        fit_with_intercepts(
            load(spark, data_dir, "choice_sets"), ["quality", "distance"]
        )
    )


def clogit_train_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit intercepts and a slope on quality, save them as ``clogit_model``, and score with the saved model.

    Returns one row per chooser and offered alternative with finite quality, whether or not a choice was observed.
    """
    choice_sets = load(spark, data_dir, "choice_sets")
    return MenuModel.train(
        choice_sets, out_dir or new_folder(spark, "clogit_train_and_score")
    ).score(choice_sets)


def menu_probabilities(
    spark: SparkSession,
    data_dir: str,
    g: float = SUPPLIED_SLOPE,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the choice probabilities within each chooser's choice set at the supplied coefficients.

    Returns one row per chooser and offered alternative with finite quality. Probabilities are clamped.
    """
    model = _load_model(spark, data_dir, g, model_dir)
    return menu_scoring.menu_probabilities(load(spark, data_dir, "choice_sets"), *model)


def menu_marginal_effects(
    spark: SparkSession,
    data_dir: str,
    g: float = SUPPLIED_SLOPE,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute own and cross marginal effects of quality at the supplied coefficients, averaged over choice sets.

    Returns one row per ordered pair of alternatives that co-occur in a choice set, with their co-occurrence count.
    """
    model = _load_model(spark, data_dir, g, model_dir)
    return menu_scoring.menu_marginal_effects(
        load(spark, data_dir, "choice_sets"), *model
    )


def menu_counterfactual_shares(
    spark: SparkSession, data_dir: str, pattern: str = OTHER_GROUP
) -> DataFrame:
    """Predict shares on per-chooser choice sets, before and after removing the matching alternatives.

    Returns one row per offered alternative. Choosers of a removed alternative are dropped, and the slope is refitted.
    """
    return menus.counterfactual_shares(_load_chooser_menus(spark, data_dir), pattern)


def nested_logit_counterfactual(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str = OTHER_GROUP,
) -> DataFrame:
    """Fit a nested logit with areas as nests, and predict the shares after removing the matching alternatives.

    Returns one row per offered alternative, with both slopes and ``tau`` repeated on each row. When tau is below 1,
    choosers of a removed program tend to substitute within its area. The report records whether the fit converged
    and whether tau is at a bound.
    """
    fit = fit_nested(
        menus.prepare_menus(
            load(spark, data_dir, "choice_sets"), ["quality", "distance"]
        )
    )
    out_dir = out_dir or new_folder(spark, "nested_logit_counterfactual")
    report_fit(
        spark, out_dir, "nested_logit", fit.solution, tau_on_bound=fit.tau_on_bound
    )
    return fit.shares(pattern)


def menu_independence_test(
    spark: SparkSession, data_dir: str, pattern: str = OTHER_GROUP
) -> DataFrame:
    """Test the independence of irrelevant alternatives (IIA) assumption that the counterfactual relies on.

    Returns one row: the slopes before and after removing the matching alternatives, their standard errors, a
    chi-squared statistic and its p-value.
    """
    return menus.independence_test(_load_chooser_menus(spark, data_dir), pattern)


def _load_chooser_menus(spark: SparkSession, data_dir: str) -> menus.Menus:
    return menus.prepare_menus(load(spark, data_dir, "choice_sets"))


def _load_shared_menu(
    spark: SparkSession, data_dir: str, top: int | None = None
) -> SharedMenu:
    return SharedMenu.of(alternatives(load(spark, data_dir, "students"), top))


def _scored_alternatives(
    spark: SparkSession, data_dir: str, model: MenuModel
) -> DataFrame:
    return shared_menu.with_probabilities(
        alternatives(load(spark, data_dir, "students")), *model
    )


def _load_model(
    spark: SparkSession, data_dir: str, g: float, model_dir: str | None
) -> MenuModel:
    model = (
        MenuModel.load(spark, model_dir)
        if model_dir
        else MenuModel(load(spark, data_dir, "clogit_coefs"), g)
    )
    if model.g is None:
        raise ValueError(
            f"the model in {model_dir} has no coefficients, as after a fit without a finite optimum"
        )
    return model
