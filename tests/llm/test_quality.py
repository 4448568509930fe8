import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from choicespark.frames import create_local_dataframe
from choicespark.llm import jobs
from choicespark.llm.quality import STATISTICS, drop_low_quality, evaluate_quality
from choicespark.llm.robust import chi_square_cdf, chi_square_quantile, fit_mcd
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_prose,
    uses_python_workers,
    assert_same_rows,
    words,
)


def compute_text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeated_words,
        len(tokens) < 10 or 100 * n_repeated_words > 20 * len(tokens),
    )


def compute_features_and_noise_variances(text):
    n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words, _ = (
        compute_text_statistics(text)
    )
    n_lines = sum(bool(words(line)) for line in text.split("\n"))
    pattern_ratios = (
        sum(bool(regex.search(pattern, word)) for word in words(text)) / n_words
        for pattern in (r"\p{Lu}", r"[^\p{L}\p{M}]")
    )
    ratios = [
        n_symbols / n_chars,
        *pattern_ratios,
        n_duplicate_lines / n_lines,
        n_repeated_words / n_words,
    ]
    return [np.log(n_chars / n_words), *np.arcsin(np.sqrt(ratios))], 0.25 / np.array(
        [n_words, n_chars, n_words, n_words, n_lines, n_words / 10]
    )


def squared_mahalanobis_distances(points, estimate, point_noise_vars=None):
    n, centre, covariance, noise_var = estimate
    ridge = np.maximum(noise_var - covariance.diagonal(), noise_var / np.sqrt(1 + n))
    excess_var = (
        np.zeros_like(points)
        if point_noise_vars is None
        else np.maximum(point_noise_vars - noise_var, 0)
    )
    point_covariances = covariance + (ridge + excess_var)[:, None] * np.eye(6)
    return np.einsum(
        "ni,nij,nj->n",
        points - centre,
        np.linalg.inv(point_covariances),
        points - centre,
    )


def compute_reference_estimates(
    points, noise_vars, support_fraction, priors=(None, None)
):
    """Return a group's raw and reweighted MCD estimates, using the parent group's estimates as priors."""

    def compute_weighted_estimate(weights, fraction, prior=None):
        n = weights.sum()
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, 6), 8
        )
        mean = weights @ points / max(n, 1e-9)
        noise_sum = weights @ noise_vars
        scatter = consistency_factor * (weights * (points - mean).T) @ (points - mean)
        if prior is None:
            return n, mean, scatter / n, noise_sum / n
        k, m = 2 * np.exp(-n / 50), 50 * np.exp(-n / 50)
        scatter += m * prior[2] + k * n / (n + k) * np.outer(
            mean - prior[1], mean - prior[1]
        )
        return (
            n + m,
            (n * mean + k * prior[1]) / (n + k),
            scatter / (n + m),
            (noise_sum + m * prior[3]) / (n + m),
        )

    distances = (
        (points - np.median(points, axis=0)) ** 2 / noise_vars.mean(axis=0)
    ).sum(axis=1)
    for _ in range(10):
        support_weights = np.clip(
            support_fraction * len(points) - distances.argsort().argsort(), 0, 1
        )
        distances = squared_mahalanobis_distances(
            points, compute_weighted_estimate(support_weights, support_fraction)
        )
    raw_estimate = compute_weighted_estimate(
        support_weights, support_fraction, priors[0]
    )
    return raw_estimate, compute_weighted_estimate(
        1.0
        * (
            squared_mahalanobis_distances(points, raw_estimate)
            <= chi_square_quantile(0.975, 6)
        ),
        0.975,
        priors[1],
    )


@pytest.fixture(scope="module")
def result(spark, larger_sample_dir):
    return jobs.quality_rules(spark, larger_sample_dir)


def test_predictions_and_distances_match_sort_based_reference(result, sample_docs):
    docs = [doc for doc in sample_docs if not compute_text_statistics(doc["text"])[-1]]
    points, noise_vars = map(
        np.array,
        zip(*(compute_features_and_noise_variances(doc["text"]) for doc in docs)),
    )
    langs, sources = (
        np.array([doc[column] for doc in docs]) for column in ("lang", "source")
    )
    expected = np.zeros(len(docs))
    corpus_estimates = compute_reference_estimates(points, noise_vars, 0.5)
    for lang in set(langs):
        lang_estimates = compute_reference_estimates(
            points[langs == lang], noise_vars[langs == lang], 0.5, corpus_estimates
        )
        for source in set(sources[langs == lang]):
            group_mask = (langs == lang) & (sources == source)
            support_fraction = 0.75 - 0.25 * np.exp(-group_mask.sum() / 50)
            _, estimate = compute_reference_estimates(
                points[group_mask],
                noise_vars[group_mask],
                support_fraction,
                lang_estimates,
            )
            expected[group_mask] = squared_mahalanobis_distances(
                points[group_mask], estimate, noise_vars[group_mask]
            )

    rows_by_id = {row.doc_id: row for row in result.collect()}
    actual = [rows_by_id[doc["doc_id"]] for doc in docs]
    assert [row.kept for row in actual] == list(
        expected <= chi_square_quantile(1 - 1e-4, 6)
    )
    # The two implementations are initialised differently, so they may converge to slightly different subsets.
    assert np.median(np.abs(np.log([row.distance for row in actual] / expected))) < 0.05
    assert all(row.converged for row in actual)


def test_statistics_match_brute_force_and_predictions_match_labels(
    result, larger_sample_dir, sample_docs
):
    rows = result.collect()
    assert_same_rows(
        (row[:7] for row in rows),
        [(doc["doc_id"], *compute_text_statistics(doc["text"])) for doc in sample_docs],
    )
    assert not uses_python_workers(result)

    predictions = {row.doc_id: row.kept for row in rows if not row.base_failed}
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    labels = [row for row in labels if row["doc_id"] in predictions]
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"]]) > 0.99
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if not row["quality"]])
        < 0.1
    )


def test_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = random_prose(rng, 120_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text + " " + long_text[:5000]),
        (2, "spam " * 100_000),
        (3, "a b c d e f\n\n \na b c d e f\r\na b c d e f\n \n<x> #1 50% & more|"),
        (4, random_prose(rng, 50), None, None),
        (5, "x" * 200_000),
    ]
    result = evaluate_quality(documents(spark, rows)).collect()
    assert result[0].__fields__[:8] == ["doc_id", *STATISTICS, "base_failed", "kept"]
    assert_same_rows(
        (row[:7] for row in result),
        [(row[0], *compute_text_statistics(row[1])) for row in rows],
    )
    assert all(
        row.kept is False and row.distance is None for row in result if row.base_failed
    )
    assert all(
        row.kept is not None and row.distance >= 0
        for row in result
        if not row.base_failed
    )


def test_detects_outliers_per_source_with_language_prior_for_small_sources(spark):
    rng = random.Random(2)

    def generate_table_text():
        return " | ".join(words(random_prose(rng, 80)))

    inliers = [(i, random_prose(rng, 120), "en", "news") for i in range(150)]
    inliers += [(200 + i, generate_table_text(), "xx", "tables") for i in range(120)]
    inliers += [
        (400, random_prose(rng, 120), "en", "tiny"),
        (None, random_prose(rng, 120), "en", None),
        inliers[0],
    ]
    # Outliers make up a fifth of the news source, so a non-robust covariance estimate would mask them.
    outliers = [(500 + i, generate_table_text(), "en", "news") for i in range(36)]
    outliers += [
        (600, generate_table_text(), "en", "tiny"),
        (None, generate_table_text(), "en", "news"),
        (0, generate_table_text(), "en", "news"),
    ]
    outliers += [
        (601, random_prose(rng, 120).upper(), "en", "news"),
        (602, random_prose(rng, 120), "xx", "tables"),
    ]
    docs = documents(spark, inliers + outliers)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows((row[:4] for row in filtered_df.collect()), inliers)


def test_keeps_inliers_at_any_source_size_and_rejects_correlation_outliers(spark):
    rng = random.Random(4)

    def generate_text(capital_rate, period_rate):
        tokens = words(random_prose(rng, 1000).lower().replace(".", ""))
        tokens = [
            word.capitalize() if rng.random() < capital_rate else word
            for word in tokens
        ]
        return " ".join(word + "." * (rng.random() < period_rate) for word in tokens)

    # In this source, capitalisation and period rates are positively correlated.
    inliers = [
        (generate_text(rate, rate), "en", "news")
        for rate in np.linspace(0.03, 0.3, 400).tolist()
    ]
    for size in (20, 99, 100):
        inliers += [
            (" | ".join(words(random_prose(rng, 80))), "en", f"{size} tables")
            for _ in range(size)
        ]
    outliers = [
        (generate_text(0.08, 0.24), "en", "news"),
        (generate_text(0.24, 0.08), "en", "news"),
    ]
    quality_df = evaluate_quality(
        documents(spark, [(i, *row) for i, row in enumerate(outliers + inliers)])
    )
    assert sorted(row.doc_id for row in quality_df.filter("NOT kept").collect()) == [
        0,
        1,
    ]


def test_mcd_warns_when_not_converged(spark):
    skewed_points = np.random.default_rng(5).lognormal(size=(500, 2)) @ [
        [1, 1],
        [0, 0.01],
    ]
    points_df = create_local_dataframe(
        spark, [(0, *point) for point in skewed_points], "pool int, x double, y double"
    )
    with pytest.warns(RuntimeWarning, match="still improving"):
        assert (
            fit_mcd(points_df, ["x", "y"], 0.5, max_steps=2).table.first().converged
            is False
        )


def test_mcd_inliers_match_exhaustive_search(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=12) * 100
    points = np.column_stack([x, x + rng.uniform(-8, 8, 12)])
    points = np.vstack([points, [[60, -60], [65, -55], [55, -70], [70, -62]]])
    best_subset = min(
        itertools.combinations(range(16), 12),
        key=lambda subset: np.linalg.det(np.cov(points[list(subset)].T)),
    )

    rows = [(0, i, *point) for i, point in enumerate(points)]
    points_df = create_local_dataframe(
        spark, rows, "pool int, i int, x double, y double"
    )
    estimates = fit_mcd(points_df, ["x", "y"])
    inliers = (
        estimates.with_distance(points_df)
        .filter(f"distance <= {chi_square_quantile(0.975, 2)}")
        .collect()
    )
    assert sorted(row.i for row in inliers) == list(best_subset)
    assert inliers[0].centre == pytest.approx(points[list(best_subset)].mean(axis=0))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
