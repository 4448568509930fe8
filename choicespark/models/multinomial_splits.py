"""Batched multinomial logit fits on score, one per chooser group or cross-validation fold."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, expr, pmod

from choicespark.frames import create_local_dataframe
from choicespark.functions.numeric import constant
from choicespark.models import blocks
from choicespark.models.multinomial import (
    MultinomialFit,
    ChoiceTotals,
    count_choices,
    collect_profiles,
    collect_totals,
    solve,
    solve_batch,
    collect_totals_per_sample,
)
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import number_rows
from choicespark.workspace import checkpoint

# Maximum number of large groups whose coefficients are held in memory at once.
_GROUPS_PER_PASS = 1_000


def fit_per_group(chosen: DataFrame, group_col: str) -> DataFrame:
    """Fit a multinomial logit on ``score`` for each non-null value of ``group_col``.

    Tasks receive counts aggregated by (alt, score) rather than individual choosers. The rare groups with too many
    aggregated rows for one task are fitted in distributed batches using the same solver.
    """
    grouped = chosen.filter(col(group_col).isNotNull()).groupBy(
        group_col, "alt", "score"
    )
    counts = checkpoint(grouped.agg(count("*").alias("n")))
    fit_schema = (
        "alt STRING, n_choosers BIGINT, fitted BOOLEAN, intercept DOUBLE, slope DOUBLE"
    )
    large_groups = (
        counts.groupBy(group_col)
        .count()
        .filter(col("count") > blocks.MAX_LOCAL_ROWS)
        .select(group_col)
    )
    large_fits = []
    if n_large := large_groups.count():
        group_lookup = Lookup(
            number_rows(large_groups, [group_col], "number"), group_col
        )
        for batch_start in range(1, n_large + 1, _GROUPS_PER_PASS):
            batch_size = min(_GROUPS_PER_PASS, n_large + 1 - batch_start)
            batch_keys = group_lookup.table.selectExpr(
                group_col, f"int(number - {batch_start}) AS sample"
            )
            batch_keys = Lookup(
                batch_keys.filter(f"sample BETWEEN 0 AND {batch_size - 1}"), group_col
            )
            rows = _fit_samples(
                checkpoint(batch_keys.attach(counts, "inner")), batch_size
            )
            batch_fits = create_local_dataframe(
                chosen.sparkSession, rows, f"sample INT, {fit_schema}"
            )
            large_fits.append(
                batch_keys.table.join(checkpoint(batch_fits), "sample").drop("sample")
            )
        counts = group_lookup.attach(counts, "left_anti")

    small_fits = counts.groupBy(group_col).applyInArrow(
        _fit_group, f"{group_col} {dict(counts.dtypes)[group_col]}, {fit_schema}"
    )
    return reduce(DataFrame.union, large_fits, small_fits)


def cross_validate(chosen: DataFrame, n_folds: int = 5) -> DataFrame:
    """Compute the held-out log loss of the score model and a choice-share baseline, with folds assigned by student ID.

    Test sets include only choosers of alternatives that could be fitted. The input is scanned once, and all
    training and test samples are aggregated together from the same counts.
    """
    counts = count_choices(
        chosen.withColumn("fold", pmod("student_id", n_folds)), "score", "fold"
    )
    sample_filters = [
        expr(f"fold {op} {fold}") for op in ("<>", "=") for fold in range(n_folds)
    ]
    totals = collect_totals(counts, ["score"], sample_filters)
    train_totals = [train.without_one_sided() for train in totals[:n_folds]]
    alt_filters = [
        array_contains(constant(train.alts.tolist(), "array<string>"), col("alt"))
        for train in train_totals
    ]
    combined_filters = [
        sample_filter & alt_filter
        for sample_filter, alt_filter in zip(sample_filters, alt_filters * 2)
    ]
    profiles = collect_profiles(
        counts,
        ["score"],
        combined_filters,
        max(len(train.alts) for train in train_totals),
    )

    rows = []
    for fold, (train, held_out) in enumerate(zip(train_totals, totals[n_folds:])):
        test = held_out.only(np.isin(held_out.alts, train.alts))
        n_train, n_test = train.n.sum(), test.n.sum()
        log_loss = baseline_loss = None
        if n_test:
            baseline_loss = (
                test.n
                @ np.log(n_train / train.n[np.isin(train.alts, test.alts)])
                / n_test
            )
            fit = MultinomialFit(train, solve(train, profiles[fold]))
            log_loss = (
                fit.loss_on(test, profiles[n_folds + fold]) / n_test
                if fit.solution.converged
                else None
            )
        if len(held_out.alts):
            rows.append((fold, n_train, n_test, log_loss, baseline_loss))
    schema = (
        "fold INT, n_train BIGINT, n_test BIGINT, log_loss DOUBLE, baseline_loss DOUBLE"
    )
    return create_local_dataframe(chosen.sparkSession, rows, schema)


def _fit_samples(counts: DataFrame, n_samples: int) -> list[tuple]:
    """Fit one model per ``sample``, sharing a single pass over the scores for each Newton step."""
    score_counts = counts.groupBy("sample", "score").agg(F.sum("n"))
    totals = collect_totals_per_sample(counts, ["score"], n_samples)
    width = 2 * max(len(sample_totals.alts) for sample_totals in totals)
    score_blocks = blocks.DistributedBlocks(
        score_counts, lambda table: [column.to_numpy() for column in table], width
    )

    def aggregate_profiles(
        measure_fns: Mapping[int, blocks.MeasureFn],
    ) -> dict[int, tuple]:
        def measure_samples(
            samples: np.ndarray, scores: np.ndarray, n: np.ndarray
        ) -> list:
            row_indices = {
                sample: np.flatnonzero(samples == sample) for sample in measure_fns
            }
            return [
                stat
                for sample, idx in row_indices.items()
                for stat in measure_fns[sample](scores[idx, None], n[idx])
            ]

        stats = score_blocks.total(measure_samples)
        return dict(zip(measure_fns, batched(stats, len(stats) // len(measure_fns))))

    fits = map(MultinomialFit, totals, solve_batch(totals, aggregate_profiles))
    return [row for sample, fit in enumerate(fits) for row in _fit_to_rows(sample, fit)]


def _fit_group(counts: pa.Table) -> pa.Table:
    alts, alt_indices = np.unique(counts["alt"].to_numpy(), return_inverse=True)
    scores, score_indices = np.unique(
        counts["score"].to_numpy().astype(float), return_inverse=True
    )
    crosstab = np.zeros((len(alts), len(scores)), dtype=np.int64)
    crosstab[alt_indices, score_indices] = counts["n"].to_numpy()
    alt_scores = np.where(crosstab > 0, scores, np.nan)
    min_scores = np.nanmin(alt_scores, axis=1, keepdims=True)
    max_scores = np.nanmax(alt_scores, axis=1, keepdims=True)
    totals = ChoiceTotals(
        alts,
        crosstab.sum(axis=1),
        crosstab @ scores[:, None],
        min_scores,
        max_scores,
        scores[crosstab.argmax(axis=1), None],
    )
    fit = MultinomialFit(
        totals,
        solve(
            totals, lambda measure_fn: measure_fn(scores[:, None], crosstab.sum(axis=0))
        ),
    )

    fields = [
        counts.field(0),
        counts.field("alt"),
        ("n_choosers", pa.int64()),
        ("fitted", pa.bool_()),
    ]
    schema = pa.schema([*fields, ("intercept", pa.float64()), ("slope", pa.float64())])
    return pa.table(list(zip(*_fit_to_rows(counts[0][0].as_py(), fit))), schema=schema)


def _fit_to_rows(key: object, fit: MultinomialFit) -> list[tuple]:
    """Convert a fit to output rows. A group with one alternative has no choice to model and is marked as not fitted."""
    is_fitted = fit.solution.converged and len(fit.totals.alts) > 1
    return [
        (key, alt, n, is_fitted, *(coefs if is_fitted else (None, None)))
        for alt, n, *coefs in fit.coefficient_rows()
    ]
