"""Rank-ordered logit (Beggs, Cardell and Hausman, 1981) of full ranked lists on school quality and distance.

Each list is treated as a sequence of choices, where an entry's choice set is itself and all lower-ranked entries.
These choices are never exploded into rows; a single backward pass over the list accumulates their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from choicespark.frames import create_local_dataframe
from choicespark.functions.geo import miles_from_home
from choicespark.functions.ranked_lists import get_slot_numbers
from choicespark.models.blocks import DistributedBlocks
from choicespark.models.newton import Evaluation, Solution, minimize
from choicespark.models.separation import (
    MAX_FEATURE_DIFFERENCE,
    largest_gains,
    log_sizes,
    build_separation_check,
)
from choicespark.operators.admissions import school_intake
from choicespark.operators.applications import deduplicate_choices
from choicespark.operators.directory import canonical_schools, home_locations
from choicespark.operators.lookup import Lookup
from choicespark.session import run_concurrently

_FEATURES = ("quality", "distance")


def fit_rank_ordered(
    students: DataFrame, schools: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return one row with both fitted slopes, the loss, and the number of lists with at least two valid schools.

    A school is valid if its quality and distance are finite. Only its first occurrence in a list is used.
    """
    features_df = _list_features(students, schools, districts)
    blocks = DistributedBlocks(
        features_df,
        partial(_pack_ranked_lists, get_slot_numbers(students)),
        width=len(features_df.columns) * len(_FEATURES),
    )
    (n_students,) = blocks.total(
        lambda *by_length: [sum(lists.shape[2] for lists in by_length)]
    ) or [0]

    def evaluate(slopes: np.ndarray) -> Evaluation:
        return Evaluation(*blocks.total(partial(_evaluate_ranked_lists, slopes)))

    def compute_gains(directions: np.ndarray, scales: np.ndarray) -> np.ndarray:
        return blocks.total(
            lambda *lists: [
                largest_gains(directions, scales, _adjacent_differences(lists))
            ],
            [np.maximum],
        )[0]

    separation_check = build_separation_check(
        lambda: blocks.total(lambda *lists: log_sizes(_adjacent_differences(lists))),
        compute_gains,
    )
    solution = (
        minimize(evaluate, np.zeros(len(_FEATURES)), separation_check)
        if n_students
        else Solution()
    )
    slopes = solution.point if solution.converged else (None, None)
    schema = "g_quality DOUBLE, g_distance DOUBLE, nll DOUBLE, n_students BIGINT"
    return create_local_dataframe(
        students.sparkSession, [(*slopes, solution.loss, n_students)], schema
    )


def _list_features(
    students: DataFrame, schools: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return one row per student with the quality and distance of the school in each slot."""
    rated_schools = canonical_schools(schools).join(
        school_intake(students), "schoolcode"
    )
    school_lookup, home_lookup = run_concurrently(
        students.sparkSession,
        [
            lambda: Lookup(
                rated_schools.select("schoolcode", "quality", "ssslong", "ssslat"),
                "schoolcode",
            ),
            lambda: Lookup(home_locations(districts), "jssdistrict"),
        ],
    )
    slots = get_slot_numbers(students)
    join_keys = {f"site{slot}": [f"schoolcode{slot}"] for slot in slots}
    return school_lookup.attach_each(
        home_lookup.attach(deduplicate_choices(students)), "student_id", join_keys
    ).select(
        *(col(f"site{slot}.quality").alias(f"quality{slot}") for slot in slots),
        *(miles_from_home(f"site{slot}").alias(f"distance{slot}") for slot in slots),
    )


def _pack_ranked_lists(slots: range, students: pa.Table) -> list[np.ndarray]:
    """Return one array of shape (entries, features, lists) for each list length of 2 or more."""
    values = np.array(
        [[students[f"{name}{slot}"].to_numpy() for slot in slots] for name in _FEATURES]
    ).T
    is_valid = np.isfinite(values).all(axis=2)
    lengths = is_valid.sum(axis=1, keepdims=True)
    values = values.clip(-MAX_FEATURE_DIFFERENCE, MAX_FEATURE_DIFFERENCE)
    by_length = [
        values[is_valid & (lengths == length)].reshape(-1, length, len(_FEATURES))
        for length in slots[1:]
    ]
    return [np.ascontiguousarray(lists.transpose(1, 2, 0)) for lists in by_length]


def _adjacent_differences(by_length: Sequence[np.ndarray]) -> np.ndarray:
    """Return the feature differences between each entry and its predecessor.

    Adjacent pairs suffice for the separation check: if no entry gains utility over its predecessor, then by
    transitivity none gains over any higher-ranked entry.
    """
    return np.hstack([diffs for lists in by_length for diffs in np.diff(lists, axis=0)])


def _evaluate_ranked_lists(slopes: np.ndarray, *by_length: np.ndarray) -> Evaluation:
    """Compute the loss and derivatives in a backward pass, keeping a running log-sum-exp, mean and covariance."""
    loss = 0.0
    gradient = np.zeros(len(slopes))
    hessian = np.zeros((len(slopes), len(slopes)))
    for lists in by_length:
        log_sum = slopes @ lists[-1]
        mean = lists[-1]
        covariance = 0.0
        for entry in lists[-2::-1]:
            utility = slopes @ entry
            nll = np.logaddexp(0, log_sum - utility)
            p, p_rest = np.exp(-nll), -np.expm1(-nll)
            diff = mean - entry
            covariance = p_rest * (covariance + p * diff[:, None] * diff[None, :])
            log_sum = np.logaddexp(utility, log_sum)
            mean = p * entry + p_rest * mean
            loss += nll.sum()
            gradient += diff @ p_rest
            hessian += covariance.sum(axis=2)
    return Evaluation(loss, gradient, hessian)
