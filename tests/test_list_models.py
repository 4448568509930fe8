"""Tests comparing the ranked-list models with brute-force reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import TaskContext

from choicespark.models import blocks
from choicespark.plans.geography import rank_ordered_logit_fit
from tests import brute_force
from tests.brute_force import group_rows, select
from tests.support import assert_rows, create_input_df, make_student

FIRST_OCCURRENCE_CLAUSE = "QUALIFY row_number() OVER (PARTITION BY student_id, schoolcode ORDER BY slot) = 1 ORDER BY slot"


def expected_strengths(rankings):
    codes = sorted({code for ranking in rankings for code in ranking})
    pairs = [pair for ranking in rankings for pair in combinations(ranking, 2)]
    dummies = dict(zip(codes, np.eye(len(codes))))
    fit = brute_force.fit(
        [(np.array([dummies[winner], dummies[loser]]), 0) for winner, loser in pairs],
        len(codes),
    )
    wins = Counter(winner for winner, _ in pairs)
    losses = Counter(loser for _, loser in pairs)
    return [
        (code, wins[code], losses[code], strength)
        for code, strength in zip(codes, fit.coefficients)
    ]


def create_students_df(spark, rankings):
    choices_by_student = [
        {slot: (code, "Business") for slot, code in enumerate(ranking, start=1)}
        for ranking in rankings
    ]
    return create_input_df(
        spark,
        "students",
        [
            make_student(student_id, None, choices)
            for student_id, choices in enumerate(choices_by_student)
        ],
    )


def test_rank_ordered_logit_matches_brute_force(spark, data_dir):
    rows = select(
        data_dir,
        f"""SELECT student_id, quality, distance FROM located JOIN school_intake USING (schoolcode)
            WHERE isfinite(quality) AND isfinite(distance) {FIRST_OCCURRENCE_CLAUSE}""",
    )
    rankings = [
        np.array(ranking) for ranking in group_rows(rows).values() if len(ranking) > 1
    ]
    fit = brute_force.fit(
        [
            (ranking[start:], 0)
            for ranking in rankings
            for start in range(len(ranking) - 1)
        ]
    )
    assert_rows(
        rank_ordered_logit_fit(spark, data_dir),
        [(*fit.coefficients, fit.nll, len(rankings))],
        rel=1e-7,
    )


def test_block_aggregation_uses_at_most_one_task_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    distributed_blocks = blocks.DistributedBlocks(
        spark.range(0, 5 * n_cores, numPartitions=5 * n_cores),
        lambda rows: [rows["id"].to_numpy()],
        1,
    )
    partition_ids, n_rows = distributed_blocks.total(
        lambda ids: ({TaskContext.get().partitionId()}, len(ids)), [set.union, np.add]
    )
    assert len(partition_ids) <= n_cores and n_rows == 5 * n_cores


@pytest.mark.parametrize(
    ("job", "expected"), [(rank_ordered_logit_fit, [(None, None, None, 0)])]
)
def test_empty_input(spark, empty_dir, job, expected):
    assert_rows(job(spark, empty_dir), expected)
