"""Test that approximate quantiles stay within their stated rank error bounds."""

import math

import pytest

from choicespark.plans.admissions import approx_school_score_quantiles
from choicespark.plans.geography import approx_distance_quantiles
from tests.brute_force import group_rows, select


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def tables(request):
    """Return an input directory. The larger sample has enough rows to make the sketches approximate."""
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates_df, exact_rows, quantiles, rank_error):
    values_by_key = {
        key: sorted(value for (value,) in values)
        for key, values in group_rows(exact_rows).items()
    }
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(values)) for key, values in values_by_key.items()
    )
    for key, n, *estimates in rows:
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = math.floor((quantile - rank_error) * n)
            max_rank = math.ceil((quantile + rank_error) * n)
            # On some processors, distances from Spark and the reference engine differ in the last bit.
            assert (
                pytest.approx(estimate, rel=1e-14)
                in values_by_key[key][max(min_rank, 1) - 1 : max_rank]
            )


def test_school_score_quantiles(spark, tables):
    scores = select(
        tables, "SELECT schoolcode, score FROM admitted WHERE score IS NOT NULL"
    )
    assert_quantiles(
        approx_school_score_quantiles(spark, tables), scores, [0.1, 0.5, 0.9], 0.002
    )


def test_distance_quantiles(spark, tables):
    distances = select(
        tables,
        "SELECT slot, distance FROM located WHERE schoolcode IS NOT NULL AND isfinite(distance)",
    )
    assert_quantiles(
        approx_distance_quantiles(spark, tables), distances, [0.5, 0.9, 0.99], 0.002
    )
