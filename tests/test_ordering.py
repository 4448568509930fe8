"""Test order-dependent operators against plain Python, with rows spread across many partitions."""

from random import Random

import pytest
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from choicespark.frames import create_local_dataframe
from choicespark.operators.ordering import accumulate_by_score, kth_highest, number_rows
from tests.support import assert_rows, configured


def test_numbers_rows_across_balanced_partitions_with_skewed_scores(spark):
    rng = Random(0)
    ids = rng.sample(range(9999), 2000)
    rows = [
        (row_id, rng.choice([300, 300, None, rng.randrange(600)])) for row_id in ids
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = number_rows(
            create_local_dataframe(spark, rows, "id INT, score INT"),
            [desc_nulls_last("score"), "id"],
            "n",
        )
        partition_sizes = numbered_df.groupBy(spark_partition_id()).count().collect()
    assert_rows(
        numbered_df,
        sorted(
            (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
        ),
    )
    assert max(size["count"] for size in partition_sizes) < len(rows) / 4


def test_cumulative_aggregates_span_full_integer_range(spark):
    scores = [-(2**31), -65537, -1, 0, 1, 65535, 65536, 10**9, 2**31 - 1]
    values = [None, None, 2.0, 1.0, None, 5.0, None, 4.0, 7.0]
    rows = [(score, 2, value) for score, value in zip(scores, values)]
    per_score_df = create_local_dataframe(
        spark, rows, "score INT, n BIGINT, top DOUBLE"
    )
    running_max = [None, None, 2, 2, 2, 5, 5, 5, 7]
    assert_rows(
        accumulate_by_score(per_score_df, ["n"], ["top"]),
        list(zip(scores, range(2, 20, 2), running_max)),
    )


@pytest.mark.parametrize(
    ("k", "plain", "weighted"),
    [(1, 9, 9), (3, 7, 9), (4, -2, 7), (7, None, -2), (8, None, None)],
)
def test_kth_highest_counts_ties_separately(spark, k, plain, weighted):
    df = create_local_dataframe(
        spark, [(7, 1), (9, 3), (None, 5), (7, 2), (-2, 1)], "score INT, n INT"
    )
    assert kth_highest(df, "score", k) == plain
    assert kth_highest(df, "score", k, weight="n") == weighted
