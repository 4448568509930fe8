"""Test prefix sums and monotonic IDs over a sort order that spans multiple partitions."""

import random

from pyspark.sql.functions import col, desc

from choicespark.frames import create_local_dataframe
from choicespark.operators.prefix_sums import (
    with_monotonic_ids,
    with_exclusive_prefix_sums,
)
from tests.support import assert_rows, configured

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_prefix_sums_accumulate_across_partitions_per_group(spark):
    rng = random.Random(3)
    rows = [
        (i, rng.choice(["hot"] * 6 + ["x", "y", None]), rng.randrange(9))
        for i in range(300)
    ]
    with configured(spark, NO_COALESCE_CONF):
        result_df = with_exclusive_prefix_sums(
            create_local_dataframe(spark, rows, "i int, g string, v int"),
            ["i"],
            "g",
            before=col("v"),
        )
    assert_rows(
        result_df,
        [
            (i, g, v, sum(prev_v for _, prev_g, prev_v in rows[:i] if prev_g == g))
            for i, g, v in rows
        ],
    )


def test_monotonic_ids_follow_sort_order(spark):
    with configured(spark, NO_COALESCE_CONF):
        rows = with_monotonic_ids(spark.range(300), [desc("id")], "place").collect()
    assert [row.id for row in sorted(rows, key=lambda row: row.place)] == list(
        reversed(range(300))
    )
