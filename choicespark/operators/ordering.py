"""Order-dependent operators that avoid moving a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from choicespark.frames import create_local_dataframe
from choicespark.functions.numeric import constant
from choicespark.workspace import checkpoint

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
# A 32-bit score splits into at most 65,536 ranges of at most 65,536 values.
_RANGE_BITS = 16


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Spark keeps one row per key in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def kth_highest(
    df: DataFrame, column: str, k: int, weight: str | None = None
) -> int | float | None:
    """Return the k-th highest non-null value, counting duplicates, or None if there are fewer than k values.

    Only the counts of the top k distinct values are collected to the driver. ``weight`` names a column
    holding the number of records each row represents.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    count_expr = F.sum(weight) if weight else F.count("*")
    counts = df.filter(col(column).isNotNull()).groupBy(column).agg(count_expr)
    cumulative_count = 0
    for value, count in counts.orderBy(desc(column)).limit(k).collect():
        cumulative_count += count
        if cumulative_count >= k:
            return value
    return None


def top_k_with_ties(
    df: DataFrame,
    column: str,
    k: int,
    *,
    all_if_fewer: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return the top k rows with ties. With fewer than k non-null values, return none, or all if ``all_if_fewer``."""
    threshold = kth_highest(df, column, k, weight)
    if threshold is not None:
        return df.filter(col(column) >= threshold)
    return df.filter(col(column).isNotNull() & lit(all_if_fewer))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must have no ties.

    Each range partition is sorted and numbered independently, then offset by the row count of earlier partitions.
    Range boundaries are sampled, so the checkpoint keeps them consistent across both steps.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_row": monotonically_increasing_id() % 2**_ROW_BITS,
            }
        )
    )
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = get(constant(list(offsets), "array<bigint>"), "_range")
    return partitioned.select(*df.columns, (offset + col("_row")).alias(output_column))


def accumulate_by_score(
    per_score: DataFrame, sums: Sequence[str], maxima: Sequence[str] = ()
) -> DataFrame:
    """Compute running sums and maxima in ascending score order, given one row per distinct non-null ``score``.

    Each score range is a separate window partition, seeded with a row holding the aggregates of all lower ranges.
    """
    spark = per_score.sparkSession
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    with_ranges = checkpoint(
        per_score.select(
            shiftright("score", _RANGE_BITS).alias("_range"), "score", *aggregates
        )
    )
    range_totals = with_ranges.groupBy("_range").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )

    running_values = dict.fromkeys(aggregates)
    seed_rows = []
    for range_total in sorted(range_totals.collect()):
        seed_rows.append((range_total["_range"], None, *running_values.values()))
        for name in aggregates:
            non_null_values = [
                value
                for value in (running_values[name], range_total[name])
                if value is not None
            ]
            running_values[name] = (
                sum(non_null_values)
                if name in sums
                else max(non_null_values, default=None)
            )

    seed_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in with_ranges.dtypes
    )
    running_window = Window.partitionBy("_range").orderBy(asc_nulls_first("score"))
    return (
        with_ranges.union(create_local_dataframe(spark, seed_rows, seed_schema))
        .select(
            "score",
            *(
                expr.over(running_window).alias(name)
                for name, expr in aggregates.items()
            ),
        )
        .filter("score IS NOT NULL")
    )
