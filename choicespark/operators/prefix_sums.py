"""Running totals and ranks over a global ordering, without moving a table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from choicespark.workspace import scratch_table


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: str | None = None,
    **sums: Column,
) -> DataFrame:
    """Add a column for each entry in ``sums`` with the sum of its expression over all preceding rows.

    ``order_by`` must have no ties. If ``within`` is set, the sums reset for each value of that column, including
    null. Rows are split into range partitions of roughly equal size. Each partition's prefix sums are computed
    independently, then offset by the totals of the preceding partitions.
    """
    value_columns = {name: f"_own_{name}" for name in sums}
    grouped = df.withColumns(
        {"_group": col(within) if within else lit(0)}
        | {value_columns[n]: sums[n] for n in sums}
    )

    def sum_preceding(
        column: str, partition_keys: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    # Range boundaries are sampled, so materialize the result to keep them consistent across both reads.
    partitioned = scratch_table(
        grouped.repartitionByRange("_group", *order_by)
        .withColumn("_range", spark_partition_id())
        .withColumns(
            {
                name: sum_preceding(value_columns[name], ["_range", "_group"], order_by)
                for name in sums
            }
        )
    )
    totals = partitioned.groupBy("_range", "_group").agg(
        *(F.sum(value_columns[name]).alias(name) for name in sums)
    )
    offsets = totals.select(
        col("_range").alias("_into"),
        col("_group").alias("_of"),
        row_number()
        .over(Window.partitionBy("_group").orderBy("_range"))
        .alias("_piece"),
        struct(
            *(sum_preceding(name, ["_group"], ["_range"]).alias(name) for name in sums)
        ).alias("_carried"),
    ).filter("_piece > 1")
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    joined = partitioned.join(
        broadcast(offsets), expr("_range = _into AND _group <=> _of"), "left"
    )
    prefix_sums = (
        (col(name) + coalesce(col("_carried")[name], lit(0))).alias(name)
        for name in sums
    )
    return joined.select(*df.columns, *prefix_sums)


def with_monotonic_ids(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add increasing, non-consecutive IDs that are stable across task retries. ``order_by`` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_column, monotonically_increasing_id())
