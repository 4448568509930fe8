"""Helpers for moving small model tables between Spark and the driver, and for repartitioning small scans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Row limit for model tables, such as a table with one row per alternative.
MAX_MODEL_ROWS = 100_000


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients, without triggering a Spark job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_model_rows(df: DataFrame, limit: int = MAX_MODEL_ROWS) -> list[dict]:
    """Collect a DataFrame with one row per model parameter, sorted by its first column.

    At most ``limit`` + 1 rows reach the driver. Exceeding ``limit`` raises ``ValueError`` instead of truncating.
    """
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"a model cannot have more than {limit:,} values of {df.columns[0]}"
        )
    return table.sort_by(df.columns[0]).to_pylist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core, for jobs whose output is much larger than their input.

    A scan with too few partitions is repartitioned by its first column, which must be unique.
    Otherwise it is returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= cores
        else df.repartition(cores, df.columns[0])
    )
