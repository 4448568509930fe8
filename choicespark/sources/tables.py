"""Parquet I/O for input tables and results."""

from pyspark.sql import DataFrame, SparkSession

from choicespark.sources import files, schemas

# Long tables repeat the attributes of high-cardinality keys, such as schools. By default Parquet falls back to plain
# encoding once a column's dictionary exceeds 1 MB, or if the dictionary saves no space in the first 20,000-row page.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 64 * 1024 * 1024,
    "parquet.page.size": 8 * 1024 * 1024,
    "parquet.page.row.count.limit": 1_000_000,
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def store(rows: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Write ``<out_dir>/<table>.parquet``, overwriting any previous output, and return the stored table.

    The layout matches what ``load`` expects, so one job's output directory can be another's input.
    """
    path = files.claim_output_path(rows.sparkSession, out_dir, f"{table}.parquet")
    rows.write.mode("overwrite").options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
