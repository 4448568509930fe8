"""CSV export of whole tables, in the same format as the input files, and of model coefficients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from choicespark.sources import files, schemas
from choicespark.sources.csv_fields import MISSING
from choicespark.sources.csv_parts import write_parts


def csv_record(schema: StructType) -> Column:
    """Serialize a row as a CSV record, quoting the first column (the row label) and all string columns.

    Nulls are written as an unquoted NA, which distinguishes them from empty strings. Spark's CSV writer does not
    support per-column quoting.
    """
    field_exprs = []
    for position, field in enumerate(schema):
        value_sql = f"CAST(`{field.name}` AS STRING)"
        if position == 0 or isinstance(field.dataType, StringType):
            value_sql = f"""concat('"', replace({value_sql}, '"', '""'), '"')"""
        field_exprs.append(f"coalesce({value_sql}, '{MISSING}')")
    return expr(f"concat_ws(',', {', '.join(field_exprs)})")


def export_csv(df: DataFrame, out_dir: str, table: str) -> str:
    """Write ``df`` to the directory ``<out_dir>/<table>.csv``, overwriting any previous export, and return its path.

    Each task writes and commits one file with a header. Line breaks in string values are written unescaped.
    """
    header = ",".join(
        '"' + name.replace('"', '""') + '"' for name in ["", *df.columns[1:]]
    )
    folder = files.claim_output_path(df.sparkSession, out_dir, f"{table}.csv")
    write_parts(df.select(csv_record(df.schema).alias("record")), header, folder)
    return folder


def save_coefficients(coefficients: DataFrame, out_dir: str) -> None:
    """Write multinomial coefficients with their labels to ``<out_dir>/mnl_coefs.csv``, at full precision."""
    path = files.claim_output_path(coefficients.sparkSession, out_dir, "mnl_coefs.csv")
    writer = (
        coefficients.select(*schemas.MNL_COEFS.names)
        .coalesce(1)
        .write.mode("overwrite")
    )
    writer.csv(path, header=True, nullValue=MISSING, escape='"')


def load_coefficients(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the coefficients written by ``save_coefficients``."""
    path = f"{out_dir}/mnl_coefs.csv"
    return spark.read.csv(
        path,
        schemas.MNL_COEFS,
        header=True,
        nullValue=MISSING,
        escape='"',
        mode="FAILFAST",
    )
