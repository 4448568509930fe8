"""Strict CSV ingestion that classifies every line as a header, an accepted record or a rejected record.

Spark's CSV reader silently repairs malformed quoting and does not report the position of a bad line, and in
``from_csv`` a U+FFFF in one line can corrupt the next. Lines are therefore numbered, then validated and split with
built-in regex functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from choicespark.functions.numeric import prevent_filter_pushdown
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import first_per_key
from choicespark.operators.prefix_sums import with_exclusive_prefix_sums
from choicespark.sources import files, schemas
from choicespark.sources.csv_fields import DECIMAL, INTEGER, MISSING
from choicespark.sources.csv_parts import require_complete
from choicespark.sources.tables import load
from choicespark.workspace import scratch_table

# For each input, the table of raw lines that can be used in place of its CSV files.
LINE_TABLES = {
    "students": "student_lines",
    "schools": "school_lines",
    "districts": "district_lines",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'
_CONTENT_BEFORE_COMMA = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'


@dataclass(frozen=True)
class CsvSource:
    """Numbered and parsed CSV lines, batch or streaming. The first field of ``schema`` must be an integer ID.

    Line 1 of each file is a header. Fields are mapped by position, so the ID column's blank header is harmless.
    """

    parsed: DataFrame
    schema: StructType

    @classmethod
    def of(cls, lines: DataFrame, schema: StructType) -> CsvSource:
        """Create a source from a DataFrame of numbered lines."""
        return cls(_parse(lines, schema), schema)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, table: str) -> CsvSource:
        """Open the CSV file or directory ``<table>.csv``, falling back to the corresponding table of raw lines.

        Files are read and parsed once, and the result is materialized for line numbering. A table of raw lines is not
        materialized: ``rejected`` only matches each line against one regex, and only ``accepted`` splits and casts.
        """
        path = f"{data_dir}/{table}.csv"
        schema = schemas.BY_TABLE[table]
        if files.exists(spark, path):
            return cls(
                _number_lines(scratch_table(_parse(_split_lines(spark, path), schema))),
                schema,
            )
        return cls.of(load(spark, data_dir, LINE_TABLES[table]), schema)

    def accepted(self) -> DataFrame:
        """Return ``line_id`` and the typed fields of every valid line. Unparseable numbers become null."""
        return self.parsed.filter("line_no <> 1 AND reason IS NULL").select(
            "line_id", *self.schema.names
        )

    def rejected(self) -> DataFrame:
        """Return the invalid non-header lines, each with the first rejection ``reason`` that applies."""
        return self.parsed.filter("line_no <> 1 AND reason IS NOT NULL").select(
            *schemas.LINES.names, "reason"
        )

    def first_of_each_id(self) -> DataFrame:
        """Return the ``accepted`` records deduplicated by ID, keeping the earliest line."""
        return first_per_key(self.accepted(), self.schema.names[:1], ["line_id"])

    def audit(self) -> DataFrame:
        """Count total, header, accepted and rejected lines per file, plus accepted lines that duplicate an earlier ID.

        Lines are pre-aggregated by ID and file to limit skew: a heavily duplicated ID contributes one row per file.
        """
        kind_sql = (
            "if(line_no = 1, 'header', nvl2(reason, 'rejected', 'accepted')) AS kind"
        )
        line_counts = (
            self.parsed.selectExpr("file_name", "line_id", kind_sql, "record_id")
            .groupBy("file_name", "kind", "record_id")
            .agg(count("*").alias("n"), F.min("line_id").alias("first_line"))
        )
        id_window = Window.partitionBy(
            "kind", "record_id", expr("if(kind = 'accepted', NULL, file_name)")
        )
        return (
            line_counts.withColumn(
                "brings_id", col("first_line") == F.min("first_line").over(id_window)
            )
            .groupBy("file_name")
            .agg(
                expr("sum(n) AS n_lines"),
                expr("sum(if(kind = 'header', n, 0)) AS n_headers"),
                expr("sum(if(kind = 'accepted', n, 0)) AS n_accepted"),
                expr("sum(if(kind = 'rejected', n, 0)) AS n_rejected"),
                expr("sum(if(kind = 'accepted', n - int(brings_id), 0)) AS n_repeated"),
            )
        )


def read_raw_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read numbered, unparsed lines from the file or directory ``<table>.csv``, falling back to its raw line table."""
    path = f"{data_dir}/{table}.csv"
    if files.exists(spark, path):
        return _number_lines(scratch_table(_split_lines(spark, path))).select(
            *schemas.LINES.names
        )
    return spark.read.schema(schemas.LINES).parquet(
        f"{data_dir}/{LINE_TABLES.get(table, table)}.parquet"
    )


def _parse(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid lines into ``record_id`` and typed fields. Only invalid lines keep raw text and get a ``reason``."""
    line = col("raw_line")
    tail_pattern = rf"(?:,{_FIELD}){{{len(schema) - 1}}}\z"
    record_id = regexp_extract(
        line, rf'\A("?) *+({INTEGER}) *+\1{tail_pattern}', 2
    ).try_cast("bigint")
    is_valid = col("record_id").isNotNull()
    reason = (
        when(is_valid, None)
        .when(line.isNull(), "null_line")
        .when(line.rlike(r"[\r\n]"), "line_break")
        .when(~line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), "broken_quoting")
        .when(~line.rlike(rf"\A{_FIELD}{tail_pattern}"), "wrong_field_count")
        .otherwise("no_id")
    )
    fields = when(
        is_valid,
        regexp_extract_all(expr("raw_line || ','"), lit(_CONTENT_BEFORE_COMMA), 1),
    )
    classified_df = lines.withColumn(
        "record_id", prevent_filter_pushdown(record_id)
    ).withColumns(
        {"reason": reason, "fields": fields, "raw_line": when(~is_valid, line)}
    )
    cast_exprs = [
        _cast_field_sql(f"fields[{position}]", field)
        for position, field in enumerate(schema)
    ]
    return classified_df.selectExpr(*lines.columns, "record_id", "reason", *cast_exprs)


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines, each tagged with its input split and a ``serial`` that increases within the split."""
    require_complete(spark, path)
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS raw_line",
    )


def _number_lines(materialized_df: DataFrame) -> DataFrame:
    """Number lines within each file (``line_no``) and across all files (``line_id``) using per-split line counts."""
    splits = materialized_df.groupBy("file_name", "split").agg(
        F.min("serial").alias("first"), count("*").alias("lines")
    )
    offsets = with_exclusive_prefix_sums(
        splits, ["file_name", "split"], earlier=col("lines")
    )
    offsets = offsets.withColumn(
        "earlier_files", F.min("earlier").over(Window.partitionBy("file_name"))
    )
    numbered_df = Lookup(offsets, "file_name", "split").attach(materialized_df)
    numbered_df = numbered_df.withColumn(
        "line_id", expr("earlier + serial - `first` + 1")
    )
    return numbered_df.withColumn("line_no", expr("int(line_id - earlier_files)"))


def _cast_field_sql(value_sql: str, field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return (
            f"""nullif(replace({value_sql}, '""', '"'), '{MISSING}') AS {field.name}"""
        )
    number_pattern = INTEGER if isinstance(field.dataType, IntegralType) else DECIMAL
    validated_sql = (
        rf"if({value_sql} RLIKE r'\A *+{number_pattern} *+\z', {value_sql}, NULL)"
    )
    return (
        f"try_cast({validated_sql} AS {field.dataType.simpleString()}) AS {field.name}"
    )
