"""CSV ingestion with schema inference: columns are matched by header name, and types are inferred from all rows.

Spark's reader uses the header of one file and maps the fields of all other files by position. Here each file is mapped
by its own header, so files may reorder, add or omit columns. Types are ordered from narrowest to widest, each covering
all values of the previous ones. A column's type is therefore the maximum over its fields, an aggregate that can be
merged in any order and produces one row per column and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    expr,
    get,
    lit,
    nullif,
    shiftright,
    transform,
    trim,
    when,
)

from choicespark.frames import create_local_dataframe
from choicespark.functions.numeric import constant, prevent_filter_pushdown
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import first_per_key
from choicespark.sources import schemas
from choicespark.sources.csv_fields import (
    DECIMAL,
    INTEGER,
    MISSING,
    as_number,
    split_fields,
    unquoted,
)

TYPES = ("INT", "BIGINT", "DOUBLE", "STRING")
# More distinct column names than this indicates files without headers rather than a very wide table.
MAX_COLUMNS = 100_000


class InferredColumn(NamedTuple):
    """An inferred column. ``stored_as`` is the header ``name``, with a numeric suffix if it would collide in Spark."""

    name: str
    data_type: str
    stored_as: str


@dataclass(frozen=True)
class InferredCsvSource:
    """Numbered CSV lines and the columns inferred from their headers, in order of first appearance.

    Line 1 of each file is its header. An empty column name becomes ``V<position>``. A file whose header is malformed
    or contains duplicate names contributes no columns, and all its lines are rejected.
    """

    lines: DataFrame
    headers: Lookup
    columns: Sequence[InferredColumn]

    @classmethod
    def of(cls, lines: DataFrame) -> InferredCsvSource:
        """Read the headers and infer the column types in a single pass over all lines."""
        headers = Lookup(_headers(lines), "file_name")
        accepted_df = _classify_lines(lines, headers).filter("is_accepted")
        cells = accepted_df.selectExpr(
            "inline(arrays_zip(names, fields)) AS (name, content)"
        )
        header_columns = headers.table.selectExpr(
            "header_id", "posexplode(names) AS (position, name)"
        )
        column_stats = (
            header_columns.selectExpr("name", "0 AS type", "header_id", "position")
            .unionByName(
                cells.groupBy("name").agg(
                    F.max(_narrowest_type("content")).alias("type")
                ),
                True,
            )
            .groupBy("name")
            .agg(
                F.max("type").alias("type"),
                expr("min(nvl2(position, array(header_id, position), NULL)) AS first"),
            )
            .limit(MAX_COLUMNS + 1)
            .collect()
        )
        if len(column_stats) > MAX_COLUMNS:
            raise ValueError(
                f"the first lines of the files hold more than {MAX_COLUMNS:,} different names"
            )
        column_stats.sort(key=lambda row: row.first)
        aliases = _deduplicate_column_names(
            [row.name for row in column_stats], taken={"line_id"}
        )
        columns = [
            InferredColumn(row.name, TYPES[row.type], alias)
            for row, alias in zip(column_stats, aliases)
        ]
        return cls(lines, headers, columns)

    def accepted(self) -> DataFrame:
        """Return ``line_id`` and the typed columns of every valid line. Columns missing from its file are null."""
        column_names = constant(
            [column.name for column in self.columns], "array<string>"
        )
        positions = transform(
            column_names, lambda name: (array_position("names", name) - 1).cast("int")
        )
        layouts = Lookup(
            self.headers.table.withColumn("places", positions), "file_name"
        )

        def cast_column(index: int, column: InferredColumn) -> Column:
            content = get("fields", F.col("places")[index])
            is_string = column.data_type == "STRING"
            value = (
                nullif(content, lit(MISSING))
                if is_string
                else as_number(content, column.data_type)
            )
            return value.alias(column.stored_as)

        accepted_df = _classify_lines(self.lines, layouts).filter("is_accepted")
        return accepted_df.select(
            "line_id", *(cast_column(*column) for column in enumerate(self.columns))
        )

    def rejected(self) -> DataFrame:
        """Return the lines that are neither valid headers nor accepted, each with the first ``reason`` that applies."""
        return (
            _classify_lines(self.lines, self.headers)
            .filter("reason IS NOT NULL")
            .select(*schemas.LINES.names, "reason")
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Profile the output of ``accepted``, or a stored copy of it.

        Return each column's name, type, row count, null count and number of distinct non-null values.
        """
        renamed_df = df.toDF(
            "line_id", *(f"c{index}" for index in range(len(self.columns)))
        )
        # Adding zero normalizes -0.0 to 0.0, so they count as one value.
        exprs = [
            f"c{i}" if col.data_type == "STRING" else f"string(c{i} + 0)"
            for i, col in enumerate(self.columns)
        ]
        values = renamed_df.selectExpr(
            f"posexplode(CAST(array({', '.join(exprs)}) AS ARRAY<STRING>)) AS (index, value)"
        )
        value_counts = values.groupBy("index", "value").count()
        column_stats = value_counts.groupBy("index").agg(
            expr("sum(count) AS n_rows"),
            expr("sum(nvl2(value, 0, count)) AS n_null"),
            expr("count(value) AS n_distinct"),
        )
        rows = [
            (index, column.name, column.data_type)
            for index, column in enumerate(self.columns)
        ]
        columns_df = create_local_dataframe(
            df.sparkSession, rows, "index INT, column_name STRING, data_type STRING"
        )
        return columns_df.join(column_stats, "index", "left").drop("index").fillna(0)


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "fields",
        prevent_filter_pushdown(transform(split_fields(F.col("raw_line")), unquoted)),
    )


def _headers(lines: DataFrame) -> DataFrame:
    """Return the ``header_id``, ``header_fields`` and derived column ``names`` of each file with a valid header."""
    names = transform(
        "fields",
        lambda name, i: when(name == "", concat(lit("V"), i + 1)).otherwise(name),
    )
    first_lines = _with_fields(
        first_per_key(lines.filter("line_no = 1"), ["file_name"], ["line_id"])
    )
    headers = first_lines.select("file_name", "line_id", "fields", names)
    return headers.toDF("file_name", "header_id", "header_fields", "names").filter(
        "array_distinct(names) = names"
    )


def _classify_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    reason = """CASE
        WHEN raw_line IS NULL THEN 'null_line'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN header_id IS NULL THEN 'no_usable_header'
        WHEN size(fields) <> size(header_fields) THEN 'wrong_field_count'
        WHEN fields = header_fields AND line_id <> header_id THEN 'repeated_header' END"""
    classified_df = headers.attach(
        _with_fields(lines.select(*schemas.LINES.names))
    ).withColumn("reason", expr(reason))
    return classified_df.withColumn(
        "is_accepted", expr("reason IS NULL AND line_id <> header_id")
    )


def _narrowest_type(column_name: str) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that fits a field. Blank or missing values fit any type."""
    text = trim(column_name)
    integer_value = when(text.rlike(rf"\A{INTEGER}\z"), text.try_cast("bigint"))
    return coalesce(
        when(text.isin("", MISSING), 0),
        (~shiftright(integer_value, 31).isin(-1, 0)).cast("int"),
        when(
            text.rlike(rf"\A{DECIMAL}\z")
            & (F.abs(text.try_cast("double")) < float("inf")),
            2,
        ),
        lit(3),
    )


def _deduplicate_column_names(names: Sequence[str], taken: set[str]) -> list[str]:
    """Add a numeric suffix to each name that collides case-insensitively with an earlier name or one in ``taken``."""
    lowercase_names = {name.lower() for name in names}
    result = []
    for name in names:
        if name.lower() in taken:
            name = next(
                f"{name}_{n}"
                for n in count(2)
                if f"{name}_{n}".lower() not in taken | lowercase_names
            )
        taken.add(name.lower())
        result.append(name)
    return result
