"""Test helpers for creating input data and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from choicespark.operators.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from choicespark.sources import schemas

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: 0,
    ROWS_PER_SALT_SETTING: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def make_student(
    student_id, score, choices, jssdistrict=None, rankplace=None, **extra_fields
) -> dict:
    """Build a student record. ``choices`` maps slots to (school, program); other slots are empty."""
    record = {
        "student_id": student_id,
        "score": score,
        "jssdistrict": jssdistrict,
        "rankplace": rankplace,
        **extra_fields,
    }
    for slot in schemas.FORM_SLOTS:
        record[f"schoolcode{slot}"], record[f"program{slot}"] = choices.get(
            slot, (None, "")
        )
    return record


def create_arrow_table(table_name: str, rows: Iterable) -> pa.Table:
    """Create an Arrow table from tuples or mappings, using the input table's declared schema."""
    schema = schemas.BY_TABLE[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_input_df(spark: SparkSession, table_name: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), schemas.BY_TABLE[table_name]
    )


def add_parquet_file(data_dir: Path | str, table_name: str, rows: Iterable) -> None:
    """Atomically add a Parquet file to an input table, so streaming readers never see a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in schemas.BY_TABLE:
        add_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in schemas.BY_TABLE:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def get_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows, sorting by floating-point columns last so rounding errors do not affect the order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return list(
        zip(
            *table.sort_by([(field.name, "ascending") for field in sort_fields])
            .to_pydict()
            .values()
        )
    )


def close(actual, expected, rel: float = 1e-9, tol: float = 1e-12) -> bool:
    if isinstance(expected, list | tuple) and isinstance(actual, list | tuple):
        return len(actual) == len(expected) and all(
            close(*pair, rel, tol) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=rel, abs_tol=tol)
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table,
    expected: list[tuple],
    rel: float = 1e-9,
    tol: float = 1e-12,
) -> None:
    """Assert that the rows match ``expected``, which must be sorted ascending (by double columns last, nulls last)."""
    actual_rows = get_sorted_rows(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}: {actual_rows[:10]}"
    for actual_row, expected_row in zip(actual_rows, expected):
        assert actual_row == expected_row or close(
            actual_row, expected_row, rel, tol
        ), f"{actual_row} instead of {expected_row}"


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    columns = [
        [(field.name, field.type.id) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert (
        columns[0] == columns[1]
    ), f"{actual_table.schema} instead of {expected_table.schema}"
    assert_rows(actual_table, get_sorted_rows(expected_table))


def shuffled(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the DataFrame and sum a shuffle metric across its physical plan."""

    def sum_metric(node) -> int:
        node_metric = node.metrics().get(metric)
        children = node.children()
        children_total = sum(
            sum_metric(children.apply(index)) for index in range(children.size())
        )
        return children_total + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.toArrow()
        return sum_metric(replanned_df._jdf.queryExecution().executedPlan())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
