"""Test that jobs match their reference SQL and run from the CLI."""

import duckdb
import pytest

from choicespark.cli import get_module_jobs, main
from choicespark.llm import jobs, jobs_sql
from tests.support import assert_tables_equal


@pytest.fixture(scope="module")
def tables(sample_dir, tmp_path_factory):
    """Yield the sample data with null and duplicate texts injected, as a Parquet directory and as DuckDB views."""
    data_dir = tmp_path_factory.mktemp("corpus")
    with duckdb.connect() as connection:
        for table, key_col, text_col in (
            ("documents", "doc_id", "text"),
            ("pages", "page_id", "html"),
        ):
            text_expr = f"CASE {key_col} % 7 WHEN 0 THEN NULL WHEN 1 THEN lead({text_col}) OVER (ORDER BY {key_col}) ELSE {text_col} END"
            relation = connection.sql(
                f"SELECT * REPLACE ({text_expr} AS {text_col}) FROM '{sample_dir}/{table}.parquet'"
            )
            relation.create_view(table).write_parquet(f"{data_dir}/{table}.parquet")
        yield str(data_dir), connection


@pytest.mark.parametrize("name", ["warc_round_trip", "substring_dedup", "near_dedup"])
def test_job_matches_reference_sql(spark, tables, name):
    data_dir, connection = tables
    assert_tables_equal(
        getattr(jobs, name)(spark, data_dir),
        connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table(),
    )


def test_cli_runs_job(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("choicespark.cli.build_session", lambda master: spark)
    main(
        [
            "token_counts",
            sample_dir,
            "--limit",
            "0",
            "--save",
            str(tmp_path / "counts"),
        ],
        get_module_jobs(jobs),
    )
    assert {
        row.over_limit for row in spark.read.parquet(str(tmp_path / "counts")).collect()
    } == {True}
