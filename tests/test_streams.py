"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from choicespark.plans import streams, streams_sql
from choicespark.sources.versioned import KeyedTable
from choicespark.streaming import live_tables
from choicespark.streaming.runner import (
    FILES_PER_BATCH_SETTING,
    STATE_SETTINGS,
    load_stream,
)
from tests import awkward
from tests.support import (
    NO_BROADCAST_CONF,
    add_parquet_file,
    assert_rows,
    assert_tables_equal,
    configured,
    run_sql,
    make_student,
    write_tables,
)

STREAMS = {
    "typed records": (
        streams.stream_load_students_csv,
        "student_lines",
        streams_sql.STREAM_LOAD_STUDENTS_CSV,
    ),
    "choice stats": (
        streams.stream_choice_stats,
        "students",
        streams_sql.STREAM_CHOICE_STATS,
    ),
    "placements": (
        streams.stream_placement_distance,
        "students",
        streams_sql.STREAM_PLACEMENT_DISTANCE,
    ),
    "top scorers": (
        partial(streams.stream_top_scorers, k=40),
        "students",
        streams_sql.STREAM_TOP_SCORERS.replace("20000", "40"),
    ),
    "first choices": (
        streams.stream_first_choice_demand,
        "student_revisions",
        streams_sql.STREAM_FIRST_CHOICE_DEMAND,
    ),
    "daily revisions": (
        streams.stream_daily_revisions,
        "student_revisions",
        streams_sql.STREAM_DAILY_REVISIONS,
    ),
}


def remove_last_checkpoint_commit(out_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for commits_dir in out_dir.glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, name):
    job, source_table, reference_sql = STREAMS[name]
    tables = awkward.tables()
    source_rows = tables.pop(source_table)
    Random(0).shuffle(source_rows)
    data_dir = write_tables(tmp_path / "in", **tables)
    out_dir = tmp_path / "out"

    add_parquet_file(data_dir, source_table, source_rows[0::3])
    job(spark, data_dir, str(out_dir))
    remove_last_checkpoint_commit(out_dir)
    add_parquet_file(data_dir, source_table, source_rows[1::3])
    add_parquet_file(data_dir, source_table, source_rows[2::3])
    with configured(spark, {FILES_PER_BATCH_SETTING: 1}):
        assert_tables_equal(
            job(spark, data_dir, str(out_dir)), run_sql(data_dir, reference_sql)
        )
    assert all(
        (commits_dir / "2").exists()
        for commits_dir in out_dir.glob("progress/*/commits")
    )


def test_recovers_from_failure_between_register_and_counts_upserts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_on_counts_upsert(table, rows, *args, **kwargs):
        if "n_first" in rows.columns:
            raise OSError("a failure made up for the test")
        original_upsert(table, rows, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_on_counts_upsert)
        streams.stream_first_choice_demand(spark, awkward_dir, str(tmp_path))
    assert not spark.streams.active
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)

    resumed_df = streams.stream_first_choice_demand(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(
        resumed_df, run_sql(awkward_dir, streams_sql.STREAM_FIRST_CHOICE_DEMAND)
    )


def test_running_stream_updates_table_after_each_new_file(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    table = live_tables.choice_stats(
        load_stream(spark, data_dir, "students"), str(tmp_path / "out")
    )
    with table.running(processingTime="0 seconds") as (query,):
        for size, score in enumerate([300, None], start=1):
            add_parquet_file(
                data_dir,
                "students",
                [make_student(size, score, {1: (10, "Business")}, rankplace=1)],
            )
            query.processAllAvailable()
            assert_rows(table.read(), [(10, "Business", size, score, score)])
    assert not spark.streams.active


def test_skewed_school_key_is_distributed_across_tasks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", schools=[(1, "Alpha", 10, "North", 0.0, 1.0)]
    )
    for start_id in range(0, 800, 100):
        add_parquet_file(
            data_dir,
            "students",
            [
                make_student(start_id + i, 300, {1: (10, "")}, rankplace=1)
                for i in range(100)
            ],
        )
    with configured(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": False}):
        placements_df = streams.stream_placement_distance(spark, data_dir)
    rows_per_task = [
        row["count"]
        for row in placements_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 800 and len(rows_per_task) >= 3
