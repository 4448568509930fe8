"""Tests for reconciling revised lists against the bucketed choices table."""

import re
from datetime import UTC, datetime

from choicespark.operators import list_changes
from choicespark.plans.revisions import application_changes
from choicespark.sources.bucketed import BucketedTable
from tests.support import (
    NO_BROADCAST_CONF,
    add_parquet_file,
    assert_rows,
    configured,
    create_input_df,
    shuffled,
    make_student,
    write_tables,
)

A, B, C = (1, "Arts"), (1, "arts"), (2, "Arts")


def make_revision(revision_id, student_id, day, choices):
    revision_fields = {
        "revision_id": revision_id,
        "revised_at": datetime(2025, 7, day, tzinfo=UTC),
        "withdrawn": choices is None,
    }
    return make_student(student_id, 300, choices or {}, **revision_fields)


def test_new_revisions_reuse_bucketed_table_until_students_change(spark, tmp_path):
    students = [
        make_student(1, 300, {1: A, 2: B, 3: A, 4: (3, "")}),
        make_student(2, 300, {2: C}),
        make_student(3, 300, {1: A}),
    ]
    revisions = [make_revision(7, 1, 2, {1: A, 3: C, 5: B, 6: B})] * 2 + [
        make_revision(9, 1, 1, None),
        make_revision(8, 2, 1, None),
    ]
    data_dir = write_tables(tmp_path, students=students, student_revisions=revisions)
    out_dir = str(tmp_path / "it's out")

    def list_table_files():
        return set(tmp_path.glob("*/listed_choices.parquet/*.parquet"))

    expected = [
        (1, *B, 2, 5, "moved", 7),
        (1, *C, None, 3, "added", 7),
        (2, *C, 2, None, "dropped", 8),
    ]
    assert_rows(application_changes(spark, data_dir, out_dir), expected)
    initial_files = list_table_files()

    # Drop the catalog entry to simulate opening the table from a new session.
    spark.sql(f"DROP TABLE {BucketedTable.open(spark, out_dir, 'listed_choices').name}")
    add_parquet_file(
        data_dir,
        "student_revisions",
        [make_revision(10, 4, 3, {6: A}), make_revision(11, 3, 3, {1: A})],
    )
    assert_rows(
        application_changes(spark, data_dir, out_dir),
        [*expected, (4, *A, None, 6, "added", 10)],
    )
    assert list_table_files() == initial_files

    add_parquet_file(data_dir, "students", [make_student(4, 300, {1: A})])
    assert_rows(
        application_changes(spark, data_dir, out_dir),
        [*expected, (4, *A, 1, 6, "moved", 10)],
    )
    assert initial_files and initial_files.isdisjoint(list_table_files())


def test_only_revisions_are_shuffled(spark, sample_dir, capsys):
    settings = {
        "spark.sql.shuffle.partitions": 200,
        "spark.sql.adaptive.enabled": False,
    }
    with configured(spark, NO_BROADCAST_CONF | settings):
        application_changes(spark, sample_dir).explain()
    post_join_plan, _, bucketed_plan = re.split(
        r"SortMergeJoin|FileScan.*student_revisions", capsys.readouterr().out
    )
    assert (
        "Bucketed: true" in bucketed_plan
        and "Exchange" not in post_join_plan + bucketed_plan
    )


def test_write_scales_bucket_count_and_shuffles_one_row_per_student(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    original_listed_choices = list_changes.listed_choices
    monkeypatch.setattr(
        list_changes,
        "listed_choices",
        lambda df: captured_dfs.append(original_listed_choices(df)) or captured_dfs[-1],
    )
    monkeypatch.setattr(list_changes, "_STUDENTS_PER_BUCKET", 10)
    n_students = 20 * spark.sparkContext.defaultParallelism
    students_df = create_input_df(
        spark,
        "students",
        [make_student(n, 300, {1: A, 2: B, 4: C}) for n in range(n_students)],
    )
    bucketed_table = list_changes.store_listed_choices(students_df, str(tmp_path))
    assert_rows(
        bucketed_table.rows,
        [
            (n, *choice, slot)
            for n in range(n_students)
            for choice, slot in ((A, 1), (B, 2), (C, 4))
        ],
    )
    assert bucketed_table.buckets == n_students // 10
    assert shuffled(*captured_dfs) == n_students
