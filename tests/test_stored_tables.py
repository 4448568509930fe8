"""Test the tables written by batch jobs, including after reruns and interrupted writes."""

from collections import Counter
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from choicespark import workspace
from choicespark.frames import collect_model_rows, create_local_dataframe
from choicespark.operators.admissions import school_intake
from choicespark.plans import (
    admissions,
    admissions_sql,
    choice_data,
    ingest,
    revisions,
    revisions_sql,
)
from choicespark.sources import files, versioned
from choicespark.sources.tables import load, store
from choicespark.sources.versioned import KeyedTable, OrderedTable
from tests import awkward
from tests.brute_force import select
from tests.support import (
    add_parquet_file,
    assert_rows,
    assert_tables_equal,
    configured,
    run_sql,
    make_student,
    write_tables,
)


def test_rerun_overwrites_stored_result(spark, awkward_dir, tmp_path):
    for _ in range(2):
        admissions.choice_stats(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/choice_stats.parquet")
    assert_tables_equal(stored_df, run_sql(awkward_dir, admissions_sql.CHOICE_STATS))


def test_outputs_default_to_separate_paths_in_checkpoint_dir(spark, sample_dir):
    small_df, large_df = (
        choice_data.estimation_sample(spark, sample_dir, k=k) for k in (100, 200)
    )
    assert 100 <= small_df.count() < 200 <= large_df.count()
    assert spark.conf.get("spark.checkpoint.dir") in small_df.inputFiles()[0]


def test_does_not_overwrite_externally_written_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, students=[make_student(1, 300, {})])
    with pytest.raises(FileExistsError):
        ingest.load_students_csv(spark, data_dir, out_dir=data_dir)
    assert load(spark, data_dir, "students").count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_returns_metrics(spark):
    checkpointed_df, metrics = workspace.checkpoint_and_measure(
        spark.range(5), total=F.sum("id")
    )
    assert (checkpointed_df.count(), metrics) == (5, {"total": 10})


def test_oversized_model_raises_instead_of_truncating(spark):
    assert len(collect_model_rows(spark.range(10), limit=10)) == 10
    with pytest.raises(ValueError, match="more than 10"):
        collect_model_rows(spark.range(11), limit=10)


def test_every_student_is_either_clean_or_quarantined(spark, sample_dir, tmp_path):
    issues_df = ingest.validate_students(spark, sample_dir, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/clean_students.parquet")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_students.parquet")
    assert_tables_equal(
        clean_df.union(quarantined_df.drop("issues")),
        load(spark, sample_dir, "students"),
    )
    assert_tables_equal(
        quarantined_df.select("student_id"), issues_df.select("student_id").distinct()
    )


@pytest.mark.parametrize(
    ("job", "table", "condition"),
    [
        (choice_data.wide_choice_data, "wide_choice_data", "true"),
        (
            choice_data.exclude_alternatives,
            "restricted_choice_data",
            "alt NOT LIKE '%Others%'",
        ),
    ],
)
def test_wide_tables_have_one_quality_column_per_alternative(
    spark, awkward_dir, tmp_path, job, table, condition
):
    job(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/{table}.parquet").drop(
        "student_id", "alt", "score", "quality"
    )
    expected = select(
        awkward_dir,
        f"SELECT 'quality.' || alt, quality FROM chosen_alts WHERE {condition} ORDER BY alt",
    )
    assert stored_df.columns == [name for name, _ in expected]
    assert_rows(stored_df.distinct(), [tuple(quality for _, quality in expected)])


def test_stage_layouts_have_same_choosers_and_alternatives(
    spark, awkward_dir, tmp_path
):
    result_df = choice_data.top_scorer_model_data(
        spark, awkward_dir, str(tmp_path), top=150
    )
    top_scorers_sql = "SELECT student_id, alt, score FROM choosers QUALIFY rank() OVER (ORDER BY score DESC) <= 150 ORDER BY 1"
    top_scorers = select(awkward_dir, top_scorers_sql)
    quality_by_alt = dict(select(awkward_dir, "SELECT alt, quality FROM alt_intake"))
    expected = []
    for stage, choosers in (
        ("after", [row for row in top_scorers if "Others" not in row[1]]),
        ("before", top_scorers),
    ):
        counts = sorted(Counter(alt for _, alt, _ in choosers).items())
        for student_id, chosen_alt, score in choosers:
            expected += [
                (
                    stage,
                    student_id,
                    alt,
                    score,
                    quality_by_alt.get(alt),
                    int(alt == chosen_alt),
                    n,
                )
                for alt, n in counts
            ]
        frequencies_df, wide_df, indicators_df = (
            spark.read.parquet(f"{tmp_path}/{stage}/{name}.parquet")
            for name in ("frequencies", "wide", "indicators")
        )
        assert_rows(frequencies_df.select("alt", "n_choosers"), counts)
        assert_rows(wide_df.select("student_id", "alt", "score"), choosers)
        assert wide_df.columns[4:] == [f"quality.{alt}" for alt, _ in counts]
        expected_one_hot = [
            (student_id, [int(alt == chosen_alt) for alt, _ in counts])
            for student_id, chosen_alt, _ in choosers
        ]
        assert_rows(indicators_df.select("student_id", "indicators"), expected_one_hot)
    assert_rows(result_df, expected)
    assert_tables_equal(
        choice_data.first_choice_frequencies(spark, awkward_dir, top=150),
        frequencies_df,
    )
    assert_tables_equal(
        choice_data.first_choice_one_hot(spark, awkward_dir, top=150), indicators_df
    )
    assert choice_data.expand_choice_set(spark, awkward_dir, top=150).count() == len(
        top_scorers
    ) * len(counts)
    assert choice_data.wide_choice_data(spark, awkward_dir, top=150).count() == len(
        top_scorers
    )


def test_empty_input_returns_empty_model_data(spark, empty_dir):
    assert choice_data.top_scorer_model_data(spark, empty_dir).collect() == []


def create_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key INT, value INT")


def test_upserts_and_deletes_persist_across_snapshots_and_reopening(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 3)
    batches = [
        [(1, 10), (2, 20), (3, 0)],
        [(2, 0), (3, 30)],
        [(2, 21), (3, 31), (9, 0)],
        [(1, 0)],
        [(4, None)],
    ]
    for version, rows in enumerate(batches):
        KeyedTable(spark, str(tmp_path), ["key"]).upsert(
            create_key_value_df(spark, *rows), version, delete_where="value = 0"
        )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(create_key_value_df(spark, (4, 99)), version=4)
    assert_rows(table.read(), [(2, 21), (3, 31), (4, None)])
    assert_rows(table.read(2), [(1, 10), (2, 21), (3, 31)])
    assert_rows(table.read(1), [(1, 10), (3, 30)])
    assert len(list(tmp_path.glob("*.snapshot"))) == 2


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(create_key_value_df(spark, (1, 10)), 0)
    table.upsert(create_key_value_df(spark, (1, 11), (2, 20)), 1)
    next(tmp_path.glob("*.changes/_SUCCESS")).unlink()

    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert_rows(table.read(), [(1, 10)])
    table.upsert(create_key_value_df(spark, (1, 12)), table.next_version)
    assert_rows(table.read(), [(1, 12)])


def test_late_and_replayed_revisions_match_full_recompute(spark, tmp_path):
    """Merge the newer half of the revisions first, then rerun with all of them."""
    tables = awkward.tables()
    newest_first = sorted(
        tables["student_revisions"],
        key=lambda revision: revision["revised_at"],
        reverse=True,
    )
    data_dir = write_tables(
        tmp_path / "in",
        students=tables["students"],
        student_revisions=newest_first[:90],
    )
    out_dir = str(tmp_path / "out")
    revisions.merge_student_revisions(spark, data_dir, out_dir, batches=1)
    revisions.refresh_school_stats(spark, data_dir, out_dir)

    add_parquet_file(data_dir, "student_revisions", newest_first[90:])
    merged_df = revisions.merge_student_revisions(spark, data_dir, out_dir, batches=2)
    revisions.refresh_school_stats(spark, data_dir, out_dir)
    assert_tables_equal(
        merged_df, run_sql(data_dir, revisions_sql.MERGE_STUDENT_REVISIONS)
    )
    assert_tables_equal(
        KeyedTable(spark, f"{out_dir}/school_intake", ["schoolcode"]).read(),
        school_intake(merged_df),
    )


def test_refresh_deletes_school_referenced_only_by_superseded_revision(spark, tmp_path):
    def make_revision(school, day):
        revised_at = datetime(2025, 7, day, tzinfo=UTC)
        record = make_student(1, 300, {1: (school, "Business")}, rankplace=1)
        return {
            **record,
            "revision_id": day,
            "revised_at": revised_at,
            "withdrawn": False,
        }

    data_dir = write_tables(
        tmp_path / "in",
        students=[make_student(1, 250, {1: (10, "Business")}, rankplace=1)],
    )
    for day, school in enumerate([20, 30], start=1):
        add_parquet_file(data_dir, "student_revisions", [make_revision(school, day)])
        changes_df = revisions.refresh_school_stats(spark, data_dir, str(tmp_path))
    assert_rows(
        changes_df, [(10, 1, 0, 250, None, 250, None), (30, 0, 1, None, 300, None, 300)]
    )
    assert_rows(
        KeyedTable(spark, f"{tmp_path}/school_intake", ["schoolcode"]).read(),
        [(30, 1, 300, 300)],
    )


def test_stored_tables_update_when_source_students_change(spark, tmp_path):
    def make_admitted_student(student_id, score, school):
        return make_student(student_id, score, {1: (school, "Business")}, rankplace=1)

    revision = {
        **make_admitted_student(3, 333, 30),
        "revision_id": 1,
        "revised_at": datetime(2025, 7, 1),
        "withdrawn": False,
    }
    initial_students = [
        make_admitted_student(1, 100, 10),
        make_admitted_student(2, 200, 40),
    ]
    updated_students = [
        make_admitted_student(1, 110, 10),
        make_admitted_student(3, 300, 10),
        make_admitted_student(4, 400, 10),
        make_admitted_student(5, 500, 20),
    ]
    for run_index, students in enumerate(
        [initial_students, updated_students, updated_students]
    ):
        data_dir = write_tables(
            tmp_path / f"in{run_index}", students=students, student_revisions=[revision]
        )
        merged_df = revisions.merge_student_revisions(spark, data_dir, str(tmp_path))
        revisions.refresh_school_stats(spark, data_dir, str(tmp_path))
    assert_rows(
        merged_df.select("student_id", "score"),
        [(1, 110), (3, 333), (4, 400), (5, 500)],
    )
    intake_table = KeyedTable(spark, f"{tmp_path}/school_intake", ["schoolcode"])
    assert_rows(
        intake_table.read(), [(10, 2, 110, 255), (20, 1, 500, 500), (30, 1, 333, 333)]
    )
    assert intake_table.next_version == 2


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    def count_scanned_rows(df):
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )

    table = OrderedTable(spark, str(tmp_path), "id")
    table.replace(
        spark.range(2_000_000).selectExpr("id * 7919 % 2000000 AS id", "1 AS value"), 0
    )
    table.upsert(create_local_dataframe(spark, [(5, 2)], "id BIGINT, value INT"), 1)
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = table.around(
            create_local_dataframe(
                spark, [(5,), (1_000_000,), (1_999_999,), (-7,)], "id BIGINT"
            )
        )
        assert {(5, 2), (1_000_000, 1), (1_999_999, 1)} <= set(result_df.collect())
    assert count_scanned_rows(result_df) < 100_000


def test_step_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    def get_table_dir(df):
        return df.inputFiles()[0].rpartition("/")[0]

    input_df = workspace.scratch_table(spark.range(3))
    intermediate_dfs = []

    @workspace.frees_scratch
    def duplicate_and_filter(df):
        intermediate_dfs.append(workspace.scratch_table(df.union(df)))
        return intermediate_dfs[-1].filter("id > 0")

    result_df = workspace.frees_scratch(
        lambda: duplicate_and_filter(duplicate_and_filter(input_df))
    )()
    stored_df = store(result_df, str(tmp_path), "kept")
    assert [
        files.exists(spark, get_table_dir(df))
        for df in (input_df, result_df, *intermediate_dfs)
    ] == [True, True, False, False]
    for df in (result_df, stored_df):
        workspace.release(df)
    assert not files.exists(spark, get_table_dir(result_df)) and stored_df.count() == 8
