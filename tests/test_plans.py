"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from choicespark.cli import discover_jobs
from choicespark.operators.choice_data import choosers, exclude_alternatives
from choicespark.operators.validation import with_issues
from choicespark.sources.tables import load
from tests.support import configured


def get_query_plan(spark, capsys, job_name, data_dir):
    discover_jobs()[job_name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("admissions_by_rule", 0),
        ("coarsen_choices", 0),
        ("admitted_score_gaps", 0),
        ("application_features", 0),
        ("reachable_choices", 0),
        ("school_admission_stats", 1),
        ("admission_rule_comparison", 1),
        ("menu_probabilities", 1),
    ],
)
def test_plan_has_at_most_one_shuffle_and_no_expensive_operators(
    spark, capsys, sample_dir, name, shuffles
):
    plan = get_query_plan(spark, capsys, name, sample_dir)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Window|CartesianProduct|NestedLoop|EvalPython", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, capsys, sample_dir):
    plan = get_query_plan(spark, capsys, "school_admission_stats", sample_dir)
    assert "program" not in re.search("ReadSchema: .*", plan).group()
    assert (
        "LessThanOrEqual(rankplace,6)" in re.search("PushedFilters: .*", plan).group()
    )


def test_schools_are_partially_deduplicated_before_shuffle(spark, capsys, sample_dir):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(spark, capsys, "canonical_schools", sample_dir),
    )


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(
            lambda students_df, *_: exclude_alternatives(choosers(students_df)),
            id="filter on the label",
        ),
        pytest.param(
            lambda *dfs: with_issues(*dfs).filter("size(issues) > 0"),
            id="filter on the issues",
        ),
    ],
)
def test_codegen_method_size_is_below_jit_limit(spark, capsys, sample_dir, build):
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        build(
            *(
                load(spark, sample_dir, table)
                for table in ("students", "schools", "districts")
            )
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
