"""Test admissions against hand-computed results for nine students, covering gaps, ties, empty strings and nulls."""

import pytest

from choicespark.functions.alternatives import Coarsening
from choicespark.functions.ranked_lists import SlotNumberingRule
from choicespark.operators.admissions import (
    choice_stats,
    compute_admission_stats,
    school_stats,
)
from choicespark.operators.applications import admissions, school_admissions
from choicespark.operators.choice_data import coarse_admission_stats, estimation_sample
from choicespark.operators.cohort import summary
from choicespark.operators.directory import canonical_schools
from choicespark.operators.distances import application_distance
from tests.nine_students import DISTRICTS, SCHOOLS, STUDENTS
from tests.support import assert_rows, assert_tables_equal, create_input_df


@pytest.fixture(scope="module")
def students(spark):
    return create_input_df(spark, "students", STUDENTS)


@pytest.fixture(scope="module")
def schools(spark):
    return create_input_df(spark, "schools", SCHOOLS)


@pytest.fixture(scope="module")
def districts(spark):
    return create_input_df(spark, "districts", DISTRICTS)


def test_canonical_schools_keeps_longest_name_and_drops_codes_with_null_name(schools):
    canonical_df = canonical_schools(schools)
    assert_rows(canonical_df.select("school_row_id"), [(2,), (4,), (5,)])
    assert_tables_equal(canonical_schools(canonical_df), canonical_df)


@pytest.mark.parametrize(
    ("rule", "slots"),
    [
        (SlotNumberingRule.SLOT, {3: 2, 4: 1, 9: 6}),
        (SlotNumberingRule.HAS_SCHOOL, {3: 3, 4: 1}),
        (SlotNumberingRule.COMPLETE_PAIR, {3: 3, 4: 2}),
    ],
)
def test_slot_numbering_rules_differ_only_on_lists_with_gaps(students, rule, slots):
    assert (
        dict(admissions(students, rule).select("student_id", "slot").collect())
        == {1: 1, 2: 2, 7: 1, 8: 1} | slots
    )


def test_admissions_supports_any_number_of_slots(students):
    two_slot_df = students.select(
        "student_id", "rankplace", "schoolcode1", "schoolcode2", "program1", "program2"
    )
    admitted_df = admissions(two_slot_df, SlotNumberingRule.HAS_SCHOOL).select(
        "student_id", "schoolcode"
    )
    assert_rows(
        admitted_df, [(1, 10101), (2, 20201), (4, 10101), (7, 30301), (8, 10101)]
    )


def test_summary(students, schools):
    assert_rows(
        summary(students, schools),
        [(9, 3, 7, 7, 6, 7, None, None, 310, (1070 / 3 + 380 + 345) / 3)],
    )


def test_school_stats(students):
    expected = [
        (10101, 3, 320, 1070 / 3),
        (20201, 1, 380, 380),
        (30301, 1, None, None),
        (101020, 2, 310, 345),
    ]
    assert_rows(school_stats(students), expected)


def test_null_score_propagates_to_stats_unless_skip_unscored(students):
    north_admissions_df = school_admissions(students).filter("jssdistrict = 'North'")
    assert_rows(compute_admission_stats(north_admissions_df), [(4, None, None)])
    assert_rows(
        compute_admission_stats(north_admissions_df, skip_unscored=True),
        [(4, 320, 1100 / 3)],
    )


def test_choice_stats(students, schools):
    expected = [
        ("10101,General Arts", 1, 2, 320, 360, "North", 0, 1),
        ("20201,Agriculture", 2, 1, 380, 380, "South", 1, 5),
        ("20201,Business", 2, 1, 380, 380, "South", 1, 5),
        ("20201,Home Economics", 1, 1, 350, 350, "South", 1, 5),
        ("30301,Technical", 1, 1, None, None, None, None, None),
    ]
    assert_rows(choice_stats(students, schools), expected)


def test_distances(students, schools, districts):
    distances_df = application_distance(students, schools, districts)
    miles_by_application = {
        (row.student_id, row.slot): row.distance for row in distances_df.collect()
    }
    assert len(miles_by_application) == 54
    expected = {
        **dict.fromkeys([(1, 1), (3, 2), (8, 1)], 69.172),
        **dict.fromkeys([(1, 2), (3, 3)], 352.709378),
        **dict.fromkeys([(2, 1), (5, 1)], 285.139746),
        (2, 2): 0,
    }
    assert {
        key: miles for key, miles in miles_by_application.items() if miles is not None
    } == pytest.approx(expected)


def test_coarse_admission_stats(students):
    expected = [
        ("101 Arts", 2, 320, 360),
        ("101 Others", 1, 350, 350),
        ("202 Economics", 1, 380, 380),
        ("202 Others", 1, 380, 380),
        ("303 Others", 1, None, None),
    ]
    assert_rows(coarse_admission_stats(students), expected)


def test_custom_coarsening(students):
    by_region = Coarsening(
        prefix_length=1,
        program_groups={"Trades": ["Agriculture", "Business", "Technical"]},
    )
    sizes_df = coarse_admission_stats(students, by_region).select("alt", "size")
    assert_rows(sizes_df, [("1 Others", 3), ("2 Trades", 2), ("3 Trades", 1)])


def test_estimation_sample_keeps_ties_and_alternatives_with_null_quality(students):
    expected = [
        (1, "101 Arts", 360, 400),
        (2, "101 Arts", 360, 380),
        (3, "101 Science", None, 380),
    ]
    assert_rows(estimation_sample(students, 2), expected)


def test_estimation_sample_is_empty_with_too_few_students_unless_all_if_fewer(students):
    assert estimation_sample(students, 7).count() == 7
    assert estimation_sample(students, 8).count() == 0
    assert estimation_sample(students, 8, all_if_fewer=True).count() == 7
