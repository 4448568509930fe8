"""Test jobs on the nine-student cohort against hand-computed results."""

from math import log

import pytest

from choicespark.cli import discover_jobs
from tests.nine_students import DISTRICTS, SCHOOLS, STUDENTS
from tests.support import assert_rows, make_student, write_tables

ALPHA = 10101
GAMMA = 20201
DELTA = 30301
BETA = 101020
ARTS, SCIENCE = "General Arts", "General Science"
# Mean score at Alpha, then distances in miles: one degree, North to Gamma, and South to Alpha.
ALPHA_MEAN = 1070 / 3
DEGREE = 69.172
NORTH_GAMMA = 352.70937779
SOUTH_ALPHA = 285.13974617
# The first three alternatives are equally likely. The last has even odds against each at 350, doubling every ten points.
MNL_COEFS = [(alt, 0.0, 0.0) for alt in ("101 Arts", "101 Others", "303 Others")]
MNL_COEFS += [("202 Economics", -35 * log(2), log(2) / 10)]
# At qualities 360 and 350, the second alternative is three times as likely as the first. The third has no admissions.
CLOGIT_COEFS = [
    ("101 Arts", 0.0),
    ("101 Others", 0.2 + log(3)),
    ("101 Science", 5.0),
    ("202 Others", -100.0),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, *extra_students, **tables):
        base_tables = {
            "schools": SCHOOLS,
            "districts": DISTRICTS,
            "mnl_coefs": MNL_COEFS,
            "clogit_coefs": CLOGIT_COEFS,
        }
        return discover_jobs()[job_name](
            spark,
            write_tables(
                tmp_path, students=[*STUDENTS, *extra_students], **base_tables, **tables
            ),
        )

    return run_job


def test_csv_load_audit(run):
    # Synthetic CSV data, including the corrupt lines.
    files = {"a": ['"",n,x,y', "1,N,0,0", None, '" 1",S,0,0', "x,N,0,0"]}
    files["b"] = ["2,N,0,0", "+1,N,0,0", "2,N,0,0", "3,N"]
    lines = [
        (file_name, line_number, line)
        for file_name, file_lines in files.items()
        for line_number, line in enumerate(file_lines, start=1)
    ]
    audit_df = run(
        "csv_load_audit",
        district_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
    )
    assert_rows(
        audit_df,
        [
            ("district_lines", "a", 5, 1, 2, 2, 1),
            ("district_lines", "b", 4, 1, 2, 1, 1),
        ],
    )


def test_duplicate_forms(run):
    duplicates = [STUDENTS[5] | {"student_id": 10}, STUDENTS[5] | {"student_id": 0}]
    non_duplicates = [
        STUDENTS[5] | {"student_id": 11, "jssdistrict": None},
        make_student(12, 300, {}),
        make_student(13, 300, {}),
    ]
    assert_rows(run("duplicate_forms", *duplicates, *non_duplicates), [(6, 0), (10, 0)])


def test_unmatched_districts(run):
    result_df = run(
        "unmatched_districts",
        make_student(10, 300, {}, " NORTH."),
        make_student(11, 300, {}, None),
    )
    assert_rows(result_df, [(" NORTH.", 1, "North"), ("East", 2, None)])


def test_fullest_school_names(run):
    expected = [(2, "Alpha High"), (3, "ALPHA HIGH"), (4, "Beta"), (5, "Gamma")]
    assert_rows(
        run("fullest_school_names").select("school_row_id", "schoolname"), expected
    )


def test_school_directory_conflicts(run):
    assert_rows(
        run("school_directory_conflicts"),
        [(ALPHA, 3, 3, 2, 2, False), (DELTA, 2, 1, 1, 1, True)],
    )


def test_school_size_preview(run):
    extra_students = [
        make_student(10 + code, None, {1: (code, "")}, rankplace=1)
        for code in (1, 2, 3)
    ]
    expected = [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (4, ALPHA, 3),
        (5, GAMMA, 1),
        (6, DELTA, 1),
    ]
    assert_rows(run("school_size_preview", *extra_students), expected)


def test_admission_rule_comparison(run):
    expected = [
        (ALPHA, 3, 3, 2, 1),
        (GAMMA, 1, 2, 3, 2),
        (DELTA, 1, 1, 1, 0),
        (BETA, 2, 0, 0, 2),
    ]
    assert_rows(run("admission_rule_comparison"), expected)


def test_admitted_score_gaps(run):
    expected = [
        (1, ALPHA, 400, 3, 320, ALPHA_MEAN, 80, 130 / 3),
        (2, GAMMA, 380, 1, 380, 380, 0, 0),
        (3, BETA, 380, 2, 310, 345, 70, 35),
        (4, ALPHA, 350, 3, 320, ALPHA_MEAN, 30, -20 / 3),
        (7, DELTA, None, 1, None, None, None, None),
        (8, ALPHA, 320, 3, 320, ALPHA_MEAN, 0, -110 / 3),
        (9, BETA, 310, 2, 310, 345, 0, -35),
    ]
    assert_rows(run("admitted_score_gaps"), expected)


def test_missed_better_choices(run):
    choices = {1: (ALPHA, ARTS), 2: (DELTA, "Technical"), 4: (ALPHA, ARTS)}
    extra_students = [
        make_student(10, 321, choices, rankplace=99),
        make_student(11, 320, choices, rankplace=99),
        make_student(
            12,
            390,
            {1: (GAMMA, "Business"), 2: (GAMMA, "Agriculture"), 3: (ALPHA, ARTS)},
            rankplace=2,
        ),
        make_student(13, 500, choices),
        make_student(14, None, choices, rankplace=99),
    ]
    expected = [
        (10, 1, ALPHA, ARTS, 321, 320),
        (10, 4, ALPHA, ARTS, 321, 320),
        (12, 1, GAMMA, "Business", 390, 380),
    ]
    assert_rows(run("missed_better_choices", *extra_students), expected)


def test_reachable_choices(run):
    expected = [
        (1, 400, 4, 5, 380),
        (2, 380, 4, 5, 380),
        (3, 380, 4, 5, 380),
        (4, 350, 2, 3, 360),
    ]
    expected += [(5, 300, 0, 0, None), (8, 320, 1, 2, 360), (9, 310, 0, 0, None)]
    assert_rows(run("reachable_choices"), expected)


def test_district_outcomes(run):
    expected = [
        ("", 1, 0, None, None, 0, 0, 0),
        ("East", 2, 2, 330, 330, 2, 1, 0),
        ("North", 4, 3, 1100 / 3, 380, 4, 3, 0),
        ("South", 2, 2, 340, 340, 1, 0, 1),
        (None, 1, 1, 5, 5, 0, 0, 0),
    ]
    assert_rows(run("district_outcomes", make_student(10, 5, {}, None, 1)), expected)


def test_application_features(run):
    expected = [
        (1, 1, ALPHA, ARTS, True, 2, 320, 360, 80, DEGREE),
        (1, 2, GAMMA, "Business", False, 1, 380, 380, 20, NORTH_GAMMA),
        (2, 1, ALPHA, "Visual Arts", False, 0, None, None, None, SOUTH_ALPHA),
        (2, 2, GAMMA, "Business", True, 1, 380, 380, 0, 0),
        (3, 2, BETA, SCIENCE, False, 0, None, None, None, DEGREE),
        (3, 3, GAMMA, "Agriculture", True, 1, 380, 380, 0, NORTH_GAMMA),
        (4, 2, GAMMA, "Home Economics", True, 1, 350, 350, 0, None),
        (5, 1, ALPHA, ARTS, False, 2, 320, 360, -20, SOUTH_ALPHA),
        (6, 1, GAMMA, "Business", False, 1, 380, 380, None, None),
        (7, 1, DELTA, "Technical", True, 1, None, None, None, None),
        (8, 1, ALPHA, ARTS, True, 2, 320, 360, 0, DEGREE),
        (9, 6, BETA, SCIENCE, False, 0, None, None, None, None),
    ]
    assert_rows(run("application_features"), expected, rel=1e-8)


def test_district_flows(run):
    expected = [
        ("East", "North", 2, 1, None),
        ("North", "North", 3, 0.75, DEGREE),
        ("North", None, 1, 0.25, None),
    ]
    assert_rows(run("district_flows"), [*expected, ("South", "South", 1, 1, 0)])


def test_slot_profile_by_score_quartile(run):
    expected = [(1, 1, 2, (ALPHA_MEAN + 380) / 2, SOUTH_ALPHA), (1, 6, 1, 345, None)]
    expected += [(2, 1, 2, ALPHA_MEAN, DEGREE), (2, 2, 1, 380, None)]
    expected += [
        (3, 1, 1, ALPHA_MEAN, SOUTH_ALPHA),
        (3, 2, 2, 362.5, DEGREE / 2),
        (3, 3, 1, 380, NORTH_GAMMA),
    ]
    expected += [(4, 1, 1, ALPHA_MEAN, DEGREE), (4, 2, 1, 380, NORTH_GAMMA)]
    assert_rows(run("slot_profile_by_score_quartile"), expected, rel=1e-8)


def test_coarsen_choices(run):
    empty_slot = (None, "", None, "Others", "NA Others")
    student_4_slots = [(ALPHA, "", "101", "Others", "101 Others")]
    student_4_slots += [
        (GAMMA, "Home Economics", "202", "Economics", "202 Economics"),
        *[empty_slot] * 4,
    ]
    student_9_slots = [
        (GAMMA, None, "202", None, "202 NA"),
        *[empty_slot] * 4,
        (BETA, SCIENCE, "101", "Science", "101 Science"),
    ]
    student_10_slots = [
        (77, "general arts", "77", "Others", "77 Others"),
        (None, ARTS, None, "Arts", "NA Arts"),
        *[empty_slot] * 4,
    ]
    result_df = run(
        "coarsen_choices",
        make_student(10, None, {1: (77, "general arts"), 2: (None, ARTS)}),
    )
    slots_by_student = {4: student_4_slots, 9: student_9_slots, 10: student_10_slots}
    expected = [
        (student_id, slot, *row)
        for student_id in slots_by_student
        for slot, row in enumerate(slots_by_student[student_id], start=1)
    ]
    assert_rows(result_df.filter("student_id IN (4, 9, 10)"), expected)


def test_quality_pivot(run):
    expected = [
        ("101", 360, None, None, 350, None),
        ("202", None, 380, None, 380, 222),
        ("303", *[None] * 5),
    ]
    assert_rows(
        run("quality_pivot", make_student(10, 222, {1: (GAMMA, None)}, rankplace=1)),
        expected,
    )


def test_coarsening_loss(run):
    singleton_rows = [
        (alt, 1, 1, 0, 0) for alt in ("101 Others", "202 Economics", "202 Others")
    ]
    result_df = run(
        "coarsening_loss",
        make_student(10, 300, {1: (BETA, "Visual Arts")}, rankplace=1),
    )
    assert_rows(result_df, [("101 Arts", 3, 2, 5600 / 3, 800), *singleton_rows])


def test_first_choice_frequencies(run):
    expected = [
        ("101 Arts", 4, 0.5, 300, 400, False),
        ("101 Others", 1, 0.125, 350, 350, False),
        ("101 Science", 1, 0.125, 380, 380, False),
        ("202 NA", 1, 0.125, 310, 310, False),
        ("303 Arts", 1, 0.125, 400, 400, True),
    ]
    assert_rows(
        run("first_choice_frequencies", make_student(10, 400, {1: (DELTA, ARTS)})),
        expected,
    )


def test_first_choice_one_hot(run):
    arts_encoding = ("101 Arts", 0, [1, 0, 0, 0])
    expected = [
        (1, *arts_encoding),
        (2, *arts_encoding),
        (3, "101 Science", 2, [0, 0, 1, 0]),
        (4, "101 Others", 1, [0, 1, 0, 0]),
    ]
    assert_rows(
        run("first_choice_one_hot"),
        [
            *expected,
            (5, *arts_encoding),
            (8, *arts_encoding),
            (9, "202 NA", 3, [0, 0, 0, 1]),
        ],
    )


def test_expand_choice_set(run):
    choice_set = [
        ("101 Arts", 360),
        ("101 Others", 350),
        ("101 Science", None),
        ("202 NA", None),
    ]
    chosen_flags = {
        1: "1000",
        2: "1000",
        3: "0010",
        4: "0100",
        5: "1000",
        8: "1000",
        9: "0001",
    }
    expected = [
        (student_id, *alternative, int(flag))
        for student_id in chosen_flags
        for alternative, flag in zip(choice_set, chosen_flags[student_id])
    ]
    assert_rows(run("expand_choice_set"), expected)


def test_mnl_predicted_choices(run):
    expected = [
        (1, 1, "202 Economics", 32 / 35),
        (1, 2, "101 Arts", 1 / 35),
        (1, 3, "101 Others", 1 / 35),
    ]
    expected += [
        (5, 1, "101 Arts", 32 / 97),
        (5, 2, "101 Others", 32 / 97),
        (5, 3, "303 Others", 32 / 97),
    ]
    assert_rows(
        run("mnl_predicted_choices").filter("student_id IN (1, 5, 6)"), expected
    )


def test_mnl_counterfactual_shares(run):
    baseline_share = (1 / 35 + 2 / 11 + 1 / 4 + 32 / 97 + 8 / 25 + 16 / 49) / 7
    counterfactual_share = (1 / 33 + 2 / 9 + 1 / 2 + 32 / 33 + 8 / 9 + 16 / 17) / 7
    expected = [
        (
            "101 Arts",
            baseline_share,
            counterfactual_share,
            counterfactual_share - baseline_share,
        ),
        ("101 Others", baseline_share, 0, -baseline_share),
        (
            "202 Economics",
            1 - 3 * baseline_share,
            1 - counterfactual_share,
            3 * baseline_share - counterfactual_share,
        ),
        ("303 Others", baseline_share, 0, -baseline_share),
    ]
    assert_rows(run("mnl_counterfactual_shares"), expected)


def test_clogit_probabilities(run):
    expected = [
        ("101 Arts", 360, 0.25),
        ("101 Others", 350, 0.75),
        ("202 Others", 380, 0.000001),
    ]
    assert_rows(run("clogit_probabilities"), expected)


def test_clogit_neg_loglik(run):
    assert_rows(run("clogit_neg_loglik"), [(5, 2, 4 * log(4) + log(4 / 3))])
