"""A test cohort small enough to verify by hand, covering choice-list gaps, ties, empty strings and nulls."""

from tests.support import make_student

STUDENTS = [
    make_student(
        1, 400, {1: (10101, "General Arts"), 2: (20201, "Business")}, "North", 1
    ),
    make_student(
        2, 380, {1: (10101, "Visual Arts"), 2: (20201, "Business")}, "South", 2
    ),
    make_student(
        3, 380, {2: (101020, "General Science"), 3: (20201, "Agriculture")}, "North", 2
    ),
    make_student(4, 350, {1: (10101, ""), 2: (20201, "Home Economics")}, "East", 1),
    make_student(5, 300, {1: (10101, "General Arts")}, "South", 99),
    make_student(6, None, {1: (20201, "Business")}, "", None),
    make_student(7, None, {1: (30301, "Technical")}, "North", 1),
    make_student(8, 320, {1: (10101, "General Arts")}, "North", 1),
    make_student(9, 310, {1: (20201, None), 6: (101020, "General Science")}, "East", 6),
]
SCHOOLS = [
    (1, "Alpha", 10101, "South", None, None),
    (2, "Alpha High", 10101, "North", 0.0, 1.0),
    (3, "ALPHA HIGH", 10101, "North", 9.0, 9.0),
    (4, "Beta", 101020, "North", 1.0, 0.0),
    (5, "Gamma", 20201, "South", 1.0, 5.0),
    (6, "", 20201, "", None, None),
    (7, "Delta", 30301, "West", 2.0, 2.0),
    (8, None, 30301, "West", 2.0, 2.0),
]
DISTRICTS = [(1, "North", 0.0, 0.0), (2, "South", 1.0, 5.0)]
