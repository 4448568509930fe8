"""DuckDB reference queries for the jobs in ``demand``."""

from choicespark.plans.common_sql import COMMON_CTES

DISTINCT_CHOICES = f"""{COMMON_CTES}
SELECT DISTINCT schoolcode, program, schoolcode || ',' || program AS choice FROM complete_slots
"""

PROGRAM_FREQUENCIES = f"""{COMMON_CTES}
SELECT program,
       count(*) FILTER (slot = 1) AS slot1, count(*) FILTER (slot = 2) AS slot2,
       count(*) FILTER (slot = 3) AS slot3, count(*) FILTER (slot = 4) AS slot4,
       count(*) FILTER (slot = 5) AS slot5, count(*) FILTER (slot = 6) AS slot6,
       count(DISTINCT student_id) AS n_students
FROM slots WHERE program <> '' GROUP BY program
"""

CHOICE_DEMAND = f"""{COMMON_CTES}, applicants AS (
    SELECT schoolcode, program, score, bool_or(nth = 1) AS is_first, bool_or(nth = rankplace) AS is_admitted
    FROM complete_slots GROUP BY schoolcode, program, student_id, score
)
SELECT schoolcode, program, count(*) AS n_applicants, count(*) FILTER (is_first) AS n_first,
       count(*) FILTER (is_admitted) AS n_admitted, n_admitted / n_applicants AS admit_rate,
       avg(score) AS applicant_score
FROM applicants GROUP BY schoolcode, program
"""

HOME_DISTRICT_APPLICANTS = f"{COMMON_CTES} SELECT * FROM home_applicants"

DISTRICT_APPLICATION_FLOWS = f"""{COMMON_CTES}
SELECT jssdistrict, sssdistrict, count(DISTINCT (student_id, slot)) AS n_applications,
       count(DISTINCT student_id) FILTER (slot = 1) AS n_first_slot
FROM (SELECT * FROM schools WHERE sssdistrict IS NOT NULL) RIGHT JOIN school_slots USING (schoolcode)
GROUP BY jssdistrict, sssdistrict
"""

_DISTINCT_APPLICANTS_CTE = """listed_once AS (
    SELECT schoolcode, student_id, score, min(slot) AS best_slot FROM school_slots GROUP BY ALL
)"""

TOP_APPLICANTS_PER_SCHOOL = f"""{COMMON_CTES}, {_DISTINCT_APPLICANTS_CTE}
SELECT schoolcode, student_id, score,
       CAST(rank() OVER (PARTITION BY schoolcode ORDER BY score DESC) AS INTEGER) AS score_rank, best_slot
FROM listed_once WHERE score IS NOT NULL QUALIFY score_rank <= 10
"""

SCHOOL_HEAD_TO_HEAD = f"""{COMMON_CTES}, {_DISTINCT_APPLICANTS_CTE}
SELECT a.schoolcode AS school_a, b.schoolcode AS school_b, count(*) AS n_both,
       count(*) FILTER (a.best_slot < b.best_slot) AS n_a_first,
       count(*) FILTER (a.best_slot > b.best_slot) AS n_b_first
FROM listed_once a JOIN listed_once b ON a.student_id = b.student_id AND a.schoolcode < b.schoolcode
GROUP BY school_a, school_b
"""
