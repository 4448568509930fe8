"""DuckDB reference queries for the jobs in ``admissions``."""

from choicespark.plans.common_sql import COMMON_CTES

ADMISSIONS_SUMMARY = f"""{COMMON_CTES}
SELECT (SELECT count(*) FROM students) AS n_students,
       (SELECT count(*) FROM directory) AS n_schools,
       (SELECT count(DISTINCT program) FROM slots WHERE program <> '') AS n_programs,
       (SELECT count(DISTINCT (schoolcode, program)) FROM complete_slots) AS n_choices,
       (SELECT count(*) FROM home_applicants) AS n_home_applicants,
       (SELECT count(*) FROM admitted) AS n_admitted,
       (SELECT CASE WHEN count(cutoff) = count(*) THEN min(cutoff) END FROM school_intake) AS min_cutoff,
       (SELECT CASE WHEN count(quality) = count(*) THEN avg(quality) END FROM school_intake) AS mean_quality,
       (SELECT min(score) FROM admitted) AS min_cutoff_scored,
       (SELECT avg(mean) FROM (SELECT avg(score) AS mean FROM admitted GROUP BY schoolcode)) AS mean_quality_scored
"""

CANONICAL_SCHOOLS = f"{COMMON_CTES} SELECT * FROM directory"

FULLEST_SCHOOL_NAMES = """
SELECT * FROM schools
WINDOW code AS (PARTITION BY schoolcode)
QUALIFY length(schoolname) = max(length(schoolname)) OVER code AND bool_and(schoolname IS NOT NULL) OVER code
"""

SCHOOL_DIRECTORY_CONFLICTS = """
SELECT schoolcode, count(*) AS n_rows,
       count(DISTINCT schoolname) FILTER (schoolname <> '') AS n_names,
       count(DISTINCT sssdistrict) FILTER (sssdistrict <> '') AS n_districts,
       count(DISTINCT (ssslong, ssslat)) FILTER (ssslong IS NOT NULL AND ssslat IS NOT NULL) AS n_locations,
       count(schoolname) < count(*) AS has_null_name
FROM schools WHERE schoolcode IS NOT NULL
GROUP BY schoolcode HAVING n_districts > 1 OR n_locations > 1 OR has_null_name
"""

SCHOOL_ADMISSION_STATS = f"""{COMMON_CTES}
SELECT schoolcode, size AS num_stu, cutoff AS min_score, quality AS avg_score FROM school_intake
"""

SCHOOL_SIZE_PREVIEW = f"""{COMMON_CTES}
SELECT CAST(row_number() OVER (ORDER BY schoolcode) AS INTEGER) AS row_no, schoolcode, size AS num_stu
FROM school_intake QUALIFY row_no <= 6
"""

CHOICE_STATS = f"""{COMMON_CTES}
SELECT schoolcode || ',' || program AS choice, first_rank AS rankplace, size, cutoff, quality,
       sssdistrict, ssslong, ssslat
FROM choice_intake LEFT JOIN directory USING (schoolcode)
"""

_RULE_ADMISSIONS_CTE = """verdicts AS (
    SELECT 'slot' AS rule, student_id, slot, schoolcode, program, score, rankplace
    FROM slots WHERE slot = rankplace
    UNION ALL
    SELECT 'has_school', student_id, slot, schoolcode, program, score, rankplace
    FROM school_slots WHERE nth = rankplace
    UNION ALL
    SELECT 'complete_pair', student_id, slot, schoolcode, program, score, rankplace
    FROM complete_slots WHERE nth = rankplace
)"""

ADMISSIONS_BY_RULE = f"{COMMON_CTES}, {_RULE_ADMISSIONS_CTE} SELECT * FROM verdicts"

ADMISSION_RULE_COMPARISON = f"""{COMMON_CTES}, {_RULE_ADMISSIONS_CTE}
SELECT schoolcode,
       count(*) FILTER (list_contains(rules, 'slot')) AS n_slot,
       count(*) FILTER (list_contains(rules, 'has_school')) AS n_has_school,
       count(*) FILTER (list_contains(rules, 'complete_pair')) AS n_complete_pair,
       count(*) FILTER (len(rules) < 3) AS n_disputed
FROM (SELECT schoolcode, list(rule) AS rules FROM verdicts GROUP BY schoolcode, student_id)
WHERE schoolcode IS NOT NULL GROUP BY schoolcode
"""

ADMITTED_SCORE_GAPS = f"""{COMMON_CTES}
SELECT student_id, schoolcode, score, size AS num_stu, cutoff AS min_score, quality AS avg_score,
       CAST(score AS BIGINT) - cutoff AS above_cutoff, score - quality AS above_mean
FROM admitted JOIN school_intake USING (schoolcode)
"""

MISSED_BETTER_CHOICES = f"""{COMMON_CTES}
SELECT student_id, slot, schoolcode, program, score, cutoff
FROM complete_slots listed JOIN choice_intake USING (schoolcode, program)
WHERE score > cutoff AND (rankplace = 99 OR EXISTS (
    SELECT 1 FROM complete_slots won
    WHERE won.student_id = listed.student_id AND won.nth = won.rankplace AND won.slot > listed.slot
      AND (won.schoolcode <> listed.schoolcode OR won.program <> listed.program)
))
"""

REACHABLE_CHOICES = f"""{COMMON_CTES}, per_score AS (
    SELECT score, count(cutoff) AS n_choices, CAST(coalesce(sum(size), 0) AS BIGINT) AS n_places,
           max(quality) AS best_quality
    FROM (SELECT DISTINCT score FROM students) LEFT JOIN choice_intake ON cutoff <= score GROUP BY score
)
SELECT student_id, score, n_choices, n_places, best_quality FROM students JOIN per_score USING (score)
"""

MERIT_LIST = """
SELECT student_id, score, row_number() OVER (ORDER BY score DESC NULLS LAST, student_id) AS list_position,
       CASE WHEN score IS NOT NULL THEN rank() OVER (ORDER BY score DESC NULLS LAST) END AS merit_rank
FROM students
"""

DISTRICT_OUTCOMES = f"""{COMMON_CTES}
SELECT jssdistrict, count(*) AS n_students, count(score) AS n_scored, avg(score) AS mean_score,
       median(CAST(score AS DOUBLE)) AS median_score, count(slot) AS n_admitted,
       count(*) FILTER (slot = 1) AS n_first, count(*) FILTER (rankplace = 99) AS n_unplaced
FROM students LEFT JOIN (SELECT student_id, slot FROM admitted) USING (student_id) GROUP BY jssdistrict
"""
