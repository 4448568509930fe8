"""Common table expressions (CTEs) shared by the reference queries, as one DuckDB ``WITH`` clause.

Ranked lists are deliberately unpivoted and numbered with window functions, so that the queries verify the
jobs' row-level expressions independently instead of duplicating them.
"""

COMMON_CTES = """
WITH slots AS (
    SELECT student_id, score, attr1, attr2, jssdistrict, rankplace,
           unnest([1, 2, 3, 4, 5, 6]) AS slot,
           unnest([schoolcode1, schoolcode2, schoolcode3, schoolcode4, schoolcode5, schoolcode6]) AS schoolcode,
           unnest([program1, program2, program3, program4, program5, program6]) AS program
    FROM students
), coarse AS (
    SELECT *,
           left(CAST(schoolcode AS VARCHAR), 3) AS scode_rev,
           CASE WHEN program IN ('General Arts', 'Visual Arts') THEN 'Arts'
                WHEN program IN ('Home Economics', 'Business') THEN 'Economics'
                WHEN program = 'General Science' THEN 'Science'
                WHEN program IS NOT NULL THEN 'Others' END AS pgm_rev,
           coalesce(scode_rev, 'NA') || ' ' || coalesce(pgm_rev, 'NA') AS alt
    FROM slots
), school_slots AS (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY slot) AS nth
    FROM coarse WHERE schoolcode IS NOT NULL
), complete_slots AS (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY slot) AS nth
    FROM slots WHERE schoolcode IS NOT NULL AND program <> ''
), admitted AS (
    SELECT * FROM slots WHERE slot = rankplace AND schoolcode IS NOT NULL
), school_intake AS (
    SELECT schoolcode, count(*) AS size,
           CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
           CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
    FROM admitted GROUP BY schoolcode
), choice_intake AS (
    SELECT schoolcode, program, count(*) AS size, arg_min(rankplace, student_id) AS first_rank,
           CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
           CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
    FROM complete_slots WHERE nth = rankplace GROUP BY schoolcode, program
), alt_intake AS (
    SELECT alt, scode_rev, pgm_rev,
           CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
           CASE WHEN count(score) = count(*) THEN avg(score) END AS quality
    FROM school_slots WHERE nth = rankplace GROUP BY alt, scode_rev, pgm_rev
), choosers AS (
    SELECT * FROM school_slots WHERE nth = 1 AND score IS NOT NULL
), chosen_alts AS (
    SELECT alt, quality, count(*) AS n_choosers FROM choosers LEFT JOIN alt_intake USING (alt) GROUP BY alt, quality
), directory AS (
    SELECT * FROM schools
    QUALIFY row_number() OVER (PARTITION BY schoolcode ORDER BY length(schoolname) DESC, school_row_id) = 1
        AND bool_and(schoolname IS NOT NULL) OVER (PARTITION BY schoolcode)
), homes AS (
    SELECT * FROM districts QUALIFY row_number() OVER (PARTITION BY jssdistrict ORDER BY district_id) = 1
), located AS (
    SELECT s.*, schoolname, sssdistrict, ssslong, ssslat, point_x AS jsslong, point_y AS jsslat,
           sqrt(pow(69.172 * (ssslong - point_x) * cos(point_y / 57.3), 2)
                + pow(69.172 * (ssslat - point_y), 2)) AS distance
    FROM slots s
    LEFT JOIN directory d ON s.schoolcode IS NOT DISTINCT FROM d.schoolcode
    LEFT JOIN homes h ON s.jssdistrict IS NOT DISTINCT FROM h.jssdistrict
), home_applicants AS (
    SELECT DISTINCT student_id, jssdistrict
    FROM slots s JOIN schools d ON s.schoolcode IS NOT DISTINCT FROM d.schoolcode AND jssdistrict = sssdistrict
)"""
