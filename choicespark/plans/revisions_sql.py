"""DuckDB reference queries for the jobs in ``revisions``."""

REVISED_STUDENTS = """
WITH latest AS (
    SELECT * FROM student_revisions
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY revised_at DESC, revision_id DESC) = 1
), revised AS (
    SELECT *, CAST(NULL AS BIGINT) AS revision_id FROM students ANTI JOIN latest USING (student_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revised_at, withdrawn) FROM latest WHERE NOT withdrawn
)"""

MERGE_STUDENT_REVISIONS = f"{REVISED_STUDENTS} SELECT * FROM revised"

REFRESH_SCHOOL_STATS = f"""{REVISED_STUDENTS}, sides AS (
    SELECT 'before' AS side, * FROM students UNION ALL BY NAME SELECT 'after' AS side, * FROM revised
), intake AS (
    SELECT side,
           [schoolcode1, schoolcode2, schoolcode3, schoolcode4, schoolcode5, schoolcode6][rankplace] AS schoolcode,
           count(*) AS size,
           CASE WHEN count(score) = count(*) THEN min(score) END AS cutoff,
           CASE WHEN count(score) = count(*) THEN avg(score) END AS quality,
           bool_or(student_id IN (SELECT student_id FROM latest)) AS affected
    FROM sides WHERE rankplace BETWEEN 1 AND 6 GROUP BY side, schoolcode
)
SELECT schoolcode,
       coalesce(max(size) FILTER (side = 'before'), 0) AS size_before,
       coalesce(max(size) FILTER (side = 'after'), 0) AS size_after,
       max(cutoff) FILTER (side = 'before') AS cutoff_before,
       max(cutoff) FILTER (side = 'after') AS cutoff_after,
       max(quality) FILTER (side = 'before') AS quality_before,
       max(quality) FILTER (side = 'after') AS quality_after
FROM intake WHERE schoolcode IS NOT NULL GROUP BY schoolcode HAVING bool_or(affected)
"""

APPLICATION_CHANGES = f"""{REVISED_STUDENTS}, sides AS (
    SELECT 'before' AS side, * FROM students UNION ALL BY NAME SELECT 'after' AS side, * FROM revised
), slots AS (
    SELECT side, student_id, unnest([1, 2, 3, 4, 5, 6]) AS slot,
           unnest([schoolcode1, schoolcode2, schoolcode3, schoolcode4, schoolcode5, schoolcode6]) AS schoolcode,
           unnest([program1, program2, program3, program4, program5, program6]) AS program
    FROM sides
), choices AS (
    SELECT student_id, schoolcode, program,
           min(slot) FILTER (side = 'before') AS slot_before, min(slot) FILTER (side = 'after') AS slot_after
    FROM slots WHERE schoolcode IS NOT NULL AND program <> '' GROUP BY student_id, schoolcode, program
)
SELECT choices.*,
       CASE WHEN slot_before IS NULL THEN 'added' WHEN slot_after IS NULL THEN 'dropped' ELSE 'moved' END AS change,
       revision_id
FROM choices JOIN latest USING (student_id) WHERE slot_before IS DISTINCT FROM slot_after
"""
