"""DuckDB reference queries for the output of the jobs in ``streams`` once all input has been processed."""

from choicespark.plans.common_sql import COMMON_CTES
from choicespark.plans.ingest_sql import LOAD_STUDENTS_CSV
from choicespark.plans.revisions_sql import REVISED_STUDENTS

STREAM_LOAD_STUDENTS_CSV = (
    f"SELECT DISTINCT * EXCLUDE (line_id) FROM ({LOAD_STUDENTS_CSV})"
)

STREAM_CHOICE_STATS = f"{COMMON_CTES} SELECT schoolcode, program, size, cutoff, quality FROM choice_intake"

STREAM_PLACEMENT_DISTANCE = f"""{COMMON_CTES}
SELECT student_id, schoolcode, program, schoolname, sssdistrict, jssdistrict, distance
FROM located WHERE slot = rankplace AND schoolcode IS NOT NULL
"""

STREAM_TOP_SCORERS = f"""{COMMON_CTES}
SELECT student_id, alt, score FROM choosers QUALIFY rank() OVER (ORDER BY score DESC) <= 20000
"""

STREAM_FIRST_CHOICE_DEMAND = f"""{REVISED_STUDENTS}
SELECT coalesce(schoolcode1, schoolcode2, schoolcode3, schoolcode4, schoolcode5, schoolcode6) AS schoolcode,
       count(*) AS n_first, count(revision_id) AS n_revised
FROM revised WHERE schoolcode IS NOT NULL GROUP BY schoolcode
"""

STREAM_DAILY_REVISIONS = """
SELECT CAST(make_timestamp(epoch_us(revised_at)) AS DATE) AS revision_day,
       count(DISTINCT revision_id) AS n_revisions,
       count(DISTINCT revision_id) FILTER (withdrawn) AS n_withdrawals,
       count(DISTINCT student_id) AS n_students
FROM student_revisions GROUP BY revision_day
"""
