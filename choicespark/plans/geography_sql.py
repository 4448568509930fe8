"""DuckDB reference queries for the jobs in ``geography``."""

from choicespark.plans.common_sql import COMMON_CTES

APPLICATION_DISTANCE = f"""{COMMON_CTES}
SELECT student_id, slot, schoolcode, program, schoolname, sssdistrict, ssslong, ssslat,
       jssdistrict, jsslong, jsslat, distance
FROM located
"""

APPLICATION_FEATURES = f"""{COMMON_CTES}
SELECT student_id, slot, schoolcode, program, coalesce(nth = rankplace, false) AS admitted,
       coalesce(size, 0) AS size, cutoff, quality, CAST(score AS BIGINT) - cutoff AS margin, distance
FROM complete_slots
JOIN (SELECT student_id, slot, distance FROM located) USING (student_id, slot)
LEFT JOIN choice_intake USING (schoolcode, program)
"""

DISTRICT_FLOWS = f"""{COMMON_CTES}
SELECT jssdistrict, sssdistrict, count(*) AS n_students,
       count(*) / sum(count(*)) OVER (PARTITION BY jssdistrict) AS share, avg(distance) AS mean_distance
FROM located WHERE slot = rankplace AND schoolcode IS NOT NULL GROUP BY jssdistrict, sssdistrict
"""

SLOT_PROFILE_BY_SCORE_QUARTILE = f"""{COMMON_CTES}, quartiles AS (
    SELECT student_id, CAST(1 + 4 * (rank() OVER (ORDER BY score) - 1) // count(*) OVER () AS INTEGER) AS quartile
    FROM students WHERE score IS NOT NULL
)
SELECT quartile, slot, count(*) AS n_applications, avg(quality) AS mean_quality, avg(distance) AS mean_distance
FROM located JOIN quartiles USING (student_id) LEFT JOIN school_intake USING (schoolcode)
WHERE schoolcode IS NOT NULL GROUP BY quartile, slot
"""

NEAREST_SCHOOLS = f"""{COMMON_CTES}, candidates AS (
    SELECT district_id, jssdistrict, schoolcode,
           sqrt(pow(69.172 * (ssslong - point_x) * cos(point_y / 57.3), 2)
                + pow(69.172 * (ssslat - point_y), 2)) AS distance
    FROM districts, directory
    WHERE schoolcode IS NOT NULL AND isfinite(ssslong) AND isfinite(ssslat) AND isfinite(point_x) AND isfinite(point_y)
)
SELECT district_id,
       CAST(row_number() OVER (PARTITION BY district_id ORDER BY distance, schoolcode) AS INTEGER) AS nearness,
       jssdistrict, schoolcode, distance
FROM candidates QUALIFY nearness <= 5
"""
