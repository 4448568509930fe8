"""DuckDB reference queries for the jobs in ``choice_data``."""

from choicespark.plans.common_sql import COMMON_CTES

COARSEN_CHOICES = f"""{COMMON_CTES}
SELECT student_id, slot, schoolcode, program, scode_rev, pgm_rev, alt AS choice_rev FROM coarse
"""

COARSE_CHOICE_STATS = f"""{COMMON_CTES}
SELECT alt AS choice_rev, cutoff AS rev_cutoff, quality AS rev_quality FROM alt_intake
"""

QUALITY_PIVOT = f"""{COMMON_CTES}
SELECT scode_rev,
       max(quality) FILTER (pgm_rev = 'Arts') AS arts,
       max(quality) FILTER (pgm_rev = 'Economics') AS economics,
       max(quality) FILTER (pgm_rev = 'Science') AS science,
       max(quality) FILTER (pgm_rev = 'Others') AS others,
       max(quality) FILTER (pgm_rev IS NULL) AS no_program
FROM alt_intake GROUP BY scode_rev
"""

COARSENING_LOSS = f"""{COMMON_CTES}, with_means AS (
    SELECT *, avg(score) OVER (PARTITION BY schoolcode, program) AS choice_mean,
           avg(score) OVER (PARTITION BY alt) AS alt_mean
    FROM school_slots WHERE nth = rankplace AND score IS NOT NULL
)
SELECT alt, count(*) AS n_students, count(DISTINCT (schoolcode, program)) AS n_choices,
       var_pop(score) AS total_variance, avg(pow(choice_mean - alt_mean, 2)) AS between_variance
FROM with_means GROUP BY alt
"""

ESTIMATION_SAMPLE = f"""{COMMON_CTES}
SELECT student_id, alt AS choice_rev, quality AS rev_quality, score
FROM choosers LEFT JOIN alt_intake USING (alt)
WHERE score >= (SELECT score FROM choosers ORDER BY score DESC LIMIT 1 OFFSET 19999)
"""

FIRST_CHOICE_FREQUENCIES = f"""{COMMON_CTES}
SELECT alt, count(*) AS n_choosers, count(*) / (SELECT count(*) FROM choosers) AS share,
       min(score) AS min_score, max(score) AS max_score,
       bool_and(score = (SELECT min(score) FROM choosers))
           OR bool_and(score = (SELECT max(score) FROM choosers)) AS one_sided
FROM choosers GROUP BY alt
"""

FIRST_CHOICE_ONE_HOT = f"""{COMMON_CTES}, encodings AS (
    SELECT own.alt, CAST(count(*) FILTER (level.alt < own.alt) AS INTEGER) AS alt_index,
           list(CAST(level.alt = own.alt AS INTEGER) ORDER BY level.alt) AS indicators
    FROM chosen_alts own, chosen_alts level GROUP BY own.alt
)
SELECT student_id, alt, alt_index, indicators FROM choosers JOIN encodings USING (alt)
"""

EXPAND_CHOICE_SET = f"""{COMMON_CTES}
SELECT student_id, menu.alt, quality, CAST(menu.alt = choosers.alt AS INTEGER) AS chosen
FROM choosers, chosen_alts menu
"""

WIDE_CHOICE_DATA = f"""{COMMON_CTES}
SELECT student_id, alt, score, quality, (SELECT list(quality ORDER BY alt) FROM chosen_alts) AS qualities
FROM choosers JOIN chosen_alts USING (alt)
"""

EXCLUDE_ALTERNATIVES = f"""{COMMON_CTES}, remaining AS (SELECT * FROM chosen_alts WHERE alt NOT LIKE '%Others%')
SELECT student_id, alt, score, quality, (SELECT CAST(count(*) AS INTEGER) FROM remaining) AS n_alts
FROM choosers JOIN remaining USING (alt)
"""
