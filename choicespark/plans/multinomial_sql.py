"""DuckDB reference queries for the scoring jobs in ``multinomial``."""

from choicespark.plans.common_sql import COMMON_CTES

_SCORED = f"""{COMMON_CTES}, utilities AS (
    SELECT score, alt, slope, intercept + slope * score AS utility,
           utility - max(utility) OVER (PARTITION BY score) AS below_best
    FROM (SELECT DISTINCT score FROM students WHERE score IS NOT NULL), mnl_coefs
), scored AS (
    SELECT *, below_best - ln(sum(exp(below_best)) OVER (PARTITION BY score)) AS log_p, exp(log_p) AS p,
           alt = min(alt) OVER () AS is_base,
           CASE WHEN is_base THEN p ELSE least(greatest(p, 0.000001), 0.999999) END AS clamped
    FROM utilities
)"""

MNL_NEG_LOGLIK = f"""{_SCORED}
SELECT count(p) AS n_used, count(*) - count(p) AS n_skipped,
       coalesce(-sum(CASE WHEN is_base THEN log_p ELSE ln(clamped) END), 0) AS nll
FROM choosers LEFT JOIN scored USING (score, alt)
"""

MNL_PROBABILITIES = f"{_SCORED} SELECT student_id, alt, clamped AS p FROM students JOIN scored USING (score)"

MNL_MARGINAL_EFFECTS = f"""{_SCORED}, effects AS (
    SELECT score, alt, clamped * (slope - sum(clamped * slope) OVER (PARTITION BY score)) AS effect FROM scored
)
SELECT alt, avg(effect) AS effect
FROM mnl_coefs LEFT JOIN (SELECT alt, effect FROM students JOIN effects USING (score)) USING (alt) GROUP BY alt
"""

MNL_PREDICTED_CHOICES = f"""{_SCORED}, likeliest AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY score ORDER BY utility DESC, alt) AS INTEGER) AS choice_rank
    FROM scored QUALIFY choice_rank <= 3
)
SELECT student_id, choice_rank, alt, p FROM students JOIN likeliest USING (score)
"""

MNL_CALIBRATION = f"""{_SCORED}
SELECT CAST(floor(score / 50) * 50 AS BIGINT) AS score_band, scored.alt,
       count(*) FILTER (choosers.alt = scored.alt) AS observed, sum(p) AS expected
FROM choosers JOIN scored USING (score)
WHERE choosers.alt IN (SELECT alt FROM mnl_coefs) GROUP BY score_band, scored.alt
"""

MNL_COUNTERFACTUAL_SHARES = f"""{_SCORED}, open_weights AS (
    SELECT score, alt, exp(utility - max(utility) OVER (PARTITION BY score)) AS weight
    FROM utilities WHERE alt NOT LIKE '%Others%'
), reallocated AS (
    SELECT score, alt, weight / sum(weight) OVER (PARTITION BY score) AS p_open FROM open_weights
)
SELECT alt, avg(p) AS p_before, avg(coalesce(p_open, 0)) AS p_after, p_after - p_before AS change
FROM students JOIN (SELECT * FROM scored LEFT JOIN reallocated USING (score, alt)) USING (score) GROUP BY alt
"""
