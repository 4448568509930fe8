"""DuckDB reference queries for the scoring jobs in ``conditional``."""

from choicespark.plans.common_sql import COMMON_CTES

CLOGIT_INTERCEPTS = f"""{COMMON_CTES}
SELECT alt, n_choosers, quality,
       ln(n_choosers / first(n_choosers) OVER by_label) - 0.02 * (quality - first(quality) OVER by_label) AS intercept
FROM chosen_alts WHERE quality IS NOT NULL WINDOW by_label AS (ORDER BY alt)
"""

_SHARES = f"""{COMMON_CTES}, weights AS (
    SELECT alt, quality, intercept + 0.02 * quality AS utility, exp(utility - max(utility) OVER ()) AS weight
    FROM clogit_coefs JOIN alt_intake USING (alt) WHERE quality IS NOT NULL
), shares AS (
    SELECT alt, quality, least(greatest(weight / sum(weight) OVER (), 0.000001), 0.999999) AS p FROM weights
)"""

CLOGIT_PROBABILITIES = f"{_SHARES} SELECT * FROM shares"

CLOGIT_NEG_LOGLIK = f"""{_SHARES}
SELECT count(p) AS n_used, count(*) - count(p) AS n_skipped, coalesce(-sum(ln(p)), 0) AS nll
FROM choosers LEFT JOIN shares USING (alt)
"""

CLOGIT_MARGINAL_EFFECTS = f"""{_SHARES}
SELECT a.alt, b.alt AS wrt_alt,
       CASE WHEN a.alt = b.alt THEN 0.02 * a.p * (1 - a.p) ELSE -0.02 * a.p * b.p END AS effect
FROM shares a, shares b
"""

_OFFERS = """
WITH utilities AS (
    SELECT DISTINCT chooser_id, alt, coalesce(intercept, 0) + 0.02 * quality AS utility
    FROM choice_sets LEFT JOIN clogit_coefs USING (alt) WHERE isfinite(quality)
), weights AS (
    SELECT *, exp(utility - max(utility) OVER (PARTITION BY chooser_id)) AS weight FROM utilities
), offers AS (
    SELECT chooser_id, alt, weight / sum(weight) OVER (PARTITION BY chooser_id) AS p FROM weights
)"""

MENU_PROBABILITIES = f"{_OFFERS} SELECT chooser_id, alt, least(greatest(p, 0.000001), 0.999999) AS p FROM offers"

MENU_MARGINAL_EFFECTS = f"""{_OFFERS}
SELECT a.alt, b.alt AS wrt_alt, count(*) AS n_menus,
       sum(CASE WHEN a.alt = b.alt THEN 0.02 * a.p * (1 - a.p) ELSE -0.02 * a.p * b.p END)
           / (SELECT count(DISTINCT chooser_id) FROM offers) AS effect
FROM offers a JOIN offers b USING (chooser_id) GROUP BY a.alt, b.alt
"""
