"""DuckDB SQL reference implementations of selected corpus jobs. Suitable for small tables only."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASED = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
linked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 11)) AS start FROM split),
repeats AS (SELECT doc_id, start FROM starts QUALIFY doc_id > min(doc_id) OVER (PARTITION BY words[start:start + 12])),
removed AS (SELECT doc_id, list_distinct(flatten(list(range(start, start + 13)))) AS places FROM repeats GROUP BY ALL),
kept AS (
    SELECT doc_id, words, list_filter(words, lambda word, place: NOT list_contains(coalesce(places, []), place)) AS rest
    FROM split LEFT JOIN removed USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, len(words) - len(rest) AS n_removed,
    sha256(coalesce(array_to_string(rest, ' '), '')) AS kept_sha256
FROM kept
"""

NEAR_DEDUP = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWER_CASED)} AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 2, 2))) AS start FROM split WHERE words <> []),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle FROM starts),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable GROUP BY doc_id
"""
