"""SQL (DuckDB dialect) stating what the term jobs return."""

from tallyflow.plans.words_sql import TOKENS_SQL

TERM_SCORE_OWNER_JOIN_SQL = """
SELECT s.term, s.score, o.owner FROM term_scores s JOIN term_owners o ON s.term = o.term
"""

TERM_SCORE_OWNER_LEFT_JOIN_SQL = """
SELECT s.term, s.score, o.owner FROM term_scores s LEFT JOIN term_owners o ON s.term = o.term
"""

TERM_SCORE_OWNER_RIGHT_JOIN_SQL = """
SELECT o.term, s.score, o.owner FROM term_scores s RIGHT JOIN term_owners o ON s.term = o.term
"""

TERM_SCORE_OWNER_FULL_JOIN_SQL = """
SELECT coalesce(s.term, o.term) AS term, s.score, o.owner
FROM term_scores s FULL JOIN term_owners o ON s.term = o.term
"""

TERM_COGROUP_SQL = """
WITH keys AS (SELECT term FROM term_scores UNION SELECT term FROM term_owners),
s AS (SELECT term, list(score ORDER BY score NULLS FIRST) AS scores FROM term_scores GROUP BY term),
o AS (SELECT term, list(owner ORDER BY owner NULLS FIRST) AS owners FROM term_owners GROUP BY term)
SELECT k.term, coalesce(s.scores, []::INTEGER[]) AS scores, coalesce(o.owners, []::VARCHAR[]) AS owners
FROM keys k
LEFT JOIN s ON s.term IS NOT DISTINCT FROM k.term
LEFT JOIN o ON o.term IS NOT DISTINCT FROM k.term
"""

TERM_SCORE_TOTALS_SQL = """
SELECT term, CAST(coalesce(sum(score), 0) AS BIGINT) AS total, count(*) AS n FROM term_scores GROUP BY term
"""

COMMON_TERMS_SQL = f"""
WITH {TOKENS_SQL}
SELECT DISTINCT word AS term FROM tokens WHERE word IN (SELECT term FROM term_scores WHERE term IS NOT NULL)
"""

WORD_COUNT_WITH_SCORES_SQL = f"""
WITH {TOKENS_SQL},
counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word),
totals AS (SELECT term, CAST(coalesce(sum(score), 0) AS BIGINT) AS total FROM term_scores
           WHERE term IS NOT NULL GROUP BY term)
SELECT c.word, c.count, t.total AS total_score FROM counts c LEFT JOIN totals t ON t.term = c.word
"""

TERM_VALUES_SQL = """
SELECT term, 'score' AS side, score, NULL AS owner FROM term_scores
UNION ALL SELECT term, 'owner', NULL, owner FROM term_owners
ORDER BY term NULLS FIRST, side, score NULLS FIRST, owner NULLS FIRST
"""

OWNER_SCORE_TOTALS_SQL = """
WITH owners AS (SELECT DISTINCT term, owner FROM term_owners WHERE owner IS NOT NULL),
pairs AS (
    SELECT o.owner, s.score, s.n FROM (SELECT *, 1 AS n FROM term_scores) s
    FULL JOIN owners o ON o.term IS NOT DISTINCT FROM s.term)
SELECT owner, count(n) AS score_rows, CAST(coalesce(sum(score), 0) AS BIGINT) AS total FROM pairs GROUP BY owner
"""

TERM_TYPICAL_SCORES_SQL = """
WITH placed AS (
    SELECT term, score, row_number() OVER (PARTITION BY term ORDER BY score NULLS LAST) AS place,
           count(score) OVER (PARTITION BY term) AS n
    FROM term_scores)
SELECT term, any_value(n) AS scores,
       avg(score) FILTER (place > n * 5 // 100 AND place <= n - n * 5 // 100) AS typical_score
FROM placed GROUP BY term
"""

TERM_SCORE_LISTS_SQL = """
WITH placed AS (
    SELECT term, score, row_number() OVER (PARTITION BY term ORDER BY score NULLS FIRST) - 1 AS place FROM term_scores)
SELECT term, place // 1000 AS chunk, list(score ORDER BY place) AS scores FROM placed GROUP BY term, chunk
"""
