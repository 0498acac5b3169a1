"""SQL (DuckDB dialect) stating what the text reports return."""

from tallyflow.plans.words_sql import TOKEN_LIST, TOKENS_SQL

# Every value ends in a line feed; CR LF is one break.
TEXT_FILE_WORD_COUNT_SQL = f"""
WITH pieces AS (SELECT string_split_regex(value || chr(10), '\\r\\n|\\r|\\n') AS p FROM text_lines),
lines AS (SELECT unnest(p[1:len(p) - 1]) AS value FROM pieces),
tokens AS (SELECT unnest({TOKEN_LIST}) AS word FROM lines)
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

WATCHED_WORD_REPORT_SQL = f"""
WITH {TOKENS_SQL},
watched AS (
  SELECT * FROM (VALUES ('orbix', 1000), ('Orbix', 1000), ('café', 1), ('Basics', 1), ('Hello', 1)) v(word, alert_from)
)
SELECT w.word, count(t.word) AS count, count(DISTINCT t.file_name) AS files,
       CAST(alert_from AS BIGINT) AS alert_from, count(t.word) >= alert_from AS alert
FROM watched w LEFT JOIN tokens t ON t.word = w.word GROUP BY w.word, alert_from
"""

FILE_KEYWORDS_SQL = f"""
WITH {TOKENS_SQL},
counts AS (SELECT file_name, word, count(*) AS count FROM tokens GROUP BY ALL),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
scored AS (
  SELECT file_name, word, count, files,
         round(count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files), 6) AS score
  FROM counts JOIN spread USING (word)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank FROM scored
)
SELECT file_name, rank, word, count, files, score FROM ranked WHERE rank <= 5
"""
