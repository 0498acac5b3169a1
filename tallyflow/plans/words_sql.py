"""SQL (DuckDB dialect) stating what the word jobs return.

Orders "by UTF-16 code units" compare the lists of units of the tokens.
"""

# UTF-16 code units of a token: characters above U+FFFF become a surrogate pair.
UTF16_UNITS = (
    "CASE WHEN word = '' THEN []::BIGINT[] ELSE flatten(list_transform(string_split(word, ''), "
    "lambda c: CASE WHEN unicode(c) < 65536 THEN [unicode(c)] "
    "ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)) END"
)

# Tokens of each line: split on U+0020, trailing empty tokens dropped, an
# empty line gives one empty token, a line of spaces gives none.
TOKEN_LIST = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)
TOKENS_SQL = f"tokens AS (SELECT file_name, line_no, unnest({TOKEN_LIST}) AS word FROM text_lines)"

WORD_COUNT_SQL = f"WITH {TOKENS_SQL} SELECT word, count(*) AS count FROM tokens GROUP BY word"

WORD_COUNT_NON_BLANK_SQL = f"""
WITH tokens AS (
  SELECT unnest({TOKEN_LIST}) AS word FROM text_lines
  WHERE regexp_matches(value, '[^\\x00-\\x20]')
)
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

LINE_TOKENS_SQL = f"""
WITH split AS (SELECT file_name, line_no, {TOKEN_LIST} AS t FROM text_lines)
SELECT file_name, line_no, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token FROM split
"""

LINES_CONTAINING_SQL = "SELECT file_name, line_no, value FROM text_lines WHERE contains(value, 'jar')"

PER_PARTITION_TOKENS_SQL = WORD_COUNT_SQL

CACHED_LINE_STATS_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS lines,
       (SELECT CAST(sum(len({TOKEN_LIST})) AS BIGINT) FROM text_lines) AS tokens,
       (SELECT count(DISTINCT word) FROM (SELECT unnest({TOKEN_LIST}) AS word FROM text_lines)) AS distinct_words
"""

SORTED_VOCABULARY_SQL = f"""
WITH {TOKENS_SQL}, words AS (SELECT DISTINCT word FROM tokens)
SELECT row_number() OVER (ORDER BY {UTF16_UNITS}) AS position, word FROM words ORDER BY position
"""

WORDS_BY_LENGTH_SQL = f"""
WITH {TOKENS_SQL}, words AS (SELECT DISTINCT word FROM tokens)
SELECT CAST(length(word) + length(regexp_replace(word, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER) AS length, count(*) AS n_words, list(word ORDER BY {UTF16_UNITS}) AS words
FROM words GROUP BY 1
"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH {TOKENS_SQL} SELECT file_name, word, count(*) AS count FROM tokens GROUP BY ALL
"""

TOP_WORDS_SQL = f"""
WITH {TOKENS_SQL}, counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY count DESC, {UTF16_UNITS}) AS INTEGER) AS rank FROM counts)
SELECT word, count, rank FROM ranked WHERE rank <= 100
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
WITH {TOKENS_SQL}
SELECT word, count(DISTINCT file_name) AS files, count(*) AS count FROM tokens GROUP BY word
"""

VISIT_AND_TEXT_LINES_UNION_SQL = """
SELECT 'visit' AS source, value AS line FROM visit_lines
UNION ALL
SELECT 'text' AS source, value AS line FROM text_lines
"""

VISIT_LINES_REPARTITION_SQL = "SELECT path, value FROM visit_lines"
VISIT_LINES_COALESCE_SQL = VISIT_LINES_REPARTITION_SQL

# The 32-bit JVM string hash (h = 31*h + unit, wrapped) and its bucket
# abs(h % 3) with a remainder that keeps the sign of h.
TOKEN_BUCKET_SORT_SQL = f"""
WITH {TOKENS_SQL},
words AS (SELECT DISTINCT word FROM tokens),
hashed AS (
  SELECT word, list_reduce(list_prepend(0::BIGINT, {UTF16_UNITS}),
                           lambda h, u: (31 * h + u) % 4294967296) AS h
  FROM words
),
signed AS (SELECT word, CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS h FROM hashed)
SELECT word AS token, CAST(abs(h % 3) AS INTEGER) AS bucket FROM signed
"""

WORDS_IN_LENGTH_ORDER_SQL = f"""
WITH {TOKENS_SQL},
units AS (SELECT DISTINCT word, {UTF16_UNITS} AS units FROM tokens)
SELECT CAST(len(units) AS INTEGER) AS length, row_number() OVER (PARTITION BY len(units) ORDER BY units) AS position, word
FROM units
"""
