"""SQL (DuckDB dialect) stating what the hourly log loads return."""

# A file name is accepted when it starts with a real yyyyMMdd date followed by
# an hour 00-23.
ACCEPTED_NAME = """(regexp_full_match(substr(name, 1, 8), '[0-9]{8}')
  AND try_strptime(substr(name, 1, 8), '%Y%m%d') IS NOT NULL
  AND regexp_full_match(substr(name, 9, 2), '[01][0-9]|2[0-3]'))"""

NAMED_LINES_SQL = """
named AS (
  SELECT path, value, regexp_extract(path, '([^/]*)$', 1) AS name FROM visit_lines
)"""

HOURLY_LOG_INGEST_SQL = f"""
WITH {NAMED_LINES_SQL}
SELECT value, substr(name, 1, 8) AS date, substr(name, 9, 2) AS hour FROM named
WHERE split_part(path, '/', 2) = '20240301' AND {ACCEPTED_NAME}
"""

LIST_LOG_PARTITIONS_SQL = f"""
WITH {NAMED_LINES_SQL}
SELECT DISTINCT substr(name, 1, 8) AS date, substr(name, 9, 2) AS hour FROM named
WHERE split_part(path, '/', 2) = '20240301' AND {ACCEPTED_NAME}
"""

HOURLY_PARTITION_COUNTS_SQL = f"""
WITH {NAMED_LINES_SQL}
SELECT substr(name, 1, 8) AS date, substr(name, 9, 2) AS hour, count(*) AS lines FROM named
WHERE {ACCEPTED_NAME} GROUP BY 1, 2
"""

HOURLY_LOG_STREAM_INGEST_SQL = f"""
WITH {NAMED_LINES_SQL}
SELECT value, substr(name, 1, 8) AS date, substr(name, 9, 2) AS hour FROM named WHERE {ACCEPTED_NAME}
"""
