"""SQL (DuckDB dialect) stating what the visit log reports return."""

from tallyflow.plans.visitors_sql import DAILY_TOP_PAGES_SQL, PARSED_VISITS_SQL, STRICT_DATE

REAL_HOUR = (
    "regexp_full_match(substr(name, 1, 10), '[0-9]{8}([01][0-9]|2[0-3])') "
    "AND try_strptime(substr(name, 1, 8), '%Y%m%d') IS NOT NULL"
)

HOST_LOG_COMPLETENESS_SQL = f"""
WITH names AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS name FROM visit_lines),
files AS (
  SELECT substr(name, 12, length(name) - 15) AS host, substr(name, 1, 8) AS date, substr(name, 9, 2) AS hour
  FROM names WHERE {REAL_HOUR} AND regexp_full_match(substr(name, 11), '_.+\\.log', 's')
),
hours AS (SELECT printf('%02d', range) AS hour FROM range(24)),
grid AS (SELECT * FROM (SELECT DISTINCT host FROM files), (SELECT DISTINCT date FROM files), hours),
counts AS (SELECT host, date, hour, count(*) AS lines FROM files GROUP BY ALL)
SELECT host, date, CAST(count(lines) AS INTEGER) AS hours_present,
       coalesce(list(hour ORDER BY hour) FILTER (WHERE lines IS NULL), []) AS missing_hours,
       CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines
FROM grid LEFT JOIN counts USING (host, date, hour) GROUP BY host, date
"""

VISITOR_SESSIONS_SQL = f"""
WITH {PARSED_VISITS_SQL},
named AS (SELECT ip, page, regexp_extract(path, '([^/]*)$', 1) AS name FROM visits),
active AS (
  SELECT ip, page, substr(name, 1, 10) AS hour,
         date_diff('hour', TIMESTAMP '1970-01-01', try_strptime(substr(name, 1, 10), '%Y%m%d%H')) AS clock
  FROM named WHERE {REAL_HOUR}
),
runs AS (SELECT *, clock - dense_rank() OVER (PARTITION BY ip ORDER BY clock) AS run FROM active)
SELECT ip, min(hour) AS first_hour, max(hour) AS last_hour, count(DISTINCT hour) AS hours,
       count(*) AS lines, count(DISTINCT page) AS pages
FROM runs GROUP BY ip, run
"""

VISITOR_RETENTION_SQL = f"""
WITH {PARSED_VISITS_SQL},
days AS (SELECT DISTINCT ip, {STRICT_DATE.format(c='date')} AS day FROM visits),
firsts AS (SELECT ip, min(day) AS cohort FROM days WHERE day IS NOT NULL GROUP BY ip),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort, CAST(day - cohort AS INTEGER) AS day_no, cohort_size, count(*) AS visitors,
       count(*) / cohort_size AS share
FROM days JOIN firsts USING (ip) JOIN sizes USING (cohort) WHERE day IS NOT NULL
GROUP BY cohort, day, cohort_size
"""

VISIT_TYPED_LOAD_SQL = f"""
WITH {PARSED_VISITS_SQL},
typed AS (SELECT ip, {STRICT_DATE.format(c='date')} AS date, page, city FROM visits)
SELECT * FROM typed WHERE date IS NOT NULL
"""

DAILY_TOP_PAGE_DETAIL_SQL = f"SELECT date, page, uv FROM ({DAILY_TOP_PAGES_SQL}) ORDER BY total_uv DESC, date, uv DESC, page"

NIGHTLY_VISITOR_REFRESH_SQL = f"""
WITH {PARSED_VISITS_SQL},
counts AS (
  SELECT date, page, count(DISTINCT ip) FILTER (WHERE split_part(path, '/', 2) < '20240314') AS uv_before,
         count(DISTINCT ip) AS uv_after
  FROM visits WHERE split_part(path, '/', 2) <= '20240314' GROUP BY date, page
)
SELECT * FROM counts WHERE uv_after <> uv_before
"""
