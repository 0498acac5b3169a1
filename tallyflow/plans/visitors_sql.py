"""SQL (DuckDB dialect) stating what the visitor jobs return.

Each constant reads the raw ``visit_lines`` table registered as a view and is
used by the tests to check the Spark jobs row for row.
"""

# Visit log lines split on TAB with trailing empty fields dropped; lines with
# at least four fields give ip, date, page, city as exact text.
PARSED_VISITS_SQL = """
parsed AS (
  SELECT path, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM visit_lines
),
visits AS (
  SELECT path, f[1] AS ip, f[2] AS date, f[3] AS page, f[4] AS city
  FROM parsed WHERE len(f) >= 4
)"""

DAILY_TOP_PAGES_SQL = f"""
WITH {PARSED_VISITS_SQL},
uv AS (
  SELECT date, page, count(DISTINCT ip) AS uv FROM visits
  WHERE city IN ('larkmoor') GROUP BY date, page
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY uv DESC, page) AS rank FROM uv
)
SELECT date, page, uv, CAST(rank AS INTEGER) AS rank,
       CAST(sum(uv) OVER (PARTITION BY date) AS BIGINT) AS total_uv
FROM ranked WHERE rank <= 3
ORDER BY total_uv DESC, date, rank
"""

DAILY_PAGES_FROM_THIRD_RANK_SQL = DAILY_TOP_PAGES_SQL.replace("WHERE rank <= 3", "WHERE rank >= 3")

DAILY_TOP_PAGES_PREVIEW_SQL = f"""
WITH top AS ({DAILY_TOP_PAGES_SQL} LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY total_uv DESC, date, rank) AS INTEGER) AS position,
       date, page, uv, rank, total_uv
FROM top ORDER BY position
"""

CITY_DAILY_TOP_PAGES_SQL = f"""
WITH {PARSED_VISITS_SQL},
uv AS (SELECT city, date, page, count(DISTINCT ip) AS uv FROM visits GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY uv DESC, page) AS rank FROM uv
)
SELECT city, date, page, uv, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3
"""

DAILY_PAGE_UNIQUE_VISITORS_SQL = f"""
WITH {PARSED_VISITS_SQL}
SELECT date, page, count(DISTINCT ip) AS uv FROM visits GROUP BY date, page
"""

DAILY_UNIQUE_VISITORS_SQL = f"""
WITH {PARSED_VISITS_SQL}
SELECT date, count(DISTINCT ip) AS visitors FROM visits GROUP BY date
"""

CITY_DAILY_UNIQUE_VISITORS_SQL = f"""
WITH {PARSED_VISITS_SQL}
SELECT city, date, count(DISTINCT ip) AS visitors FROM visits GROUP BY city, date
"""

VISIT_LOG_PARSE_SQL = f"""
WITH {PARSED_VISITS_SQL}
SELECT path, ip, date, page, city FROM visits
"""

TOP_VISITORS_SQL = f"""
WITH {PARSED_VISITS_SQL},
counts AS (SELECT ip, count(*) AS lines FROM visits GROUP BY ip),
ranked AS (SELECT *, row_number() OVER (ORDER BY lines DESC, ip) AS rank FROM counts)
SELECT ip, lines, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
"""

# A date field counts only when it is exactly a real yyyy-MM-dd date.
STRICT_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
)

VISITOR_FIRST_LAST_DAY_SQL = f"""
WITH {PARSED_VISITS_SQL},
dated AS (SELECT ip, {STRICT_DATE.format(c='date')} AS day FROM visits)
SELECT ip, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS active_days
FROM dated WHERE day IS NOT NULL GROUP BY ip
"""

LATE_VISIT_LINES_SQL = f"""
WITH {PARSED_VISITS_SQL},
dated AS (
  SELECT try_strptime(split_part(path, '/', 2), '%Y%m%d')::DATE AS file_day,
         {STRICT_DATE.format(c='date')} AS day
  FROM visits
)
SELECT file_day, CAST(file_day - day AS INTEGER) AS lag_days, count(*) AS lines
FROM dated WHERE day IS NOT NULL AND file_day IS NOT NULL AND file_day - day >= 1
GROUP BY ALL
"""

VISIT_LINE_QUALITY_SQL = f"""
WITH split AS (
  SELECT path, string_split(rtrim(value, chr(9)), chr(9)) AS f,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM visit_lines
)
SELECT split_part(path, '/', 2) AS day,
       count(*) AS total_lines,
       count(*) FILTER (WHERE len(f) < 4) AS short_lines,
       count(*) FILTER (WHERE len(f) > 4) AS long_lines,
       count(*) FILTER (WHERE len(f) >= 4 AND {STRICT_DATE.format(c='f[2]')} IS NULL) AS bad_date_lines,
       count(*) FILTER (WHERE NOT (
           regexp_full_match(substr(name, 1, 8), '[0-9]{{8}}')
           AND try_strptime(substr(name, 1, 8), '%Y%m%d') IS NOT NULL
           AND regexp_full_match(substr(name, 9, 2), '[01][0-9]|2[0-3]'))) AS bad_name_lines
FROM split GROUP BY 1
"""

PAGE_RANK_DAY_OVER_DAY_SQL = f"""
WITH {PARSED_VISITS_SQL},
dated AS (SELECT ip, {STRICT_DATE.format(c='date')} AS date, page FROM visits),
uv AS (SELECT date, page, count(DISTINCT ip) AS uv FROM dated WHERE date IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY uv DESC, page) AS INTEGER) AS rank FROM uv)
SELECT r.date, r.page, r.uv, r.rank, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.page = r.page AND p.date = r.date - INTERVAL 1 DAY
"""

DISTINCT_VISIT_LINES_SQL = """
SELECT count(*) AS total_lines,
       (SELECT count(*) FROM (SELECT DISTINCT path, value FROM visit_lines)) AS distinct_rows,
       count(DISTINCT value) AS distinct_values
FROM visit_lines
"""

DAILY_TOP_PAGE_LISTS_SQL = f"""
WITH top AS ({DAILY_TOP_PAGES_SQL})
SELECT date, CAST(sum(uv) AS BIGINT) AS total_uv,
       list({{'page': page, 'uv': uv}} ORDER BY rank) AS pages
FROM top GROUP BY date ORDER BY total_uv DESC, date
"""
