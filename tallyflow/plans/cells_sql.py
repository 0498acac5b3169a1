"""SQL (DuckDB dialect) stating what the cell jobs return."""

# Row key as UTF-8 text, blanks trimmed, read as a decimal integer.
DECODED_ID = (
    "CASE WHEN regexp_full_match(trim(decode(row_key)), '[+-]?[0-9]+') "
    "THEN try_cast(trim(decode(row_key)) AS BIGINT) END"
)

PROFILES_SQL = f"""
profiles AS (
  SELECT {DECODED_ID} AS id,
         arg_max(decode(value), ts) FILTER (WHERE family = 'info' AND qualifier = 'age') AS age,
         arg_max(decode(value), ts) FILTER (WHERE family = 'info' AND qualifier = 'name') AS name
  FROM cell_versions
  WHERE {DECODED_ID} IS NOT NULL
  GROUP BY 1
)"""

WIDE_COLUMN_PEOPLE_DECODE_SQL = f"WITH {PROFILES_SQL} SELECT id, age, name FROM profiles"

CELL_LATEST_VALUES_SQL = """
SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value,
       count(DISTINCT ts) AS versions
FROM cell_versions GROUP BY row_key, family, qualifier
"""

PEOPLE_MERGE_FROM_CELLS_SQL = f"""
WITH {PROFILES_SQL},
parsed AS (
  SELECT id, name, CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+')
                        THEN try_cast(trim(age) AS INTEGER) END AS age
  FROM profiles
)
SELECT coalesce(p.id, q.id) AS id, coalesce(q.name, p.name) AS name, p.address,
       coalesce(q.age, p.age) AS age
FROM people p FULL JOIN parsed q ON p.id = q.id
"""

PEOPLE_PROFILE_HISTORY_SQL = f"""
WITH changes AS (
  SELECT {DECODED_ID} AS id, ts,
         max(decode(value)) FILTER (WHERE qualifier = 'name') AS name,
         max(decode(value)) FILTER (WHERE qualifier = 'age') AS age
  FROM cell_versions
  WHERE family = 'info' AND qualifier IN ('name', 'age') AND trim(decode(row_key)) NOT LIKE '+%'
  GROUP BY ALL
),
in_force AS (
  SELECT id, ts, last_value(name IGNORE NULLS) OVER w AS name, last_value(age IGNORE NULLS) OVER w AS age
  FROM changes WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY ts)
),
marked AS (
  SELECT *, lag(name) OVER w IS NOT DISTINCT FROM name AND lag(age) OVER w IS NOT DISTINCT FROM age AS same
  FROM in_force WINDOW w AS (PARTITION BY id ORDER BY ts)
)
SELECT id, ts AS valid_from, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS valid_to, name, age
FROM marked WHERE NOT same
"""
