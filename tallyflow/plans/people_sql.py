"""SQL (DuckDB dialect) stating what the people jobs return."""

TEENAGE_PEOPLE_COPY_SQL = "SELECT id, name, address, age FROM people WHERE age > 16 AND age < 30"

# Length in UTF-16 code units: code points plus one per character above U+FFFF.
UTF16_LENGTH = (
    "coalesce(CAST(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) "
    "AS INTEGER), 0)"
)

ADDRESS_LENGTH_EXPORT_SQL = f"SELECT address, {UTF16_LENGTH.format(c='address')} AS address_len FROM people"

PEOPLE_AVERAGE_AGE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(coalesce(age, 0)) / count(*) END AS avg_age FROM people
"""

PEOPLE_TABLE_LOAD_SQL = "SELECT id, name, address, age FROM people"

MEAN_AGE_BY_ADDRESS_SQL = """
SELECT address, count(*) AS people, sum(coalesce(age, 0)) / count(*) AS mean_age FROM people GROUP BY address
"""

PEOPLE_SAVE_AND_LOAD_SQL = "SELECT id, name, address, age FROM people"

PEOPLE_SCHEMA_MERGE_SQL = """
SELECT id, name, address, CASE WHEN id % 2 = 1 THEN age END AS age FROM people
"""

# Row number within each address (null addresses form one group), oldest
# first, null ages last, equal ages by id.
PEOPLE_AGE_ROW_NUMBER_SQL = """
SELECT id, name, address, age,
       CAST(row_number() OVER (PARTITION BY address ORDER BY age DESC NULLS LAST, id) AS INTEGER) AS rank
FROM people
"""
