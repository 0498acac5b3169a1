"""Wide-column cell decoding on hand-built cells."""

from pyspark.sql import Observation

from tallyflow.sources.cells import decode_profiles, latest_cell_values

# Cells made up for the test.
CELLS = [
    (b"1", "info", "age", 10, b"22"),
    (b"1", "info", "name", 10, b"tom"),
    (b"1", "info", "name", 20, b"Tom"),      # newer version wins
    (b"1", "info", "name", 20, b"Tom"),      # exact repeat changes nothing
    (b" 2 ", "info", "age", 5, b" 33"),      # padded key, padded value kept
    (b"2", "info", "email", 9, b"j@x"),      # extra qualifier ignored
    (b"2", "meta", "name", 99, b"nope"),     # other family ignored
    (b"3", "info", "name", 1, b"john"),      # missing age
    (b"acct-7", "info", "age", 1, b"50"),    # not a number: dropped
]


def test_decode_profiles(spark):
    cells = spark.createDataFrame(CELLS, "row_key binary, family string, qualifier string, ts bigint, value binary")
    seen = Observation("cells")
    got = {r.id: (r.age, r.name) for r in decode_profiles(cells, observation=seen).collect()}
    assert got == {1: ("22", "Tom"), 2: (" 33", None), 3: (None, "john")}
    assert seen.get == {"cells": 9, "undecodable_cells": 1}


def test_latest_cell_values(spark):
    cells = spark.createDataFrame(CELLS, "row_key binary, family string, qualifier string, ts bigint, value binary")
    got = {(bytes(r.row_key), r.family, r.qualifier): (r.ts, bytes(r.value), r.versions)
           for r in latest_cell_values(cells).collect()}
    assert got[(b"1", "info", "name")] == (20, b"Tom", 2)
    assert got[(b" 2 ", "info", "age")] == (5, b" 33", 1)
    assert len(got) == 7


def test_decode_job_reports_row_keys(spark, sf0001):
    from tallyflow.plans.cells import wide_column_people_decode

    cells_seen, keys_seen = Observation("cells"), Observation("keys")
    decoded = wide_column_people_decode(spark, sf0001, "decoded_people", cells_seen, keys_seen)
    rows = decoded.collect()
    assert keys_seen.get["row_keys"] == len(rows)
    assert cells_seen.get["cells"] == spark.read.parquet(f"{sf0001}/cell_versions.parquet").count()
    assert spark.sql("SELECT count(*) FROM decoded_people").first()[0] == len(rows)


def test_people_merge_is_idempotent(spark, sf0001):
    from tallyflow.plans.cells import people_merge_from_cells

    once = sorted(map(tuple, people_merge_from_cells(spark, sf0001, runs=1).collect()), key=repr)
    twice = sorted(map(tuple, people_merge_from_cells(spark, sf0001, runs=2).collect()), key=repr)
    assert once == twice
    people = spark.read.parquet(f"{sf0001}/people.parquet")
    assert len(once) >= people.count()


def test_ids_with_other_cells_only_and_padded_keys(spark):
    from pyspark.sql import Observation

    # Cells made up for the test: 5 has an e-mail only, 6 is written in two ways.
    cells = spark.createDataFrame(
        [(b"5", "info", "email", 1, b"a@example.com"), (b"6", "info", "name", 1, b"Old"), (b" 6", "info", "name", 2, b"New")],
        "row_key binary, family string, qualifier string, ts bigint, value binary")
    keys = Observation("keys")
    got = {r.id: (r.age, r.name) for r in decode_profiles(cells, key_observation=keys).collect()}
    assert got == {5: (None, None), 6: (None, "New")}
    assert keys.get == {"row_keys": 3}
