"""Round trips through files and catalog tables, on hand-built rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyflow.plans.ingest import create_log_table, load_hour, load_hourly_files, write_hourly_folders
from tallyflow.plans.people import people_schema_merge, people_table_load, teenage_people_copy
from tallyflow.session import current_database, run_database
from tallyflow.sources.catalog import (
    TEXT_NULL,
    bracketed_lines,
    export_text,
    list_partitions,
)
from tallyflow.sources.delimited import PEOPLE_SCHEMA, read_employees_text, write_delimited
from tallyflow.sources.files import load_table, read_json_records, read_partitioned_text_columns, save_table
from tallyflow.sources.text import read_text_lines

# Made-up people with the awkward values a real file holds.
PEOPLE = [
    (1, "tom", "America", 22), (2, " jack ", "", None), (3, None, None, 17),
    (4, "Zoë 😀", "CANADA ", 30), (5, "", "America", 16), (6, "snow", "America", 29),
]


@pytest.fixture
def people_df(spark):
    return spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="tallyflow-test-"), name)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_save_and_load_round_trip(spark, people_df, fmt):
    path = fresh(fmt)
    save_table(people_df, path, fmt)
    back = load_table(spark, path, PEOPLE_SCHEMA, fmt)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(PEOPLE, key=repr)
    with pytest.raises(Exception):
        save_table(people_df, path, fmt)
    save_table(people_df, path, fmt, overwrite=True)


def test_delimited_table_load_replaces_rows(spark, people_df):
    source = fresh("people-text")
    write_delimited(people_df.coalesce(1), source, null_value=TEXT_NULL)
    table = people_table_load(spark, source, loads=2)
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(PEOPLE, key=repr)


def test_schema_merge(spark, people_df):
    even, odd = fresh("even"), fresh("odd")
    people_df.where("id % 2 = 0").select("id", "name", "address").write.parquet(even)
    people_df.where("id % 2 = 1").write.parquet(odd)
    got = {r.id: r.age for r in people_schema_merge(spark, [even, odd]).collect()}
    assert got == {1: 22, 2: None, 3: 17, 4: None, 5: 16, 6: None}


def test_copy_into_new_table_by_name(spark, people_df, tmp_path):
    data_dir = str(tmp_path)
    people_df.write.parquet(os.path.join(data_dir, "people.parquet"))
    db = run_database(spark, "copy_test")
    copied = teenage_people_copy(spark, data_dir, database=db)
    assert sorted(r.id for r in copied.collect()) == [1, 3, 6]
    assert copied.columns == ["id", "name", "address", "age"]
    with pytest.raises(Exception):
        teenage_people_copy(spark, data_dir, database=db)


def test_bracketed_export(spark):
    df = spark.createDataFrame([("America", 7), (None, 0)], "address string, address_len int")
    path = fresh("export")
    export_text(bracketed_lines(df), path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["[America,7]", "[null,0]"]
    with pytest.raises(Exception):
        export_text(bracketed_lines(df), path)


def test_json_records_keep_awkward_text(spark):
    rows = [("1.2.3.4", "2024-03-01", "a\tb,\"c\"", "Zürich\r")]
    df = spark.createDataFrame(rows, "ip string, date string, page string, city string")
    path = fresh("json")
    df.select(F.to_json(F.struct(*df.columns))).write.text(path)
    back = read_json_records(spark, path, "ip STRING, date STRING, page STRING, city STRING")
    assert [tuple(r) for r in back.collect()] == rows


def test_employee_text_file(spark):
    path = fresh("emp")
    os.makedirs(path)
    # Employee records made up for the test, with NULL markers and a bad date.
    with open(os.path.join(path, "emp.txt"), "w") as out:
        out.write("4101\tVOSS\tPORTER\t4188\t3-11-1994\t1350\tNULL\t31\n")
        out.write("4188\tHALE\tWARDEN\tNULL\t21-2-79\t6200\t0\t12\n")
        out.write("4190\tPIKE\tPORTER\t4188\t31-4-2001\t900\tNULL\t\n")
    got = {r.empno: r for r in read_employees_text(spark, path).collect()}
    assert got[4101].mgr == 4188 and got[4101].comm is None
    assert got[4188].mgr is None and got[4188].comm == 0 and str(got[4188].hiredate) == "1979-02-21"
    assert got[4190].hiredate is None and got[4190].deptno is None


def hourly_lines(spark):
    # Log lines made up for the test, with malformed file names.
    rows = [
        ("logs/20240301/2024030107_a.log", "l1"), ("logs/20240301/2024030107_a.log", "l1"),
        ("logs/20240301/2024030108_b.log", "l2"), ("logs/20240301/20240301_c.log", "bad"),
        ("logs/20240301/2024030124_d.log", "bad hour"), ("logs/20240302/2024030200_a.log", "next"),
    ]
    return spark.createDataFrame(rows, "path string, value string")


def test_hourly_load_is_repeatable_and_keeps_other_days(spark):
    db = run_database(spark, "ingest_test")
    table = f"{db}.logs"
    with current_database(spark, db):
        create_log_table(spark, "logs")
    lines = hourly_lines(spark)
    load_hourly_files(spark, table, lines.where(F.col("path").startswith("logs/20240302/")), "20240302")
    report = None
    for _ in range(2):
        report = load_hourly_files(spark, table, lines.where(F.col("path").startswith("logs/20240301/")), "20240301")
    rows = sorted(map(tuple, spark.table(table).collect()))
    assert rows == [("l1", "20240301", "07"), ("l1", "20240301", "07"), ("l2", "20240301", "08"),
                    ("next", "20240302", "00")]
    assert sorted(r.path for r in report.rejected_files.collect()) == [
        "logs/20240301/2024030124_d.log", "logs/20240301/20240301_c.log"]
    assert sorted(map(tuple, report.partitions.collect())) == [
        ("20240301", "07"), ("20240301", "08"), ("20240302", "00")]
    load_hour(spark, table, spark.createDataFrame([("new",)], "value string"), "20240301", "08")
    assert sorted(r.value for r in spark.table(table).where("hour = '08'").collect()) == ["new"]
    assert sorted(map(tuple, list_partitions(spark, table).collect()))[0] == ("20240301", "07")


def test_hourly_folders_keep_text_partition_values(spark):
    root = fresh("hourly")
    write_hourly_folders(hourly_lines(spark), root)
    back = read_partitioned_text_columns(spark, root, "value STRING, date STRING, hour STRING")
    counts = {(r.date, r.hour): r["count"] for r in back.groupBy("date", "hour").count().collect()}
    assert counts == {("20240301", "07"): 2, ("20240301", "08"): 1, ("20240302", "00"): 1}


def test_read_text_lines(spark):
    folder = fresh("text")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as out:
        out.write("first\n\nthird\n")
    lines = read_text_lines(spark, folder)
    assert [r.value for r in lines.collect()] == ["first", "", "third"]
    assert all(r.path.endswith("a.txt") for r in lines.collect())


def test_delimited_table_redeclared_but_managed_tables_kept(spark, people_df):
    from tallyflow.sources.catalog import create_delimited_table

    location = fresh("people-table")
    create_delimited_table(spark, "people_text_redeclared", PEOPLE_SCHEMA, location)
    create_delimited_table(spark, "people_text_redeclared", PEOPLE_SCHEMA, location)
    people_df.write.saveAsTable("people_managed_copy")
    with pytest.raises(ValueError):
        create_delimited_table(spark, "people_managed_copy", PEOPLE_SCHEMA, fresh("other"))
    assert spark.table("people_managed_copy").count() == len(PEOPLE)


def test_hourly_load_replaces_its_own_day_only(spark):
    db = run_database(spark, "ingest_days")
    table = f"{db}.logs"
    with current_database(spark, db):
        create_log_table(spark, "logs")
    # Log lines made up for the test; the last file is named for the day before its folder.
    first = [("logs/20240301/2024030107_a.log", "kept"), ("logs/20240302/2024030205_a.log", "gone later")]
    second = [("logs/20240302/2024030206_a.log", "new"), ("logs/20240302/2024030107_late.log", "misnamed")]
    schema = "path string, value string"
    for day, rows in (("20240301", first), ("20240302", first), ("20240302", second)):
        report = load_hourly_files(spark, table, spark.createDataFrame(rows, schema), day)
    assert sorted(map(tuple, spark.table(table).collect())) == [("kept", "20240301", "07"), ("new", "20240302", "06")]
    assert [r.path for r in report.rejected_files.collect()] == ["logs/20240302/2024030107_late.log"]


def test_files_in_folders_of_the_day_are_loaded(spark, tmp_path):
    from tallyflow.plans.ingest import hourly_log_ingest

    # Log lines made up for the test.
    rows = [("logs/20240301/2024030101_a.log", "x"), ("logs/20240301/east/2024030102_b.log", "y"),
            ("logs/20240301/east/notes.log", "z"), ("logs/20240302/2024030200_a.log", "w")]
    spark.createDataFrame(rows, "path string, value string").write.parquet(f"{tmp_path}/visit_lines.parquet")
    reports = []
    loaded = hourly_log_ingest(spark, str(tmp_path), reports=reports)
    assert sorted(map(tuple, loaded.collect())) == [("x", "20240301", "01"), ("y", "20240301", "02")]
    assert [r.path for r in reports[0].rejected_files.collect()] == ["logs/20240301/east/notes.log"]
