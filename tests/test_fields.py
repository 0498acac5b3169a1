"""Field splitting, paths and date parsing on hand-built values."""

import datetime as dt


from tallyflow.functions.fields import (
    compact_date,
    day_first_date,
    day_hour_from_name,
    decimal_long,
    field_count,
    file_name,
    nth_field,
    previous_day,
    strict_iso_date,
    tab_fields,
)


def test_tab_fields_drop_trailing_empty_fields(spark):
    rows = ["a\tb\tc\td", "a\tb\tc\td\t\t", "a\t\tc\td\te", "", "a\tb\tc", "\t\tc\td\r"]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    got = df.select(tab_fields("v").alias("f"), field_count("v").alias("n")).collect()
    assert [r.f for r in got] == [
        ["a", "b", "c", "d"], ["a", "b", "c", "d"], ["a", "", "c", "d", "e"], [""], ["a", "b", "c"],
        ["", "", "c", "d\r"],
    ]
    assert [r.n for r in got] == [4, 4, 5, 1, 3, 4]
    fourth = [r.x for r in df.select(nth_field("v", 3).alias("x")).collect()]
    assert fourth[0] == "d" and fourth[5] == "d\r"


def test_strict_and_compact_dates(spark):
    df = spark.createDataFrame(
        [("2024-03-01", "20240301"), ("2024/03/01", "2024030"), ("2024-02-30", "20240230"),
         (" 2024-03-01", "copy_2024"), ("2024-3-1", "20241301")], "a string, b string")
    got = df.select(strict_iso_date("a").alias("a"), compact_date("b").alias("b")).collect()
    assert [r.a for r in got] == [dt.date(2024, 3, 1), None, None, None, None]
    assert [r.b for r in got] == [dt.date(2024, 3, 1), None, None, None, None]


def test_day_first_dates(spark):
    df = spark.createDataFrame([("17-12-1980",), ("13-7-87",), ("30-2-1999",), ("1-1-2001",), ("x",)], "d string")
    got = [r.d for r in df.select(day_first_date("d").alias("d")).collect()]
    assert got == [dt.date(1980, 12, 17), dt.date(1987, 7, 13), None, dt.date(2001, 1, 1), None]


def test_hour_file_names(spark):
    names = ["2024030107_edge00a.log", "2024030124_x.log", "20240301_edge.log", "copy_2024030107_a.log",
             "2024023007_a.log", "2024030100"]
    df = spark.createDataFrame([(f"logs/20240301/{n}",) for n in names], "path string")
    day, hour, ok = day_hour_from_name(file_name("path"))
    got = df.select(day.alias("d"), hour.alias("h"), ok.alias("ok")).collect()
    assert [r.ok for r in got] == [True, False, False, False, False, True]
    assert (got[0].d, got[0].h) == ("20240301", "07")


def test_decimal_long_and_previous_day(spark):
    df = spark.createDataFrame([("42",), ("-7",), ("1.5",), (" 3",), ("acct-9",), ("99999999999999999999",)], "s string")
    assert [r.n for r in df.select(decimal_long("s").alias("n")).collect()] == [42, -7, None, None, None, None]
    assert previous_day("2024-03-02") == "20240301"
    assert previous_day(dt.date(2024, 3, 1)) == "20240229"


def test_a_line_break_after_a_date_or_number_is_not_accepted(spark):
    from tallyflow.functions.fields import compact_date, decimal_long, strict_iso_date

    for end, accepted in (("", True), ("\n", False), ("\r", False)):
        rows = spark.createDataFrame([("2031-05-04" + end, "17" + end, "20310504" + end)], "a string, b string, c string")
        got = rows.select(strict_iso_date("a"), decimal_long("b"), compact_date("c")).first()
        assert [value is not None for value in got] == [accepted] * 3
