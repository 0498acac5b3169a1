"""Jobs on small hand-built inputs with results worked out by hand."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import NULL_AS_ZERO_MEAN, register_null_as_zero_mean
from tallyflow.operators.joins import cogroup, intersect_distinct, keyed_join, union_all
from tallyflow.operators.ranking import row_number_by_group
from tallyflow.plans.people import register_utf16_length
from tallyflow.plans.visitors import rank_daily_pages
from tallyflow.sources.visits import parse_visit_lines

# Visits made up for the test: (date, page, city, last octets of the addresses).
VISITS = [
    ("2031-05-04", "maps", "fenwick", [1, 2, 3, 4]),
    ("2031-05-04", "tides", "fenwick", [1, 1, 5]),
    ("2031-05-04", "recipes", "fenwick", [6, 7]),
    ("2031-05-04", "tools", "fenwick", [8]),
    ("2031-05-04", "letters", "fenwick", [9]),
    ("2031-05-05", "tools", "fenwick", [2, 2, 2]),
    ("2031-05-05", "tides", "fenwick", [10, 11, 12]),
    ("2031-05-05", "maps", "fenwick", [13, 14, 14]),
    ("2031-05-05", "maps", "oldport", [20]),
]


@pytest.fixture(scope="module")
def visit_lines(spark):
    rows = [
        ("log.txt", f"203.0.113.{ip}\t{date}\t{page}\t{city}")
        for date, page, city, ips in VISITS for ip in ips
    ]
    # Deliberately broken lines, made up for the test: too few fields, an empty
    # line, extra fields, a page with _ and ,.
    rows += [
        ("log.txt", "203.0.113.1\t2031-05-04\tmaps"),
        ("log.txt", ""),
        ("log.txt", "203.0.113.99\t2031-05-06\ta_b,c\tfenwick\textra"),
    ]
    return spark.createDataFrame(rows, "path string, value string")


def test_top_three_pages_per_day(spark, visit_lines):
    seen = Observation("parse")
    ranked = rank_daily_pages(parse_visit_lines(visit_lines, observation=seen), ["fenwick"], 3)
    got = [tuple(r) for r in ranked.collect()]
    assert got == [
        ("2031-05-04", "maps", 4, 1, 8), ("2031-05-04", "recipes", 2, 2, 8), ("2031-05-04", "tides", 2, 3, 8),
        ("2031-05-05", "tides", 3, 1, 6), ("2031-05-05", "maps", 2, 2, 6), ("2031-05-05", "tools", 1, 3, 6),
        ("2031-05-06", "a_b,c", 1, 1, 1),
    ]
    assert seen.get == {"lines": 24, "parsed": 22, "skipped": 2}


def test_pages_from_third_rank(spark, visit_lines):
    ranked = rank_daily_pages(parse_visit_lines(visit_lines), ["fenwick"], 3, keep="from")
    assert [tuple(r) for r in ranked.collect()] == [
        ("2031-05-04", "tides", 2, 3, 4), ("2031-05-04", "letters", 1, 4, 4), ("2031-05-04", "tools", 1, 5, 4),
        ("2031-05-05", "tools", 1, 3, 1),
    ]


def test_empty_city_list_gives_no_rows(spark, visit_lines):
    assert rank_daily_pages(parse_visit_lines(visit_lines), [], 3).count() == 0


# People made up for the test.
PEOPLE = [(11, "Ilse", "Norway", 41), (12, "Bram", "Norway", 9), (13, "Oda", "Peru", 35), (14, "Kofi", "Peru", 35),
          (15, "Mei", "Peru", 60), (16, "Ravi", "Chad", 24), (17, "Una", "Norway", 52)]


@pytest.mark.parametrize("strategy", ["window", "range"])
def test_row_number_by_address(spark, strategy):
    people = spark.createDataFrame(PEOPLE, "id bigint, name string, address string, age int")
    ranked = row_number_by_group(people, "address", [F.desc("age"), F.asc("id")], "rank", strategy)
    got = {r.id: r.rank for r in ranked.collect()}
    assert got == {11: 2, 12: 3, 13: 2, 14: 3, 15: 1, 16: 1, 17: 1}


def test_null_as_zero_mean(spark):
    register_null_as_zero_mean(spark, "my_avg")
    base = spark.createDataFrame(PEOPLE, "id bigint, name string, address string, age int")
    assert base.agg(NULL_AS_ZERO_MEAN("age")).first()[0] == pytest.approx(256 / 7)
    with_null = base.unionByName(spark.createDataFrame([(70, "x", None, None)], base.schema))
    assert with_null.agg(NULL_AS_ZERO_MEAN("age")).first()[0] == 32.0
    assert base.where("id < 0").agg(NULL_AS_ZERO_MEAN("age")).first()[0] == 0.0
    with_null.createOrReplaceTempView("fixture_people")
    assert spark.sql("SELECT my_avg(age) FROM fixture_people").first()[0] == 32.0


def test_sql_length_function(spark):
    register_utf16_length(spark, "str_len")
    people = spark.createDataFrame(PEOPLE + [(80, "y", None, 1), (90, "z", "", 1), (100, "e", "é😀", 1)],
                                   "id bigint, name string, address string, age int")
    people.createOrReplaceTempView("fixture_people_len")
    got = dict(spark.sql("SELECT address, str_len(address) FROM fixture_people_len").collect())
    assert got == {"Norway": 6, "Peru": 4, "Chad": 4, None: 0, "": 0, "é😀": 3}


# Keyed pairs made up for the test: repeated keys and one unmatched key per side.
LEFT = [("oak", 4), ("elm", 7), ("elm", 9), ("ash", 1), ("fir", 3), ("fir", 3)]
RIGHT = [("elm", "k"), ("elm", "m"), ("oak", "t"), ("yew", "r"), ("ash", "s"), ("ash", "s")]


@pytest.fixture(scope="module")
def pairs(spark):
    return (spark.createDataFrame(LEFT, "key string, v int"),
            spark.createDataFrame(RIGHT, "key string, w string"))


@pytest.mark.parametrize("how,rows", [("inner", 7), ("left", 9), ("right", 8), ("full", 10)])
def test_join_row_counts(pairs, how, rows):
    assert keyed_join(*pairs, "key", how).count() == rows


def test_full_join_keeps_unmatched_sides_once(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", None)], "key string, v int")
    right = spark.createDataFrame([("a", "x"), (None, "y"), ("c", "z"), ("c", "z")], "key string, w string")
    got = sorted(keyed_join(left, right, "key", "full").collect(), key=repr)
    want = sorted([("a", 1, "x"), ("a", 2, "x"), (None, 3, None), ("b", None, None),
                   (None, None, "y"), ("c", None, "z"), ("c", None, "z")], key=repr)
    assert [tuple(r) for r in got] == want


def test_cogroup(spark, pairs):
    got = {r.key: (r.vs, r.ws) for r in cogroup(*pairs, "key", "v", "w", "vs", "ws").collect()}
    assert got == {
        "oak": ([4], ["t"]), "elm": ([7, 9], ["k", "m"]), "ash": ([1], ["s", "s"]), "fir": ([3, 3], []), "yew": ([], ["r"]),
    }


def test_cogroup_keeps_nulls_and_null_key(spark):
    left = spark.createDataFrame([(None, 5), ("a", None), ("a", 1)], "key string, v int")
    right = spark.createDataFrame([(None, None), ("a", "z")], "key string, w string")
    got = {r.key: (r.vs, r.ws) for r in cogroup(left, right, "key", "v", "w", "vs", "ws").collect()}
    assert got == {None: ([5], [None]), "a": ([None, 1], ["z"])}


def test_cogroup_expands_to_inner_join(spark, pairs):
    grouped = cogroup(*pairs, "key", "v", "w", "vs", "ws")
    expanded = grouped.select("key", F.explode("vs").alias("v"), "ws").select(
        "key", "v", F.explode("ws").alias("w"))
    joined = keyed_join(*pairs, "key", "inner")
    assert sorted(map(tuple, expanded.collect())) == sorted(map(tuple, joined.collect()))


def test_intersect_and_union(spark):
    a = spark.createDataFrame([("fern",), ("x",), ("x",), (None,)], "s string")
    b = spark.createDataFrame([("x",), ("moss",), (None,)], "s string")
    assert sorted(map(tuple, intersect_distinct(a, b).collect()), key=repr) == sorted([(None,), ("x",)], key=repr)
    assert union_all([a, a]).count() == 8


def test_page_lists_round_trip(spark, visit_lines):
    from tallyflow.operators.grouping import group_total_with_items, ungroup

    ranked = rank_daily_pages(parse_visit_lines(visit_lines), ["fenwick"], 3)
    packed = group_total_with_items(ranked, "date", "uv", ["page", "uv"], "rank", "total_uv", "pages")
    got = {r.date: (r.total_uv, [(p.page, p.uv) for p in r.pages]) for r in packed.collect()}
    assert got["2031-05-04"] == (8, [("maps", 4), ("recipes", 2), ("tides", 2)])
    flat = ungroup(packed, ["date"], "pages")
    assert sorted(map(tuple, flat.collect())) == sorted((r.date, r.page, r.uv) for r in ranked.collect())


def test_record_schema_and_apply_schema(spark):
    import dataclasses

    from tallyflow.functions.fields import composite_key, key_part
    from tallyflow.sources.records import apply_schema, record_schema, records_frame

    @dataclasses.dataclass
    class Person:
        id: int
        name: str | None
        age: int | None

    df = records_frame(spark, [Person(1, "Lena", 31), Person(2, None, None)], Person)
    assert record_schema(Person).simpleString() == "struct<id:bigint,name:string,age:bigint>"
    assert [tuple(r) for r in df.collect()] == [(1, "Lena", 31), (2, None, None)]
    raw = spark.createDataFrame([("1", "x", "22"), ("2", "y", "n/a")], "a string, b string, c string")
    typed = apply_schema(raw, "id INT, name STRING, age INT", strict=False)
    assert [tuple(r) for r in typed.collect()] == [(1, "x", 22), (2, "y", None)]
    keys = raw.select(composite_key("a", "b").alias("k")).select("k", key_part("k", 1).alias("p"))
    assert [tuple(r) for r in keys.collect()] == [("1_x", "x"), ("2_y", "y")]


def test_visit_log_parse_counts_and_quarantine(spark, tmp_path):
    from tallyflow.plans.visitors import visit_log_parse

    rows = [("logs/20240301/a.log", "1\t2\t3\t4"), ("logs/20240301/a.log", "1\t2\t3"),
            ("logs/20240301/a.log", ""), ("logs/20240301/a.log", "1\t2\t3\t4\t5")]
    spark.createDataFrame(rows, "path string, value string").write.parquet(str(tmp_path / "visit_lines.parquet"))
    seen = Observation("parse")
    quarantine = str(tmp_path / "quarantine")
    parsed = visit_log_parse(spark, str(tmp_path), quarantine, seen)
    assert seen.get == {"lines": 4, "parsed": 2, "quarantined": 2}
    assert parsed.count() == 2
    assert sorted(r.value for r in spark.read.parquet(quarantine).collect()) == ["", "1\t2\t3"]


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_joins_equal_plain_joins(spark, how):
    from tallyflow.operators.skew import heavy_keys

    # A made-up skewed pair of tables: one term holds most left rows.
    left = spark.createDataFrame(
        [("hot", i % 7) for i in range(300)] + [("warm", 1), ("cold", 2), (None, 3), ("gone", 4)],
        "key string, v int")
    right = spark.createDataFrame(
        [("hot", "a"), ("hot", "b"), ("cold", "c"), ("new", "d"), (None, "e")], "key string, w string")
    hot = heavy_keys(left, "key", rows_per_task=50)
    assert [tuple(r) for r in hot.collect()] == [("hot", 6)]
    salted = keyed_join(left, right, "key", how, hot=hot)
    plain = keyed_join(left, right, "key", how)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salts_may_follow_from_a_row(spark, how):
    from tallyflow.operators.skew import heavy_keys, salted_join

    left = spark.createDataFrame([("hot", i) for i in range(90)] + [("lone", i) for i in range(40)] + [("x", -1)], "key string, v int")
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("x", "c"), ("y", "d")], "key string, w string")
    salted = salted_join(left, right, "key", heavy_keys(left, "key", rows_per_task=20), how, spread_by=F.col("v"))
    assert sorted(salted.collect()) == sorted(left.join(right, "key", how).collect())


def test_hot_keys_without_partners_are_kept_once(spark):
    from tallyflow.operators.skew import heavy_keys

    left = spark.createDataFrame([("hot", i) for i in range(100)] + [("x", 1)], "key string, v int")
    right = spark.createDataFrame([("x", "a")], "key string, w string")
    joined = keyed_join(left, right, "key", "left", hot=heavy_keys(left, "key", rows_per_task=10))
    assert joined.count() == 101


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_null_matches_null_where_asked(spark, how):
    from tallyflow.operators.skew import heavy_keys

    left = [(None, i) for i in range(200)] + [("a", 1), ("b", 2), ("", 3)]
    right = [(None, "x"), (None, "y"), ("a", "z"), ("c", "w")]
    frames = spark.createDataFrame(left, "key string, v int"), spark.createDataFrame(right, "key string, w string")
    expected = [(k, v, w) for k, v in left for other, w in right if k == other]
    if how in ("left", "full"):
        expected += [("b", 2, None), ("", 3, None)]
    if how in ("right", "full"):
        expected += [("c", None, "w")]
    for hot in (None, heavy_keys(frames[0], "key", rows_per_task=20)):
        got = keyed_join(*frames, "key", how, hot=hot, null_safe=True)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_long_allow_lists_use_a_broadcast_table(spark, visit_lines):
    from tallyflow.operators.filters import LITERAL_LIST_LIMIT, filter_allow_list
    from tallyflow.sources.catalog import preview_rows

    visits = parse_visit_lines(visit_lines)
    cities = ["fenwick"] + [f"city{i}" for i in range(LITERAL_LIST_LIMIT + 5)]
    long_list = filter_allow_list(visits, "city", cities)
    assert "BroadcastHashJoin" in long_list._jdf.queryExecution().executedPlan().toString()
    short_list = filter_allow_list(visits, "city", ["fenwick"])
    assert sorted(map(tuple, long_list.collect())) == sorted(map(tuple, short_list.collect()))
    assert preview_rows(short_list, 5).count() == 5


def test_strict_schema_rejects_malformed_values(spark):
    from tallyflow.sources.records import apply_schema

    raw = spark.createDataFrame([("1", "n/a")], "a string, b string")
    with pytest.raises(Exception):
        apply_schema(raw, "id INT, age INT", strict=True).collect()
    with pytest.raises(ValueError):
        apply_schema(raw, "id INT")
