"""Layout, sampling, sketches and batch-wise counting on generated tables."""

import math

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import approx_percentiles, distinct_estimate
from tallyflow.operators.layout import coalesce_rows, repartition_rows
from tallyflow.plans import layout, visitors, words
from tallyflow.plans.words import count_words, count_words_by_batch
from tallyflow.sources.tables import read_table


def test_repartition_and_coalesce(spark, sf0001):
    lines = read_table(spark, sf0001, "visit_lines")
    total = lines.count()
    three = layout.visit_lines_repartition(spark, sf0001, 3)
    sizes = three.rdd.glom().map(len).collect()
    assert len(sizes) == 3 and sum(sizes) == total and max(sizes) - min(sizes) <= 1
    assert layout.visit_lines_coalesce(spark, sf0001, 2, shuffle=True).rdd.getNumPartitions() == 2
    current = lines.rdd.getNumPartitions()
    merged = coalesce_rows(repartition_rows(lines, 5), 2, shuffle=False)
    assert merged.rdd.getNumPartitions() == min(2, 5) and merged.count() == total
    assert coalesce_rows(lines, current + 10, shuffle=False).rdd.getNumPartitions() == current


def test_bucket_partitions_hold_one_sorted_bucket(spark, sf0001):
    bucketed = words.token_bucket_sort(spark, sf0001)
    parts = bucketed.rdd.glom().collect()
    assert len(parts) == 3
    for index, rows in enumerate(parts):
        assert all(r.bucket == index for r in rows)
        tokens = [r.token for r in rows]
        assert tokens == sorted(tokens, key=lambda t: t.encode("utf-8"))


def test_sample_invariants(spark, sf001):
    lines = read_table(spark, sf001, "visit_lines")
    n = lines.count()
    for with_replacement in (True, False):
        sample = visitors.visit_line_sample(spark, sf001, 0.3, with_replacement, seed=11)
        again = visitors.visit_line_sample(spark, sf001, 0.3, with_replacement, seed=11)
        size = sample.count()
        expected = 0.3 * n
        assert abs(size - expected) <= 6 * math.sqrt(expected) + 1
        assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
        assert sample.join(lines.distinct(), ["path", "value"], "left_anti").count() == 0


def test_sketch_estimates_within_bounds(spark, sf001):
    visits = visitors.read_visits(spark, sf001, keep=("ip", "date", "page"))
    both = visits.groupBy("date", "page").agg(
        F.count_distinct("ip").alias("exact"), distinct_estimate("ip").alias("estimate"))
    for r in both.collect():
        if r.exact < 100:
            assert r.estimate == r.exact
        assert abs(r.estimate - r.exact) <= 0.1 * r.exact


def test_percentiles_are_close_to_exact_ranks(spark, sf001):
    people = read_table(spark, sf001, "people")
    got = people.groupBy("address").agg(approx_percentiles("age", [0.5, 0.9]).alias("p"),
                                        F.collect_list("age").alias("ages")).collect()
    for r in got:
        ages = sorted(a for a in r.ages if a is not None)
        if not ages:
            assert r.p is None or r.p == [None, None] or r.p[0] is None
            continue
        m, slack = len(ages), max(1, math.ceil(0.01 * len(ages)))
        for q, value in zip((0.5, 0.9), r.p):
            exact_rank = math.ceil(q * m)
            ranks = [i + 1 for i, a in enumerate(ages) if a == value]
            assert any(abs(rank - exact_rank) <= slack for rank in ranks)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_batch_counts_do_not_depend_on_batching(spark, sf001, batch_rows):
    lines = read_table(spark, sf001, "text_lines").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = sorted(map(tuple, count_words_by_batch(lines).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(map(tuple, count_words(lines).collect()))


def test_weekly_visitor_estimates(spark, sf001):
    from tallyflow.functions.fields import strict_iso_date

    got = {(r.end_date, r.page): r.visitors_estimate
           for r in visitors.weekly_page_visitors_approx(spark, sf001).collect()}
    visits = visitors.read_visits(spark, sf001, keep=("ip", "date", "page"))
    dated = visits.select("ip", "page", strict_iso_date("date").alias("day")).where("day is not null")
    ends = dated.select(F.col("day").alias("end_date")).distinct()
    last = dated.agg(F.max("day")).first()[0]
    spread = dated.select("ip", "page", F.explode(F.sequence("day", F.date_add("day", 6))).alias("end_date"))
    exact = {(r.end_date, r.page): r.n for r in spread.where(F.col("end_date") <= F.lit(last))
             .groupBy("end_date", "page").agg(F.count_distinct("ip").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        assert abs(got[key] - n) <= 0.1 * n
    assert ends.count() > 0


def test_distinct_words_per_file_estimates(spark, sf001):
    got = {r.file_name: r.words_estimate for r in words.distinct_words_per_file_approx(spark, sf001).collect()}
    exact = {r.file_name: r.n for r in words.tokens(words.read_lines(spark, sf001), keep=("file_name",))
             .groupBy("file_name").agg(F.count_distinct("word").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for name, n in exact.items():
        if n < 100:
            assert got[name] == n
        assert abs(got[name] - n) <= 0.1 * n


def test_stored_sketches_answer_date_ranges(spark, sf001, tmp_path):
    import datetime as dt

    from tallyflow.functions.fields import strict_iso_date

    path = visitors.store_daily_page_sketches(spark, sf001, str(tmp_path / "sketches"))
    first, last = dt.date(2024, 3, 3), dt.date(2024, 3, 9)
    got = {r.page: r.visitors_estimate for r in visitors.page_visitors_between(spark, path, first, last).collect()}
    visits = visitors.read_visits(spark, sf001, keep=("ip", "date", "page"))
    dated = visits.select("ip", "page", strict_iso_date("date").alias("day"))
    exact = {r.page: r.n for r in dated.where(F.col("day").between(F.lit(first), F.lit(last)))
             .groupBy("page").agg(F.count_distinct("ip").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for page, n in exact.items():
        assert got[page] == n if n < 100 else abs(got[page] - n) <= 0.1 * n
