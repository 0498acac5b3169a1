"""Property tests on generated strings and partitionings."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.functions.text import space_tokens
from tallyflow.operators.aggregates import NULL_AS_ZERO_MEAN
from tallyflow.plans.words import count_words, count_words_by_batch
from tests.test_text_functions import java_split_space

LINE_CHARS = st.sampled_from([" ", " ", "\t", "\r", "a", "B", ",", ".", "é", "😀", "\\", "\x00"])
LINES = st.lists(st.text(LINE_CHARS, max_size=12), min_size=1, max_size=25)


@settings(max_examples=25, deadline=None)
@given(lines=LINES)
def test_tokens_match_java_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r.t for r in df.select(space_tokens("value").alias("t")).collect()]
    assert got == [java_split_space(s) for s in lines]


@settings(max_examples=10, deadline=None)
@given(lines=LINES, parts=st.integers(1, 6))
def test_batch_and_grouped_counts_agree(spark, lines, parts):
    df = spark.createDataFrame([(s,) for s in lines], "value string").repartition(parts)
    batch = sorted(map(tuple, count_words_by_batch(df).collect()))
    grouped = sorted(map(tuple, count_words(df).collect()))
    assert batch == grouped


@settings(max_examples=15, deadline=None)
@given(ages=st.lists(st.one_of(st.none(), st.integers(-1, 150)), max_size=40), parts=st.integers(1, 7))
def test_null_as_zero_mean_ignores_partitioning(spark, ages, parts):
    df = spark.createDataFrame([(a,) for a in ages], "age int").repartition(parts)
    got = df.agg(NULL_AS_ZERO_MEAN("age")).first()[0]
    want = sum(a or 0 for a in ages) / len(ages) if ages else 0.0
    assert abs(got - want) < 1e-9
    grouped = df.groupBy(F.pmod(F.coalesce("age", F.lit(0)), F.lit(2)).alias("k")).agg(NULL_AS_ZERO_MEAN("age").alias("m"))
    for row in grouped.collect():
        members = [a or 0 for a in ages if (a or 0) % 2 == row.k]
        assert abs(row.m - sum(members) / len(members)) < 1e-9


def test_reduce_aggregate_and_batch_word_counts_agree(spark, sf0001):
    from tallyflow.operators.aggregates import MergeableAggregate, aggregate_by_key, reduce_by_key
    from tallyflow.plans.words import read_lines, tokens

    lines = read_lines(spark, sf0001)
    pairs = tokens(lines).select("word", F.lit(1).alias("one"))
    reduced = reduce_by_key(pairs, "word", "one", "count")
    summed = MergeableAggregate("count", {"n": lambda c: F.sum(c)}, lambda b: b["n"])
    aggregated = aggregate_by_key(pairs, "word", summed, "one", "count")
    want = sorted(map(tuple, count_words(lines).collect()))
    assert sorted(map(tuple, reduced.collect())) == want
    assert sorted(map(tuple, aggregated.collect())) == want
    assert sorted(map(tuple, count_words_by_batch(lines).collect())) == want
