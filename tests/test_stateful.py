"""Aggregates with a Python state, and long lists cut into chunks."""

import random

import pytest

from tallyflow.operators.grouping import chunked_lists
from tallyflow.operators.stateful import StatefulAggregate, aggregate_with_state
from tallyflow.plans.terms import trimmed_mean


@pytest.mark.parametrize("partitions", [1, 7, 90])
@pytest.mark.parametrize("states", [1, 100_000])
def test_results_do_not_depend_on_partitions(spark, partitions, states):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 9 + ["a", None]), i % 2, rng.choice([None, *range(50)])) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, half int, v int").repartition(partitions)
    # The distinct values of a key: a set, which no built-in buffer would hold.
    distinct = StatefulAggregate(set, lambda s, v: s | {v}, lambda a, b: a | b, lambda s: sorted(x for x in s if x is not None))
    got = aggregate_with_state(df, ["k", "half"], "v", distinct, "array<int>", "values", states)
    keys = {(k, half) for k, half, _ in rows}
    expected = {key: sorted({v for *other, v in rows if tuple(other) == key and v is not None}) for key in keys}
    assert got.columns == ["k", "half", "values"]
    assert {(r.k, r.half): r["values"] for r in got.collect()} == expected and got.count() == len(keys)


def test_trimmed_mean(spark):
    rows = [("a", v) for v in (1, 1, 1, 100, 7, None)] + [("b", None)]
    df = spark.createDataFrame(rows, "k string, v int")

    def means(percent):
        found = aggregate_with_state(df, ["k"], "v", trimmed_mean(percent), "struct<n: bigint, mean: double>")
        return {r.k: tuple(r.result) for r in found.collect()}

    assert means(0) == {"a": (5, 22.0), "b": (0, None)}
    assert means(20) == {"a": (5, 3.0), "b": (0, None)}
    assert means(49) == {"a": (5, 1.0), "b": (0, None)}
    assert aggregate_with_state(df.where("false"), ["k"], "v", trimmed_mean(5), "struct<n: bigint, mean: double>").count() == 0
    with pytest.raises(ValueError):
        trimmed_mean(50)


def test_chunks_put_together_are_the_whole_list(spark):
    rows = [("hot", i % 13) for i in range(500)] + [("hot", None)] * 3 + [(None, 2), ("one", 1)]
    chunks = chunked_lists(spark.createDataFrame(rows, "k string, v int"), "k", "v", 20).collect()
    assert all(0 < len(r["items"]) <= 20 for r in chunks)
    whole = {}
    for row in sorted(chunks, key=lambda r: r.chunk):
        whole.setdefault(row.k, []).extend(row["items"])
    assert whole == {"hot": [None] * 3 + sorted(i % 13 for i in range(500)), None: [2], "one": [1]}
