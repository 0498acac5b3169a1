"""Operators against brute-force Python versions on small built inputs."""

import random

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.hierarchy import chain_tops, subtree_counts
from tallyflow.operators.ranking import row_number_by_group

# A made-up reporting structure: a tree, a chain into an unknown manager,
# a two-node cycle with a tail, a self-loop, and a node with no usable link.
PARENTS = {
    1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: 6, 8: 7, 9: 3,
    20: 999, 21: 20,
    30: 31, 31: 30, 32: 30, 33: 32,
    40: 40,
    50: None,
}
ROOTS = {1, 50}


def brute_chain(node):
    seen, depth = {node}, 0
    while node not in ROOTS:
        parent = PARENTS[node]
        if parent is None or parent not in PARENTS or parent in seen:
            return None, None
        seen.add(parent)
        node, depth = parent, depth + 1
    return depth, node


def brute_reports():
    links = {n: p for n, p in PARENTS.items() if p is not None and p in PARENTS}
    reached = {n: set() for n in PARENTS}
    for start in PARENTS:
        node, seen = start, set()
        while node in links and links[node] not in seen:
            node = links[node]
            seen.add(node)
            if node != start:
                reached[node].add(start)
    direct = {}
    for n, p in links.items():
        direct[p] = direct.get(p, 0) + 1
    return {m: (direct[m], len(reached[m])) for m in direct}


def test_chain_tops(spark):
    rows = [(n, p, n in ROOTS) for n, p in PARENTS.items()]
    links = spark.createDataFrame(rows, "node bigint, parent bigint, is_root boolean")
    got = {r.node: (r.depth, r.top) for r in chain_tops(links).collect()}
    assert got == {n: brute_chain(n) for n in PARENTS}


def test_subtree_counts(spark):
    known = {n: (p if p in PARENTS else None) for n, p in PARENTS.items()}
    links = spark.createDataFrame(list(known.items()), "node bigint, parent bigint")
    got = {r.node: (r.direct, r.total) for r in subtree_counts(links).collect()}
    assert got == brute_reports()


def test_subtree_counts_random_forest(spark):
    rng = random.Random(5)
    parents = {0: None}
    for n in range(1, 300):
        parents[n] = rng.randrange(0, n) if rng.random() > 0.05 else None
    links = spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
    got = {r.node: r.total for r in subtree_counts(links).collect()}
    below = {n: 0 for n in parents}
    for n in parents:
        p = parents[n]
        while p is not None:
            below[p] += 1
            p = parents[p]
    assert got == {n: c for n, c in below.items() if any(parents[m] == n for m in parents)}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_range_numbering_matches_window_with_a_hot_group(spark, partitions):
    rng = random.Random(partitions)
    rows = [(i, "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None]), rng.randrange(50))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, g string, v int")
    order = [F.desc("v"), F.asc("id")]
    window = {r.id: r.rank for r in row_number_by_group(df, "g", order, "rank").collect()}
    ranged = {r.id: r.rank for r in
              row_number_by_group(df, "g", order, "rank", "range", partitions).collect()}
    assert ranged == window
