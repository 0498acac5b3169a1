"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source is wanted the same number of times on average. The
whole part of that number is taken outright; the fraction is a probability to
take it once more. The cube method moves these probabilities, three documents
at a time, along the direction that changes neither their sum of words nor
their number, until one of them reaches 0 or 1. What is left at the end are
two undecided documents for each group, so groups are merged and the same is
done again, until each source has two left: the landing problem.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.text import stored, words_of
from tallyflow.operators.joins import broadcast_if_small
from tallyflow.operators.ranking import row_number_by_group

#: Documents that one task balances together.
GROUP_ROWS = 1000
#: Sources that one task puts in order.
SOURCES_PER_TASK = 100_000
EPSILON = 1e-9


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (name, source_size) with ``place``, from 0 by code point and
    null last, and ``target``, the words wanted of each.

    ``share`` times all words are dealt out by weight; the weights go to the
    sources in order and repeat. A source gives at most ``most`` times its
    size, and what is above that is dealt out again among the others until none
    is above. Each round is one aggregation, from which a row for each weight
    comes back, however many sources there are."""
    spark, slices = sources.sparkSession, math.ceil(sources.count() / SOURCES_PER_TASK)
    placed = row_number_by_group(sources, F.lit(0), F.col("name").asc_nulls_last(), "place", "range", max(1, slices), "bigint")
    placed = stored(placed.withColumn("place", F.col("place") - 1), "source-places")
    turn = F.pmod("place", F.lit(len(weights))).cast("int")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    limit = F.col("source_size") * F.lit(float(most))
    each, known = 0.0, -1
    while True:
        full = F.lit(each) * weight >= limit
        rows = placed.groupBy(turn.alias("turn")).agg(
            F.sum("source_size").alias("size"), F.count_if(full).alias("full"), F.count_if(~full).alias("free"),
            F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)).alias("given")).orderBy("turn").collect()
        free = sum(row["free"] * weights[row["turn"]] for row in rows)
        if not free or sum(row["full"] for row in rows) <= known:
            return placed.withColumn("target", F.when(full, limit).otherwise(F.lit(each) * weight))
        known = sum(row["full"] for row in rows)
        each = (share * sum(row["size"] for row in rows) - most * sum(row["given"] for row in rows)) / free


def flight(chances: list[float], sizes: list[float], rng: random.Random) -> list[int]:
    """Move ``chances`` in place to 0 or 1, keeping the expected number of
    documents and of words; return the positions (at most two) left between."""
    active: list[int] = []
    for new in range(len(chances)):
        if EPSILON < chances[new] < 1 - EPSILON:
            active.append(new)
        if len(active) < 3:
            continue
        a, b, c = active
        u = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min((1 - chances[i] if x > 0 else chances[i]) / abs(x) for i, x in zip(active, u) if x)
        down = min((chances[i] if x > 0 else 1 - chances[i]) / abs(x) for i, x in zip(active, u) if x)
        step = up if rng.random() * (up + down) < down else -down
        for i, x in zip(active, u):
            chances[i] += step * x
            if chances[i] < EPSILON or chances[i] > 1 - EPSILON:
                chances[i] = float(round(chances[i]))
        active = [i for i in active if 0 < chances[i] < 1]
    return active


def landing(chances: list[float], sizes: list[float], left: list[int], wanted: float) -> None:
    """Decide the last documents so that the words taken come closest to
    ``wanted``; then change single decisions while that brings them closer."""
    choices = product((0.0, 1.0), repeat=len(left))
    best = min(choices, key=lambda picks: abs(sum((p - chances[i]) * sizes[i] for p, i in zip(picks, left))))
    for pick, i in zip(best, left):
        chances[i] = pick
    over = sum(chance * size for chance, size in zip(chances, sizes)) - wanted
    while chances:
        changes = [(1 - 2 * chance) * size for chance, size in zip(chances, sizes)]
        i = min(range(len(changes)), key=lambda k: abs(over + changes[k]))
        if abs(over + changes[i]) >= abs(over):
            return
        over += changes[i]
        chances[i] = 1 - chances[i]


def _balance(seed: int):
    def balance(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: those left undecided are then small.
        group = group.sort_values(["size", "tie", "row"], ascending=[False, True, True], ignore_index=True)
        chances, sizes = group["chance"].tolist(), group["size"].astype(float).tolist()
        rng = random.Random(f"{seed} {group['place'][0]} {group['bucket'][0]} {group['buckets'][0]}")
        wanted = sum(chance * size for chance, size in zip(chances, sizes))
        left = flight(chances, sizes, rng)
        if group["buckets"][0] == 1:
            landing(chances, sizes, left, wanted)
        return group.assign(chance=chances)

    return balance


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                group_rows: int = GROUP_ROWS, seed: int = 7) -> DataFrame:
    """How often each row of ``docs`` goes into the mix.

    Returns one row per input row: the id, size (its words), source_size (words
    of its source), target (words wanted of its source), copies and taken (size
    times copies). ``weights`` go to the sources in code point order, a null
    source last, and repeat. See :func:`source_targets` for ``share`` and
    ``most``; no row is taken more than ``most`` times, rounded up. Null text
    has no words, a source without words gives nothing, and further columns
    are not read. The same rows and seed always give the same mix.
    """
    sized = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        F.col(source_column).alias("source"), F.size(words_of(F.col(text_column))).cast("bigint").alias("size")), "sizes")
    totals = stored(sized.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")), "source-sizes")
    buckets = F.greatest(F.ceil(F.col("n") / group_rows), F.lit(1)).cast("bigint")
    sources = stored(source_targets(totals, weights, share, most).withColumn("buckets", buckets).drop("n"), "source-targets")
    rows = sized.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("name")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = rows.withColumn("copies", F.floor(rate + EPSILON)).withColumn("chance", F.greatest(rate - F.col("copies"), F.lit(0.0)))

    fields = "row bigint, tie bigint, place bigint, size bigint, chance double, bucket bigint, buckets bigint"
    open_rows = rows.where(F.col("chance") > EPSILON).select(
        "row", F.xxhash64("id").alias("tie"), "place", "size", "chance",
        F.pmod(F.xxhash64("id", "size"), "buckets").alias("bucket"), "buckets")
    picked, most_buckets = [], sources.agg(F.max("buckets")).first()[0] or 0
    while most_buckets:
        moved = stored(open_rows.groupBy("place", "bucket").applyInPandas(_balance(seed), fields), "mix-round")
        picked.append(moved.where("chance = 1").select("row"))
        fewer = F.ceil(F.col("buckets") * 2 / group_rows)
        open_rows = moved.where("chance > 0 and chance < 1").withColumn("buckets", fewer).withColumn(
            "bucket", F.pmod("bucket", "buckets"))
        most_buckets = 0 if most_buckets == 1 else math.ceil(most_buckets * 2 / group_rows)
    extra = picked[0] if picked else sized.select("row").where("false")
    for part in picked[1:]:
        extra = extra.unionByName(part)
    rows = rows.join(extra.withColumn("once_more", F.lit(1)), "row", "left")
    copies = (F.col("copies") + F.coalesce("once_more", F.lit(0))).cast("int")
    return rows.select(F.col("id").alias(id_column), "size", "source_size", "target", copies.alias("copies"),
                       (F.col("size") * copies).alias("taken"))
