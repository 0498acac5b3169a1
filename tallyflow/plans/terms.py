"""Jobs over the keyed term tables: scores and owners per term.

Joins follow SQL null rules (a null term matches nothing) and multiply
repeated keys. A term can hold a large share of all score rows, so the
joins first find the terms with more score rows than one task should take
and salt them (see :mod:`tallyflow.operators.skew`); other terms join
normally.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.grouping import chunked_lists
from tallyflow.operators.joins import cogroup, intersect_distinct, keyed_join
from tallyflow.operators.skew import DEFAULT_ROWS_PER_TASK, heavy_keys
from tallyflow.operators.stateful import StatefulAggregate, aggregate_with_state
from tallyflow.plans.words import count_words, read_lines, tokens
from tallyflow.sources.tables import read_table


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_scores").select("term", "score")


def read_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_owners").select("term", "owner")


def term_totals(scores: DataFrame) -> DataFrame:
    """Per term (null is one group): sum of non-null scores (0 if none) and rows."""
    return scores.groupBy("term").agg(
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )


def scores_with_owners(
    spark: SparkSession, data_dir: str, how: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Scores joined with owners on the term, hot terms salted."""
    scores = read_scores(spark, data_dir)
    hot = heavy_keys(scores, "term", rows_per_task)
    return keyed_join(scores, read_owners(spark, data_dir), "term", how, hot)


def term_score_owner_join(
    spark: SparkSession, data_dir: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Every pair of a score row and an owner row with the same non-null term."""
    return scores_with_owners(spark, data_dir, "inner", rows_per_task)


def term_score_owner_left_join(
    spark: SparkSession, data_dir: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """The inner pairs plus score rows without an owner (owner null)."""
    return scores_with_owners(spark, data_dir, "left", rows_per_task)


def term_score_owner_right_join(
    spark: SparkSession, data_dir: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """The inner pairs plus owner rows without a score (score null)."""
    return scores_with_owners(spark, data_dir, "right", rows_per_task)


def term_score_owner_full_join(
    spark: SparkSession, data_dir: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """The inner pairs plus unmatched rows of both sides."""
    return scores_with_owners(spark, data_dir, "full", rows_per_task)


def term_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term of either side, all its scores and all its owners as sorted lists."""
    return cogroup(
        read_scores(spark, data_dir), read_owners(spark, data_dir),
        "term", "score", "owner", "scores", "owners",
    )


def term_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score and row count per term."""
    return term_totals(read_scores(spark, data_dir))


def common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words that are both tokens of the text and scored terms."""
    words = tokens(read_lines(spark, data_dir)).select(F.col("word").alias("term"))
    terms = read_scores(spark, data_dir).select("term").where(F.col("term").isNotNull())
    return intersect_distinct(words, terms)


def word_count_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with the total score of the equal term (null if unscored).

    Both sides are aggregated to one row per key before they are joined, so
    the join sees no repeated keys."""
    counts = count_words(read_lines(spark, data_dir))
    totals = term_totals(read_scores(spark, data_dir).where(F.col("term").isNotNull()))
    return counts.join(
        totals.select(F.col("term").alias("word"), F.col("total").alias("total_score")),
        on="word",
        how="left",
    ).select("word", "count", "total_score")


def term_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scores and owners of each term, one row for each, in order of term,
    side and value. Unlike :func:`term_cogroup` no row grows with its term."""
    scores, owners = read_scores(spark, data_dir), read_owners(spark, data_dir)
    both = scores.withColumn("side", F.lit("score")).unionByName(
        owners.withColumn("side", F.lit("owner")), allowMissingColumns=True)
    return both.select("term", "side", "score", "owner").orderBy("term", "side", "score", "owner")


def owner_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, the number and total of the scores of its terms; scores of
    terms that nobody owns are totalled under a null owner.

    Entries without a term match each other. Scores are totalled per term before
    the join, so a frequent term is one row in it."""
    owners = read_owners(spark, data_dir).where(F.col("owner").isNotNull()).distinct()
    joined = keyed_join(term_totals(read_scores(spark, data_dir)), owners, "term", "full", null_safe=True)
    return joined.groupBy("owner").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("score_rows"), F.coalesce(F.sum("total"), F.lit(0)).alias("total"))


def trimmed_mean(percent: int) -> StatefulAggregate:
    """The number of non-null values, and their mean without the smallest and
    largest ``percent`` percent (rounded down) on either side. The state counts
    each distinct value, so repeats take no room."""
    if not 0 <= percent < 50:
        raise ValueError("percent must be from 0 to 49")

    def update(counts: Counter, value: int | None) -> Counter:
        if value is not None:
            counts[value] += 1
        return counts

    def merge(counts: Counter, others: Counter) -> Counter:
        counts.update(others)
        return counts

    def finish(counts: Counter) -> dict:
        n = counts.total()
        cut = n * percent // 100
        total = before = 0
        for value, times in sorted(counts.items()):
            kept = min(before + times, n - cut) - max(before, cut)
            total += value * max(kept, 0)
            before += times
        return {"n": n, "mean": total / (n - 2 * cut) if n else None}

    return StatefulAggregate(Counter, update, merge, finish)


def term_typical_scores(spark: SparkSession, data_dir: str, percent: int = 5) -> DataFrame:
    """Per term (null is one group), the number of its scores and their mean
    without the extremes."""
    typical = aggregate_with_state(read_scores(spark, data_dir), ["term"], "score", trimmed_mean(percent),
                                   "struct<n: bigint, mean: double>", "typical")
    return typical.select("term", F.col("typical.n").alias("scores"), F.col("typical.mean").alias("typical_score"))


def term_score_lists(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Each term's scores in ascending order as lists of at most ``size``,
    numbered from 0; put together they are the term's whole list."""
    return chunked_lists(read_scores(spark, data_dir), "term", "score", size, "scores")
