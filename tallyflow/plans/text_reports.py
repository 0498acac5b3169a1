"""Reports over text: plain text files, watched words and keywords per file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.filters import filter_allow_list
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.plans.words import count_words, read_lines, tokens
from tallyflow.sources.records import records_frame
from tallyflow.sources.text import read_text_lines


@dataclass
class WatchedWord:
    """A word, and the count from which it raises an alert."""

    word: str
    alert_from: int


WATCHED = (WatchedWord("orbix", 1000), WatchedWord("Orbix", 1000), WatchedWord("café", 1),
           WatchedWord("Basics", 1), WatchedWord("Hello", 1))


def text_file_word_count(spark: SparkSession, pattern: str) -> DataFrame:
    """Occurrences of every token in the text files that match a path pattern."""
    return count_words(read_text_lines(spark, pattern))


def watched_word_report(spark: SparkSession, data_dir: str, watched: Sequence[WatchedWord] = WATCHED) -> DataFrame:
    """How often, and in how many files, each word of a short watch list
    occurs, and whether that is often enough for an alert. Absent words count 0."""
    found = filter_allow_list(tokens(read_lines(spark, data_dir), keep=("file_name",)), "word", [w.word for w in watched])
    per_file = found.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    counts = per_file.groupBy("word").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("files"))
    zero = F.lit(0).cast("bigint")
    report = records_frame(spark, watched, WatchedWord).join(counts, "word", "left").select(
        "word", F.coalesce("count", zero).alias("count"), F.coalesce("files", zero).alias("files"), "alert_from")
    return report.withColumn("alert", F.col("count") >= F.col("alert_from"))


def file_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` words that best characterise each file: the count in the file
    times the logarithm of all files over the files that hold the word."""
    lines = read_lines(spark, data_dir)
    n_files = lines.select("file_name").distinct().count()
    counts = tokens(lines, keep=("file_name",)).groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("count") * F.log(F.lit(n_files) / F.col("files")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    return top_n_per_group(scored, "file_name", [F.desc("score"), F.asc("word")], k).select(
        "file_name", "rank", "word", "count", "files", "score")
