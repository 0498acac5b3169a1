"""Word counting and vocabulary jobs over lines of text.

Tokens come from :func:`tallyflow.functions.text.space_tokens` (split on the
space character, case and punctuation kept). Counting aggregates combine
inside each task before the shuffle, so a word making up a large share of
the text is reduced to one row per task early.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import hash_bucket, utf16_length, utf16_sort_key, space_tokens
from tallyflow.operators.aggregates import distinct_estimate
from tallyflow.operators.filters import filter_contains, filter_non_blank
from tallyflow.operators.layout import partition_by_bucket, partition_sizes
from tallyflow.operators.ranking import row_number_by_group
from tallyflow.sources.tables import read_table


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines table: ``file_name``, ``line_no``, ``value``."""
    return read_table(spark, data_dir, "text_lines")


# ---------------------------------------------------------------- transforms


def tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (column ``word``), with the ``keep`` columns."""
    return lines.select(*keep, F.explode(space_tokens(value)).alias("word"))


def count_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of each token over all lines."""
    return tokens(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def distinct_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each token once."""
    return tokens(lines, value).distinct()


def count_words_by_batch(lines: DataFrame, value: str = "value") -> DataFrame:
    """Word counts computed batch by batch: each Arrow batch of lines is
    tokenised and counted in the task that reads it, and the partial counts
    are totalled by word. The result does not depend on batching."""

    # Defined here so it is shipped to the Python workers by value: the
    # workers need pyarrow, not this package.
    def batch_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pc.drop_null(batch.column(batch.schema.get_field_index("value")))
            trimmed = pc.utf8_rtrim(values, characters=" ")
            only_spaces = pc.and_(pc.not_equal(values, ""), pc.equal(trimmed, ""))
            kept = pc.filter(trimmed, pc.invert(only_spaces))
            flat = pc.list_flatten(pc.split_pattern(kept, pattern=" "))
            if len(flat) == 0:
                continue
            counts = pc.value_counts(flat)
            yield pa.RecordBatch.from_arrays(
                [counts.field("values").cast(pa.string()), counts.field("counts")],
                names=["word", "count"],
            )

    partial = lines.select(F.col(value).alias("value")).mapInArrow(
        batch_token_counts, "word string, count long"
    )
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


# ---------------------------------------------------------------- jobs


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all text lines, case-sensitive."""
    return count_words(read_lines(spark, data_dir))


def word_count_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count after dropping lines that are blank once trimmed of
    characters U+0000..U+0020; kept lines are tokenised unchanged."""
    return count_words(filter_non_blank(read_lines(spark, data_dir), "value"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its file, line number and 0-based position."""
    lines = read_lines(spark, data_dir)
    return lines.select(
        "file_name", "line_no", F.posexplode(space_tokens("value")).alias("pos", "token")
    ).select("file_name", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def lines_containing(spark: SparkSession, data_dir: str, needle: str = "jar") -> DataFrame:
    """Lines holding ``needle`` as a literal, case-sensitive substring."""
    return filter_contains(read_lines(spark, data_dir), "value", needle)


def token_bucket_sort(spark: SparkSession, data_dir: str, buckets: int = 3) -> DataFrame:
    """Distinct tokens routed to partition ``abs(h % buckets)`` of their JVM
    string hash ``h``, ascending within each partition."""
    words = distinct_words(read_lines(spark, data_dir)).withColumnRenamed("word", "token")
    bucketed = words.withColumn("bucket", hash_bucket("token", buckets))
    return partition_by_bucket(bucketed, "bucket", buckets, "token")


def cached_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, token and distinct-token counts from one cached read of the lines.

    The lines are read once into the cache, both aggregations run over the
    cached copy, and the cache is released before returning.
    """
    lines = read_lines(spark, data_dir).select(space_tokens("value").alias("tokens"))
    lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = lines.agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.size("tokens")).alias("tokens")
        ).first()
        distinct = lines.select(F.explode("tokens").alias("word")).agg(
            F.count_distinct("word").alias("n")
        ).first()
    finally:
        lines.unpersist()
    return spark.createDataFrame(
        [(totals["lines"], totals["tokens"] or 0, distinct["n"])],
        "lines bigint, tokens bigint, distinct_words bigint",
    )


def per_partition_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts computed one Arrow batch of lines at a time, then totalled."""
    return count_words_by_batch(read_lines(spark, data_dir))


def sorted_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens with their 1-based position in UTF-16 code unit order.

    Positions come from a range-partitioned sort, so no single task has to
    hold the whole vocabulary."""
    words = distinct_words(read_lines(spark, data_dir)).withColumn("_key", utf16_sort_key("word"))
    numbered = row_number_by_group(
        words, F.lit(0), [F.asc("_key")], name="position", strategy="range", kind="bigint"
    )
    return numbered.select("position", "word").orderBy(
        "position"
    )


def words_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens grouped by UTF-16 length, each list in UTF-16 order."""
    words = distinct_words(read_lines(spark, data_dir))
    keyed = words.select(
        utf16_length("word").alias("length"),
        F.struct(utf16_sort_key("word").alias("k"), F.col("word").alias("w")).alias("e"),
    )
    grouped = keyed.groupBy("length").agg(
        F.count(F.lit(1)).alias("n_words"), F.array_sort(F.collect_list("e")).alias("es")
    )
    return grouped.select("length", "n_words", F.transform("es", lambda e: e["w"]).alias("words"))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token within each file."""
    words = tokens(read_lines(spark, data_dir), keep=("file_name",))
    return words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken in UTF-16 order."""
    counts = count_words(read_lines(spark, data_dir)).withColumn("_key", utf16_sort_key("word"))
    top = counts.orderBy(F.desc("count"), F.asc("_key")).limit(k)
    order = Window.orderBy(F.desc("count"), F.asc("_key"))
    return top.select("word", "count", F.row_number().over(order).alias("rank"))


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token, the number of files it occurs in and its total count."""
    words = tokens(read_lines(spark, data_dir), keep=("file_name",))
    per_file = words.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("count")
    )


def distinct_words_per_file_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens per file from mergeable sketches."""
    words = tokens(read_lines(spark, data_dir), keep=("file_name",))
    return words.groupBy("file_name").agg(distinct_estimate("word").alias("words_estimate"))


def partition_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per partition of the text lines as read (``partition_id``, ``lines``)."""
    return partition_sizes(read_lines(spark, data_dir))


def visit_and_text_lines_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit log lines and text lines in one ``line`` column, repeats kept."""
    visits = read_table(spark, data_dir, "visit_lines").select(
        F.lit("visit").alias("source"), F.col("value").alias("line")
    )
    text = read_lines(spark, data_dir).select(
        F.lit("text").alias("source"), F.col("value").alias("line")
    )
    return visits.unionByName(text)


def words_in_length_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens with their UTF-16 length and their position among the
    tokens of that length. Unlike :func:`words_by_length` rows stay small, and
    a common length is numbered by several tasks."""
    words = distinct_words(read_lines(spark, data_dir)).select(
        utf16_length("word").alias("length"), "word", utf16_sort_key("word").alias("_key"))
    return row_number_by_group(words, "length", [F.asc("_key")], name="position", strategy="range", kind="bigint").select(
        "length", "position", "word")
