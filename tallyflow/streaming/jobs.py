"""Streaming versions of the word count, unique visitors, top pages and
hourly log ingest.

Each job has two parts: a function that builds the streaming aggregate from
a streaming DataFrame, and a runner that reads an input folder as a stream,
runs until all present input is processed (``availableNow``) and returns the
current result. Restarting with the same checkpoint resumes where the last
run stopped: offsets and aggregation state live in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import space_tokens
from tallyflow.operators.filters import filter_allow_list
from tallyflow.plans.ingest import LOG_TABLE_COLUMNS, named_lines
from tallyflow.plans.visitors import DEFAULT_CITIES, rank_daily_uv
from tallyflow.session import new_run_dir, table_path
from tallyflow.sources.files import read_partitioned_text_columns
from tallyflow.sources.visits import parse_visit_lines
from tallyflow.streaming.changelog import latest_values, publish_updates, run_to_end

TEXT_LINE_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"
VISIT_LINE_SCHEMA = "path STRING, value STRING"


def stream_table(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files that arrive under ``path`` (a folder or glob) as a stream of
    rows. A batch takes at most so many files, or files of about so many bytes;
    the latter suits files of uneven size."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, schema: str, max_files_per_trigger: int | None
) -> DataFrame:
    """The table ``name`` of a data folder as a stream. A stream source takes
    a folder or a glob; the glob also fits a table that is a single file."""
    return stream_table(spark, f"{table_path(data_dir, name)}*", schema, max_files_per_trigger)


def stream_text_files(
    spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Text files appearing under ``pattern`` (a folder or glob) as a stream
    of (``path``, ``value``) lines; each file is read whole in one batch."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(pattern).select(F.col("_metadata.file_path").alias("path"), "value")


# ---------------------------------------------------------------- aggregates


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming token counts (word, count)."""
    words = lines.select(F.explode(space_tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_page_visitors(lines: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Streaming exact unique visitors per (date, page).

    Each (date, page, ip) is kept once in streaming state; without a
    watermark, a line counts toward its own date however late it arrives."""
    visits = parse_visit_lines(lines, ("ip", "date", "page", "city"))
    if cities is not None:
        visits = filter_allow_list(visits, "city", cities)
    first_seen = visits.select("date", "page", "ip").dropDuplicates(["date", "page", "ip"])
    return first_seen.groupBy("date", "page").agg(F.count(F.lit(1)).alias("uv"))


# ---------------------------------------------------------------- runners


def run_word_count(
    spark: SparkSession, source: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Process the stream ``source`` to its current end; return the counts."""
    run_to_end(publish_updates(running_word_counts(source), output, checkpoint))
    return latest_values(spark, output, ["word"], ["count"], "word STRING, count BIGINT")


def run_page_visitors(
    spark: SparkSession, source: DataFrame, output: str, checkpoint: str,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Process the visit stream to its current end; return UV per (date, page)."""
    run_to_end(publish_updates(running_page_visitors(source, cities), output, checkpoint))
    return latest_values(
        spark, output, ["date", "page"], ["uv"], "date STRING, page STRING, uv BIGINT"
    )


def ingest_log_stream(
    spark: SparkSession, source: DataFrame, table_root: str, checkpoint: str
) -> DataFrame:
    """Append the accepted lines of a stream of (path, value) rows to a
    folder partitioned by date and hour, each input file exactly once, and
    return the folder's rows. The file sink records committed batches in
    its own log, so a restart never writes a batch twice."""
    # Clustering gives each partition folder one new file per source file
    # instead of one per task; a busy hour is split by source file.
    named = named_lines(source).where("accepted").repartition("date", "hour", "path")
    accepted = named.select("value", "date", "hour")
    query = (
        accepted.writeStream.format("parquet")
        .partitionBy("date", "hour")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table_root)
    )
    run_to_end(query)
    return read_partitioned_text_columns(spark, table_root, LOG_TABLE_COLUMNS)


# ---------------------------------------------------------------- jobs


def streaming_word_count(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running word counts over ``text_lines`` read as a stream.

    A later call with the same ``run_dir`` (a fresh folder by default) goes on
    where the last one stopped."""
    source = stream_input(spark, data_dir, "text_lines", TEXT_LINE_SCHEMA, files_per_batch)
    run_dir = run_dir or new_run_dir(spark, "stream-word-count")
    return run_word_count(spark, source, f"{run_dir}/out", f"{run_dir}/checkpoint")


def streaming_daily_page_uv(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Exact UV per (date, page) maintained over ``visit_lines`` as a stream;
    see :func:`streaming_word_count` for ``run_dir``."""
    source = stream_input(spark, data_dir, "visit_lines", VISIT_LINE_SCHEMA, files_per_batch)
    run_dir = run_dir or new_run_dir(spark, "stream-page-uv")
    return run_page_visitors(spark, source, f"{run_dir}/out", f"{run_dir}/checkpoint")


def streaming_daily_top_pages(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = DEFAULT_CITIES, n: int = 3,
    run_dir: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Daily top pages for ``cities`` maintained over ``visit_lines`` as a
    stream; see :func:`streaming_word_count` for ``run_dir``."""
    source = stream_input(spark, data_dir, "visit_lines", VISIT_LINE_SCHEMA, files_per_batch)
    run_dir = run_dir or new_run_dir(spark, "stream-top-pages")
    uv = run_page_visitors(spark, source, f"{run_dir}/out", f"{run_dir}/checkpoint", cities)
    return rank_daily_uv(uv, n)
