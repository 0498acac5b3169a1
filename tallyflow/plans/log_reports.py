"""Reports over the visit log: completeness, sessions, retention and typed loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.fields import (
    compact_date, day_hour_from_name, file_name, folder_segment, previous_day, strict_iso_date,
)
from tallyflow.operators.aggregates import distinct_sketch, sketch_union_estimate
from tallyflow.operators.grouping import ungroup
from tallyflow.operators.projection import with_columns_once
from tallyflow.plans.visitors import DEFAULT_CITIES, daily_top_page_lists, read_visits
from tallyflow.session import new_run_dir, run_database, session_conf
from tallyflow.sources.records import apply_schema
from tallyflow.sources.tables import read_table

VISIT_SCHEMA = "ip STRING, date DATE, page STRING, city STRING"
HOURS = [f"{hour:02d}" for hour in range(24)]
HOURLY_NAME = r"(?s)^([0-9]{8})([01][0-9]|2[0-3])_(.+)\.log\z"


def host_log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every log host and day, the hours that have a file, the hours that
    lack one, and the lines received. Hosts silent for a whole day have a row
    too. Lines are counted per file hour inside each task first."""
    names = with_columns_once(read_table(spark, data_dir, "visit_lines"), {"name": file_name("path")}, keep=())
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    files = counts.where(F.col("name").rlike(HOURLY_NAME) & compact_date(F.substring("name", 1, 8)).isNotNull()).select(
        *[F.regexp_extract("name", HOURLY_NAME, i).alias(part) for i, part in enumerate(("date", "hour", "host"), 1)], "lines")
    seen = files.groupBy("host", "date").agg(F.collect_set("hour").alias("hours"), F.sum("lines").alias("lines"))
    # One row for each calendar day, so small enough to send to every task.
    days = F.broadcast(files.select("date").distinct())
    grid = files.select("host").distinct().crossJoin(days).join(seen, ["host", "date"], "left")
    missing = F.array_except(F.array(*map(F.lit, HOURS)), F.coalesce("hours", F.array().cast("array<string>")))
    return grid.select("host", "date", (24 - F.size(missing)).alias("hours_present"), missing.alias("missing_hours"),
                       F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive active hours per visitor address, the hour taken
    from the name of the file that a line lies in.

    A page counts in the hour in which a session first shows it, which is where
    the address last saw it before the session began. Sessions are therefore
    found from counts per hour and hour last seen: however many lines an address
    wrote or pages it saw, it brings no more rows to its task than there are such
    pairs of hours. The log is read once and joined to nothing."""
    visits = with_columns_once(read_visits(spark, data_dir, keep=("path", "ip", "page")), {"name": file_name("path")},
                               keep=("ip", "page"))
    day, hour, accepted = day_hour_from_name("name")
    clock = F.unix_date(compact_date(day)) * 24 + hour.cast("int")
    per_page = visits.where(accepted).groupBy("ip", "page", clock.alias("hour")).agg(F.count(F.lit(1)).alias("lines"))
    last_seen = F.lag("hour").over(Window.partitionBy("ip", "page").orderBy("hour"))
    per_hour = per_page.withColumn("last_seen", last_seen).groupBy("ip", "hour", "last_seen").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("pages"))
    by_hour = Window.partitionBy("ip").orderBy("hour")
    # An hour may have several rows: its first one marks a start, the running maximum takes in all of them.
    start = F.when(F.coalesce(F.col("hour") - F.lag("hour").over(by_hour) > 1, F.lit(True)), F.col("hour"))
    sessions = per_hour.withColumn("start", start).withColumn("first", F.max("start").over(by_hour)).groupBy("ip", "first").agg(
        F.max("hour").alias("last"), F.sum("lines").alias("lines"),
        F.sum(F.when(F.coalesce(F.col("last_seen") < F.col("first"), F.lit(True)), F.col("pages"))).alias("pages"))
    return sessions.select("ip", _hour_text("first").alias("first_hour"), _hour_text("last").alias("last_hour"),
                           (F.col("last") - F.col("first") + 1).cast("bigint").alias("hours"), "lines", "pages")


def _hour_text(clock: str) -> Column:
    """yyyyMMddHH of a number of hours since 1970."""
    day = F.date_from_unix_date(F.floor(F.col(clock) / 24).cast("int")).cast("string")
    return F.concat(F.translate(day, "-", ""), F.lpad(F.pmod(clock, F.lit(24)).cast("string"), 2, "0"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors first seen on a day (the cohort), how many were seen
    again each number of days later, as a count and as a share."""
    visits = read_visits(spark, data_dir, keep=("ip", "date"))
    days = with_columns_once(visits, {"day": strict_iso_date("date")}, keep=("ip",)).where("day IS NOT NULL").distinct()
    since = days.withColumn("cohort", F.min("day").over(Window.partitionBy("ip")))
    seen = since.groupBy("cohort", F.date_diff("day", "cohort").alias("day_no")).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("day_no") == 0, F.col("visitors"))).over(Window.partitionBy("cohort"))
    return seen.withColumn("cohort_size", size).select(
        "cohort", "day_no", "cohort_size", "visitors", (F.col("visitors") / F.col("cohort_size")).alias("share"))


def _fits(text: Column, kind: T.DataType) -> Column:
    """Whether a field's text is exactly a value of ``kind``; false if there is no field."""
    if isinstance(kind, T.StringType):
        return text.isNotNull()
    if isinstance(kind, T.DateType):
        return strict_iso_date(text).isNotNull()
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return F.coalesce(text.rlike(r"^-?[0-9]+\z"), F.lit(False)) & text.try_cast(kind).isNotNull()
    raise ValueError(f"cannot load a {kind.simpleString()} field")


def visit_typed_load(spark: SparkSession, data_dir: str, schema: str = VISIT_SCHEMA,
                     rejected_dir: str | None = None) -> DataFrame:
    """Visit lines as typed columns, by a schema given as text at run time.

    Fields fill the columns in order; further fields are ignored. Lines that
    lack a field or hold one that does not convert are written to
    ``rejected_dir`` (a new folder in the shared working folder unless given)
    with their path, value and the first column that fails."""
    columns = T.StructType.fromDDL(schema).fields
    trimmed = F.rtrim("value", F.lit("\t"))
    # A line of nothing but TABs has no fields at all.
    fields = F.when((trimmed == "") & (F.col("value") != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "\t", len(columns) + 1))
    split = with_columns_once(read_table(spark, data_dir, "visit_lines"), {"fields": fields}, keep=("path", "value"))
    failed = F.coalesce(*[F.when(~_fits(F.get("fields", F.lit(i)), c.dataType), F.lit(c.name)) for i, c in enumerate(columns)])
    checked = split.withColumn("failed_column", failed)
    checked.where("failed_column IS NOT NULL").select("path", "value", "failed_column").write.parquet(
        rejected_dir or new_run_dir(spark, "rejected-visits"))
    fitting = checked.where("failed_column IS NULL")
    return apply_schema(fitting.select(*[F.get("fields", F.lit(i)).alias(f"field_{i}") for i in range(len(columns))]),
                        schema, strict=False)


def visit_page_sketches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store one mergeable sketch of the visitor addresses per day and page at
    ``path`` and return the stored rows with the number of visitors each
    tells. :func:`visitors_on_dates` combines them over any dates."""
    target = path or new_run_dir(spark, "page-sketches")
    visits = read_visits(spark, data_dir, keep=("ip", "date", "page"))
    visits.groupBy("date", "page").agg(distinct_sketch("ip").alias("sketch")).write.parquet(target)
    stored = spark.read.schema("date STRING, page STRING, sketch BINARY").parquet(target)
    return stored.withColumn("uv_estimate", F.hll_sketch_estimate("sketch"))


def visitors_on_dates(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Estimated distinct visitors per page from ``first`` to ``last``, from stored sketches alone."""
    stored = spark.read.schema("date STRING, page STRING, sketch BINARY").parquet(path)
    return stored.where(F.col("date").between(first, last)).groupBy("page").agg(
        sketch_union_estimate("sketch").alias("visitors_estimate"))


def daily_top_page_detail(spark: SparkSession, data_dir: str, cities: Sequence[str] = DEFAULT_CITIES,
                          n: int = 3) -> DataFrame:
    """Store the daily top pages as one packed report per day, then expand the
    stored reports into a detail table with a row for each page."""
    database = run_database(spark, "top_pages")
    daily_top_page_lists(spark, data_dir, cities, n).write.format("parquet").saveAsTable(f"{database}.reports")
    ungroup(spark.table(f"{database}.reports"), ["date", "total_uv"], "pages").write.format("parquet").saveAsTable(
        f"{database}.details")
    return spark.table(f"{database}.details").orderBy(F.desc("total_uv"), "date", F.desc("uv"), "page").select("date", "page", "uv")


def nightly_visitor_refresh(spark: SparkSession, data_dir: str, as_of: str = "2024-03-15",
                            database: str | None = None) -> DataFrame:
    """Fold the log folder of the day before ``as_of`` into the stored visitors
    and return the (date, page) counts that changed.

    ``known_visitors`` in ``database`` (a new one unless given) holds each visitor
    of a date and page once, in the partition of the first folder that names it.
    ``visitor_counts`` holds how many each folder added, so a date's count up to
    any day is a sum over few rows. A run takes in every folder up to its day that
    no run has taken in yet; it may therefore be repeated, skip nights, or look
    back at an earlier day, and returns what a fresh start would."""
    day = previous_day(as_of)
    database = database or run_database(spark, "visitor_refresh")
    known, counts, runs = (f"{database}.{name}" for name in ("known_visitors", "visitor_counts", "refresh_runs"))
    for table, columns in ((known, "date STRING, page STRING, ip STRING, folder STRING"),
                           (counts, "date STRING, page STRING, visitors BIGINT, folder STRING")):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (folder)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {runs} (day STRING) USING parquet")
    taken_in = spark.table(runs).agg(F.max("day")).first()[0] or ""
    if day > taken_in:
        seen = with_columns_once(read_visits(spark, data_dir, keep=("path", "ip", "date", "page")),
                                 {"folder": folder_segment("path", 2)}, keep=("date", "page", "ip"))
        seen = seen.where((F.col("folder") > taken_in) & (F.col("folder") <= day))
        new = seen.groupBy("date", "page", "ip").agg(F.min("folder").alias("folder")).join(
            spark.table(known).where(F.col("folder") <= taken_in), ["date", "page", "ip"], "left_anti")
        # A run that was cut short left folders after ``taken_in``, which are replaced here.
        with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            new.select("date", "page", "ip", "folder").write.insertInto(known, overwrite=True)
            added = spark.table(known).where((F.col("folder") > taken_in) & (F.col("folder") <= day))
            added.groupBy("date", "page", "folder").agg(F.count(F.lit(1)).alias("visitors")).select(
                "date", "page", "visitors", "folder").write.insertInto(counts, overwrite=True)
        spark.createDataFrame([(day,)], "day STRING").write.insertInto(runs)
    before = F.coalesce(F.sum(F.when(F.col("folder") < day, F.col("visitors"))), F.lit(0))
    return spark.table(counts).where(F.col("folder") <= day).groupBy("date", "page").agg(
        before.alias("uv_before"), F.sum("visitors").alias("uv_after")).where("uv_after > uv_before")
