"""Loading hourly web-log files into a table partitioned by date and hour.

Log lines arrive as (``path``, ``value``) rows, the way a text reader returns
them (see :func:`tallyflow.sources.text.read_text_lines`). A file's name must
start with ``yyyyMMddHH`` (a real date and an hour 00-23); those ten
characters become the ``date`` and ``hour`` partition values, kept as text.
Files with other names are rejected and reported, never loaded. Source files
are only read, never moved or deleted.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.fields import day_hour_from_name, file_name, previous_day
from tallyflow.operators.projection import with_columns_once
from tallyflow.session import current_database, new_run_dir, run_database, session_conf, unique_name
from tallyflow.sources.catalog import list_partitions
from tallyflow.sources.files import read_partitioned_text_columns
from tallyflow.sources.tables import read_table

log = logging.getLogger(__name__)

LOG_TABLE_COLUMNS = "value STRING, date STRING, hour STRING"
DEFAULT_AS_OF = "2024-03-02"
STATIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "static"}


@dataclass
class LoadReport:
    """What a load did: the table, the files it rejected and its partitions."""

    table: str
    rejected_files: DataFrame
    partitions: DataFrame


def named_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``date``, ``hour`` and ``accepted`` taken from the file name,
    which is cut from the path once per line."""
    with_name = with_columns_once(lines, {"_name": file_name("path")}, keep=("path", "value"))
    day, hour, accepted = day_hour_from_name("_name")
    return with_name.select(
        "path", "value", day.alias("date"), hour.alias("hour"), accepted.alias("accepted")
    )


def create_log_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Declare the partitioned log table (Parquet) unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({LOG_TABLE_COLUMNS}) USING parquet "
        f"PARTITIONED BY (date, hour){where}"
    )


def load_hourly_files(spark: SparkSession, table: str, lines: DataFrame, day: str) -> LoadReport:
    """Load the accepted files among ``lines`` into ``table`` as those of ``day``.

    One INSERT OVERWRITE with the day fixed replaces exactly that day's
    partitions: hours that are gone from the files disappear, and no other
    day is touched. The caller chooses the lines, usually those of the day's
    folder with all folders below it. A file that is named for another day is
    rejected like one without a valid name; rejected files are reported and
    logged. The day is a named parameter of the statement. Rows are rebalanced
    by hour before writing, so a busy hour is split across tasks and a quiet
    one does not get a file per task.
    """
    named = named_lines(lines)
    named = named.withColumn("accepted", F.col("accepted") & (F.col("date") == day))
    staged = unique_name("staged_log_lines")
    named.where("accepted").hint("rebalance", "date", "hour").createOrReplaceTempView(staged)
    with session_conf(spark, STATIC_OVERWRITE):
        spark.sql(
            f"INSERT OVERWRITE TABLE IDENTIFIER(:table) PARTITION (date = :day, hour) "
            f"SELECT value, hour FROM {staged}",
            args={"table": table, "day": day},
        )
    spark.catalog.dropTempView(staged)
    rejected = named.where(~F.col("accepted")).select("path").distinct()
    log.warning("loaded day %s into %s; rejected %d files", day, table, rejected.count())
    return LoadReport(table, rejected, list_partitions(spark, table))


def load_hour(spark: SparkSession, table: str, lines: DataFrame, day: str, hour: str) -> None:
    """Replace one (date, hour) partition with ``lines``; day and hour are
    named parameters of the statement."""
    staged = unique_name("staged_hour")
    lines.select("value").createOrReplaceTempView(staged)
    spark.sql(
        f"INSERT OVERWRITE TABLE IDENTIFIER(:table) PARTITION (date = :day, hour = :hour) "
        f"SELECT value FROM {staged}",
        args={"table": table, "day": day, "hour": hour},
    )
    spark.catalog.dropTempView(staged)


def day_folder_lines(spark: SparkSession, data_dir: str, day: str, root: str = "logs") -> DataFrame:
    """Lines of the files under ``<root>/<day>/`` (the prefix reaches the scan)."""
    lines = read_table(spark, data_dir, "visit_lines")
    return lines.where(F.col("path").startswith(f"{root}/{day}/"))


def hourly_log_ingest(
    spark: SparkSession,
    data_dir: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    database: str | None = None,
    runs: int = 1,
    reports: list[LoadReport] | None = None,
) -> DataFrame:
    """Load the day before ``as_of`` into the partitioned table ``logs`` of
    ``database`` (a fresh one by default) and return that day's rows.

    Each load's report (rejected files, partitions after the load) is
    appended to ``reports`` when a list is given."""
    day = previous_day(as_of)
    db = database or run_database(spark, "hourly_logs")
    with current_database(spark, db):
        create_log_table(spark, "logs")
        for _ in range(runs):
            report = load_hourly_files(spark, f"{db}.logs", day_folder_lines(spark, data_dir, day), day)
            if reports is not None:
                reports.append(report)
    return spark.table(f"{db}.logs").where(F.col("date") == day).select("value", "date", "hour")


def list_log_partitions(
    spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF, runs: int = 2
) -> DataFrame:
    """The (date, hour) partitions the hourly load creates for one day,
    loading it ``runs`` times to show that reloading adds none."""
    day = previous_day(as_of)
    db = run_database(spark, "hourly_logs")
    hourly_log_ingest(spark, data_dir, as_of, database=db, runs=runs)
    return list_partitions(spark, f"{db}.logs").where(F.col("date") == day)


def write_hourly_folders(lines: DataFrame, root: str) -> None:
    """Write every accepted file's lines into ``root/date=.../hour=...``."""
    named = named_lines(lines).where("accepted").select("value", "date", "hour")
    named.hint("rebalance", "date", "hour").write.mode("errorifexists").partitionBy(
        "date", "hour"
    ).parquet(root)


def hourly_partition_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every day into date/hour folders, read the tree back with the
    partition values as text, and count lines per partition. Counting needs
    no data column, so the read touches only file metadata."""
    target = root or new_run_dir(spark, "hourly-folders")
    write_hourly_folders(read_table(spark, data_dir, "visit_lines"), target)
    table = read_partitioned_text_columns(spark, target, LOG_TABLE_COLUMNS)
    return table.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("lines"))
