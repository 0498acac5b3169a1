"""Visitor analysis over the raw web log.

The log is read as text lines (``path``, ``value``); each line is parsed into
``ip``, ``date``, ``page`` and ``city`` (see :mod:`tallyflow.sources.visits`).
Unique visitors (UV) are exact distinct counts of ``ip``: Spark de-duplicates
(key, ip) pairs inside each task before shuffling, so a crawler writing a
large share of all lines costs one row per key per task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.fields import (
    compact_date,
    day_hour_from_name,
    file_name,
    folder_segment,
    strict_iso_date,
)
from tallyflow.operators.aggregates import distinct_estimate, distinct_sketch, sketch_union_estimate
from tallyflow.operators.filters import filter_allow_list
from tallyflow.operators.grouping import group_total_with_items
from tallyflow.operators.joins import broadcast_if_small
from tallyflow.operators.projection import with_columns_once
from tallyflow.operators.ranking import row_number_by_group, top_n_per_group
from tallyflow.session import ensure_checkpoint_dir, new_run_dir, session_conf
from tallyflow.sources.tables import read_table
from tallyflow.sources.visits import (
    parse_visit_lines,
    quarantined_lines,
    split_line,
    with_fields,
)

log = logging.getLogger(__name__)

DEFAULT_CITIES = ("larkmoor",)
RANKED_COLUMNS = ("date", "page", "uv", "rank", "total_uv")


def read_visits(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = ("ip", "date", "page", "city"),
    observation: Observation | None = None,
) -> DataFrame:
    """Parsed visit log lines of a data folder (unparseable lines skipped)."""
    return parse_visit_lines(read_table(spark, data_dir, "visit_lines"), tuple(keep), observation)


# ---------------------------------------------------------------- transforms


def unique_visitors(visits: DataFrame, keys: Sequence[str], name: str = "uv") -> DataFrame:
    """Exact number of distinct ``ip`` per ``keys``."""
    return visits.groupBy(*keys).agg(F.count_distinct("ip").alias(name))


def rank_daily_pages(
    visits: DataFrame,
    cities: Sequence[str] = DEFAULT_CITIES,
    n: int = 3,
    keep: str = "top",
) -> DataFrame:
    """Pages ranked per day by UV for the chosen cities, with the day's total.

    ``keep="top"`` keeps ranks 1..n; ``keep="from"`` keeps ranks n and beyond,
    which drops the best n-1 pages of each day. See :func:`rank_daily_uv`.
    """
    chosen = filter_allow_list(visits, "city", cities)
    return rank_daily_uv(unique_visitors(chosen, ["date", "page"]), n, keep)


def rank_daily_uv(uv: DataFrame, n: int = 3, keep: str = "top") -> DataFrame:
    """Rank (date, page, uv) rows within each date and cut the ranking.

    Ranks order UV descending, ties by page. ``total_uv`` sums UV over the
    kept rows of the day. Rows are delivered by total descending, then
    date, then rank.
    """
    order = [F.desc("uv"), F.asc("page")]
    if keep == "top":
        # A rank <= n cut lets each task keep its own top n before the shuffle;
        # the day's total then sums at most n rows.
        cut = row_number_by_group(uv, "date", order).where(F.col("rank") <= n)
        with_total = cut.withColumn("total_uv", F.sum("uv").over(Window.partitionBy("date")))
    elif keep == "from":
        # Every page of a day is numbered: range numbering spreads a day with
        # very many pages over several tasks, and the day totals are summed
        # inside tasks and joined back rather than windowed per day.
        cut = row_number_by_group(uv, "date", order, strategy="range").where(F.col("rank") >= n)
        totals = cut.groupBy("date").agg(F.sum("uv").alias("total_uv"))
        with_total = cut.join(broadcast_if_small(totals), "date")
    else:
        raise ValueError("keep must be 'top' or 'from'")
    return with_total.orderBy(F.desc("total_uv"), F.asc("date"), F.asc("rank")).select(*RANKED_COLUMNS)


# ---------------------------------------------------------------- jobs


def daily_top_pages(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = DEFAULT_CITIES,
    n: int = 3,
    observation: Observation | None = None,
) -> DataFrame:
    """For chosen cities, the top ``n`` pages per day by unique visitors,
    days ordered by the total UV of their kept pages.

    The city list travels to every task once, inside the plan. Parsed and
    skipped lines are counted during the run, for an ``Observation`` or, without
    one, as the observed metrics ``visit_lines`` of the query.
    """
    visits = read_visits(spark, data_dir, observation=observation or "visit_lines")
    return rank_daily_pages(visits, cities, n, keep="top")


def daily_top_page_lists(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = DEFAULT_CITIES, n: int = 3
) -> DataFrame:
    """The daily top pages packed per day: ``total_uv`` and the kept pages as
    a list of (page, uv) in rank order, days by total descending then date.
    Each list holds at most ``n`` entries."""
    ranked = rank_daily_pages(read_visits(spark, data_dir), cities, n, keep="top")
    packed = group_total_with_items(ranked, "date", "uv", ["page", "uv"], "rank", "total_uv", "pages")
    return packed.orderBy(F.desc("total_uv"), F.asc("date"))


def daily_pages_from_third_rank(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = DEFAULT_CITIES, n: int = 3
) -> DataFrame:
    """The daily ranking cut as ``rank >= n``: each day's best n-1 pages are
    dropped and the rest kept (days with fewer than n pages give nothing)."""
    return rank_daily_pages(read_visits(spark, data_dir), cities, n, keep="from")


def daily_top_pages_preview(
    spark: SparkSession,
    data_dir: str,
    rows: int = 20,
    cities: Sequence[str] = DEFAULT_CITIES,
    n: int = 3,
) -> DataFrame:
    """The first ``rows`` rows of :func:`daily_top_pages` in delivered order,
    numbered from 1 in ``position``. Only those rows leave the tasks: the
    ordered limit keeps a bounded top-k per task."""
    ranked = daily_top_pages(spark, data_dir, cities, n).limit(rows)
    order = Window.orderBy(F.desc("total_uv"), F.asc("date"), F.asc("rank"))
    return ranked.select(F.row_number().over(order).alias("position"), *RANKED_COLUMNS).orderBy(
        "position"
    )


def city_daily_top_pages(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For every city and day, the ``n`` pages with the most unique visitors."""
    uv = unique_visitors(read_visits(spark, data_dir), ["city", "date", "page"])
    return top_n_per_group(uv, ["city", "date"], [F.desc("uv"), F.asc("page")], n).select(
        "city", "date", "page", "uv", "rank"
    )


def daily_page_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitor addresses per day and page, over all cities."""
    visits = read_visits(spark, data_dir, keep=("ip", "date", "page"))
    return unique_visitors(visits, ["date", "page"])


def daily_page_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitor addresses per day and page.

    Each task keeps one fixed-size sketch per (date, page) instead of the
    address set, and sketches are merged after the shuffle."""
    visits = read_visits(spark, data_dir, keep=("ip", "date", "page"))
    return visits.groupBy("date", "page").agg(distinct_estimate("ip").alias("uv_estimate"))


def daily_page_sketches(visits: DataFrame) -> DataFrame:
    """Per valid day and page, a mergeable sketch of the visitor addresses.

    Stored sketches answer distinct counts over any set of days by union,
    without reading the log again."""
    dated = with_columns_once(visits, {"day": strict_iso_date("date")}, keep=("ip", "page"))
    return dated.where(F.col("day").isNotNull()).groupBy("day", "page").agg(
        distinct_sketch("ip").alias("sketch")
    )


def store_daily_page_sketches(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write the per-day, per-page visitor sketches of the log to ``path``
    (Parquet, partitioned by day) and return the path. The folder must not
    exist yet."""
    sketches = daily_page_sketches(read_visits(spark, data_dir, keep=("ip", "date", "page")))
    sketches.write.mode("errorifexists").partitionBy("day").parquet(path)
    return path


def page_visitors_between(spark: SparkSession, sketch_path: str, first_day, last_day) -> DataFrame:
    """Estimated distinct visitors per page from ``first_day`` to ``last_day``
    (inclusive), from stored sketches: only the days in range are read
    (partition pruning) and their sketches are unioned per page."""
    stored = spark.read.schema("page STRING, sketch BINARY, day DATE").parquet(sketch_path)
    in_range = stored.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return in_range.groupBy("page").agg(sketch_union_estimate("sketch").alias("visitors_estimate"))


def weekly_page_visitors_approx(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Estimated distinct visitors per page over the ``days`` days ending on
    each day, by unioning per-day sketches.

    Each day's sketch is copied to the windows it belongs to (``days`` copies
    of a fixed-size value), so the cost does not depend on how many lines or
    visitors a day holds. Windows end on days from the first to the last day
    present in the log."""
    # The sketch table (one fixed-size row per day and page) is written once
    # to the shared checkpoint folder; the window bound and the windows are
    # then read from it rather than from the log.
    ensure_checkpoint_dir(spark)
    sketches = daily_page_sketches(
        read_visits(spark, data_dir, keep=("ip", "date", "page"))
    ).checkpoint(eager=True)
    last_day = sketches.select(F.max("day")).scalar()
    spread = sketches.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("end_date"),
        "page",
        "sketch",
    )
    kept = spread.where(F.col("end_date") <= last_day)
    return kept.groupBy("end_date", "page").agg(
        sketch_union_estimate("sketch").alias("visitors_estimate")
    )


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitor addresses per day over all pages and cities."""
    visits = read_visits(spark, data_dir, keep=("ip", "date"))
    return unique_visitors(visits, ["date"], "visitors")


def city_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitor addresses per city and day."""
    visits = read_visits(spark, data_dir, keep=("ip", "date", "city"))
    return unique_visitors(visits, ["city", "date"], "visitors")


def visit_log_parse(
    spark: SparkSession,
    data_dir: str,
    quarantine_dir: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Parsed visit lines (path, ip, date, page, city), repeats kept.

    Lines with fewer than four fields are written, with their path and value,
    to ``quarantine_dir`` (a new folder in the shared working folder unless
    given). The quarantine pass also counts all, parsed and quarantined
    lines; the counts are logged and kept in ``observation`` when one is given.
    """
    lines = read_table(spark, data_dir, "visit_lines")
    target = quarantine_dir or new_run_dir(spark, "visit-quarantine")
    seen = observation or Observation("visit_log_parse")
    counted = with_fields(lines).observe(
        seen,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_fields") >= 4).alias("parsed"),
        F.count_if(F.col("n_fields") < 4).alias("quarantined"),
    ).select(*lines.columns)
    quarantined_lines(counted).write.mode("errorifexists").parquet(target)
    log.info("visit log: %(lines)d lines, %(parsed)d parsed, %(quarantined)d quarantined", seen.get)
    return parse_visit_lines(lines, ("path", "ip", "date", "page", "city"))


def top_visitors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` addresses that wrote the most parseable lines (repeats count).

    Counts combine inside tasks; the ordered limit keeps at most k rows per
    task, so ranking needs no single task to see every address."""
    visits = read_visits(spark, data_dir, keep=("ip",))
    counts = visits.groupBy("ip").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.desc("lines"), F.asc("ip")).limit(k)
    order = Window.orderBy(F.desc("lines"), F.asc("ip"))
    return top.select("ip", "lines", F.row_number().over(order).alias("rank"))


def visitor_first_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid day and number of active days per address."""
    visits = read_visits(spark, data_dir, keep=("ip", "date"))
    dated = with_columns_once(visits, {"day": strict_iso_date("date")}, keep=("ip",))
    return dated.where(F.col("day").isNotNull()).groupBy("ip").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count_distinct("day").alias("active_days"),
    )


def late_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines filed under a later day's folder than the day they record,
    counted per folder day and delay in days (delay >= 1)."""
    visits = read_visits(spark, data_dir, keep=("path", "date"))
    folders = with_columns_once(visits, {"folder": folder_segment("path", 2)}, keep=("date",))
    dated = with_columns_once(
        folders, {"file_day": compact_date("folder"), "day": strict_iso_date("date")}, keep=()
    ).where(F.col("day").isNotNull() & F.col("file_day").isNotNull())
    lagged = dated.select("file_day", F.date_diff("file_day", "day").cast("int").alias("lag_days"))
    return lagged.where(F.col("lag_days") >= 1).groupBy("file_day", "lag_days").agg(
        F.count(F.lit(1)).alias("lines")
    )


def visit_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day folder, the number of lines and of lines with each defect."""
    raw = read_table(spark, data_dir, "visit_lines")
    parts = with_columns_once(
        raw,
        {"day": folder_segment("path", 2), "name": file_name("path"), "fields": split_line()},
        keep=(),
    )
    _, _, good_name = day_hour_from_name("name")
    n = F.size("fields")
    bad_date = (n >= 4) & strict_iso_date(F.get("fields", 1)).isNull()
    return parts.groupBy("day").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(n < 4).alias("short_lines"),
        F.count_if(n > 4).alias("long_lines"),
        F.count_if(bad_date).alias("bad_date_lines"),
        F.count_if(~good_name).alias("bad_name_lines"),
    )


def page_rank_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page ranking by UV with the page's rank on the previous day."""
    visits = read_visits(spark, data_dir, keep=("ip", "date", "page"))
    dated = with_columns_once(
        visits, {"day": strict_iso_date("date")}, keep=("ip", "page")
    ).where(F.col("day").isNotNull()).select("ip", F.col("day").alias("date"), "page")
    ranked = row_number_by_group(
        unique_visitors(dated, ["date", "page"]), "date", [F.desc("uv"), F.asc("page")],
        strategy="range",
    )
    by_page = Window.partitionBy("page").orderBy("date")
    previous_date = F.lag("date").over(by_page)
    prev_rank = F.when(previous_date == F.date_sub("date", 1), F.lag("rank").over(by_page))
    return ranked.select("date", "page", "uv", "rank", prev_rank.cast("int").alias("prev_rank"))


def distinct_visit_lines(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, lines_per_task: int = 500_000
) -> DataFrame:
    """Total lines against distinct (path, value) lines and distinct values.

    The de-duplicated lines are written as a Parquet table (``table_dir``, or
    a new folder in the shared working folder); the distinct counts are read
    from it. The total is a row count of the input, which Parquet answers
    from file footers, so it stays exact even if tasks are re-run.

    Most lines are distinct, so a task that looks for repeats keeps nearly all
    lines it reads in memory. The log is therefore read in tasks of about
    ``lines_per_task`` lines where its files can be split so finely. Values
    are compared only after they are dealt out; by then a line is at most once
    in each file, so a common one stays small.
    """
    lines = read_table(spark, data_dir, "visit_lines")
    target = table_dir or new_run_dir(spark, "distinct-visit-lines")
    total = lines.count()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total / lines_per_task))
    with session_conf(spark, {"spark.sql.files.minPartitionNum": str(tasks)}):
        lines.dropDuplicates(["path", "value"]).write.mode("errorifexists").parquet(target)
    deduplicated = spark.read.parquet(target).repartition(tasks, "value")
    return deduplicated.agg(
        F.lit(total).cast("bigint").alias("total_lines"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("value").alias("distinct_values"),
    )


def visit_line_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.3,
    with_replacement: bool = True,
    seed: int = 7,
) -> DataFrame:
    """A random sample of visit log lines at rate ``fraction``.

    With replacement each line appears a Poisson-distributed number of times
    with mean ``fraction``; without, at most once with that probability. The
    same seed on the same input and partitioning gives the same rows."""
    lines = read_table(spark, data_dir, "visit_lines")
    return lines.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)
