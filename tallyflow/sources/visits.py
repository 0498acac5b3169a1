"""Parsing the raw web-log lines of the visit log.

A line is meant as ``ip TAB date TAB page TAB city``. Splitting drops
trailing empty fields; lines with fewer than four fields cannot be parsed
and are skipped (or written to a quarantine). Fields after the fourth are
ignored. All four fields stay exact text: no trimming, case kept, carriage
returns kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


VISIT_FIELDS = ("ip", "date", "page", "city")


def split_line(value: str = "value") -> Column:
    """The first fields of a line: split on TAB after trailing TABs are
    removed (so trailing empty fields are dropped), at most five pieces. The
    array size is the field count up to 4, and 5 for "more than four"."""
    return F.split(F.rtrim(F.col(value), F.lit("\t")), "\t", 5)


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields`` (see :func:`split_line`) and ``n_fields`` to each line."""
    return lines.withColumn("fields", split_line(value)).withColumn("n_fields", F.size("fields"))


def parse_visit_lines(
    lines: DataFrame,
    keep: tuple[str, ...] = VISIT_FIELDS,
    observation: Observation | None = None,
    value: str = "value",
) -> DataFrame:
    """Parsed visits: the kept columns of lines with at least four fields.

    ``keep`` names the visit fields to return (plus ``path`` if asked), so a
    job that needs only ``ip`` and ``date`` carries nothing else. When an
    ``Observation`` is given, the counts of parsed and skipped lines are
    collected while the job runs, without a second pass. They are meant for
    monitoring: a stage re-run after a lost executor may count again.
    """
    split = with_fields(lines, value)
    if observation is not None:
        split = split.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("n_fields") >= 4).alias("parsed"),
            F.count_if(F.col("n_fields") < 4).alias("skipped"),
        )
    parsed = split.where(F.col("n_fields") >= 4)
    columns = [
        F.get("fields", VISIT_FIELDS.index(n)).alias(n) if n in VISIT_FIELDS else F.col(n)
        for n in keep
    ]
    return parsed.select(*columns)


def quarantined_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that cannot be parsed (fewer than four fields), unchanged."""
    split = with_fields(lines, value)
    return split.where(F.col("n_fields") < 4).select(*lines.columns)
