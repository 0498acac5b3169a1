"""Row filters: allow-lists, ranges, substrings, blank lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import is_blank

# Up to this many values are shipped inside the plan as a literal set; longer
# lists become a broadcast table. Either way the list travels to each
# executor once, and its size is known on the driver before it is sent.
LITERAL_LIST_LIMIT = 10_000


def filter_allow_list(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is exactly one of ``values``; an empty list keeps nothing."""
    values = list(dict.fromkeys(values))
    if not values:
        return df.where(F.lit(False))
    if len(values) <= LITERAL_LIST_LIMIT:
        return df.where(F.col(column).isin(values))
    spark = df.sparkSession
    allowed = spark.createDataFrame([(v,) for v in values], f"{column} string")
    return df.join(F.broadcast(allowed), on=column, how="left_semi").select(*df.columns)


def filter_open_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low < column < high``; both bounds excluded, nulls dropped."""
    c = F.col(column)
    return df.where((c > low) & (c < high))


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` holds ``needle`` as a literal, case-sensitive substring."""
    return df.where(F.col(column).contains(F.lit(needle)))


def filter_non_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not blank once characters U+0000..U+0020 are trimmed."""
    return df.where(~is_blank(column))


def null_safe_equal(a: Column, b: Column) -> Column:
    """Equality under which two nulls match."""
    return a.eqNullSafe(b)
