"""Mergeable aggregates, sketches and approximate quantiles.

A custom aggregate here is written the way Spark plans its own: a buffer of
built-in aggregates (each of which Spark updates inside a task and merges
across tasks) and a finishing expression over the buffer. Spark then runs a
partial aggregate before the shuffle and a final one after it, so a group
holding a large share of all rows is reduced inside the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

ColumnLike = Column | str

# HLL sketch size: 2^12 registers gives a relative standard error of about
# 1.6%, and small sets are kept as exact lists inside the sketch.
DEFAULT_LG_K = 12


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate given as buffer fields plus a finishing expression.

    ``buffer`` maps each buffer field to a function from the input column to
    a built-in aggregate (sum, count, min, max, ...): these define how the
    buffer is initialised, updated and merged. ``finish`` turns the buffer
    fields into the result.
    """

    name: str
    buffer: Mapping[str, Callable[[Column], Column]]
    finish: Callable[[Mapping[str, Column]], Column]

    def __call__(self, column: ColumnLike) -> Column:
        c = _col(column)
        fields = {key: make(c) for key, make in self.buffer.items()}
        return self.finish(fields).alias(self.name)


# Mean where a null counts as zero and every row is counted (64-bit count);
# no rows at all give 0.0. Unlike avg, nulls are not skipped.
NULL_AS_ZERO_MEAN = MergeableAggregate(
    name="null_as_zero_mean",
    buffer={
        "total": lambda c: F.sum(F.coalesce(c, F.lit(0))),
        "rows": lambda c: F.count(F.lit(1)),
    },
    finish=lambda b: F.when(b["rows"] == 0, F.lit(0.0)).otherwise(
        b["total"].cast("double") / b["rows"]
    ),
)


def reduce_by_key(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per ``key``: an associative reduction that Spark runs
    inside each task first and merges after the shuffle."""
    return df.groupBy(key).agg(F.sum(value).alias(name or value))


def aggregate_by_key(
    df: DataFrame, key: str, aggregate: MergeableAggregate, value: str, name: str | None = None
) -> DataFrame:
    """A mergeable aggregate of ``value`` per ``key`` (buffer per task, merged
    across tasks, finished per key)."""
    return df.groupBy(key).agg(aggregate(value).alias(name or aggregate.name))


def register_null_as_zero_mean(spark: SparkSession, sql_name: str = "null_as_zero_mean") -> str:
    """Make the null-as-zero mean callable from SQL text as ``sql_name(x)``.

    SQL text cannot name a buffer of built-in aggregates, so the SQL form is
    a vectorised (Arrow) grouped aggregate with the same result. It receives
    whole groups, so DataFrame jobs over large groups use
    :data:`NULL_AS_ZERO_MEAN`, which aggregates partially before shuffling.
    """

    @pandas_udf("double")
    def null_as_zero_mean(values: pd.Series) -> float:
        if len(values) == 0:
            return 0.0
        return float(values.fillna(0).astype("float64").sum() / len(values))

    spark.udf.register(sql_name, null_as_zero_mean)
    return sql_name


def distinct_estimate(column: ColumnLike, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values, from a mergeable HLL sketch.

    Sketches are built per task and unioned after the shuffle, so memory per
    group is bounded by the sketch size however many values the group holds.
    The sketch skips empty strings, so every value is prefixed with one fixed
    character first: the empty string then counts like any other value.
    """
    return F.hll_sketch_estimate(distinct_sketch(column, lg_k))


def distinct_sketch(column: ColumnLike, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: a mergeable HLL sketch (binary) of the distinct non-null
    values; union sketches with :func:`sketch_union_estimate`."""
    marked = F.concat(F.lit("#"), _col(column).cast("string"))
    return F.hll_sketch_agg(marked, lg_k)


def sketch_union_estimate(sketch: ColumnLike) -> Column:
    """Aggregate: the estimated distinct count of the union of sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(_col(sketch)))


def approx_percentiles(
    column: ColumnLike, percentages: list[float], accuracy: int = 10_000
) -> Column:
    """Approximate percentiles (values from the data) with rank error at most
    1/accuracy of the group size, from mergeable quantile summaries."""
    return F.percentile_approx(_col(column), percentages, accuracy)
