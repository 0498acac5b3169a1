"""Numbering and cutting rows within groups.

``row_number_by_group`` numbers rows from 1 within each group in a total
order (callers add a tie-break column so the numbering is reproducible).
Two strategies exist:

* ``window`` - a window partitioned by the group. With a ``rank <= n`` cut
  Spark plans a partial top-n before the shuffle, so each task ships at most
  n rows per group. Without a cut, every row of a group is sorted by one task.
* ``range`` - skew-safe numbering of every row. Rows are range-partitioned
  on (group, order), so a group holding a large share of all rows spans many
  tasks. Each task numbers its slice locally; a small table of per-slice
  counts gives each slice its offset within the group. The sliced rows are
  checkpointed once, so this costs one extra write of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.session import ensure_checkpoint_dir

ColumnLike = Column | str


def _cols(cols: ColumnLike | Sequence[ColumnLike]) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_number_by_group(
    df: DataFrame,
    group: ColumnLike | Sequence[ColumnLike],
    order: ColumnLike | Sequence[ColumnLike],
    name: str = "rank",
    strategy: str = "window",
    partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``name``: the 1-based row number within ``group`` by ``order``, as
    ``kind`` (``bigint`` where a group may hold over 2^31 rows).

    ``order`` is a list of sort expressions (``F.desc("uv")``, ...). The
    ``range`` strategy needs every group and order expression to be a plain
    column name or a named column.
    """
    if strategy == "window":
        spec = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
        return df.withColumn(name, F.row_number().over(spec))
    if strategy == "range":
        return _range_row_number(df, group, order, name, partitions).withColumn(name, F.col(name).cast(kind))
    raise ValueError(f"unknown strategy {strategy!r}")


def top_n_per_group(
    df: DataFrame,
    group: ColumnLike | Sequence[ColumnLike],
    order: ColumnLike | Sequence[ColumnLike],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group, numbered in ``name``."""
    return row_number_by_group(df, group, order, name).where(F.col(name) <= n)


def from_rank_per_group(
    df: DataFrame,
    group: ColumnLike | Sequence[ColumnLike],
    order: ColumnLike | Sequence[ColumnLike],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Rows numbered ``n`` and beyond in each group (the best n-1 dropped)."""
    return row_number_by_group(df, group, order, name).where(F.col(name) >= n)


def _range_row_number(
    df: DataFrame,
    group: ColumnLike | Sequence[ColumnLike],
    order: ColumnLike | Sequence[ColumnLike],
    name: str,
    partitions: int | None,
) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = _cols(group)
    order_cols = _cols(order)
    group_names = [f"_g{i}" for i in range(len(group_cols))]
    keyed = df.select("*", *[c.alias(g) for c, g in zip(group_cols, group_names)])
    # Sorting by the group first keeps each group's rows contiguous inside a
    # task, so positions within a (task, group) slice are consecutive.
    sort_keys = [F.col(g).asc_nulls_first() for g in group_names] + order_cols
    # Slice positions depend on the physical layout, so the sliced rows are
    # written once to the shared checkpoint folder and both the per-slice
    # counts and the numbering read that single copy.
    ensure_checkpoint_dir(spark)
    slices = (
        keyed.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slice_keys = ["_slice", *group_names]
    counts = slices.groupBy(*slice_keys).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_names).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))
    ).select(
        *[F.col(k).alias("_o" + k) for k in slice_keys], "_first", "_offset"
    )
    joined = slices.join(
        offsets,
        on=[F.col(k).eqNullSafe(F.col("_o" + k)) for k in slice_keys],
        how="inner",
    )
    numbered = F.col("_pos") - F.col("_first") + F.col("_offset") + 1
    return joined.select(*[F.col(c) for c in df.columns], numbered.alias(name))
