"""Key/value joins, cogroup and set operations.

Equality on keys follows SQL, where a null key matches nothing, unless a join
is asked to match null with null. Duplicated keys multiply: a key with a rows
on one side and b on the other gives a*b rows.

Skew: adaptive execution splits a skewed partition of the preserved side of
inner, left and right joins across tasks. A full outer join cannot be split
that way, so it is composed of an inner join and two anti joins against the
other side's distinct keys; each part is then splittable, and the distinct
keys hold one row per key however hot the key is. When the hot keys of the
left side are known (see :mod:`tallyflow.operators.skew`), every join type
is composed this way and the hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.skew import heavy_keys, salted_join

JOIN_TYPES = ("inner", "left", "right", "full")
# Most rows a side may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when a bounded count shows it has at most
    ``max_rows`` rows; otherwise ``df`` unchanged, to be joined by shuffling.
    The count reads at most ``max_rows + 1`` rows."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join two keyed tables on ``key``; the output has ``key`` once.

    For unmatched rows the key is taken from the side the row came from.
    ``hot`` tells which keys hold many rows of ``left`` (see
    :func:`tallyflow.operators.skew.heavy_keys`); those keys are salted. With
    ``null_safe`` a null key matches null keys, and hot keys are looked up
    here unless given, since null is often the most frequent one.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}")
    value_left = [c for c in left.columns if c != key]
    value_right = [c for c in right.columns if c != key]
    columns = [key, *value_left, *value_right]
    if hot is None and not null_safe and how != "full":
        return left.join(right, on=key, how=how).select(*columns)
    hot = heavy_keys(left, key) if hot is None else hot
    result = salted_join(left, right, key, hot, "inner", null_safe).select(*columns)
    if how in ("left", "full"):
        alone = salted_join(left, right.select(key).distinct(), key, hot, "left_anti", null_safe)
        result = result.unionByName(alone.select(
            key, *value_left, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in value_right]))
    if how in ("right", "full"):
        alone = salted_join(right, left.select(key).distinct(), key, hot, "left_anti", null_safe)
        result = result.unionByName(alone.select(
            key, *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in value_left], *value_right))
    return result


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """One row per key of either side with both sides' values as sorted lists.

    Repeats and null values are kept (each value is wrapped in a struct so the
    list keeps nulls); lists are ascending with nulls first; a side without
    rows for the key gives an empty list. The null key forms one group.
    """
    tagged = left.select(
        F.col(key), F.struct(F.col(left_value).alias("v")).alias("_l"),
        F.lit(None).cast(f"struct<v:{right.schema[right_value].dataType.simpleString()}>").alias("_r"),
    ).unionByName(
        right.select(
            F.col(key),
            F.lit(None).cast(f"struct<v:{left.schema[left_value].dataType.simpleString()}>").alias("_l"),
            F.struct(F.col(right_value).alias("v")).alias("_r"),
        )
    )
    grouped = tagged.groupBy(key).agg(
        F.sort_array(F.collect_list("_l")).alias("_ls"),
        F.sort_array(F.collect_list("_r")).alias("_rs"),
    )
    return grouped.select(
        key,
        F.transform("_ls", lambda x: x["v"]).alias(left_name),
        F.transform("_rs", lambda x: x["v"]).alias(right_name),
    )


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides (nulls compare equal, as in SQL
    INTERSECT). Both sides are de-duplicated before the semi join, so a value
    repeated many times costs one row in the shuffle per task."""
    columns = left.columns
    other = right.toDF(*[f"_r{i}" for i in range(len(columns))]).distinct()
    condition = [F.col(c).eqNullSafe(F.col(f"_r{i}")) for i, c in enumerate(columns)]
    return left.distinct().join(other, on=condition, how="left_semi")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column name, keeping every row."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
