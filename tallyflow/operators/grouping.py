"""Packing the detail rows of a group into one list per group, and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ranking import row_number_by_group


def group_total_with_items(
    df: DataFrame,
    group: str,
    total_of: str,
    items: Sequence[str],
    order_by: str,
    total_name: str = "total",
    items_name: str = "items",
) -> DataFrame:
    """Per ``group``: the sum of ``total_of`` and the rows as a list of
    ``items`` structs, in ascending ``order_by``. Meant for groups whose
    detail rows are already cut to a bounded number."""
    entry = F.struct(F.col(order_by).alias("_o"), *[F.col(c) for c in items])
    packed = df.groupBy(group).agg(
        F.sum(total_of).alias(total_name), F.sort_array(F.collect_list(entry)).alias("_items")
    )
    return packed.select(
        group,
        total_name,
        F.transform("_items", lambda e: F.struct(*[e[c].alias(c) for c in items])).alias(items_name),
    )


def ungroup(df: DataFrame, keep: Sequence[str], items: str) -> DataFrame:
    """One row per list item, with the ``keep`` columns repeated."""
    return df.select(*keep, F.inline(items))


def chunked_lists(df: DataFrame, key: str, value: str, size: int, name: str = "items") -> DataFrame:
    """The values of each key as lists of at most ``size``, one row per list:
    the key, ``chunk`` (from 0) and ``name``.

    Values ascend within a list and from one chunk to the next, nulls first and
    repeats kept. Rows are numbered in slices of similar size, so neither a task
    nor a row grows with a key that holds a large share of all rows."""
    numbered = row_number_by_group(df.select(key, value), key, F.col(value).asc_nulls_first(), "_row", "range", kind="bigint")
    chunks = numbered.groupBy(key, F.floor((F.col("_row") - 1) / size).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct(value))).alias("_items"))
    return chunks.select(key, "chunk", F.transform("_items", lambda item: item[value]).alias(name))
