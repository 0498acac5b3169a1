"""Partition layout: redistribution, merging, bucketing and partition tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_rows(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over exactly ``n`` partitions; rows are unchanged."""
    return df.repartition(n)


def coalesce_rows(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Change the number of partitions to ``n``.

    With ``shuffle`` the rows are redistributed evenly into exactly ``n``
    partitions. Without it neighbouring partitions are merged in place, which
    moves no data but can only reduce the count: the result has
    ``min(n, current)`` partitions.
    """
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_by_bucket(df: DataFrame, bucket: Column | str, buckets: int, *sort_cols: str) -> DataFrame:
    """Route each row to partition ``bucket`` (0..buckets-1) and sort each
    partition by ``sort_cols``. The bucket value is the partition index
    itself, so no two buckets share a partition."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return df.repartitionById(buckets, b).sortWithinPartitions(*sort_cols)


def with_partition_index(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Tag each row with the index of the partition that processes it."""
    return df.withColumn(name, F.spark_partition_id())


def partition_sizes(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Number of rows per partition of ``df``."""
    return with_partition_index(df, name).groupBy(name).agg(F.count(F.lit(1)).alias("lines"))
