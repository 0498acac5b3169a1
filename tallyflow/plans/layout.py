"""Layout jobs on the visit log: redistribution and merging of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.layout import coalesce_rows, repartition_rows
from tallyflow.sources.tables import read_table


def visit_lines_repartition(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The visit log spread evenly over exactly ``n`` partitions."""
    return repartition_rows(read_table(spark, data_dir, "visit_lines"), n)


def visit_lines_coalesce(
    spark: SparkSession, data_dir: str, n: int = 2, shuffle: bool = True
) -> DataFrame:
    """The visit log in ``n`` partitions (with ``shuffle``) or merged in place
    into ``min(n, current)`` partitions (without)."""
    return coalesce_rows(read_table(spark, data_dir, "visit_lines"), n, shuffle)
