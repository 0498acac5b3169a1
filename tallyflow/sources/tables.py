"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, read lazily so that filters and column choices
    reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
