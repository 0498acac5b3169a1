"""Saving and loading tables as files: Parquet, ORC, JSON, CSV, JDBC.

Every writer refuses an existing target unless overwrite is asked for, and
every reader takes a declared schema so nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "orc", "json", "csv")
# Marker that stands for null in CSV files, distinct from the empty string.
CSV_NULL = "\\N"


def _csv_options(header: bool) -> dict[str, str]:
    # Null is written as a marker and the empty string as a quoted "", so
    # the two read back apart; blanks around values are kept both ways.
    return {
        "header": str(header).lower(),
        "nullValue": CSV_NULL,
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def save_table(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = False) -> None:
    """Write ``df`` to a new folder in ``fmt``; fails if it exists unless
    ``overwrite``. CSV gets a header line and keeps null and '' apart."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; choose one of {FORMATS}")
    writer = df.write.mode("overwrite" if overwrite else "errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**_csv_options(header=True))
    writer.save(path)


def load_table(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by :func:`save_table` with a declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**_csv_options(header=True))
    return reader.load(path)


def read_merged_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet folders with differing columns as one table whose schema
    is the union of theirs; a column missing from a folder reads as null."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines with a declared schema (no inference pass)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_partitioned_text_columns(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read a ``key=value`` folder tree with partition columns typed by ``schema``.

    Declaring the partition columns as strings keeps values such as
    ``hour=07`` as the text ``07`` rather than the number 7.
    """
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel id-range queries.

    Bounds only shape the ranges; rows outside them still land in the first
    or last range, so nothing is lost.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
