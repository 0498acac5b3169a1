"""Catalog tables: declaring, loading, copying and listing partitions.

These helpers issue ordinary Spark SQL against the session catalog. Table
and database names are identifiers chosen by the caller; values travel as
named parameters (``:name``) rather than being pasted into SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.delimited import delimited_options, read_delimited

# Marker for null in delimited text tables, distinct from the empty string.
TEXT_NULL = "\\N"


def register_parquet_table(spark: SparkSession, name: str, path: str) -> str:
    """Declare an external table over existing Parquet data (nothing is copied)."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return name


def create_table_like(spark: SparkSession, target: str, source: str) -> None:
    """Create an empty ``target`` with the schema of ``source``; fails if it exists."""
    spark.sql(f"CREATE TABLE {target} LIKE {source}")


def insert_by_name(
    spark: SparkSession, target: str, query: str, args: Mapping[str, object] | None = None
) -> None:
    """Append the rows of ``query`` to ``target``, matching columns by name."""
    spark.sql(f"INSERT INTO {target} BY NAME {query}", args=dict(args or {}))


def create_delimited_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    location: str,
    sep: str = ",",
    null_marker: str = TEXT_NULL,
) -> None:
    """Drop ``name`` if present and declare it as typed delimited text.

    Fields are split on ``sep``; ``null_marker`` stands for null, an empty
    string is written quoted (``""``) and reads back empty, and blanks
    around values are kept. An existing table of that name is dropped only
    if it is external (dropping it leaves its files in place).
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            # Dropping a managed table deletes its files; only tables that
            # point at their own location are replaced here.
            raise ValueError(f"{name} is a managed table; refusing to drop it")
        spark.sql(f"DROP TABLE {name}")
    options = ", ".join(
        f"{key} '{_sql_text(value)}'"
        for key, value in delimited_options(sep, null_marker, quoted=True).items()
    )
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING csv OPTIONS ({options}) LOCATION '{location}'")


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def load_overwrite(
    spark: SparkSession, table: str, path: str, sep: str = ",", null_marker: str = TEXT_NULL
) -> None:
    """Replace the contents of a delimited ``table`` with the file(s) at ``path``.

    The file is read with the table's own schema and separator, so loading
    the same file twice leaves a single copy of each row.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(table).schema)
    rows = read_delimited(spark, path, ddl, sep=sep, null_value=null_marker, quoted=True)
    rows.write.insertInto(table, overwrite=True)


def bracketed_lines(df: DataFrame) -> DataFrame:
    """Each row as ``[a,b,...]`` text with nulls printed as ``null``."""
    template = "[" + ",".join(["%s"] * len(df.columns)) + "]"
    return df.select(F.format_string(template, *[F.col(c) for c in df.columns]).alias("value"))


def export_text(df: DataFrame, path: str) -> None:
    """Write single-column text into a new folder; fails if the folder exists."""
    df.write.mode("errorifexists").text(path)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The partitions of ``table`` as one column per partition key."""
    listed = spark.sql(f"SHOW PARTITIONS {table}")
    keys = [f.name for f in spark.table(table).schema if f.name in _partition_keys(spark, table)]
    parts = F.split(F.col("partition"), "/")
    return listed.select(
        *[F.regexp_extract(F.get(parts, i), r"^[^=]*=(.*)$", 1).alias(k) for i, k in enumerate(keys)]
    )


def _partition_keys(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def preview_rows(df: DataFrame, n: int = 20, show: bool = False) -> DataFrame:
    """The first ``n`` rows of ``df``; printed to the console when ``show``."""
    head = df.limit(n)
    if show:
        head.show(n, truncate=False)
    return head
