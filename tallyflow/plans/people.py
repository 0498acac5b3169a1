"""Jobs over the people table: copies, exports, averages, rankings, formats.

``people`` has ``id`` (unique), ``name``, ``address`` (a country) and
``age``. One address may hold a large share of all rows, so per-address
work either aggregates partially before shuffling or uses the skew-safe
numbering of :mod:`tallyflow.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import (
    NULL_AS_ZERO_MEAN,
    approx_percentiles,
    register_null_as_zero_mean,
)
from tallyflow.operators.ranking import row_number_by_group
from tallyflow.session import (
    current_database,
    new_run_dir,
    run_database,
    table_path,
    unique_name,
)
from tallyflow.sources.catalog import (
    bracketed_lines,
    create_delimited_table,
    create_table_like,
    export_text,
    insert_by_name,
    load_overwrite,
    preview_rows,
    register_parquet_table,
)
from tallyflow.sources.delimited import PEOPLE_SCHEMA
from tallyflow.sources.files import load_table, read_merged_parquet, save_table
from tallyflow.sources.tables import read_table

PEOPLE_COLUMNS = ("id", "name", "address", "age")


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def teenage_people_copy(
    spark: SparkSession,
    data_dir: str,
    low: int = 16,
    high: int = 30,
    database: str | None = None,
    show: bool = True,
) -> DataFrame:
    """Copy people aged strictly between ``low`` and ``high`` into a new table.

    Works in ``database`` (a fresh one by default): declares ``people`` over
    the input, creates ``teenage_people`` with the same schema (failing if it
    exists), inserts the selected rows matching columns by name and prints the
    first of them unless ``show`` is off.
    """
    db = database or run_database(spark, "people_copy")
    source, target = f"{db}.people", f"{db}.teenage_people"
    # Names are qualified so that temporary views never shadow the tables;
    # the current database is still switched, as a caller's SQL would be.
    with current_database(spark, db):
        register_parquet_table(spark, source, table_path(data_dir, "people"))
        create_table_like(spark, target, source)
        # The select lists age before address: insertion matches by name.
        insert_by_name(
            spark,
            target,
            f"SELECT id, name, age, address FROM {source} WHERE age > :low AND age < :high",
            {"low": low, "high": high},
        )
    copied = spark.table(target)
    if show:
        preview_rows(copied, show=True)
    return copied


def register_utf16_length(spark: SparkSession, sql_name: str = "str_len") -> str:
    """Register ``sql_name(s)``: length in UTF-16 code units, null gives 0."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {sql_name}(s STRING) RETURNS INT "
        "RETURN coalesce(CAST(octet_length(encode(s, 'UTF-16BE')) DIV 2 AS INT), 0)"
    )
    return sql_name


def address_length_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Each person's address and its null-safe length, through a SQL function,
    exported as ``[address,len]`` text lines into a new folder."""
    fn = register_utf16_length(spark)
    view = unique_name("people")
    read_people(spark, data_dir).createOrReplaceTempView(view)
    lengths = spark.sql(f"SELECT address, {fn}(address) AS address_len FROM {view}")
    export_text(bracketed_lines(lengths), export_dir or new_run_dir(spark, "address-lengths"))
    return lengths


def people_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average age where a missing age counts as zero (0.0 for no rows).

    The aggregate is also registered for SQL text as ``null_as_zero_mean``;
    this job uses its mergeable form, which aggregates within each task
    before combining partial results."""
    register_null_as_zero_mean(spark)
    return read_people(spark, data_dir).agg(NULL_AS_ZERO_MEAN("age").alias("avg_age"))


def people_table_load(
    spark: SparkSession,
    source_file: str,
    table: str | None = None,
    location: str | None = None,
    loads: int = 1,
) -> DataFrame:
    """Declare a comma-delimited people table, load ``source_file`` into it
    ``loads`` times, each load replacing the content, and read all rows back."""
    name = table or unique_name("people_text")
    create_delimited_table(
        spark, name, PEOPLE_SCHEMA, location or new_run_dir(spark, "people-text-table")
    )
    for _ in range(loads):
        load_overwrite(spark, name, source_file)
    return spark.table(name)


def people_age_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """People numbered within their address from oldest to youngest.

    Null ages come last; equal ages are numbered by id. One address can hold
    a large share of all people, so the numbering is range-partitioned and
    a single address spreads over many tasks."""
    people = read_people(spark, data_dir)
    return row_number_by_group(
        people,
        "address",
        [F.col("age").desc_nulls_last(), F.asc("id")],
        name="rank",
        strategy="range",
    ).select(*PEOPLE_COLUMNS, "rank")


def mean_age_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: number of people and mean age with null ages as zero."""
    return read_people(spark, data_dir).groupBy("address").agg(
        F.count(F.lit(1)).alias("people"), NULL_AS_ZERO_MEAN("age").alias("mean_age")
    )


def age_percentiles_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: people, and approximate median and 90th percentile of age."""
    grouped = read_people(spark, data_dir).groupBy("address").agg(
        F.count(F.lit(1)).alias("people"),
        approx_percentiles("age", [0.5, 0.9]).alias("p"),
    )
    return grouped.select(
        "address",
        "people",
        F.get("p", 0).cast("int").alias("p50"),
        F.get("p", 1).cast("int").alias("p90"),
    )


def people_save_and_load(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    path: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save people in ``fmt`` (parquet, orc, json or csv) to a new folder and
    read it back with the people schema."""
    target = path or new_run_dir(spark, f"people-{fmt}")
    save_table(read_people(spark, data_dir), target, fmt, overwrite)
    return load_table(spark, target, PEOPLE_SCHEMA, fmt)


def people_schema_merge(spark: SparkSession, batch_paths: Sequence[str]) -> DataFrame:
    """People stored as Parquet batches with different columns, read as one
    table whose schema is the union of the batches' schemas."""
    return read_merged_parquet(spark, batch_paths).select(*PEOPLE_COLUMNS)
