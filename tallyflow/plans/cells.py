"""Jobs over cells exported from a wide-column store of person profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.fields import decimal_long
from tallyflow.session import new_run_dir, run_database
from tallyflow.sources.cells import decode_profiles, decoded_id, latest_cell_values
from tallyflow.sources.tables import read_table

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_versions")


def wide_column_people_decode(
    spark: SparkSession,
    data_dir: str,
    view: str = "people",
    observation: Observation | None = None,
    key_observation: Observation | None = None,
) -> DataFrame:
    """One typed person row (id, age text, name) per decoded row key, newest
    version winning per column, exposed to SQL as the temporary view
    ``view``. ``observation`` receives the numbers of cells read and of
    cells with undecodable keys; ``key_observation`` the number of row keys
    read (``row_keys``), which without one are the query's observed metrics
    ``row_keys_read``. Both are filled while the result is computed.
    """
    decoded = decode_profiles(read_cells(spark, data_dir), observation=observation,
                              key_observation=key_observation or "row_keys_read")
    # SQL users read the view; the job returns the observed rows themselves,
    # since metrics are only collected for the DataFrame they were set on.
    decoded.createOrReplaceTempView(view)
    return decoded.select("id", "age", "name")


def cell_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest value and version count per (row_key, family, qualifier)."""
    return latest_cell_values(read_cells(spark, data_dir))


def merge_profiles(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Upsert decoded profiles into people by id.

    Profile names win when present; a profile age wins when its trimmed text
    is a decimal integer in INT range; addresses come from people only.
    """
    age_text = F.trim(F.col("p_age"))
    parsed = decimal_long(age_text)
    profile_age = F.when((parsed >= INT_MIN) & (parsed <= INT_MAX), parsed.cast("int"))
    p = profiles.select(
        F.col("id").alias("p_id"), F.col("name").alias("p_name"), F.col("age").alias("p_age")
    )
    merged = people.join(p, people["id"] == p["p_id"], "full")
    return merged.select(
        F.coalesce(F.col("id"), F.col("p_id")).alias("id"),
        F.coalesce(F.col("p_name"), F.col("name")).alias("name"),
        F.col("address"),
        F.coalesce(profile_age, F.col("age")).alias("age"),
    )


def upsert_people_table(spark: SparkSession, table: str, profiles: DataFrame) -> DataFrame:
    """Merge ``profiles`` into the Parquet ``table`` and put the result in its
    place: the merge is written to a new folder, then the table is pointed at
    it, so readers never see a half-written table."""
    merged = merge_profiles(spark.table(table), profiles)
    target = new_run_dir(spark, "people-merged")
    merged.write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def people_merge_from_cells(
    spark: SparkSession, data_dir: str, database: str | None = None, runs: int = 1
) -> DataFrame:
    """Copy people into a table, upsert the decoded profiles ``runs`` times
    and return the table (a second run changes nothing)."""
    db = database or run_database(spark, "people_merge")
    profiles = decode_profiles(read_cells(spark, data_dir))
    # Qualified names: a temporary view called people must not shadow the table.
    table = f"{db}.people"
    read_table(spark, data_dir, "people").write.format("parquet").saveAsTable(table)
    for _ in range(runs):
        upsert_people_table(spark, table, profiles)
    return spark.table(table).select("id", "name", "address", "age")


def people_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's periods of unchanged name and age, from the versions of
    their profile cells. The newest value counts from its ``ts`` on; of several
    values at one ``ts`` the greatest counts. A repeated value starts no period."""
    cells = read_cells(spark, data_dir).where("family = 'info' AND qualifier IN ('name', 'age') AND value IS NOT NULL")
    signed = F.trim(F.col("row_key").cast("string")).startswith("+")
    ids = cells.withColumn("id", decoded_id()).where(F.col("id").isNotNull() & ~signed)
    text = F.col("value").cast("string")
    changes = ids.groupBy("id", "ts").agg(*[
        F.max(F.when(F.col("qualifier") == name, text)).alias(name) for name in ("name", "age")])
    by_time = Window.partitionBy("id").orderBy("ts")
    in_force = changes.select("id", "ts", *[F.last(c, ignorenulls=True).over(by_time).alias(c) for c in ("name", "age")])
    same = [F.col(c).eqNullSafe(F.lag(c).over(by_time)) for c in ("name", "age")]
    starts = in_force.withColumn("same", same[0] & same[1]).where("NOT same")
    return starts.select("id", F.col("ts").alias("valid_from"), F.lead("ts").over(by_time).alias("valid_to"), "name", "age")
