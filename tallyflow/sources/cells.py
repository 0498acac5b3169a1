"""Decoding cells exported from a wide-column store.

Each input row is one version of one cell: ``row_key`` (bytes), ``family``,
``qualifier``, ``ts`` (epoch milliseconds) and ``value`` (bytes). The
decoders below map cells to declared columns by family and qualifier, never
by position, and keep the newest version of each cell.

Both decoders are single grouped aggregations whose aggregates (``max`` of a
``(ts, value)`` struct, counts) combine map-side, so a row key holding a
large share of all cells is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyflow.functions.fields import decimal_long

# Declared profile columns: output name -> (family, qualifier).
PERSON_CELLS = {"age": ("info", "age"), "name": ("info", "name")}
CELL_KEY = ("row_key", "family", "qualifier")


def decoded_id(row_key: Column | str = "row_key") -> Column:
    """The row key as UTF-8 text, blanks trimmed, read as a decimal integer."""
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    return decimal_long(F.trim(key.cast("string")))


def decode_profiles(
    cells: DataFrame,
    columns: Mapping[str, tuple[str, str]] = PERSON_CELLS,
    observation: Observation | str | None = None,
    key_observation: Observation | str | None = None,
) -> DataFrame:
    """One row per decoded id with the newest text value of each declared cell.

    Keys that are not decimal integers are dropped; keys differing only in
    surrounding blanks give one id. An id whose key has other cells only has a
    row too; a missing cell gives null. ``observation`` records the number of
    cells read and of cells whose key could not be decoded, ``key_observation``
    the number of row keys read.
    """
    if observation is not None:
        cells = cells.observe(
            observation,
            F.count(F.lit(1)).alias("cells"),
            F.count_if(decoded_id().isNull()).alias("undecodable_cells"),
        )
    text = F.struct("ts", F.col("value").cast("string").alias("v"))
    keys = cells.groupBy("row_key").agg(*[
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), text)).alias(name)
        for name, (fam, qual) in columns.items()
    ])
    if key_observation is not None:
        keys = keys.observe(key_observation, F.count(F.lit(1)).alias("row_keys"))
    decoded = keys.withColumn("_id", decoded_id()).where(F.col("_id").isNotNull())
    return decoded.groupBy(F.col("_id").alias("id")).agg(*[F.max(name)["v"].alias(name) for name in columns])


def latest_cell_values(cells: DataFrame) -> DataFrame:
    """Newest value per (row_key, family, qualifier) and its version count.

    Row keys compare as raw bytes. Exact repeats of a version count once:
    ``versions`` is the number of distinct ``ts``.
    """
    versions = cells.groupBy(*CELL_KEY, "ts").agg(F.first("value").alias("value"))
    return versions.groupBy(*CELL_KEY).agg(
        F.max(F.struct("ts", "value")).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*CELL_KEY, "latest.ts", "latest.value", "versions")
