"""Schemas built at run time or taken from record classes."""

from __future__ import annotations

import dataclasses
import datetime as dt
import typing
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python annotation -> Spark type used when a schema comes from a record class.
PYTHON_TYPES = {
    int: T.LongType(),
    float: T.DoubleType(),
    str: T.StringType(),
    bool: T.BooleanType(),
    bytes: T.BinaryType(),
    dt.date: T.DateType(),
    dt.datetime: T.TimestampType(),
}


def record_schema(cls: type) -> T.StructType:
    """The schema of a dataclass or NamedTuple: one field per annotated attribute.

    ``X | None`` (or ``Optional[X]``) makes the field nullable."""
    hints = typing.get_type_hints(cls)
    names = [f.name for f in dataclasses.fields(cls)] if dataclasses.is_dataclass(cls) else list(hints)
    fields = []
    for name in names:
        hint, nullable = hints[name], False
        args = typing.get_args(hint)
        if type(None) in args:
            nullable = True
            hint = next(a for a in args if a is not type(None))
        fields.append(T.StructField(name, PYTHON_TYPES[hint], nullable))
    return T.StructType(fields)


def records_frame(spark: SparkSession, records: Iterable, cls: type) -> DataFrame:
    """A DataFrame of records with the schema taken from their class."""
    rows = [dataclasses.astuple(r) if dataclasses.is_dataclass(r) else tuple(r) for r in records]
    return spark.createDataFrame(rows, record_schema(cls))


def apply_schema(df: DataFrame, ddl: str, strict: bool = True) -> DataFrame:
    """Name and type the columns of ``df`` by position from a DDL string.

    ``strict`` casts fail on malformed values; otherwise they become null."""
    fields = _ddl_fields(df.sparkSession, ddl)
    if len(fields) != len(df.columns):
        raise ValueError(f"schema has {len(fields)} columns, input has {len(df.columns)}")
    out = []
    for source, field in zip(df.columns, fields):
        c = F.col(source)
        typed = c.cast(field.dataType) if strict else c.try_cast(field.dataType)
        out.append(typed.alias(field.name))
    return df.select(*out)


def _ddl_fields(spark: SparkSession, ddl: str) -> list[T.StructField]:
    return list(spark.createDataFrame([], ddl).schema.fields)
