"""Typed reads of delimited text with declared schemas and null markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.fields import day_first_date, decimal_long

# Declared layout of the raw employee file: tab-separated, no header, the
# text NULL marks a missing manager or commission, hire dates are d-M-yyyy.
EMPLOYEE_TEXT_SCHEMA = (
    "empno BIGINT, ename STRING, job STRING, mgr STRING, hiredate STRING, "
    "sal INT, comm STRING, deptno INT"
)
DEPARTMENT_TEXT_SCHEMA = "deptno INT, dname STRING, loc STRING"
PEOPLE_SCHEMA = "id BIGINT, name STRING, address STRING, age INT"


def delimited_options(sep: str, null_value: str | None, quoted: bool) -> dict[str, str]:
    """Reader and writer options for header-less delimited text.

    Unquoted text takes every character between separators as data. Quoted
    text lets a field hold the separator and tells the empty string (``""``)
    apart from a missing value. Blanks around values are always kept.
    """
    options = {
        "sep": sep,
        "header": "false",
        "quote": '"' if quoted else "",
        "escape": '"' if quoted else "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }
    if null_value is not None:
        options["nullValue"] = null_value
    return options


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = ",",
    null_value: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Read header-less delimited text with a declared schema.
    ``null_value`` names the text that stands for a null."""
    return spark.read.schema(schema).options(**delimited_options(sep, null_value, quoted)).csv(path)


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", null_value: str | None = None, quoted: bool = True
) -> None:
    """Write header-less delimited text into a new folder, one file per task."""
    df.write.mode("errorifexists").options(**delimited_options(sep, null_value, quoted)).csv(path)


def type_employees(raw: DataFrame) -> DataFrame:
    """Typed employees from raw text columns.

    ``mgr`` and ``comm`` hold decimal text or the marker ``NULL`` (already
    null when the reader applied the marker); ``hiredate`` is day-first.
    """
    def marker_number(name: str, type_: str) -> F.Column:
        c = F.col(name)
        return F.when(c != "NULL", decimal_long(c)).cast(type_).alias(name)

    return raw.select(
        F.col("empno").cast("bigint").alias("empno"),
        "ename",
        "job",
        marker_number("mgr", "bigint"),
        day_first_date("hiredate").alias("hiredate"),
        F.col("sal").cast("int").alias("sal"),
        marker_number("comm", "int"),
        F.col("deptno").cast("int").alias("deptno"),
    )


def read_employees_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the tab-separated employee file into typed columns."""
    raw = read_delimited(spark, path, EMPLOYEE_TEXT_SCHEMA, sep="\t", null_value="NULL")
    return type_employees(raw)
