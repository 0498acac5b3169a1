"""Plain-text files as line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file matching ``path`` (a folder or glob).

    Returns ``path`` (the file each line came from) and ``value``. Files are
    split across tasks by Spark; nothing passes through the driver.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value")
    )
