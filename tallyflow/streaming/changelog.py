"""Publishing streaming aggregates as an idempotent change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def publish_updates(
    updates: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch's updated rows to
    ``output/batch_id=<id>``. A batch replayed after a failure replaces its
    own folder, so the change log holds each batch exactly once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SNAPSHOT_COLUMN = "upto"


def latest_values(
    spark: SparkSession,
    output: str,
    keys: Sequence[str],
    values: Sequence[str],
    schema: str,
    snapshots: str | None = None,
    upto_batch: int | None = None,
) -> DataFrame:
    """The newest row of each key across the change log at ``output``.

    ``schema`` declares the data columns; ``batch_id`` is read from the folder
    names. Keys may be null (null compares equal within a group). With a
    ``snapshots`` folder written by :func:`compact_changelog`, only the newest
    snapshot and the batches after it are read. ``upto_batch`` ignores later
    batches."""
    log = spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(output)
    if upto_batch is not None:
        log = log.where(F.col(BATCH_COLUMN) <= upto_batch)
    start = _newest_snapshot(spark, snapshots, schema) if snapshots else None
    if start is not None:
        base = spark.read.schema(f"{schema}, {SNAPSHOT_COLUMN} BIGINT").parquet(snapshots)
        base = base.where(F.col(SNAPSHOT_COLUMN) == start).withColumnRenamed(
            SNAPSHOT_COLUMN, BATCH_COLUMN
        )
        log = base.unionByName(log.where(F.col(BATCH_COLUMN) > start))
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return newest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def _newest_snapshot(spark: SparkSession, snapshots: str, schema: str) -> int | None:
    try:
        found = spark.read.schema(f"{schema}, {SNAPSHOT_COLUMN} BIGINT").parquet(snapshots)
        return found.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def compact_changelog(
    spark: SparkSession,
    output: str,
    keys: Sequence[str],
    values: Sequence[str],
    schema: str,
    snapshots: str,
) -> int | None:
    """Write the current value of every key as a snapshot ``upto=<batch>``.

    Later reads start from the newest snapshot, so their cost no longer
    grows with the number of batches. Returns the batch the snapshot covers
    (None when the change log is empty)."""
    log = spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(output)
    upto = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    current = latest_values(spark, output, keys, values, schema, snapshots, upto_batch=upto)
    current.write.mode("overwrite").parquet(f"{snapshots}/{SNAPSHOT_COLUMN}={upto}")
    return upto


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
