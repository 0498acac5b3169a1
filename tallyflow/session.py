"""Session construction and shared working folders.

Jobs that write (tables, exports, quarantines, checkpoints) put their files
under the folder the cluster names in ``spark.checkpoint.dir``; that folder
is shared by all executors, so a lost executor never takes written data
with it. Each run takes a fresh, uniquely named subfolder.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "tallyflow",
    shuffle_partitions: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution re-plans joins and aggregations from runtime
    statistics: it coalesces small shuffle partitions, splits skewed join
    partitions and turns joins with a small measured side into broadcasts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        # Sketch aggregates keep one object per group in each task; up to 4096
        # groups (about 12 MB of HLL sketches) stay in the hash table before
        # Spark falls back to sorting the input.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
        # Streaming state (for example every (date, page, ip) seen) can outgrow
        # executor memory; RocksDB keeps it on local disk, backed up to the
        # checkpoint folder.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. Only a local-mode session
    without it (a test or a laptop run) gets a fresh folder of its own.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tallyflow-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() writes into the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A path (not yet created) that is unique to this run and purpose."""
    stamp = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    return f"{shared_dir(spark)}/{purpose}-{stamp}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for per-run databases and views."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set session settings for a block and restore the previous values."""
    previous = {}
    for key, value in settings.items():
        previous[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def current_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Use a database for a block and switch back to the previous one."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def run_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh database whose files live in the shared folder."""
    name = unique_name(purpose)
    location = new_run_dir(spark, f"db-{purpose}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
