"""What the corpus operators share: words, stored steps and Arrow text buffers."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.session import new_run_dir, session_conf

T = TypeVar("T")

#: The six ASCII characters that separate words.
SPACES = "[\\x20\\x09-\\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back, so that
    later steps neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    # Rows go to Python workers in batches; a thousand whole texts are enough for one.
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1,
                max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``max_bytes`` of text
    (one longer text makes a slice of its own)."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts
    and ends in it (one more entry than texts); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _worker_values() -> dict:
    return sys.modules.setdefault("tallyflow_worker_values", types.ModuleType("tallyflow_worker_values")).__dict__.setdefault("kept", {})


def worker_value(key: Hashable, make: Callable[[], T]) -> T:
    """The value that this Python process keeps under ``key``, made on first
    use. Spark gives a worker process many tasks; a tokenizer, and what it has
    learnt about frequent words, then serves the later ones too."""
    kept = _worker_values()
    if key not in kept:
        kept[key] = make()
    return kept[key]


def forget_worker_values() -> None:
    """Free what this Python process has kept for other operators. The same
    processes serve all stages of a session, so operators that need no tokenizer
    call this before they read texts."""
    kept = _worker_values()
    if kept:
        kept.clear()
        # glibc keeps freed memory for the process unless told to give it back.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
