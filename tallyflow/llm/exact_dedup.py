"""Exact duplicates through an extendible-hash index on shared files.

Every text has a 64-bit key. A directory of 2^depth entries points from the
leading bits of a key to a bucket; while a bucket holds too many keys, the
directory doubles and the bucket splits by one more bit. Buckets are therefore
key ranges of similar size, and each range has one owner task. The owner chains
the texts that share a key, compares their bytes and so forms the groups.

A row whose text its task has met lately points to the row that brought it, and
only that one sends the text. A text that makes up a third of all rows thus
reaches its owner about once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.text import forget_worker_values, stored, text_slices, utf8_buffer

#: Keys that a bucket may hold before it is split. The directory has about one
#: entry for each so many different texts: a few million for ten billion.
BUCKET_KEYS = 5000
#: Bytes of recent texts that a task keeps, twice, to find copies among its own rows.
RECENT_BYTES = 4 << 20


class RecentTexts:
    """The rows that brought the latest texts. Texts asked for again stay."""

    def __init__(self, max_bytes: int = RECENT_BYTES) -> None:
        self.max_bytes, self.size = max_bytes, 0
        self.new: dict[bytes, int] = {}
        self.old: dict[bytes, int] = {}

    def first_row(self, text: bytes, row: int) -> int:
        """The row that brought ``text``, which is ``row`` if none is remembered."""
        if text in self.new:
            return self.new[text]
        if self.size > self.max_bytes:
            self.old, self.new, self.size = self.new, {}, 0
        self.size += len(text) + 100
        return self.new.setdefault(text, self.old.get(text, row))


def single_spaced(data: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Texts in one buffer (see ``utf8_buffer``) with every run of ASCII white
    space replaced by one space, and their new boundaries."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    kept = np.ones(len(data), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    first = ends[:-1][ends[:-1] < len(data)]
    kept[first] = True  # a run does not reach back into the text before
    moved = np.concatenate([[0], np.cumsum(kept)])[ends]
    return np.where(space, np.uint8(32), data)[kept].tobytes(), moved


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, id, source, key, digest, text): the row that brought the text, and
    the text where this is the row itself."""
    forget_worker_values()
    recent = RecentTexts()
    for batch in text_slices(batches, column=2):
        data, ends = single_spaced(*utf8_buffer(batch.column(2)))
        texts = [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        digests = [hashlib.sha256(text).digest() for text in texts]
        rows = batch.column(0).to_pylist()
        sources = [recent.first_row(text, row) for text, row in zip(texts, rows)]
        keys = np.frombuffer(b"".join(digests), dtype=">i8")[::4].astype(np.int64)
        sent = [text if source == row else None for text, source, row in zip(texts, sources, rows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sources, pa.int64()), pa.array(keys),
             pa.array([d.hex() for d in digests], pa.string()), pa.array(sent, pa.binary())],
            ["row", "id", "source", "key", "digest", "text"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(source, chain) for rows (source, key, text) in order of their keys: rows
    with the same bytes get the same chain, the first source that had them."""
    last, chains = None, {}
    for batch in text_slices(batches, column=2):
        found = []
        for source, key, text in zip(*(column.to_pylist() for column in batch.columns)):
            if key != last:
                last, chains = key, {}
            found.append(chains.setdefault(text, source))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["source", "chain"])


def grow_directory(counts: dict[int, int], depth: int, capacity: int = BUCKET_KEYS) -> list[int]:
    """The directory: for each prefix of ``depth`` bits, the bucket it points
    to. ``counts`` holds the number of keys by prefix. Starting from one
    bucket, an overfull bucket is split in two until it fits or has no more
    bits to tell its keys apart."""
    totals = np.zeros(1 << depth, np.int64)
    for prefix, n in counts.items():
        totals[prefix] = n
    before = np.concatenate([[0], np.cumsum(totals)])
    directory = np.zeros(1 << depth, np.int64)
    open_buckets, buckets = [(0, 1 << depth)], 0
    while open_buckets:
        start, stop = open_buckets.pop()
        if before[stop] - before[start] > capacity and stop - start > 1:
            middle = (start + stop) // 2
            open_buckets += [(middle, stop), (start, middle)]
        else:
            directory[start:stop] = buckets
            buckets += 1
    return directory.tolist()


def with_buckets(texts: DataFrame, capacity: int, key_bits: int = 64) -> DataFrame:
    """``texts`` with the bucket of each key. The directory doubles until no
    bucket holds more than ``capacity`` keys or the keys have no further bit."""
    keys = texts.select("key").distinct()
    depth = min(key_bits, (keys.count() // capacity).bit_length() + 1)
    while True:
        # A shift by 64 would be one by 0, so the first bit goes first.
        prefix = F.shiftrightunsigned(F.shiftrightunsigned("key", 1), 63 - depth)
        counts = {r["prefix"]: r["n"] for r in keys.groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("n")).collect()}
        if depth == key_bits or max(counts.values(), default=0) <= capacity:
            break
        depth += 1
    directory = texts.sparkSession.createDataFrame(
        list(enumerate(grow_directory(counts, depth, capacity))), "prefix bigint, bucket bigint")
    return texts.withColumn("prefix", prefix).join(F.broadcast(directory), "prefix").drop("prefix")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     capacity: int = BUCKET_KEYS, key_bits: int = 64) -> DataFrame:
    """The group of equal texts that each row of ``docs`` belongs to.

    Returns one row per input row: the id, keep_id (the id of the row that
    stays), group_size, kept and text_sha256 (of the text with every run of
    ASCII white space replaced by one space). Texts are equal when they are
    identical after that replacement; null counts as empty. The smallest id
    stays, a null id only where no other has the text, and of rows that repeat
    an id one stays. Texts of any length are compared as a whole, and an empty
    table gives an empty result. Further columns of ``docs`` are not read.
    Fewer ``key_bits`` let more texts share a key, which changes no result.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       F.col(text_column).cast("string").alias("text"))
    entries = stored(rows.mapInArrow(
        _entries, f"row bigint, id {kind}, source bigint, key bigint, digest string, text binary"), "text-keys")

    key = F.shiftleft(F.shiftrightunsigned("key", 64 - key_bits), 64 - key_bits).alias("key")
    texts = with_buckets(entries.where("text is not null").select("source", key, "text"), capacity, key_bits)
    owned = texts.repartition("bucket").sortWithinPartitions("key").select("source", "key", "text")
    chains = stored(owned.mapInArrow(_chain, "source bigint, chain bigint"), "text-chains")

    # Rows are counted by source first: a large group has many rows, but few sources.
    first = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
    by_source = entries.groupBy("source").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n")).join(chains, "source")
    groups = by_source.groupBy("chain").agg(F.min("first").alias("first"), F.sum("n").alias("group_size"))
    found = entries.drop("text").join(chains.join(groups, "chain"), "source")
    return found.select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("first.row") == F.col("row")).alias("kept"),
        F.col("digest").alias("text_sha256"))
