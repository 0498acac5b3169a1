"""Near duplicates by SimHash: fingerprints that differ in few bits.

Two fingerprints at most 2r bits apart have a value in common that is at most
r bits from each. Every distinct fingerprint therefore emits all values within
r bits of itself (its ball), and those that share a value meet in the shuffle.
A value is shared by at most as many fingerprints as a ball has members, so no
group is large however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.components import connected_components
from tallyflow.llm.text import forget_worker_values, stored, text_slices

SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(line[a:b], SEED) for a, b in zip(starts, last)]), np.uint8)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 8 << 16):
        ones += np.unpackbits(hashes[part : part + (8 << 16)].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes) // 8).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """(id, fingerprint) for every row: a bit is set if it is set in over half
    the XXH64 hashes of the text's word shingles, repeats included. Words are
    lower-cased in A-Z; a text with fewer words than a shingle is one shingle,
    a text without words has fingerprint zero."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_worker_values()
        for batch in text_slices(batches):
            values = [simhash(text, shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(compute, f"id {kind}, fingerprint bigint")


def ball_masks(radius: int) -> list[int]:
    """Every signed 64-bit mask with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``max_bits`` is even. The fingerprints that share a value are all that
    close to each other, so linking each to the smallest of them says it all."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: a ball has half that radius")
    # Fingerprints are small but their balls are not, so they are dealt to all tasks first.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = distinct.repartition(parts, "fingerprint")
    masks = F.array(*[F.lit(mask) for mask in ball_masks(max_bits // 2)])
    values = distinct.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    groups = values.groupBy("value").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    pairs = groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")
    return pairs.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns one row per input row: the id, its fingerprint (16 hexadecimal
    digits) and component_id, the smallest id that can be reached over
    fingerprints at most ``max_bits`` apart. Null text counts as empty, empty
    texts are linked like any others, a null id is the smallest only where a
    group has no other, repeated rows share a group, and further columns of
    ``docs`` are not read.
    """
    marked = stored(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    smallest = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(smallest.select("fingerprint"), max_bits))
    placed = smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
