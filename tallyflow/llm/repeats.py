"""Repeated passages: every string of a given length that occurs twice.

All suffixes that share a context form a block. Blocks are refined in a few
steps: each step lengthens the context, sets aside blocks that fall apart into
single members, and settles those whose members agree on everything that can
still differ. Only blocks in which a repeated passage begins or ends are left
for the next step, so the work follows the number of such ends.

- A sliding minimum over hashes of half-length strings picks anchors. Equal
  strings of full length hold an equal anchor at the same place.
- Around an anchor lie the starts of all full-length strings that hold it, a
  range. What all strings of a range have in common is its core, what they
  cover together its span. If the span occurs elsewhere, every string of the
  range does; if the core doesn't, none does; otherwise the range is split.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.text import stored, text_slices
from tallyflow.operators.skew import salted_join

BASE = 0x9E3779B97F4A7C15
#: Starts in a range after each split; the last ranges are single strings.
WIDTHS = (25, 1)


class Hasher:
    """64-bit hashes of any parts of a byte string, from one running sum."""

    def __init__(self) -> None:
        rng = np.random.default_rng(3)
        self.values = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = self.inverses = np.ones(1, np.uint64)
        self.sums = np.zeros(1, np.uint64)

    def read(self, text: bytes) -> None:
        size = len(text)
        if len(self.powers) <= size:
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(2 * size + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.values[np.frombuffer(text, np.uint8)] * self.powers[:size], out=self.sums[1:])

    def part(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[stop] - self.sums[start]) * (self.inverses[: len(self.sums)][start])
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(31))


def anchors(hasher: Hasher, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the half-length strings that are smallest, by
    hash, within some string of full length."""
    half = length // 2
    hashes = hasher.part(slice(0, size - half + 1), slice(half, size + 1))
    least, reach = hashes, 1
    while reach < half + 1:
        step = min(reach, half + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    chosen = np.unique(least[np.flatnonzero(np.r_[True, least[1:] != least[:-1]])])
    at = np.minimum(np.searchsorted(chosen, hashes), len(chosen) - 1)
    places = np.flatnonzero(chosen[at] == hashes)
    return places, hashes[places]


def _ranges(hasher: Hasher, size: int, first: np.ndarray, width: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the cores and spans of the ranges of ``width`` starts from
    ``first``. A range that reaches beyond the text has no span (0)."""
    core = hasher.part(first + width - 1, first + length)
    stop = first + width - 1 + length
    inside = (first >= 0) & (stop <= size)
    span = np.where(inside, hasher.part(np.where(inside, first, 0), np.where(inside, stop, 0)), np.uint64(0))
    return core, span


def _rows(row: list[int], first: list[np.ndarray], core: list[np.ndarray], span: list[np.ndarray]) -> pa.RecordBatch:
    sizes = [len(part) for part in first]
    columns = [np.repeat(np.array(row, np.int64), sizes)] + [
        np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64) if parts and parts[0].dtype == np.uint64
        else np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (first, core, span)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "first", "core", "span"])


def _settled(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges (row, first) all of whose strings occur elsewhere, and those to
    split: the ones still open, and of settled ranges with the same core one
    for each span, for the open ones to be compared with.

    A hash that more ranges share than a task gets on average, such as that of
    a notice on every page, is dealt to several tasks. There are at most twice
    as many such hashes as tasks."""
    both = ranges.select(F.explode(F.array_distinct(F.array("core", "span"))).alias("hash"))
    counts = stored(both.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-hashes")
    tasks = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fair = max(1, math.ceil(ranges.count() / tasks))
    hot = counts.where(F.col("n") > fair).select(F.col("hash").alias("_hot"), F.ceil(F.col("n") / fair).cast("int").alias("_salts"))
    again, place = counts.where("hash <> 0"), F.xxhash64("row", "first")
    common = salted_join(ranges, again.select(F.col("hash").alias("core")), "core", hot, "left_semi", spread_by=place)
    spans = again.select(F.col("hash").alias("span"), F.lit(True).alias("whole"))
    marked = salted_join(common, spans, "span", hot, "left", spread_by=place)
    marked = stored(marked.withColumn("whole", F.coalesce("whole", F.lit(False))), "settled-ranges")
    whole, left = marked.where("whole"), marked.where("not whole")
    kinds = whole.groupBy("core", "span").agg(F.max("row").alias("row"), F.max_by("first", "row").alias("first"))
    # A common core may lie in very many different spans.
    models = salted_join(kinds, left.select("core").distinct(), "core", hot, "left_semi", spread_by=F.xxhash64("span"))
    return whole.select("row", "first"), left.select("row", "first").unionByName(models.select("row", "first"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      length: int = 400) -> DataFrame:
    """What of every row's text is covered by strings of ``length`` bytes
    (a multiple of 50) that start at another place as well, in the same text or another.

    Returns one row per input row: the id, n_bytes, n_removed, spans (start and
    stop of each covered run, in order) and kept_sha256 of the other bytes.
    Texts are taken as UTF-8, null as empty; strings do not cross texts, and
    all are judged on the texts as given. Repeated rows are texts of their own,
    and further columns of ``docs`` are not read. Strings are compared by
    64-bit hash.
    """
    half = length // 2

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in text_slices(batches):
            found: tuple[list, list, list, list] = ([], [], [], [])
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if len(text) >= length:
                    hasher.read(text)
                    places, hashes = anchors(hasher, len(text), length)
                    _, span = _ranges(hasher, len(text), places - half, half + 1, length)
                    for part, value in zip(found, (row, places - half, hashes, span)):
                        part.append(value)
            yield _rows(*found)

    def split_ranges(old: int, new: int):
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = Hasher()
            offsets = np.arange(0, old, new)
            for batch in text_slices(batches):
                found: tuple[list, list, list, list] = ([], [], [], [])
                for row, text, starts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                    first = np.unique(np.array(starts, np.int64)[:, None] + offsets)
                    first = first[(first + new > 0) & (first <= len(text) - length)]
                    hasher.read(text)
                    for part, value in zip(found, (row, first, *_ranges(hasher, len(text), first, new, length))):
                        part.append(value)
                yield _rows(*found)

        return split

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs, digests = [], []
            for text, covered in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                edges = np.zeros(len(text) + 1, np.int64)
                for pair in covered or []:
                    edges[pair["first"]] += 1
                    edges[pair["stop"]] -= 1
                inside = np.r_[False, np.cumsum(edges[:-1]) > 0, False]
                turns = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist()
                kept, at = hashlib.sha256(), 0
                for start, stop in turns:
                    kept.update(text[at:start])
                    at = stop
                kept.update(text[at:])
                runs.append([{"start": start, "stop": stop} for start, stop in turns])
                digests.append(kept.hexdigest())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(digests)], ["row", "spans", "kept_sha256"])

    fields = "row bigint, first bigint, core bigint, span bigint"
    texts = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text")), "texts")
    ranges = stored(texts.select("row", "text").mapInArrow(find_anchors, fields), "ranges")
    width, covered = half + 1, []
    for narrower in (*WIDTHS, None):
        whole, left = _settled(ranges)
        covered.append(whole.select("row", F.struct("first", (F.col("first") + width - 1 + length).alias("stop")).alias("range")))
        if narrower:
            by_text = left.groupBy("row").agg(F.collect_list("first").alias("starts"))
            ranges = stored(texts.select("row", "text").join(by_text, "row").select("row", "text", "starts")
                            .mapInArrow(split_ranges(width, narrower), fields), "ranges")
            width = narrower
    every = covered[0].unionByName(covered[1]).unionByName(covered[2])
    by_text = every.groupBy("row").agg(F.collect_list("range").alias("ranges"))
    changed = texts.select("row", "text").join(by_text, "row").select("row", "text", "ranges").mapInArrow(
        cut, "row bigint, spans array<struct<start: bigint, stop: bigint>>, kept_sha256 string")
    facts = texts.select("row", "id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    spans = F.coalesce("spans", F.array().cast("array<struct<start: bigint, stop: bigint>>"))
    removed = F.aggregate(spans, F.lit(0).cast("bigint"), lambda a, s: a + s["stop"] - s["start"])
    return facts.join(changed, "row", "left").select(
        F.col("id").alias(id_column), "n_bytes", removed.alias("n_removed"), spans.alias("spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"))
