"""Spelling variants: words one letter apart, found in k-d trees of letter counts.

Changing one letter moves a word's vector of letter counts by at most two in
L1 distance, adding or leaving out a letter by one. Words of one length lie in
a k-d tree over these vectors. A word searches the trees of its own length and
of the two next to it, enters only boxes within that distance, and compares
letters in order with the words it finds there.

The upper part of the trees cuts the words into cells of similar size, which
are searched by separate tasks; each task grows the lower part for its cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.text import stored

#: Entries of a vector: one for each of a-z, six that all other letters share.
SIZE = 32
#: Words in a cell, in a box at the bottom of a tree, and most words that the cells are laid out by.
CELL, BOX, SAMPLE = 20_000, 200, 200_000
EVERYTHING = np.zeros(SIZE, np.float32), np.full(SIZE, 99, np.float32)
UPPER = "".join(map(chr, range(65, 91)))


class Node(NamedTuple):
    """A box of letter counts: the least and largest of each, and the two boxes
    it is cut into, or the rows of the vectors in it."""

    low: np.ndarray
    high: np.ndarray
    parts: tuple[Node, ...]
    rows: np.ndarray


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """The vector of each row of ``letters``, counts above 99 as 99."""
    entry = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % 6).astype(np.int64)
    entry += np.arange(len(codes))[:, None] * SIZE
    return np.minimum(np.bincount(entry.ravel(), minlength=len(codes) * SIZE), 99).reshape(-1, SIZE).astype(np.float32)


def grow(vectors: np.ndarray, rows: np.ndarray, size: int, box: tuple[np.ndarray, np.ndarray] | None = None) -> Node:
    """A k-d tree of the vectors at ``rows`` with at most ``size`` distinct ones
    at the bottom. With ``box``, the boxes divide all of it; else each box is
    as small as its vectors allow."""
    own = vectors[rows]
    low, high = box or (own.min(axis=0), own.max(axis=0))
    if len(rows) > size:
        middle = np.floor(np.median(own, axis=0))
        cuts = np.concatenate([middle, middle - 1])
        below = (np.concatenate([own, own], axis=1) <= cuts).mean(axis=0)
        best = int(np.abs(below - 0.5).argmin())
        if 0 < below[best] < 1:
            entry, cut = best % SIZE, cuts[best]
            left = own[:, entry] <= cut
            end, start = high.copy(), low.copy()
            end[entry], start[entry] = cut, cut + 1
            return Node(low, high, (grow(vectors, rows[left], size, box and (low, end)),
                                    grow(vectors, rows[~left], size, box and (start, high))), rows[:0])
    return Node(low, high, (), rows)


def reached(node: Node, vectors: np.ndarray, rows: np.ndarray, radius: int) -> Iterator[tuple[Node, np.ndarray]]:
    """The boxes at the bottom of a tree, each with those ``rows`` of
    ``vectors`` that lie within ``radius`` of it."""
    own = vectors[rows]
    gap = own - np.clip(own, node.low, node.high)
    rows = rows[np.abs(gap).sum(axis=1) <= radius]
    if len(rows) and node.parts:
        for part in node.parts:
            yield from reached(part, vectors, rows, radius)
    elif len(rows):
        yield node, rows


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one letter changed,
    added or left out."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] < b.shape[1]:
        a, b = b, a
    start = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return start + end >= b.shape[1]


def near_pairs(queries: np.ndarray, words: np.ndarray, tree: Node, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and of ``words`` that are one edit apart; ``tree``
    holds ``vectors``, the letter counts of ``words``."""
    counts = letter_counts(queries)
    radius = 2 if queries.shape[1] == words.shape[1] else 1
    # Counts differ by one at most in near words, so the squared distance serves as well as L1.
    # The product of a row of ``left`` with one of ``right`` is that distance, negative.
    left = np.column_stack([2 * counts, -(counts**2).sum(axis=1), np.ones(len(counts), np.float32)])
    right = np.column_stack([vectors, np.ones(len(vectors), np.float32), -(vectors**2).sum(axis=1)])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(queries), 20_000):
        for node, rows in reached(tree, counts, np.arange(at, min(at + 20_000, len(queries))), radius):
            inside = right[node.rows].T
            for some in np.array_split(rows, 1 + len(rows) * len(node.rows) // 200_000):
                query, word = np.nonzero(left[some] @ inside >= -radius)
                query, word = some[query], node.rows[word]
                close = one_edit(queries[query], words[word])
                found.append((query[close], word[close]))
    return tuple(np.concatenate(part) for part in zip(*found))


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word) for every run of letters up to U+00FF in a text, A-Z in lower
    case; null and empty texts have none."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit("[A-Za-zÀ-ÿ]+"), 0)
    # lower() is fast and right for ASCII words; in others it would change letters beyond A-Z.
    ascii_only = F.octet_length("word") == F.char_length("word")
    lower = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, UPPER.lower()))
    return docs.select(id_column, F.explode(runs).alias("word")).withColumn("word", lower)


def _cells(words: DataFrame, cell: int) -> dict[int, Node]:
    """The upper part of each length's tree, its boxes numbered in ``rows``,
    laid out by at most SAMPLE words."""
    total = words.count()
    share = min(1.0, 0.9 * SAMPLE / max(total, 1))
    spread = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample: dict[int, list[str]] = {}
    for row in words.where(spread).select("word").limit(SAMPLE).toLocalIterator():
        sample.setdefault(len(row["word"]), []).append(row["word"])

    def numbered(node: Node) -> Node:
        if node.parts:
            return node._replace(parts=tuple(map(numbered, node.parts)))
        numbers.append(len(numbers))
        return node._replace(rows=np.array(numbers[-1:]))

    trees = {}
    for length, some in sample.items():
        numbers: list[int] = []
        vectors = letter_counts(letters(some))
        trees[length] = numbered(grow(vectors, np.arange(len(some)), max(16, int(cell * share)), EVERYTHING))
    return trees


def near_words(words: DataFrame, cell: int = CELL) -> DataFrame:
    """For each of the distinct ``words`` (word, n) that has others one edit
    away: word, n_near (how many) and best (n and word of the most frequent of
    them, the first in code-point order of equal ones)."""
    trees = _cells(words, cell)
    whole = Node(*EVERYTHING, (), np.zeros(1, np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word in its own cell, and in every other that it has to search."""
        for batch in batches:
            sizes = np.asarray(pc.utf8_length(batch.column(0)))
            for length in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == length)
                some = batch.take(pa.array(rows))
                vectors = letter_counts(letters(some.column(0).to_pylist()))
                for other in (length - 1, length, length + 1):
                    for node, at in reached(trees.get(other, whole), vectors, np.arange(len(rows)), 2 if other == length else 1):
                        own = vectors[at]
                        home = (other == length) & ((own >= node.low) & (own <= node.high)).all(axis=1)
                        dealt = some.take(pa.array(at))
                        key = np.full(len(at), other << 32 | int(node.rows[0]))
                        yield pa.RecordBatch.from_arrays([pa.array(key), *dealt.columns, pa.array(home)], ["cell", "word", "n", "home"])

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("n", "descending"), ("word", "ascending")])
        stored_words = rows.filter(rows["home"])
        found = []
        if len(stored_words):
            words = letters(stored_words["word"].to_pylist())
            vectors = letter_counts(words)
            tree = grow(vectors, np.arange(len(words)), BOX)
            sizes = np.asarray(pc.utf8_length(rows["word"]))
            for length in np.unique(sizes).tolist():
                some = rows.take(pa.array(np.flatnonzero(sizes == length)))
                query, word = near_pairs(letters(some["word"].to_pylist()), words, tree, vectors)
                order = np.lexsort((word, query))
                query, first, times = np.unique(query[order], return_index=True, return_counts=True)
                best = stored_words.take(pa.array(word[order][first]))
                found.append(pa.table([some["word"].take(pa.array(query)), pa.array(times), best["n"], best["word"]],
                                      ["word", "n_near", "best_n", "best"]))
        return pa.concat_tables(found) if found else pa.table(
            [pa.array([], kind) for kind in (pa.string(), pa.int64(), pa.int64(), pa.string())], ["word", "n_near", "best_n", "best"])

    dealt = words.select("word", "n").mapInArrow(deal, "cell bigint, word string, n bigint, home boolean")
    parts = dealt.groupBy("cell").applyInArrow(search, "word string, n_near bigint, best_n bigint, best string")
    # The least of (-n, word) is the most frequent word, the first of equal ones.
    best = F.min(F.struct((-F.col("best_n")).alias("order"), F.col("best").alias("word")))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.order")).alias("n"), "best.word").alias("best"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends. Each
    round doubles the steps that are taken at once."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if not steps.where("moved").head(1):
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0,
                      word_column: str = "word", cell: int = CELL) -> DataFrame:
    """Group the spellings of the words in ``words``, one row per occurrence.

    Returns a row for each distinct word of at least ``min_length`` code points
    and ``min_count`` occurrences: word, form, root, n, n_near and form_n. Two
    words are near if one edit (a letter changed, added or left out) apart.
    The form of a word is its most frequent near word (of equal ones the first
    in code-point order) if that has at least ``ratio`` times its occurrences,
    else null; the root is where following the forms ends, the word itself if
    it has no form. Null words are not counted, a word may be of any length,
    an empty table gives an empty one, and further columns are not read.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms may lead in a circle")
    counts = words.where(F.char_length(word_column) >= min_length).groupBy(F.col(word_column).alias("word")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    counts = stored(counts, "word-counts")
    near = counts.join(near_words(counts, cell), "word", "left")
    follows = F.col("best.n") >= ratio * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.word")).alias("form"),
                              F.when(follows, F.col("best.n")).alias("form_n")), "near-words")
    roots = _with_roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
