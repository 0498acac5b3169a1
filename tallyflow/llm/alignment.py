"""Which tokens of two tokenizers stand for the same bytes of a text.

Rows are grouped by their full text, and each distinct text is tokenized and
aligned once. Both tokenizers cut the same bytes, so between two neighbouring
cuts of either lies one pair of tokens that overlap. How many documents hold a
pair weights each text by its number of copies.

The pairs of all texts are many, and some occur nearly everywhere. Pairs with
at least one in HOT of all occurrences are therefore joined as a broadcast
table, of which there are at most HOT; only the others are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.pieces import SPACE, PieceVocabulary
from tallyflow.llm.text import stored, text_slices, utf8_buffer, worker_value

#: Most pairs in the broadcast table.
HOT = 200_000
#: How byte-level vocabularies cut a text into parts.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts whose ids a worker remembers.
REMEMBERED = 250_000
MEASURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable
    Latin-1 characters stand for themselves, the other bytes for U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """A byte-level tokenizer (A) beside a SentencePiece model (B), which puts
    a space before each text; A gets the same space."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True  # their names in a text are text
        self.plain, self.cut = regex.compile("[\t\n\r -~¡-ÿ–—‘’“”…]+"), regex.compile(PARTS)
        self.letters = {byte: letter for letter, byte in byte_alphabet().items()}
        self.known: dict[str, bytes] = {}
        alphabet, vocabulary = byte_alphabet(), PieceVocabulary(piece_file)
        names = {i: bytes(map(alphabet.__getitem__, name)) for name, i in self.a.get_vocab(with_added_tokens=False).items()}
        bytes_a = [names.get(i, b"") for i in range(self.a.get_vocab_size())]
        bytes_b = [name.replace(SPACE, " ").encode() for name in vocabulary.names]
        for byte, i in vocabulary.bytes.items():
            bytes_b[i] = bytes([byte])
        self.bytes = [pa.array(texts, pa.large_binary()) for texts in (bytes_a, bytes_b)]
        self.sizes = [np.array([len(text) for text in texts], np.int64) for texts in (bytes_a, bytes_b)]
        self.n_ids = max(len(bytes_a), len(bytes_b))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)], pa.large_binary())

    def _part(self, part: str) -> bytes:
        ids = [token.id for token in self.a.model.tokenize("".join(map(self.letters.__getitem__, part.encode())))]
        packed = np.array(ids, np.int32).tobytes()
        if len(self.known) < REMEMBERED:
            self.known[part] = packed
        return packed

    def _ids_a(self, text: str) -> np.ndarray:
        """Texts in Latin letters are cut here, and equal parts tokenized only
        once; the library takes others as a whole."""
        if not self.plain.fullmatch(text):
            return np.array(self.a.encode(text, add_special_tokens=False).ids, np.int32)
        known = self.known.get
        return np.frombuffer(b"".join([known(part) or self._part(part) for part in self.cut.findall(text)]), np.int32)

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text on both sides."""
        return ([self._ids_a(" " + text) for text in texts],
                [np.array(ids, np.int32) for ids in self.b.encode(texts, num_threads=1)])

    @staticmethod
    def flat(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def spelled(self, side: int, found: list[np.ndarray], texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text have its bytes, with a space before them."""
        ids, sizes = self.flat(found)
        _, offsets, data = self.bytes[side].take(pa.array(ids)).buffers()
        edges = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        view = memoryview(data or b"").cast("B")
        return np.array([view[start:end] == b" " + text for start, end, text in zip(edges[:-1], edges[1:], texts)], bool)

    def align(self, a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
        """For each text, given as its tokens on both sides, its measures, the
        digest of its groups, and how often it links each pair of ids (a pair is
        the number ``a * n_ids + b``)."""
        (ids_a, n_a), (ids_b, n_b) = self.flat(a), self.flat(b)
        # The last byte of each token; a byte lies in the token that has as many before it as end before the byte.
        last_a, last_b = np.cumsum(self.sizes[0][ids_a]) - 1, np.cumsum(self.sizes[1][ids_b]) - 1
        ends_a, ends_b = np.zeros(last_a[-1] + 1, bool), np.zeros(last_a[-1] + 1, bool)
        ends_a[last_a], ends_b[last_b] = True, True
        cuts = np.flatnonzero(ends_a | ends_b)
        at_a, at_b = ((np.cumsum(ends) - ends)[cuts] for ends in (ends_a, ends_b))
        shared = ends_a & ends_b
        group = np.cumsum(shared) - shared
        text = np.repeat(np.arange(len(a)), n_a)
        n_groups = np.bincount(text[shared[last_a]], minlength=len(a))
        n_links = np.bincount(text[at_a], minlength=len(a))

        every = self.n_ids**2
        links, times = np.unique(text[at_a] * every + ids_a[at_a].astype(np.int64) * self.n_ids + ids_b[at_b], return_counts=True)
        stops = np.searchsorted(links, np.arange(len(a) + 1) * every)
        pairs = pa.StructArray.from_arrays([pa.array(links % every), pa.array(times)], ["pair", "times"])

        # Tokens in the order of groups, those of A first; the mark after each tells what follows.
        place = np.concatenate([2 * group[last_a], 2 * group[last_b] + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        mark = np.where(np.diff(place, append=-1) == 0, 0, np.where(place % 2 == 0, 1, 2))
        written = self.written.take(pa.array(np.concatenate([ids_a, ids_b])[order] + self.n_ids * mark))
        _, offsets, data = written.buffers()
        edges = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        view = memoryview(data)
        digests = [hashlib.sha256(view[start : end - 1]).hexdigest() for start, end in zip(edges[:-1], edges[1:])]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(digests), pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pairs)],
            ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
                     text_column: str = "text", hot: int = HOT) -> DataFrame:
    """Align the tokens of a byte-level tokenizer file (A) and a SentencePiece
    model (B) in every row of ``docs``.

    Returns a row for each: the id; n_a and n_b, its tokens; n_groups, the
    pieces into which the places where both have a cut divide it; n_links, its
    pairs of overlapping tokens; n_best, those of them whose pair of ids is in
    as many documents as any pair of that A id; count_sum, the documents that
    hold the pair, summed over the links; and groups_sha256, of the ids of all
    groups. Null and empty texts, and those that either tokenizer alters, have
    no tokens: zeros and an empty digest. Texts are aligned as a whole however
    long, repeated rows each get a row, an empty table gives an empty one, and
    further columns of ``docs`` are not read.
    """
    key = ("aligner", byte_file, piece_file)
    n_ids = Aligner(byte_file, piece_file).n_ids

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_value(key, lambda: Aligner(byte_file, piece_file))
        number = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, max_bytes=1 << 20):
            data, ends = utf8_buffer(batch.column(1))
            data = data.tobytes()
            texts = [data[start:end] for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]
            a, b = aligner.tokens(batch.column(1).to_pylist())
            right = np.flatnonzero(aligner.spelled(0, a, texts) & aligner.spelled(1, b, texts)).tolist()
            if right:
                found = aligner.align([a[i] for i in right], [b[i] for i in right])
                numbers = pa.array(number + np.arange(len(right)))
                number += len(right)
                digests = pa.array([hashlib.sha256(texts[i]).digest() for i in right], pa.binary())
                yield pa.RecordBatch.from_arrays([numbers, digests, batch.column(0).take(pa.array(right)), *found.columns],
                                                 ["number", "digest", "copies", *found.schema.names])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = rows.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select("copies", "text")
    aligned = stored(texts.mapInArrow(align, f"number bigint, digest binary, copies bigint, {MEASURES}, groups_sha256 string, "
                                             "links array<struct<pair: bigint, times: bigint>>"), "aligned-texts")

    links = aligned.select("number", "copies", F.inline("links"))
    counts = stored(links.groupBy("pair").agg(F.sum("copies").alias("count"), F.count(F.lit(1)).alias("texts")), "pair-counts")
    id_a = F.floor(F.col("pair") / n_ids)
    highest = counts.groupBy(id_a.alias("a")).agg(F.max("count").alias("highest"))  # at most one row for each id
    counts = counts.withColumn("a", id_a).join(F.broadcast(highest), "a").select(
        "pair", "count", "texts", (F.col("count") == F.col("highest")).cast("bigint").alias("best"))
    total = counts.agg(F.sum("texts")).first()[0] or 0
    frequent = F.col("texts") * hot >= total
    known = links.join(F.broadcast(counts.where(frequent)), "pair", "left")
    others = known.where("count is null").select("number", "pair", "times").join(counts.where(~frequent), "pair")

    def summed(of: DataFrame) -> DataFrame:
        return of.groupBy("number").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                        F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    sums = summed(known.where("count is not null")).unionByName(summed(others))
    sums = sums.groupBy("number").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measures = aligned.drop("links", "copies").join(sums, "number")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = rows.select("id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")).join(measures, "digest", "left")
    return found.select(F.col("id").alias(id_column), *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
