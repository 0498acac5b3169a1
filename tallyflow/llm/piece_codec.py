"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A merge tokenizer keeps an agenda of neighbouring symbols that could merge and
always takes the best one. With dropout a candidate is skipped for good when
its keyed hash falls below the rate, so the same word gets other, still valid,
pieces under another key. The key holds the seed, the document, the number of
its copy and the word's position; any executor that repeats the work gets the
same pieces.

Skipping a merge that would not have been taken changes nothing. A worker
therefore remembers, for a word and the merges skipped so far, the pieces and
the merges taken. A word whose key skips one of these goes on to what is
remembered for that merge skipped too. The agendas of many words run side by
side: each step merges the best pair of every unfinished word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.pieces import SPACE, PieceVocabulary
from tallyflow.llm.text import text_slices, worker_value

#: Segmentations that a worker remembers, and the length from which parts are not remembered.
REMEMBERED, LONG = 300_000, 64
#: Parts that are segmented side by side.
TOGETHER = 50_000
#: Length from which a part has an agenda of its own; side by side, each merge would go through all its symbols.
LONGEST = 1000
NEVER = np.iinfo(np.int64).max


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread hash of 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One number for each merge of the characters up to and from ``middle``."""
    return start << 42 | middle << 21 | end


class PieceCodec:
    """Encodes texts to piece ids and decodes them byte for byte.

    Without dropout the ids are those of the SentencePiece library, but for
    U+2581, which the library turns into a space; here it is kept as bytes."""

    def __init__(self, vocabulary: PieceVocabulary, dropout: float, seed: int) -> None:
        self.vocabulary, self.dropout, self.seed = vocabulary, dropout, seed
        ids = {piece: i for piece, (i, _) in vocabulary.scores.items()}
        # A character without a piece stays as the complement of its code point.
        self.chars = ~np.arange(0x110000, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.chars[ord(piece)] = i
        self.chars[ord(" ")] = ids[SPACE]
        pairs = [(ids[p[:k]] << 32 | ids[p[k:]], -score, i) for p, (i, score) in vocabulary.scores.items()
                 for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        pairs.sort()
        keys, costs, merged = zip(*pairs)
        self.pairs = np.array(keys, np.int64)
        self.costs, self.merged = np.array(costs, np.float64).astype(np.int64), np.array(merged, np.int64)
        self.merges_of = dict(zip(keys, zip(self.costs.tolist(), merged)))
        texts = [name.replace(SPACE, " ").encode() if name in ids else b"" for name in vocabulary.names]
        for byte, i in vocabulary.bytes.items():
            texts[i] = bytes([byte])
        self.texts = pa.array(texts, pa.binary())
        self.limit = np.uint64(int(dropout * (1 << 53)))
        # Remembered segmentations by number: part, skipped merges, ids, and the merges taken.
        self.whole: dict[str, int] = {}
        self.after: dict[int, int] = {}
        self.parts: list[str] = []
        self.skipped: list[tuple[int, ...]] = []
        self.ids: list[bytes] = []
        self.merges, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and result of merging two symbols; NEVER where they don't merge."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        found = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, self.costs[at], NEVER), self.merged[at]

    def _drops(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each key skips the merge at a place."""
        return _mixed(keys ^ _mixed(places.astype(np.uint64))) >> np.uint64(11) < self.limit

    def segment(self, parts: list[str], skips: Callable[[np.ndarray, np.ndarray], np.ndarray]
                ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids of each part, packed as 4-byte numbers, and the merges taken
        with the end of each part's in them. ``skips`` tells for numbers of
        parts and places whether the merge there is skipped."""
        symbol = self.chars[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        word = np.repeat(np.arange(len(parts)), size)
        start = np.arange(len(symbol)) - np.repeat(np.cumsum(size) - size, size)
        end = start + 1
        done: list[tuple[np.ndarray, np.ndarray]] = []
        taken = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

        def pairs_at(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            costs, results = self._candidates(symbol[i], symbol[i + 1])
            some = np.flatnonzero(costs != NEVER)
            at = i[some]
            costs[some[skips(word[at], _places(start[at], end[at], end[at + 1]))]] = NEVER
            return costs, results

        cost, result = np.full(len(symbol), NEVER), np.zeros(len(symbol), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        cost[inner], result[inner] = pairs_at(inner)
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(cost, first), lengths)
            finished = best == NEVER
            if finished.any():
                done.append((word[finished], symbol[finished]))
                symbol, word, start, end, cost, result, best = (
                    x[~finished] for x in (symbol, word, start, end, cost, result, best))
                if not len(symbol):
                    break
            at = np.flatnonzero(cost == best)
            at = at[np.r_[True, word[at][1:] != word[at][:-1]]]
            taken.append((word[at], _places(start[at], end[at], end[at + 1])))
            symbol[at], end[at] = result[at], end[at + 1]
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            symbol, word, start, end, cost, result = (x[kept] for x in (symbol, word, start, end, cost, result))
            at = at - np.arange(len(at))
            cost[at] = NEVER
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            cost[changed], result[changed] = pairs_at(changed)
        of, merges = (np.concatenate(x) for x in zip(*taken))
        merges = merges[np.argsort(of, kind="stable")]
        return self._packed(len(parts), done), merges, np.cumsum(np.bincount(of, minlength=len(parts)))

    def segment_long(self, part: str, key: int) -> bytes:
        """The packed ids of one long part under its key. The agenda is a priority
        queue over linked symbols, so the work grows little faster than the part."""
        symbols = self.chars[np.frombuffer(part.encode("utf-32-le"), np.uint32)]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        costs, results = self._candidates(symbols[:-1], symbols[1:])
        start = np.arange(n - 1)
        costs[self._drops(np.uint64(key), _places(start, start + 1, start + 2))] = NEVER
        some = np.flatnonzero(costs != NEVER)
        queue = list(zip(costs[some].tolist(), some.tolist(), (some + 1).tolist(), (some + 2).tolist(), results[some].tolist()))
        heapify(queue)
        symbols = symbols.tolist()

        def add(i: int, j: int) -> None:
            """Queue the symbols that start at ``i`` and ``j`` unless their merge is skipped."""
            found = self.merges_of.get(symbols[i] << 32 | symbols[j]) if symbols[i] >= 0 and symbols[j] >= 0 else None
            if found and not self._drops(np.uint64(key), np.array([_places(i, j, after[j])]))[0]:
                heappush(queue, (found[0], i, j, after[j], found[1]))

        while queue:
            _, i, j, end, result = heappop(queue)
            if after[i] != j or after[j] != end:
                continue
            symbols[i], symbols[j] = result, None
            after[i], after[j] = end, -1
            if end < n:
                before[end] = i
                add(i, end)
            if before[i] >= 0:
                add(before[i], i)
        left = np.array([symbol for symbol in symbols if symbol is not None], np.int64)
        return self._packed(1, [(np.zeros(len(left), np.int64), left)])[0]

    def _packed(self, n: int, done: list[tuple[np.ndarray, np.ndarray]]) -> list[bytes]:
        word = np.concatenate([w for w, _ in done])
        symbol = np.concatenate([s for _, s in done])
        order = np.argsort(word, kind="stable")
        word, symbol = word[order], symbol[order]
        unknown = np.flatnonzero(symbol < 0)
        if len(unknown):
            spelled = [chr(~s).encode() for s in symbol[unknown].tolist()]
            times = np.ones(len(symbol), np.int64)
            times[unknown] = [len(s) for s in spelled]
            word, symbol = np.repeat(word, times), np.repeat(symbol, times)
            symbol[symbol < 0] = [self.vocabulary.bytes[byte] for s in spelled for byte in s]
        ends = (np.searchsorted(word, np.arange(n + 1)) * 4).tolist()
        data = symbol.astype("<i4").tobytes()
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def _remember(self, parts: list[str], skipped: list[tuple[int, ...]]) -> range:
        """Segment parts without the merges in ``skipped``; returns their numbers."""
        first = len(self.ids)
        for i in range(0, len(parts), TOGETHER):
            some = skipped[i : i + TOGETHER]
            # Places in parts shorter than LONG fit into 18 bits.
            listed = np.array([n << 18 | self._short(place) for n, places in enumerate(some) for place in places], np.int64)
            ids, merges, ends = self.segment(
                parts[i : i + TOGETHER], lambda n, places: np.isin(n << 18 | self._short(places), listed))
            self.ids += ids
            self.merges = np.concatenate([self.merges, merges])
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        self.parts += parts
        self.skipped += skipped
        return range(first, len(self.ids))

    @staticmethod
    def _short(place):
        return (place >> 42) << 12 | (place >> 21 & 63) << 6 | place & 63

    def _follow(self, at: np.ndarray, number: np.ndarray, keys: np.ndarray) -> None:
        """Lead the parts at ``at`` from segmentation to segmentation until
        their keys skip none of its merges; -1 where that is not remembered."""
        while len(at):
            now = number[at]
            sizes = self.ends[now + 1] - self.ends[now]
            stops = np.cumsum(sizes)
            owner = np.repeat(np.arange(len(at)), sizes)
            step = np.arange(len(owner)) - (stops - sizes)[owner]
            dropped = np.flatnonzero(self._drops(keys[at][owner], self.merges[self.ends[now][owner] + step]))
            owner, step = owner[dropped], step[dropped]
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][: len(owner)])
            at = at[owner[first]]
            ways, way, times = np.unique(now[owner[first]] * LONG + step[first], return_inverse=True, return_counts=True)
            found = np.fromiter(map(self.after.get, ways.tolist(), repeat(-1)), np.int64, len(ways))
            new = np.flatnonzero((found < 0) & (times > 1))[: max(0, REMEMBERED - len(self.ids))]
            if len(new):
                before = (ways[new] // LONG).tolist()
                merges = self.merges[self.ends[ways[new] // LONG] + ways[new] % LONG].tolist()
                found[new] = self._remember([self.parts[n] for n in before],
                                            [(*self.skipped[n], merge) for n, merge in zip(before, merges)])
                self.after.update(zip(ways[new].tolist(), found[new].tolist()))
            number[at] = found[way]
            at = at[number[at] >= 0]

    def encode(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """The ids of each text under its key."""
        cut = [self.vocabulary.parts(text) for text in texts]
        parts = list(chain.from_iterable(cut))
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        ends = np.cumsum(sizes)
        position = np.arange(len(parts)) - np.repeat(ends - sizes, sizes)
        seeded = _mixed(keys ^ _mixed(np.array([self.seed], np.uint64)))
        keys = _mixed(np.repeat(seeded, sizes) + position.astype(np.uint64))
        times = Counter(parts)
        new = [part for part, n in times.items() if n > 1 and len(part) < LONG and part not in self.whole]
        new = new[: max(0, REMEMBERED - len(self.ids))]
        self.whole.update(zip(new, self._remember(new, [()] * len(new))))
        number = np.fromiter(map(self.whole.get, parts, repeat(-1)), np.int64, len(parts))
        if self.dropout:
            known = np.flatnonzero(number >= 0)
            for i in range(0, len(known), 4 * TOGETHER):
                self._follow(known[i : i + 4 * TOGETHER], number, keys)
        found = [self.ids[n] if n >= 0 else b"" for n in number.tolist()]
        others = np.flatnonzero(number < 0)
        long = np.fromiter((len(parts[n]) >= LONGEST for n in others.tolist()), bool, len(others))
        for n in others[long].tolist():
            found[n] = self.segment_long(parts[n], keys[n])
        others = others[~long]
        for i in range(0, len(others), TOGETHER):
            some = others[i : i + TOGETHER]
            own = keys[some]
            ids, _, _ = self.segment([parts[n] for n in some.tolist()], lambda n, places: self._drops(own[n], places))
            for n, packed in zip(some.tolist(), ids):
                found[n] = packed
        return [np.frombuffer(b"".join(found[a:b]), "<i4") for a, b in zip((ends - sizes).tolist(), ends.tolist())]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The texts of consecutive documents in ``ids``, which stop at ``ends``."""
        joined = self.texts.take(pa.array(ids)).cast(pa.large_binary())
        _, offsets, data = joined.buffers()
        stops = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])].tolist()
        text = data.to_pybytes() if data is not None else b""
        return [text[a + 1 : b] for a, b in zip(stops[:-1], stops[1:])]


def encode_pieces(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 5, id_column: str = "doc_id",
                  text_column: str = "text", copy_column: str | None = None) -> DataFrame:
    """Encode every row of ``docs`` with the vocabulary in the file ``model``.

    Returns the id, variant, n_pieces, pieces (an array of ids) and lossless:
    whether decoding the ids gives the text back. ``dropout`` is the share of
    merges that are skipped, 0 for the plain segmentation; which ones depends
    on the id, the text, the word's position and the variant. The variant is
    the number in ``copy_column``, which tells the copies of a repeated
    document apart, or 0. Null and empty texts have no pieces, equal rows have
    equal pieces, and further columns of ``docs`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_value(("codec", model, dropout, seed), lambda: PieceCodec(PieceVocabulary(model), dropout, seed))
        for batch in text_slices(batches, max_bytes=4 << 20):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            found = codec.encode(texts, np.asarray(batch.column(3)).astype(np.uint64))
            sizes = np.array([len(ids) for ids in found])
            ends, ids = np.cumsum(sizes), np.concatenate(found)
            same = [a == b.encode() for a, b in zip(codec.decode(ids, ends), texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32())),
                 pa.array(same)], ["id", "variant", "n_pieces", "pieces", "lossless"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                        F.coalesce(F.col(copy_column) if copy_column else F.lit(0), F.lit(0)).cast("int").alias("variant"))
    texts = texts.withColumn("key", F.xxhash64("id", "text", "variant"))
    return texts.mapInArrow(
        encode, f"id {kind}, variant int, n_pieces bigint, pieces array<int>, lossless boolean").withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, model: str, id_column: str = "doc_id", pieces_column: str = "pieces") -> DataFrame:
    """The texts (id, text) of rows that :func:`encode_pieces` made; null
    pieces give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(PieceVocabulary(model), 0.0, 0)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                lengths = pc.fill_null(pc.list_value_length(rows.column(1)), 0)
                texts = codec.decode(np.asarray(rows.column(1).flatten()), np.cumsum(np.asarray(lengths)))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    rows = encoded.select(F.col(id_column).alias("id"), F.col(pieces_column).alias("pieces"))
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_column)
