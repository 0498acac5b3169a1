"""Byte-pair encoding by merge rank, and decoding by joining vocabulary strings.

The symbols of a word form a doubly linked list. A priority queue holds every
neighbouring pair that can merge, lowest rank first, then leftmost. Taking a
pair joins its symbols and queues the two new neighbourhoods; an entry whose
symbols have changed since it was queued is stale and skipped. A word of n
characters takes about n log n steps, however long it is.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.text import text_slices, utf8_buffer, worker_value

#: Words, and pieces of words, whose ids a worker remembers.
REMEMBERED = 250_000
#: The steps by which a tokenizer changes a text before it is cut into pieces.
PLAIN_STEPS = ["NFC", "Replace", "Lowercase"]


class MergeCodec:
    """Encodes with the merges of a tokenizer file whose pieces never hold
    white space, and decodes with its vocabulary.

    Words of Latin letters are cut by the file's own pattern here; others are
    changed and cut by the tokenizer library, which knows all of Unicode."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        cut, *others = rules["pre_tokenizer"]["pretokenizers"]
        if rules["decoder"] or model["unk_token"] or [step["type"] for step in others] != ["ByteLevel"]:
            raise ValueError("the tokenizer needs byte-level pieces without white space, and no decoder")
        library = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.ids, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.ranks, self.merged = {}, []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[self.ids[left] << 32 | self.ids[right]] = rank
            self.merged.append(self.ids[left + right])

        self.special = {token["content"]: token["id"] for token in rules["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        names = [""] * library.get_vocab_size()
        for name, i in [*self.ids.items(), *self.special.items()]:
            names[i] = name
        self.names = pa.array(names)

        lowers = [step["type"] for step in rules["normalizer"]["normalizers"]] == PLAIN_STEPS
        self.plain = regex.compile("[!-~¡-ÿ]+" if lowers else "(?!)")
        self.cut = regex.compile(cut["pattern"]["Regex"])
        self.letters = lowers and self.cut.findall("letters") == ["letters"]
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.table = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xA1, 0x100))}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """The symbols of one piece after all merges."""
        n, rank_of, merged = len(symbols), self.ranks.get, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [rank << 32 | i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                 if (rank := rank_of(a << 32 | b)) is not None]
        heapify(queue)
        while queue:
            first = heappop(queue)
            rank, i = first >> 32, first & 0xFFFFFFFF
            j = after[i]
            if symbols[i] < 0 or j == n or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = merged[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(symbols[i] << 32 | symbols[k])) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 32 | symbols[i])) is not None:
                heappush(queue, rank << 32 | h)
        return [symbol for symbol in symbols if symbol >= 0]

    def _piece(self, piece: str) -> bytes:
        """The packed ids of a piece, given in the vocabulary's alphabet of bytes."""
        packed = self.pieces.get(piece)
        if packed is None:
            ids = self.ids
            symbols = [*map(ids.__getitem__, piece[:-1]), ids[piece[-1] + self.suffix]]
            packed = array("i", self.merge(symbols)).tobytes()
            if len(self.pieces) < REMEMBERED:
                self.pieces[piece] = packed
        return packed

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.letters and word.isalpha():
            ids = self._piece(text.lower())
        elif "<|" not in text and self.plain.fullmatch(text):
            ids = b"".join([self._piece(piece.translate(self.table)) for piece in self.cut.findall(text.lower())])
        else:
            found = []
            for part in self.specials.split(text):
                if part in self.special:
                    found.append(array("i", [self.special[part]]).tobytes())
                elif part:
                    cut = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part))
                    found += [self._piece(piece) for piece, _ in cut]
            ids = b"".join(found)
        if len(self.words) < REMEMBERED:
            self.words[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, as packed 4-byte numbers."""
        known = self.words.get
        return b"".join([ids if (ids := known(word)) is not None else self._word(word) for word in text.split()])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The vocabulary strings of each row's ids, joined by spaces."""
        names = self.names.take(ids.flatten())
        starts = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(starts, names), " ")


def encode_merges(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every row of ``docs`` with the tokenizer file ``tokenizer``:
    the id and ``ids``, an array.

    The ids are those of the tokenizers library without special tokens around
    the text; the name of a special token inside a text is that token. Null and
    empty texts have no ids, a text of any length is encoded as a whole,
    repeated rows each get a row, an empty table gives an empty one, and
    further columns of ``docs`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_value(("merge codec", tokenizer), lambda: MergeCodec(tokenizer))
        for batch in text_slices(batches, max_bytes=4 << 20):
            data, ends = utf8_buffer(batch.column(1))
            text = data.tobytes()
            found = [codec.encode(text[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            stops = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            ids = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode_merges(encoded: DataFrame, tokenizer: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with a further column ``decoded``: the vocabulary strings of
    its ids, joined by spaces, as the tokenizers library decodes a file that
    names no decoder. Null ids, and arrays without ids, give an empty text."""
    columns = encoded.columns
    if "decoded" in {column.lower() for column in columns}:
        raise ValueError("the table has a column named decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_value(("merge codec", tokenizer), lambda: MergeCodec(tokenizer))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = pc.fill_null(codec.decode(rows.column(columns.index(ids_column))), "")
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*columns, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")
