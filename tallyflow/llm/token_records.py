"""Token ids as length-delimited binary records with an offset index.

A record is the length of its data (8 bytes, little-endian), a masked CRC-32
of these 8 bytes, the data, and a masked CRC-32 of the data. The data is one
byte that says how wide an id is (2 or 4 bytes) and the ids, little-endian.
Files hold documents in ascending order of id; the index, a Parquet table,
says where each document's record lies, so a shuffled read opens any record
without reading those before it.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.text import text_slices, utf8_buffer, worker_value
from tallyflow.session import new_run_dir

INDEX = "file string, offset bigint, length bigint, n_tokens bigint, before bigint"
#: How the word-end BPE vocabulary cuts lower-case text into pieces.
PIECES = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
#: Words and pieces whose ids a worker remembers.
REMEMBERED = 160_000


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space, word by word.

    Words of printable ASCII and Latin-1 letters are cut into pieces here and
    the pieces looked up in the library's model; every other word, and every
    word of a tokenizer that cuts text differently, goes through the library
    as a whole."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        cuts = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        lowers = [step.get("type") for step in (rules.get("normalizer") or {}).get("normalizers") or []]
        self.simple = cuts[0].get("pattern") == {"Regex": PIECES} and lowers == ["NFC", "Replace", "Lowercase"]
        letters = "a-zß-öø-ÿ"
        self.plain = re.compile("[!-~À-ÖØ-öø-ÿ]+")
        self.cut = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[0-9]|[^{letters}0-9]+")
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.table = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100))}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if not self.simple or "<|" in text or not self.plain.fullmatch(text):
            ids = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            found = []
            for piece in self.cut.findall(text.lower()):
                packed = self.pieces.get(piece)
                if packed is None:
                    packed = self._packed([t.id for t in self.tokenizer.model.tokenize(piece.translate(self.table))])
                    if len(self.pieces) < REMEMBERED:
                        self.pieces[piece] = packed
                found.append(packed)
            ids = b"".join(found)
        if len(self.words) < REMEMBERED:
            self.words[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, packed."""
        known = self.words.get
        return b"".join([ids if (ids := known(word)) is not None else self._word(word) for word in text.split()])


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record around ``data``."""
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))])


def unframe(record: bytes) -> bytes:
    """The data of a record; raises ValueError when it is damaged."""
    length, check = struct.unpack_from("<QI", record)
    data = record[12:-4]
    if len(data) != length or masked_crc(record[:8]) != check or masked_crc(data) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record")
    return data


def full_address(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme and host that Spark reads it from, which for a
    plain path are those of the default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return path.getFileSystem(conf).makeQualified(path).toString()


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given by its full address, and its path there.
    Spark's names for object stores and mounts are changed to what Arrow knows."""
    scheme, _, rest = address.partition(":")
    if scheme in ("file", "dbfs"):
        return fs.LocalFileSystem(), ("/dbfs" if scheme == "dbfs" else "") + "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + rest)


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every row of ``docs`` and write the ids, each document ended by
    ``end_id``, to record files in ``folder`` (shared by all executors) in
    ascending order of id, nulls first.

    Returns the offset index, stored in ``folder``/index: id, file, offset and
    length of the record, n_tokens, and ``before``, the tokens ahead of it in
    the same file. Null text counts as empty, repeated rows are all written,
    and further columns of ``docs`` are not read. A file appears under its name
    only once it is complete, so a repeated task replaces it with an equal one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_value(("encoder", tokenizer), lambda: WordEncoder(tokenizer))
        end = encoder._packed([end_id])
        store, path = open_folder(address)
        store.create_dir(path, recursive=True)
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}.records"
        unfinished = f"{path}/.{name}-{context.taskAttemptId()}"
        offset = before = 0
        with store.open_output_stream(unfinished) as out:
            for batch in text_slices(batches, max_bytes=8 << 20):
                data, ends = utf8_buffer(batch.column(1))
                text = data.tobytes()
                lengths, counts = [], []
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    ids = encoder.encode(text[a:b]) + end
                    lengths.append(out.write(frame(bytes([encoder.width]) + ids)))
                    counts.append(len(ids) // encoder.width)
                sizes, tokens = np.array(lengths), np.array(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * len(sizes)), pa.array(offset + np.cumsum(sizes) - sizes),
                     pa.array(sizes), pa.array(tokens), pa.array(before + np.cumsum(tokens) - tokens)],
                    ["id", "file", "offset", "length", "n_tokens", "before"])
                offset, before = offset + int(sizes.sum()), before + int(tokens.sum())
        store.move(unfinished, f"{path}/{name}")

    spark = docs.sparkSession
    address = full_address(spark, folder)
    kind = docs.schema[id_column].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = ordered.repartitionByRange(parts, "id").sortWithinPartitions("id")
    index = ordered.mapInArrow(write, f"id {kind}, {INDEX}")
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents in ``index`` (all or any of its rows), read
    from the record files: the index's columns and ``ids``, an array."""
    columns = index.columns
    address = full_address(index.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(address)
        opened, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                found = []
                for name, offset, length in zip(*(rows.column(columns.index(c)).to_pylist() for c in ("file", "offset", "length"))):
                    if name != opened:
                        opened, file = name, store.open_input_file(f"{path}/{name}")
                    file.seek(offset)
                    data = unframe(file.read(length))
                    found.append(np.frombuffer(data, f"<u{data[0]}", offset=1))
                ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
                values = np.concatenate(found).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], [*columns, "ids"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids array<int>")


def with_starts(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: the tokens of all documents before each one."""
    # One row for each file; their names are in the order of their documents.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()
    starts = accumulate((row["n"] for row in files), initial=0)
    table = index.sparkSession.createDataFrame([(r["file"], s) for r, s in zip(files, starts)], "file string, earlier bigint")
    return index.join(F.broadcast(table), "file").withColumn("start", F.col("earlier") + F.col("before")).drop("earlier")


def token_record_digests(docs: DataFrame, tokenizer: str, end_id: int = 1, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Write ``docs`` to record files, read these back, and return for every
    document its id, start (tokens of all documents before it), n_tokens (with
    the end id) and ids_crc32, the CRC-32 of its ids as 32-bit integers."""
    folder = new_run_dir(docs.sparkSession, "token-records")
    index = write_token_records(docs, folder, tokenizer, end_id, id_column, text_column)
    # An id array in memory is what crc32 asks for: each id as four little-endian bytes.

    @F.arrow_udf("bigint")
    def crc(ids: pa.Array) -> pa.Array:
        values, ends = np.asarray(ids.flatten()).astype("<u4"), np.asarray(ids.offsets) - ids.offsets[0].as_py()
        return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    read = read_token_records(with_starts(index), folder)
    return read.select(F.col("id").alias(id_column), "start", F.size("ids").cast("bigint").alias("n_tokens"),
                       crc(F.col("ids")).alias("ids_crc32"))
