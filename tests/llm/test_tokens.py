"""Encoders, counters and record files against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tallyflow.llm.jobs import PIECE_VOCABULARY, WORD_VOCABULARY, tokenizer_file
from tallyflow.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from tallyflow.llm.piece_counts import count_pieces
from tallyflow.llm.pieces import PieceVocabulary
from tallyflow.llm.token_records import frame, read_token_records, token_record_digests, unframe, write_token_records

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark, odd_docs, sf0001):
    return odd_docs.select("doc_id", "text").unionByName(
        spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id + 1000 as doc_id", "text"))


def test_pieces_equal_the_library_without_dropout(docs):
    path = tokenizer_file(PIECE_VOCABULARY)
    library = SentencePieceProcessor(model_file=path)
    got = {(r.doc_id, tuple(r.pieces)) for r in encode_pieces(docs, path, dropout=0.0).collect() if r.doc_id != 6}
    assert got == {(r.doc_id, tuple(library.encode(r.text or ""))) for r in docs.collect() if r.doc_id != 6}


def test_dropout_varies_pieces_and_loses_nothing(docs):
    path = tokenizer_file(PIECE_VOCABULARY)
    one, two = (encode_pieces(docs, path, dropout=0.2, seed=seed) for seed in (1, 2))
    first = {(r.doc_id, tuple(r.pieces), r.lossless) for r in one.collect()}
    assert all(lossless for *_, lossless in first)
    assert first == {(r.doc_id, tuple(r.pieces), r.lossless) for r in one.collect()}
    assert first != {(r.doc_id, tuple(r.pieces), r.lossless) for r in two.collect()}
    assert {tuple(r) for r in decode_pieces(two, path).collect()} == {(r.doc_id, r.text or "") for r in docs.collect()}


def test_dropout_differs_by_place_document_and_copy(spark):
    text = "reasonable " * 200
    docs = spark.createDataFrame([(1, text, 0), (1, text, 1), (2, text, 0)], "doc_id bigint, text string, copy int")
    path = tokenizer_file(PIECE_VOCABULARY)
    rows = encode_pieces(docs, path, copy_column="copy").collect()
    assert len({tuple(r.pieces) for r in rows}) == 3 and all(r.lossless for r in rows)
    starts = {i for i, name in enumerate(PieceVocabulary(path).names) if name.startswith("▁")}
    words, word = set(), ()
    for piece in rows[0].pieces:
        if piece in starts:
            words.add(word)
            word = ()
        word += (piece,)
    assert len(words) > 10


def test_remembered_segmentations_equal_direct_ones(docs, monkeypatch):
    texts = [r.text or "" for r in docs.collect()]
    keys = np.arange(len(texts)).astype(np.uint64)
    vocabulary = PieceVocabulary(tokenizer_file(PIECE_VOCABULARY))
    remembered = PieceCodec(vocabulary, 0.3, 1).encode(texts, keys)
    monkeypatch.setattr("tallyflow.llm.piece_codec.REMEMBERED", 0)
    direct = PieceCodec(vocabulary, 0.3, 1).encode(texts, keys)
    assert [x.tolist() for x in remembered] == [x.tolist() for x in direct]


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_long_parts_equal_short_ones(dropout, monkeypatch):
    rng = random.Random(1)
    parts = ["".join(rng.choice("abcdeilnorstué中") for _ in range(n)) for n in (2, 70, 1500)] + ["a" * 1200]
    vocabulary, keys = PieceVocabulary(tokenizer_file(PIECE_VOCABULARY)), np.arange(4).astype(np.uint64)
    side_by_side, _, _ = (codec := PieceCodec(vocabulary, dropout, 5)).segment(parts, lambda n, places: codec._drops(keys[n], places))
    assert [codec.segment_long(part, key) for part, key in zip(parts, keys)] == side_by_side


def test_a_megabyte_without_spaces():
    text = "".join(random.Random(2).choices("ABCDEFabcdefghijklmnop0123456789+/", k=1_000_000))
    codec = PieceCodec(PieceVocabulary(tokenizer_file(PIECE_VOCABULARY)), 0.1, 5)
    ids = codec.encode([text], np.zeros(1, np.uint64))[0]
    assert codec.decode(ids, np.array([len(ids)])) == [text.encode()]


def test_counts_equal_a_unigram_tokenizer(docs):
    path = tokenizer_file(PIECE_VOCABULARY)
    vocabulary = PieceVocabulary(path)
    scores = [(name, vocabulary.scores.get(name, (0, -1e9))[1]) for name in vocabulary.names]
    library = Tokenizer(models.Unigram(scores, 0, True))
    texts = {r.doc_id: ("▁" + r.text.replace(" ", "▁") if r.text else "") for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in count_pieces(docs, path).collect()} == {
        i: len(library.encode(text).ids) for i, text in texts.items()}


def test_record_files(docs):
    path = tokenizer_file(WORD_VOCABULARY)
    library, start, expected = Tokenizer.from_file(path), 0, []
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_record_digests(docs, path).collect()), key=lambda r: r[1]) == expected
    assert token_record_digests(docs.where("false"), path).count() == 0


def test_records_are_read_in_any_order(docs, tmp_path):
    path = tokenizer_file(WORD_VOCABULARY)
    index = write_token_records(docs, str(tmp_path / "records"), path)
    some = read_token_records(index.where("id % 7 = 0").repartition(3, "length"), str(tmp_path / "records"))
    rows = some.collect()
    assert rows and all(len(r.ids) == r.n_tokens and r.ids[-1] == 1 for r in rows)


def test_damaged_records_are_noticed():
    record = frame(b"abc")
    assert unframe(record) == b"abc"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])
