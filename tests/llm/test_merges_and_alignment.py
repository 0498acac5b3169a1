"""Byte-pair codec and tokenizer alignment against the libraries and plain loops."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyflow.llm.alignment import align_tokenizers, byte_alphabet
from tallyflow.llm.jobs import BYTE_VOCABULARY, PIECE_VOCABULARY, WORD_VOCABULARY, tokenizer_file
from tallyflow.llm.merge_codec import decode_merges, encode_merges

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark, odd_docs, sf0001):
    # Made up for the test: letters that change their length in lower case, odd spaces, names of special tokens.
    rng = random.Random(3)
    odd = ["".join(rng.choice("ab é'<|>ΣÀİ½²1́ \xa0\x1c中😀SsTt▁") for _ in range(30)) for _ in range(300)]
    odd += ["x<|endoftext|><|startoftext|>y<|end", "ΑΣ ΣΑΣ", "abcxqzu" * 20_000, "  two  spaces ", "▁x", "a\x00b"]
    made = spark.createDataFrame([(5000 + i, text) for i, text in enumerate(odd)], "doc_id bigint, text string")
    return odd_docs.select("doc_id", "text").unionByName(made).unionByName(
        spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id + 1000 as doc_id", "text"))


def test_merges_equal_the_library(docs):
    path = tokenizer_file(WORD_VOCABULARY)
    library = Tokenizer.from_file(path)
    got = decode_merges(encode_merges(docs, path), path).collect()
    expected = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        expected.append((row.doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(repr, ((r.doc_id, r.ids, r.decoded) for r in got))) == sorted(map(repr, expected))
    assert decode_merges(encode_merges(docs.where("false"), path), path).count() == 0


def test_decoding_rows_without_ids(spark):
    path = tokenizer_file(WORD_VOCABULARY)
    rows = spark.createDataFrame([(None, 1), ([], 2), ([320], 3)], "ids array<int>, word int")
    assert [r.decoded for r in decode_merges(rows, path).orderBy("word").collect()] == ["", "", "a</w>"]
    with pytest.raises(ValueError):
        decode_merges(rows.withColumnRenamed("word", "Decoded"), path)


def plain_alignment(texts, byte_file, piece_file):
    a_tokenizer, b_tokenizer = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    a_tokenizer.encode_special_tokens = True
    alphabet = byte_alphabet()
    linked, holders = [], Counter()
    for text in texts:
        a, b = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False), b_tokenizer.encode(text or "")
        a_bytes = [bytes(alphabet[c] for c in token) for token in a.tokens]
        a_ids = a.ids
        names = map(b_tokenizer.id_to_piece, b)
        b_bytes = [bytes([int(n[3:5], 16)]) if b_tokenizer.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            linked.append(None)
            continue
        links, groups, i, j, a_end, b_end = [], [([a_ids[0]], [b[0]])], 0, 0, len(a_bytes[0]), len(b_bytes[0])
        while True:
            links.append((a_ids[i], b[j]))
            step_a, step_b = a_end <= b_end, b_end <= a_end
            if i + step_a == len(a_bytes):
                break
            if step_a and step_b:
                groups.append(([], []))
            if step_a:
                i += 1
                a_end += len(a_bytes[i])
                groups[-1][0].append(a_ids[i])
            if step_b:
                j += 1
                b_end += len(b_bytes[j])
                groups[-1][1].append(b[j])
        linked.append((len(a_bytes), len(b_bytes), groups, links))
        holders.update(set(links))
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    for found in linked:
        if found:
            n_a, n_b, groups, links = found
            written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
            yield (n_a, n_b, len(groups), len(links), sum(holders[x] == highest[x[0]] for x in links),
                   sum(holders[x] for x in links), hashlib.sha256(written.encode()).hexdigest())
        else:
            yield 0, 0, 0, 0, 0, 0, ""


@pytest.mark.parametrize("hot", [200_000, 50])
def test_alignment_equals_plain_loops(docs, hot):
    files = tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_VOCABULARY)
    rows = docs.collect()
    expected = sorted((repr((r.doc_id, *found)) for r, found in zip(rows, plain_alignment([r.text for r in rows], *files))))
    assert sorted(repr(tuple(r)) for r in align_tokenizers(docs, *files, hot=hot).collect()) == expected


def test_alignment_of_nothing(docs):
    files = tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_VOCABULARY)
    assert align_tokenizers(docs.where("false"), *files).count() == 0
    assert [tuple(r)[1:] for r in align_tokenizers(docs.where("doc_id = 3"), *files).collect()] == [(0, 0, 0, 0, 0, 0, "")]
