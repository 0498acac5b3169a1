"""Exact copies, near copies and repeated passages against plain counting."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyflow.llm.components import connected_components
from tallyflow.llm.exact_dedup import RecentTexts, exact_duplicates, grow_directory
from tallyflow.llm.repeats import repeated_passages
from tallyflow.llm.simhash import fingerprint_links, near_duplicates


@pytest.mark.parametrize("options", [{}, {"capacity": 1}, {"key_bits": 1}, {"capacity": 1, "key_bits": 3}])
def test_exact_groups(odd_docs, options):
    """Texts that share a key stay apart, in however many buckets."""
    got = exact_duplicates(odd_docs, **options).collect()
    texts = [(r.doc_id, re.sub("[ \t-\r]+", " ", r.text or "")) for r in odd_docs.collect()]
    sizes = Counter(text for _, text in texts)
    first = {}
    for doc_id, text in texts:
        first[text] = min(filter(lambda i: i is not None, (first.get(text), doc_id)), default=None)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == sorted(
        ((i, first[t], sizes[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in texts), key=repr)
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert len(kept) == len(sizes) and set(kept.values()) == {1}


def test_recent_texts_keep_what_comes_again():
    recent = RecentTexts(max_bytes=1000)
    assert recent.first_row(b"often", 0) == 0
    for row in range(1, 100):
        assert recent.first_row(b"%d" % row, row) == row
        assert recent.first_row(b"often", row) == 0
    assert recent.first_row(b"1", 100) == 100 and len(recent.new) + len(recent.old) < 30


def test_directory_splits_overfull_buckets_only():
    assert grow_directory({0: 3, 1: 3, 6: 1}, depth=3, capacity=4) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert grow_directory({}, depth=2) == [0, 0, 0, 0]


def plain_fingerprint(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(odd_docs):
    docs = odd_docs.where("doc_id is null or doc_id <> 8")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert {i: f for i, (f, _) in got.items()} == {
        r.doc_id: f"{plain_fingerprint(r.text):016x}" for r in docs.collect()}
    assert got[1][1] == got[2][1] == got[9][1] == 1 and got[3][1] == got[4][1] == got[5][1] == 3


def test_links_join_all_fingerprints_within_two_bits(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(63) for _ in range(30)}
    values |= {v ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for v in values} | {v ^ 7 for v in values}
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 2)
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in values} == {v: find(v) for v in values}
    with pytest.raises(ValueError):
        fingerprint_links(links, 3)


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 1) for i in range(1, 61)}


def plain_spans(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        inside = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                inside[i : i + length] = [True] * length
        yield [m.span() for m in re.finditer("1+", "".join("01"[x] for x in inside))]


def test_repeated_passages(spark, odd_docs):
    rng = random.Random(9)

    def noise(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    shared = [noise(n) for n in (70, 99, 130, 400)]
    rows = [(i, noise(rng.randrange(90)) + rng.choice(shared)[rng.randrange(20):] + noise(rng.randrange(90))) for i in range(60)]
    rows += [(100, "q" * 100), (101, "r" * 101), (102, "ab" * 90), (103, None), (104, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in repeated_passages(docs, length=100).collect()}
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, spans in zip(rows, texts, plain_spans(texts, 100)):
        left = bytes(c for i, c in enumerate(text) if not any(a <= i < b for a, b in spans))
        assert [tuple(s) for s in got[doc_id].spans] == spans
        assert (got[doc_id].n_bytes, got[doc_id].kept_sha256) == (len(text), hashlib.sha256(left).hexdigest())
    assert repeated_passages(odd_docs).count() == odd_docs.count()


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, repeated_passages])
def test_no_documents(odd_docs, operator):
    assert operator(odd_docs.where("false")).count() == 0
