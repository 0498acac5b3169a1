"""Quality rules, the quality classifier and source mixing."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm.mixing import mix_sources, source_targets
from tallyflow.llm.quality_model import fit_quality, isotonic, quality_scores
from tallyflow.llm.quality_rules import common_words, quality_rules


def repeated_words(words):
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    return len({i + k for p in places.values() if len(p) > 1 for i in p for k in range(8)})


def test_rule_counts(spark, odd_docs):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("ab") for _ in range(n)) for n in (7, 8, 30, 200)] + ["a\n\na\nb # $x\n a\na"]
    docs = odd_docs.select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame([(50 + i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string"))
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    for row in docs.collect():
        words = re.findall("[^ \t-\r]+", row.text or "")
        lines = [line for line in (row.text or "").split("\n") if re.search("[^ \t-\r]", line)]
        found = got[row.doc_id]
        assert (found.n_words, found.word_chars, found.n_dup_lines, found.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated_words(words))
        assert found.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))


def test_noise_is_far_from_its_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality_rules(docs).where("not base_failed and n_words >= 60").join(labels, "doc_id")
    share = dict(found.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert share[1] > 0.99 and share[0] < 0.2


def test_every_language_has_its_own_reference(spark):
    rng, rows = random.Random(4), []
    for i in range(230):
        words = [chr(97 + i % 26) + chr(97 + i // 26) + letter for letter in "abcdefghij"] * 10
        for _ in range(2):
            rng.shuffle(words)
            rows.append((len(rows), " ".join(words), f"language {i}"))
    found = quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert len(found) == len(rows) and all(r.kept and r.word_distance < 1e-6 for r in found)


def test_common_words_may_be_long(spark):
    docs = spark.createDataFrame([("dengan untuk dengan di untuk dengan 1 1 1 1", "id")], "text string, lang string")
    assert [tuple(r) for r in common_words(docs, "text", "lang", 2).collect()] == [("id", ["dengan", "untuk"])]


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality_scores(docs, labels).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_scores_without_usable_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id bigint, quality int")
    got = quality_scores(odd_docs, labels).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in quality_scores(odd_docs, labels.where("false")).collect()} == {0.5}


def test_isotonic_pools_falling_neighbours():
    assert isotonic([0.0, 1.0, 0.0, 1.0], [1, 1, 1, 1]).tolist() == [0.0, 0.5, 0.5, 1.0]


def plain_targets(sizes, weights, share, most):
    targets, free = [most * size for size in sizes], set(range(len(sizes)))
    while free:
        rest = share * sum(sizes) - sum(most * size for i, size in enumerate(sizes) if i not in free)
        each = rest / sum(weights[i % len(weights)] for i in free)
        full = {i for i in free if each * weights[i % len(weights)] >= most * sizes[i]}
        if not full:
            return [each * weights[i % len(weights)] if i in free else target for i, target in enumerate(targets)]
        free -= full
    return targets


def test_targets_of_sources(spark, monkeypatch):
    monkeypatch.setattr("tallyflow.llm.mixing.SOURCES_PER_TASK", 100)
    rng = random.Random(8)
    many = [int(2 ** rng.uniform(0, 30)) for _ in range(700)] + [0, 0]
    for sizes in ([10, 100, 100], [0, 0], [], [7], many):
        names = [f"{i:04}" for i in range(len(sizes))]
        if len(sizes) > 2:
            names[-1], names[-2] = None, "\U0001f600"
        rows = list(zip(names, sizes))
        rng.shuffle(rows)
        sources = spark.createDataFrame(rows, "name string, source_size bigint")
        found = sorted(source_targets(sources, [5, 2, 1], 1.5, 2).collect(), key=lambda r: r.place)
        assert [(r.place, r.name) for r in found] == list(enumerate(names))
        assert [r.target for r in found] == pytest.approx(plain_targets(sizes, [5, 2, 1], 1.5, 2))


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(1, 90), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs, group_rows=100)
    by_source = mixed.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.max("target"), F.sum("taken"))
    for _, target, taken in by_source.collect():
        assert taken == pytest.approx(target, rel=0.01)
    first = sorted(map(tuple, mixed.collect()))
    assert first == sorted(map(tuple, mix_sources(docs.repartition(5), group_rows=100).collect()))
    assert all(row[5] <= 2 * row[1] for row in first)


@pytest.mark.parametrize("operator", [quality_rules, mix_sources])
def test_odd_and_missing_documents(odd_docs, operator):
    assert operator(odd_docs).count() == odd_docs.count()
    assert operator(odd_docs.where("false")).count() == 0


def test_weights_equal_a_direct_solution(spark):
    rng = np.random.default_rng(5)
    statistics = rng.normal(size=(300, 14))
    labels = (statistics[:, 0] + 0.3 * rng.normal(size=300) > 0).astype(int)
    rows = [(x.tolist(), int(y)) for x, y in zip(statistics, labels)]
    for partitions in (1, 9):
        model = fit_quality(spark.createDataFrame(rows, "statistics array<double>, label int").repartition(partitions), features=20)
        z = model.features(statistics)
        penalty = np.diag([1e-3 * len(z)] * 20 + [1e-9])
        assert np.allclose(model.weights, np.linalg.solve(z.T @ z + penalty, z.T @ labels), atol=1e-8)
