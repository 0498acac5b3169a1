"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

import pytest

from tallyflow.llm import spelling
from tallyflow.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word])


@pytest.mark.parametrize("cell", [20_000, 30])
def test_variants_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "BOX", 8)
    rng = random.Random(2)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randrange(3, 8))) for _ in range(3000)]
    words += ["q" * 150] * 9 + ["q" * 149] * 2 + ["q" * 148 + "r"] * 4 + ["Ωmega", "omega", "𝔘mega"] * 2 + ["abcde", None, ""]
    frame = spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, cell int")
    got = spelling_variants(frame, min_length=4, min_count=2, cell=cell).collect()
    expected = set(plain_variants(words, 4, 2, 2.0))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_forms_are_followed_to_the_end(spark):
    # Each word is one letter away from the next, which is twice as frequent.
    chain = ["aaaaaaaa"[:i] + "bbbbbbbb"[i:] for i in range(9)]
    words = [word for i, word in enumerate(chain) for _ in range(3 << i)]
    got = {r.word: r.root for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == dict.fromkeys(chain, "aaaaaaaa")


def test_runs_of_letters(spark, odd_docs):
    docs = spark.createDataFrame([(1, "École d'été, ABC-Ünï x9y Ω", "w"), (2, None, "w"), (3, "", "w")], "doc_id int, text string, word string")
    assert [r.word for r in letter_runs(docs).collect()] == ["École", "d", "été", "abc", "Ünï", "x", "y"]
    assert {r.root for r in spelling_variants(letter_runs(odd_docs)).collect()} == {"house"}
    assert spelling_variants(letter_runs(docs.where("false"))).count() == 0


def test_ratio_must_lead_upwards(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("a",)], "word string"), ratio=1.0)
