"""Tokenising, trimming, lengths and hashes on hand-built lines."""

import math

import pytest
from tallyflow.functions.text import hash_bucket, is_blank, jvm_string_hash, space_tokens, utf16_length


def java_split_space(line: str) -> list[str]:
    """Java's String.split(" ") written out in Python, as the brute-force check."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


LINES = [
    "Hello hello Hello,",
    "a  b  ",
    " a",
    "",
    "   ",
    "\t",
    "a\tb c\r",
    "trailing \r",
    "é😀 x",
    "C:\\Program Files\\java\\lib\\tools.jar",
]


def test_space_tokens_match_java_split(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "value string")
    got = [r.t for r in df.select(space_tokens("value").alias("t")).collect()]
    assert got == [java_split_space(s) for s in LINES]


def test_blank_lines_follow_java_trim(spark):
    df = spark.createDataFrame([(s,) for s in ["", "   ", "\t", "\r\n", " a", "\x00\x1f", "é"]], "v string")
    got = [r.b for r in df.select(is_blank("v").alias("b")).collect()]
    assert got == [True, True, True, True, False, True, False]


def test_utf16_length_counts_code_units(spark):
    df = spark.createDataFrame([("é😀",), ("",), (None,), ("abc",)], "s string")
    got = [r.n for r in df.select(utf16_length("s").alias("n")).collect()]
    assert got == [3, 0, None, 3]


@pytest.mark.parametrize("word", ["Hello", "polygenelubricants", "", "orbix", "é😀", "Zx" * 40])
def test_jvm_hash_and_bucket(spark, word):
    row = spark.createDataFrame([(word,)], "s string").select(
        jvm_string_hash("s").alias("h"), hash_bucket("s", 3).alias("b")
    ).first()
    assert row.h == java_hash(word)
    assert row.b == abs(int(math.fmod(java_hash(word), 3)))


def test_bucket_examples_from_the_job_description(spark):
    df = spark.createDataFrame([("orbix",), ("polygenelubricants",), ("",), ("Hello",)], "s string")
    got = {r.s: (r.h, r.b) for r in df.select("s", jvm_string_hash("s").alias("h"), hash_bucket("s", 3).alias("b")).collect()}
    assert got["orbix"] == (106004558, 2)
    assert got["polygenelubricants"] == (-2147483648, 2)
    assert got[""] == (0, 0)
    assert got["Hello"] == (69609650, 2)


def test_vocabulary_follows_utf16_order(spark, tmp_path):
    from tallyflow.plans.words import sorted_vocabulary

    # Tokens made up for the test: a fullwidth letter (U+FF46) sorts after an
    # emoji (surrogates from U+D83D) in UTF-16 order, though its code point is lower.
    rows = [("f", 1, "ｆ \U0001f600 a B")]
    spark.createDataFrame(rows, "file_name string, line_no bigint, value string").write.parquet(
        str(tmp_path / "text_lines.parquet"))
    got = [(r.position, r.word) for r in sorted_vocabulary(spark, str(tmp_path)).collect()]
    assert got == [(1, "B"), (2, "a"), (3, "\U0001f600"), (4, "ｆ")]
