"""Rule-based text quality: repetition counts and distance from the language.

Well-formed text of one language has a steady mix of character classes and
uses the language's most common words at a steady rate. A document's mix is
compared with the mix of its language by Jensen-Shannon distance; symbol
noise, shouting, tables and text in another language lie far from it.
Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.text import stored, words_of

#: Words of a window whose second appearance in a text counts as repetition.
WINDOW = 8


def repeated_window_words(df: DataFrame, words: str, window: int = WINDOW) -> DataFrame:
    """``df`` with ``n_repeat_words`` in place of the array column ``words``:
    how many of them lie in windows of ``window`` words (a power of two) that
    occur at least twice in the array, the first occurrence included. Windows
    are compared by 64-bit hash, built by hashing pairs of half-sized ones."""
    others = [c for c in df.columns if c != words]
    df = df.select(*others, F.transform(words, lambda w: F.xxhash64(w)).alias("windows"))
    half = 1
    while half < window:
        left = F.greatest(F.size("windows") - half, F.lit(0))
        pairs = F.zip_with("windows", F.slice("windows", half + 1, left), lambda a, b: F.xxhash64(a, b))
        df = df.select(*others, F.slice(pairs, 1, left).alias("windows"))
        half *= 2

    def twins(s: Column) -> Column:
        """Positions of the hashes that have an equal neighbour in sorted order."""
        same = F.transform(s, lambda x, i: F.when(
            x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"]), x["i"]))
        return F.sort_array(F.array_compact(same))

    def covered(p: Column) -> Column:
        """Words under windows that start at the sorted positions ``p``."""
        steps = F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.transform(F.transform(F.array(by_hash), twins), covered)[0]
    any_twin = F.size(F.array_distinct("windows")) < F.size("windows")
    return df.select(*others, F.when(any_twin, repeated).otherwise(0).cast("bigint").alias("n_repeat_words"))


def common_words(docs: DataFrame, text: str, lang: str, k: int) -> DataFrame:
    """The ``k`` most frequent words with a letter in each language, counted over
    every word: a row (ref, common) for each language."""
    words = docs.select(lang, F.explode(words_of(F.col(text))).alias("word"))
    counts = words.where(F.col("word").rlike("\\p{L}")).groupBy(lang, "word").count()
    place = F.row_number().over(Window.partitionBy(lang).orderBy(F.desc("count"), "word"))
    first = counts.withColumn("place", place).where(F.col("place") <= k)
    return first.groupBy(F.col(lang).alias("ref")).agg(
        F.sort_array(F.collect_list(F.struct("place", "word"))).getField("word").alias("common"))


def _shares(counts: Column) -> Column:
    """An array of counts as shares of their sum (zeros when it is zero)."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return F.transform(F.array(F.greatest(total, F.lit(1))), lambda t: F.transform(counts, lambda c: c / t))[0]


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Square root of the Jensen-Shannon divergence (base 2) of two arrays of
    shares: 0 for equal mixes, 1 for mixes with nothing in common."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def quality_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    common: int = 24,
    min_words: int = 20,
    min_compared_words: int = 60,
    max_repeat_percent: int = 30,
    max_class_distance: float = 0.25,
    max_both: tuple[float, float] = (0.14, 0.28),
) -> DataFrame:
    """Repetition counts and a keep/reject verdict for every row of ``docs``.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance and kept. A
    document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent of its words in repeated windows.
    Of the others, those with at least ``min_compared_words`` words are
    rejected when their mix of character classes is further than
    ``max_class_distance`` from that of their language (its mean over documents
    of that length), or when this and their mix of common words are both
    further than ``max_both``; shorter ones say too little and are kept. Every
    language has a reference of its own, and documents without one share
    another. Null text counts as empty, repeated rows each get a row, and
    further columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                       F.col(lang_column).alias("lang"))
    # Stored, so that Spark knows its size and broadcasts it unless there are very many languages.
    vocabulary = stored(common_words(rows, "text", "lang", common), "common-words")
    rows = rows.join(vocabulary, F.col("lang").eqNullSafe(F.col("ref")), "left")

    # The ASCII characters that are neither lower-case letters nor spaces are few; each class is counted in them.
    rare = F.regexp_replace("text", "[^!-`{-~]+", "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    split = rows.select("id", "lang", "common", rare.alias("rare"), lines.alias("lines"), words_of(F.col("text")).alias("words"))

    def rare_count(pattern: str) -> Column:
        return F.length(F.regexp_replace("rare", f"[^{pattern}]+", "")).cast("bigint")

    split = split.select(
        "id", "lang", "common", "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        rare_count("#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.length("rare").cast("bigint").alias("n_rare"),
        rare_count("A-Z").alias("upper"),
        rare_count("0-9").alias("digit"),
        rare_count(".,;:!?'\"()-").alias("mark"),
        F.array_join(F.filter("words", lambda w: F.array_contains("common", w)), " ").alias("found"),
    )
    counted = repeated_window_words(split, "words")
    found = F.concat(F.lit(" "), F.replace("found", F.lit(" "), F.lit("  ")), F.lit(" "))
    hits = F.transform(F.array(found), lambda text: F.transform("common", lambda word: F.floor(
        (F.length(text) - F.length(F.replace(text, F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")))) / (F.length(word) + 2))))[0]
    classes = F.array("upper", "digit", "mark", F.col("n_rare") - F.col("upper") - F.col("digit") - F.col("mark"),
                      F.col("word_chars") - F.col("n_rare"))
    counted = stored(counted.select(
        "id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", classes.alias("classes"),
        F.coalesce(hits, F.array().cast("array<bigint>")).alias("hits")), "document-counts")

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    others = F.col("n_words") - F.aggregate("hits", F.lit(0).cast("bigint"), lambda a, b: a + b)
    padded = F.slice(F.concat("hits", F.array_repeat(F.lit(0).cast("bigint"), common)), 1, common)
    mixes = counted.select("*", failed.alias("base_failed"), _shares(F.col("classes")).alias("class_mix"),
                           _shares(F.concat(F.array(others), padded)).alias("word_mix"))
    long_enough = F.col("n_words") >= min_compared_words

    def mean_mix(column: str, size: int) -> Column:
        return F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(size)])

    language = stored(mixes.where(long_enough & ~F.col("base_failed")).groupBy(F.col("lang").alias("ref")).agg(
        mean_mix("class_mix", 5).alias("class_ref"), mean_mix("word_mix", common + 1).alias("word_ref")), "language-mixes")
    compared = mixes.join(language, F.col("lang").eqNullSafe(F.col("ref")), "left").select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(long_enough, jensen_shannon_distance(F.col("class_mix"), F.col("class_ref"))).alias("class_distance"),
        F.when(long_enough, jensen_shannon_distance(F.col("word_mix"), F.col("word_ref"))).alias("word_distance"))
    classes, words = (F.coalesce(c, F.lit(0.0)) for c in ("class_distance", "word_distance"))
    near = (classes <= max_class_distance) & ((classes <= max_both[0]) | (words <= max_both[1]))
    return compared.select(F.col("id").alias(id_column), *compared.columns[1:], (~F.col("base_failed") & near).alias("kept"))
