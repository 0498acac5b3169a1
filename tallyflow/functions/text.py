"""String functions with Java's string semantics, which the text jobs follow.

The word jobs tokenise like Java's ``String.split(" ")``: split on the space
character only, keep leading and inner empty tokens, drop trailing ones. An
empty line gives one empty token and a line of spaces gives none. Spark's
``split`` keeps trailing empty strings, so trailing spaces are removed first
and the two special cases are handled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line split on U+0020, as an array of strings."""
    s = _col(line)
    right_trimmed = F.rtrim(s, F.lit(" "))
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(right_trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(right_trimmed, " ", -1))
    )


def is_blank(line: Column | str) -> Column:
    """True when only characters U+0000..U+0020 remain, as Java's trim sees it."""
    return ~_col(line).rlike(r"[^\x00-\x20]")


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units (an emoji counts 2); null stays null."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def utf16_sort_key(s: Column | str) -> Column:
    """Binary key whose byte order is the UTF-16 code unit order of ``s``."""
    return F.encode(_col(s), "UTF-16BE")


def jvm_string_hash(s: Column | str) -> Column:
    """The 32-bit JVM string hash: h = 31*h + unit over UTF-16 code units.

    It is the JVM's own ``hashCode`` of the string, so it is exact for every
    input, including surrogate pairs and overflow. Null stays null.
    """
    c = _col(s)
    hashed = F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), c)
    return F.when(c.isNotNull(), hashed.cast("int"))


def hash_bucket(s: Column | str, buckets: int) -> Column:
    """Bucket ``abs(h % n)`` of the JVM string hash, with truncated remainder.

    This is not ``pmod``: for a negative hash the remainder keeps the sign of
    the hash before the absolute value is taken.
    """
    return F.abs(jvm_string_hash(s) % F.lit(buckets)).cast("int")
