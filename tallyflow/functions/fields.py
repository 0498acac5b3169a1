"""Field, path and date expressions for delimited log lines and file names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tab_fields(value: Column | str, sep: str = "\t") -> Column:
    """Fields of a line split on ``sep`` with trailing empty fields dropped.

    Inner and leading empty fields stay empty strings; carriage returns and
    blanks stay inside the fields.
    """
    v = _col(value)
    return F.split(F.rtrim(v, F.lit(sep)), _regex_literal(sep), -1)


def field_count(value: Column | str, sep: str = "\t") -> Column:
    """Number of fields once trailing empty fields are dropped (an empty line
    counts as one field). Counts separators, so no array is built."""
    trimmed = F.rtrim(_col(value), F.lit(sep))
    return F.length(trimmed) - F.length(F.replace(trimmed, F.lit(sep), F.lit(""))) + 1


def nth_field(value: Column | str, index: int, sep: str = "\t") -> Column:
    """The 0-based ``index``-th field split on the literal ``sep``, or the
    empty string past the last field."""
    return F.split_part(_col(value), F.lit(sep), F.lit(index + 1))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def field(fields: Column | str, index: int) -> Column:
    """The 0-based ``index``-th field, or null when the line is shorter."""
    return F.get(_col(fields), index)


def strict_iso_date(text: Column | str) -> Column:
    """A date only when the text is exactly a real calendar date yyyy-MM-dd."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t.try_cast("date"))


def decimal_long(text: Column | str) -> Column:
    """A decimal integer text (optional sign, digits only) as bigint, else null."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def day_first_date(text: Column | str) -> Column:
    """Parse day-first ``d-M-yyyy`` or ``d-M-yy`` (two-digit years are 19yy).

    Day and month may lack zero padding. A text that is not such a date, or
    names a day that does not exist (30-2-1999), gives null instead of failing.
    """
    t = _col(text)
    pattern = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2}|[0-9]{4})\z"
    day = F.regexp_extract(t, pattern, 1)
    month = F.regexp_extract(t, pattern, 2)
    year = F.regexp_extract(t, pattern, 3)
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("19"), year)).otherwise(year)
    iso = F.concat_ws("-", full_year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(t.rlike(pattern), iso.try_cast("date"))


def file_name(path: Column | str) -> Column:
    """The last segment of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def folder_segment(path: Column | str, index: int) -> Column:
    """The ``index``-th (1-based) segment of a slash-separated path."""
    return F.split_part(_col(path), F.lit("/"), F.lit(index))


def day_hour_from_name(name: Column | str) -> tuple[Column, Column, Column]:
    """(date text, hour text, accepted) from an hourly log file name.

    A name is accepted when its first 8 characters are a real calendar date
    yyyyMMdd and characters 9-10 an hour 00-23.
    """
    n = _col(name)
    day = F.substring(n, 1, 8)
    hour = F.substring(n, 9, 2)
    real_hour = hour.rlike(r"^([01][0-9]|2[0-3])\z")
    return day, hour, compact_date(day).isNotNull() & real_hour


def compact_date(text: Column | str) -> Column:
    """A date only when the text is exactly a real calendar date yyyyMMdd."""
    t = _col(text)
    iso = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return F.when(t.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def previous_day(as_of: dt.date | str) -> str:
    """The day before ``as_of`` written yyyyMMdd."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return (as_of - dt.timedelta(days=1)).strftime("%Y%m%d")


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """Fields joined into one text key with ``sep`` (nulls are skipped).

    Only safe when no field can contain ``sep``; jobs group by the columns
    themselves (or a struct of them) instead."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def key_part(key: Column | str, index: int, sep: str = "_") -> Column:
    """The 0-based ``index``-th part of a key built by :func:`composite_key`."""
    return F.split_part(_col(key), F.lit(sep), F.lit(index + 1))
