"""Computing derived columns once per row.

When a filter is moved toward the scan, Catalyst substitutes each column's
defining expression into the filter, so a filter on a derived column (a
parsed date, a field of a split line) evaluates the whole expression again,
and once more for every place that refers to it. Computing the columns
inside a one-row generator turns them into plain values: filters above it
read the values instead of re-evaluating their definitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(
    df: DataFrame, columns: Mapping[str, Column], keep: tuple[str, ...] | None = None
) -> DataFrame:
    """``keep`` (default: all columns of ``df``) plus ``columns``, each
    evaluated exactly once per row."""
    packed = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    kept = list(df.columns if keep is None else keep)
    return df.select(*kept, F.inline(packed))
