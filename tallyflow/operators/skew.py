"""Salted joins for keys that hold a large share of one side.

A key with more rows than one task should handle (``rows_per_task``) is
"hot". Its rows on the large side are spread over several salt values, and
the other side's rows for that key are copied once per salt, so the key's
matches are produced by several tasks. Results are exactly those of the
plain join: salting only moves rows.

Hot keys are found by one aggregation over the join key, which combines
inside each task before the shuffle. They stay a table, with at most as many
rows as the large side has divided by ``rows_per_task``, and the plan is the
same however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.filters import null_safe_equal
from tallyflow.session import ensure_checkpoint_dir

DEFAULT_ROWS_PER_TASK = 1_000_000


def heavy_keys(df: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The keys of ``df`` with more than ``rows_per_task`` rows, null among
    them, and the number of tasks each needs: (_hot, _salts)."""
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    heavy = counts.where(F.col("_n") > rows_per_task)
    return heavy.select("_hot", F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_salts")).checkpoint()


def _with_salts(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``df`` with ``_salts``, the number of salts of each row's key: 1 unless
    the key is hot."""
    joined = df.join(F.broadcast(hot), null_safe_equal(F.col(key), F.col("_hot")), "left")
    return joined.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop("_hot")


def salted_join(
    large: DataFrame,
    other: DataFrame,
    key: str,
    hot: DataFrame,
    how: str = "inner",
    null_safe: bool = False,
    seed: int = 17,
    spread_by: Column | None = None,
) -> DataFrame:
    """Join on ``key`` with the ``hot`` keys of ``large`` salted; ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``null_safe`` a
    null key matches null keys.

    The salt of a large-side row follows from ``spread_by``, a whole number
    such as the hash of a row's id. Without it the salt is drawn from a
    generator seeded per task: a recomputed task then assigns the same salts
    only if it reads its rows in the same order, as from files."""
    spread = _with_salts(large, key, hot)
    salt = F.floor(F.rand(seed) * F.col("_salts")) if spread_by is None else F.pmod(spread_by, F.col("_salts"))
    spread = spread.withColumn("_salt", salt.cast("int")).drop("_salts")
    copied = _with_salts(other, key, hot).withColumnRenamed(key, "_key")
    copied = copied.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    same_key = null_safe_equal(F.col(key), F.col("_key")) if null_safe else F.col(key) == F.col("_key")
    return spread.join(copied, same_key & (F.col("_salt") == F.col("_copy")), how).drop("_salt", "_key", "_copy")
