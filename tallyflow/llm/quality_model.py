"""A quality classifier on document statistics, trained on the cluster.

Random Fourier features turn a Gaussian kernel over the statistics into a
linear model. Each task sums its share of the normal equations; the driver
adds up a bounded number of these sums and solves for the ridge scores. A
rising step function (isotonic regression) turns scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.text import forget_worker_values, stored, utf8_buffer

#: Byte classes whose shares describe a text.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!",
           b"#*$%&|<>", b"\n", b" \t\r\v\f", bytes(range(128, 256)))
#: Calibration steps between the lowest and the highest raw score.
STEPS = 2000
#: Parts of the examples; each is calibrated on by a fit to the others.
FOLDS = 4


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: byte class shares, length, words, mean
    word length, words per line and the spread of the byte histogram."""
    data, ends = utf8_buffer(texts)
    table = np.zeros((256, len(CLASSES)))
    for i, members in enumerate(CLASSES):
        table[list(members), i] = 1
    counts = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(ends[:-1], ends[1:])]).reshape(-1, 256)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = ~space
    begins[1:] &= space[:-1]
    begins[ends[:-1][ends[:-1] < len(data)]] = ~space[ends[:-1][ends[:-1] < len(data)]]
    words = np.diff(np.concatenate([[0], np.cumsum(begins)])[ends])
    size = np.diff(ends)
    shares = counts / np.maximum(size, 1)[:, None]
    entropy = -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=1)
    lines = counts[:, 10] + 1
    return np.column_stack([shares @ table, np.log1p(size), np.log1p(words), size / (words + 1),
                            np.log1p(words / lines), entropy])


@dataclass
class QualityModel:
    """Everything needed to score a text; ``weights`` is None where the labels
    held fewer than two classes, and every text then gets the score ``base``."""

    base: float
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    directions: np.ndarray | None = None
    shifts: np.ndarray | None = None
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(x @ self.directions + self.shifts) * math.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(len(x))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -1, 2)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(statistics), self.base)
        return np.interp(self.raw_scores(statistics), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``values``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            total = pools[-1][1] + w
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / total, total, pools[-1][2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=float).reshape(-1, width)


def statistics_column(text: Column) -> Column:
    """The statistics of a text column; null counts as empty."""

    @F.arrow_udf("array<double>")
    def compute(texts: pa.Array) -> pa.Array:
        forget_worker_values()
        parts = [text_statistics(texts.slice(i, 1000)) for i in range(0, len(texts), 1000)]
        return pa.array([row for part in parts for row in part], pa.list_(pa.float64()))

    return compute(text.cast("string"))


def normal_equations(examples: DataFrame, model: QualityModel) -> np.ndarray:
    """For each fold of ``examples`` (statistics, label, fold), the products of
    all features with each other and with the label. Every task sums up its own
    rows; the sums are added row by row of the matrix, so however many tasks
    there are, one matrix for each fold reaches the driver."""
    size = len(model.shifts) + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            z = model.features(_matrix(batch.column(0), len(model.mean)))
            products = np.column_stack([z, np.asarray(batch.column(1), dtype=float)])
            folds = np.asarray(batch.column(2))
            for fold in range(FOLDS):
                totals[fold] += z[folds == fold].T @ products[folds == fold]
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(FOLDS * size), pa.int32()), pa.array([part] * FOLDS * size, pa.int32()),
             pa.array([row.tobytes() for row in totals.reshape(-1, size + 1)], pa.binary())], ["row", "part", "total"])

    def add(rows: pa.Table) -> pa.Table:
        # In a fixed order, so that repeated runs round alike.
        parts = rows.sort_by("part")["total"].to_pylist()
        return pa.table([rows["row"][:1], pa.array([sum(map(np.frombuffer, parts)).tobytes()], pa.binary())], ["row", "total"])

    parts = examples.select("statistics", "label", "fold").mapInArrow(multiply, "row int, part int, total binary")
    found = parts.groupBy("row").applyInArrow(add, "row int, total binary").collect()
    return np.array([np.frombuffer(r["total"]) for r in sorted(found)]).reshape(FOLDS, size, size + 1)


def ridge_weights(total: np.ndarray, ridge: float) -> np.ndarray:
    """The ridge solution of normal equations whose last feature is constant."""
    penalty = ridge * total[-1, -2] * np.eye(len(total))
    penalty[-1, -1] = 1e-9
    return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])


def fit_quality(examples: DataFrame, features: int = 200, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit a model to ``examples`` (statistics, label 0 or 1), all of them.

    Calibration needs scores of examples that the fit has not seen. The
    examples are therefore dealt into folds (by hash of their statistics), and
    each is scored by a fit to the other folds."""
    examples = examples.where(F.col("label").isin(0, 1) & F.col("statistics").isNotNull())
    n, positive = examples.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not n or positive in (0.0, 1.0):
        return QualityModel(0.5 if positive is None else float(positive))
    width = len(CLASSES) + 5
    moments = examples.agg(*[f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(float(positive), np.array(moments[:width]), np.maximum(np.array(moments[width:]), 1e-6),
                         rng.normal(size=(width, features)) / math.sqrt(width), rng.uniform(0, 2 * math.pi, features))
    examples = examples.withColumn("fold", F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).cast("int"))
    totals = normal_equations(examples, model)
    model.weights = ridge_weights(totals.sum(axis=0), ridge)
    others = np.array([ridge_weights(totals.sum(axis=0) - total, ridge) for total in totals])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = others[np.asarray(batch.column(2))]
            raw = np.clip((model.features(_matrix(batch.column(0), width)) * own).sum(axis=1), -1, 2)
            step = np.round((raw + 1) / 3 * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], ["step", "label"])

    kind = examples.schema["label"].dataType.simpleString()
    found = examples.select("statistics", "label", "fold").mapInArrow(steps, f"step bigint, label {kind}").groupBy("step").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).orderBy("step").collect()
    model.raw = np.array([r["step"] for r in found]) * 3 / STEPS - 1
    model.calibrated = isotonic(np.array([r["share"] for r in found]), np.array([r["n"] for r in found], float))
    return model


def score_column(statistics: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text with these statistics is labelled 1."""
    width = len(CLASSES) + 5

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(_matrix(column, width)), pa.float64())

    return score(statistics)


def train_quality(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  label_column: str = "quality") -> QualityModel:
    """A model for documents (id, statistics) from those of ``labels`` outside
    the held-out third: ids whose CRC-32 as text leaves remainder 1 by three."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    joined = statistics.join(known.where(~held_out(F.col("id"))), "id")
    return fit_quality(stored(joined.select("statistics", "label"), "labelled-statistics"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality") -> DataFrame:
    """Score every row of ``docs`` for quality as ``labels`` mark it.

    Returns the id, held_out, score and predicted (1 from a score of 0.5).
    Only the text's statistics enter a score. Null text counts as empty;
    labels that are null or neither 0 nor 1 are not learnt from, and without
    two classes every score is their mean (0.5 without labels). Repeated rows
    each get a row, and further columns of either table are not read.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), statistics_column(F.col(text_column)).alias("statistics")),
                  "text-statistics")
    model = train_quality(rows, labels, id_column, label_column)
    scored = rows.select("id", held_out(F.col("id")).alias("held_out"), score_column(F.col("statistics"), model).alias("score"))
    return scored.select(F.col("id").alias(id_column), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
