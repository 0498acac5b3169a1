"""Aggregates with a state of any Python kind, merged across tasks.

Where a combination of built-in aggregates cannot hold what an aggregate has
to remember, its state can be any Python object. Each task folds its own rows
into one state per key; only these states are shuffled. A key's states are
merged in two steps, by several tasks and then by one, so no task ever holds
the rows of a key, however many there are.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Keys that a task keeps states for before it passes them on.
STATES = 100_000
#: Tasks that merge the states of one key in the first step.
WAYS = 64


@dataclass(frozen=True)
class StatefulAggregate:
    """``start`` makes an empty state, ``update`` takes in one value (or null),
    ``merge`` joins two states, and ``finish`` turns a state into the result.
    ``update`` and ``merge`` return the state to go on with, which may be the
    first one changed; the order of values must not matter."""

    start: Callable[[], Any]
    update: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]


def aggregate_with_state(df: DataFrame, keys: Sequence[str], value: str, aggregate: StatefulAggregate,
                         result_type: str, name: str = "result", states: int = STATES) -> DataFrame:
    """``aggregate`` of ``value`` for each combination of ``keys`` (of simple
    types; null is a key like any other), in a column ``name`` of ``result_type``.
    States must be picklable."""
    keys, ways = list(keys), WAYS
    start, update, merge, finish = aggregate.start, aggregate.update, aggregate.merge, aggregate.finish
    rows = df.select(*keys, value)

    # Defined here, so that Spark ships them whole and workers need not have this package.
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        way = TaskContext.get().partitionId() % ways
        found: dict[tuple, Any] = {}

        def packed(schema: pa.Schema) -> pa.RecordBatch:
            columns = [pa.array([key[i] for key in found], schema.field(i).type) for i in range(len(keys))]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([way] * len(found), pa.int32()), pa.array(map(pickle.dumps, found.values()), pa.binary())],
                [*keys, "_way", "_state"])

        schema = None
        for batch in batches:
            schema = batch.schema
            *key_columns, values = (column.to_pylist() for column in batch.columns)
            for *key, item in zip(*key_columns, values):
                key = tuple(key)
                found[key] = update(found[key] if key in found else start(), item)
            if len(found) >= states:
                yield packed(schema)
                found.clear()
        if found:
            yield packed(schema)

    def merged(table: pa.Table) -> Any:
        return reduce(merge, (pickle.loads(state.as_py()) for state in table["_state"]))

    def combine(table: pa.Table) -> pa.Table:
        return pa.table([*(table[key][:1] for key in keys), pa.array([pickle.dumps(merged(table))], pa.binary())], [*keys, "_state"])

    # Arrow needs the result's exact type, which an empty column of the schema gives.
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    kind = to_arrow_type(StructType.fromDDL(f"r {result_type}")["r"].dataType)

    def complete(table: pa.Table) -> pa.Table:
        return pa.table([*(table[key][:1] for key in keys), pa.array([finish(merged(table))], kind)], [*keys, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    partial = rows.mapInArrow(fold, f"{fields}, _way int, _state binary")
    fewer = partial.groupBy(*keys, "_way").applyInArrow(combine, f"{fields}, _state binary")
    return fewer.groupBy(*keys).applyInArrow(complete, f"{fields}, `{name}` {result_type}")
