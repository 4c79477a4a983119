"""Caller-supplied Python functions applied to DataFrame columns.

Built-in expressions are always preferred; these helpers exist for logic
that has none.  Functions are plain scalar Python callables, as one would
pass to ``map`` or ``filter``.  Values cross into Python in Arrow batches
(Arrow-optimized UDFs, ``mapInArrow``, ``applyInArrow``), never row by row
through pickled rows, and keep their exact types: a 64-bit integer column with
nulls arrives as Python ``int`` and ``None``, not as floats.

Reducers must be associative and commutative.  They are first folded per
partition and key (a map-side combine); only those partial results are
shuffled and folded again per key, so a key holding a third of all rows still
sends at most one value per partition to its final task.
"""

from __future__ import annotations

import functools
import warnings
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kindling.session import ship_package

# Arrow types of the simple Spark types that keys, values and items may take.
ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}

# Keys that a task folds in memory before it passes them on.
HELD_KEYS = 100_000


def map_values(
    df: DataFrame, col: str, fn: Callable[[Any], Any], return_type: str, out: str | None = None
) -> DataFrame:
    """Replace (or add as ``out``) ``col`` by ``fn`` applied to every value."""
    ship_package(df.sparkSession)
    apply = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out or col, apply(F.col(col)))


def filter_values(df: DataFrame, col: str, predicate: Callable[[Any], bool]) -> DataFrame:
    """Keep the rows whose ``col`` satisfies ``predicate``."""
    ship_package(df.sparkSession)
    test = F.udf(lambda v: bool(predicate(v)), "boolean", useArrow=True)
    return df.where(test(F.col(col)))


def flat_map(df: DataFrame, col: str, fn: Callable[[Any], Any], out_type: str, out: str = "value") -> DataFrame:
    """One output row per item that ``fn`` returns for each value of ``col``."""
    ship_package(df.sparkSession)
    schema = f"{out} {out_type}"
    arrow_schema = pa.schema([(out, ARROW_TYPES[out_type])])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [item for v in batch.column(col).to_pylist() for item in fn(v)]
            yield pa.RecordBatch.from_pydict({out: items}, schema=arrow_schema)

    return df.select(col).mapInArrow(expand, schema)


def reduce_by_key(
    df: DataFrame,
    col: str,
    keep: Callable[[Any], bool],
    pair: Callable[[Any], tuple[Any, Any]],
    combine: Callable[[Any, Any], Any],
    key_type: str,
    value_type: str,
) -> DataFrame:
    """Filter ``col`` with ``keep``, map values to ``(key, value)`` pairs and fold values per key.

    Output ``key, value, count``: the folded value and the number of kept rows
    per key.
    """
    ship_package(df.sparkSession)
    schema = f"key {key_type}, value {value_type}, count long"
    arrow_schema = pa.schema(
        [("key", ARROW_TYPES[key_type]), ("value", ARROW_TYPES[value_type]), ("count", pa.int64())]
    )

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[Any, list[Any]] = {}
        for batch in batches:
            if len(acc) > HELD_KEYS:
                yield folded(acc)
                acc = {}
            for v in batch.column(col).to_pylist():
                if not keep(v):
                    continue
                k, x = pair(v)
                if k in acc:
                    acc[k][0] = combine(acc[k][0], x)
                    acc[k][1] += 1
                else:
                    acc[k] = [x, 1]
        if acc:
            yield folded(acc)

    def folded(acc: dict[Any, list[Any]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"key": list(acc), "value": [a[0] for a in acc.values()], "count": [a[1] for a in acc.values()]},
            schema=arrow_schema,
        )

    def fold_key(group: pa.Table) -> pa.Table:
        value = functools.reduce(combine, group.column("value").to_pylist())
        count = sum(group.column("count").to_pylist())
        return pa.Table.from_pydict(
            {"key": [group.column("key")[0].as_py()], "value": [value], "count": [count]}, schema=arrow_schema
        )

    partial = df.select(col).mapInArrow(fold_partition, schema)
    return partial.groupBy("key").applyInArrow(fold_key, schema)


@F.pandas_udf(StringType())
def syntax_error(code: pd.Series) -> pd.Series:
    """Why a text does not compile as a Python module; null if it does.  The code is never run."""

    def fault(text: str | None) -> str | None:
        try:
            compile(text or "", "<code>", "exec", dont_inherit=True)
        except (SyntaxError, ValueError, OverflowError, RecursionError, MemoryError) as error:
            return str(error) or type(error).__name__
        return None

    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return code.map(fault).astype(object)
