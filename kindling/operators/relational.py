"""Relational building blocks that are more than one DataFrame call.

Filters, projections, joins and plain aggregates are written directly with
the DataFrame API where they are used; this module holds what needs a few
steps: tokenizing, grouped aggregates from a spec, top-k with positions,
previews, selected-first ordering and quarantine splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindling.functions.text import split_on_space

# Aggregate functions accepted by ``aggregate``'s spec, by name.
AGGREGATES = {
    "avg": F.avg,
    "mean": F.avg,
    "sum": F.sum,
    "count": F.count,
    "min": F.min,
    "max": F.max,
}


def tokenize(df: DataFrame, col: str, out: str = "word", position: str | None = None) -> DataFrame:
    """One row per piece of ``col`` split on single spaces; empty pieces are kept.

    With ``position`` the 0-based position of the piece is added.  The other
    columns of ``df`` are carried along.  Works on streaming input too.
    """
    keep = [c for c in df.columns if c != col]
    pieces = split_on_space(col)
    if position is None:
        return df.select(*keep, F.explode(pieces).alias(out))
    return df.select(*keep, F.posexplode(pieces).alias(position, out)).select(
        *keep, F.col(position).cast("int").alias(position), out
    )


def aggregate(df: DataFrame, keys: Sequence[str], spec: Mapping[str, str]) -> DataFrame:
    """Grouped aggregate from a ``{column: function}`` spec; outputs are named ``function_column``.

    Nulls are ignored by every function except ``count`` of ``*``.
    """
    exprs = [AGGREGATES[fn](F.col(c) if c != "*" else F.lit(1)).alias(f"{fn}_{c if c != '*' else 'rows'}")
             for c, fn in spec.items()]
    return df.groupBy(*keys).agg(*exprs)


def count_by_key(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Rows per distinct value of ``key`` (partial counts before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def top_k(df: DataFrame, k: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` plans a per-partition top-k and a k-row merge, so no
    task ever holds more than ``k`` rows per partition; numbering happens on
    those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows: any ``n`` rows, or the first by ``order`` when it must repeat."""
    return (df.orderBy(*order) if order else df).limit(n)


def selected_first(
    entries: DataFrame,
    selected: Column,
    partition: Sequence[str],
    order: Sequence[str],
    position: str = "position",
) -> DataFrame:
    """Number entries per ``partition``: selected ones first, then the rest, each by ``order``."""
    flagged = entries.withColumn("is_selected", F.coalesce(selected, F.lit(False)))
    window = Window.partitionBy(*partition).orderBy(F.col("is_selected").desc(), *[F.col(c) for c in order])
    return flagged.withColumn(position, F.row_number().over(window).cast("int"))


def split_valid(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined) by a boolean test; a null test counts as invalid."""
    test = F.coalesce(valid, F.lit(False))
    return df.where(test), df.where(~test)
