"""Approximate summaries that stay small however large the input grows.

* quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary merged
  across partitions); with accuracy ``A`` the rank error is at most ``N / A``.
* distinct count: ``approx_count_distinct`` (HyperLogLog++), relative standard
  deviation ``rsd``.
* heavy hitters: exact counts per word through a partial (map-side) then final
  aggregation, filtered by a threshold taken from the total.  Only words above
  the threshold reach the result, so its size is bounded by ``1 / share``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per ``q``: a value of ``col`` whose rank is within ``N / accuracy`` of ``q * N``."""
    summary = df.agg(F.percentile_approx(F.col(col), list(qs), accuracy).alias("_values"))
    return summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("v")))
    ).select(F.col("col.q").alias("q"), F.col("col.v").cast("long").alias("value"))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row: approximate number of distinct values of ``col`` and the exact number of rows."""
    return df.agg(
        F.approx_count_distinct(col, rsd).alias("n_distinct"), F.count(F.lit(1)).alias("n_rows")
    )


def heavy_hitters(df: DataFrame, col: str, share: float) -> DataFrame:
    """Values of ``col`` that make up at least ``share`` of all rows, with their counts.

    Counts are exact, so the reported set has no false positives or negatives.
    The total is a scalar subquery: computed once and compared per group, with
    no join and no single-partition window.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("approx_count"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_count") >= F.lit(share) * total).select(col, "approx_count")
