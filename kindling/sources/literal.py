"""Small tables given as literal rows, such as lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def from_values(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A table of literal rows with a declared schema.

    Meant for lookups whose size is fixed in code, so joining them by
    broadcast is always safe.
    """
    return spark.createDataFrame(list(rows), schema)
