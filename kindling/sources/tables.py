"""Loading the input tables of a dataset folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root/name.parquet``.

    Only the columns that a plan later selects are read, and its filters reach
    the scan: Catalyst prunes and pushes them down on its own.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
