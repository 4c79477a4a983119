"""Parquet sinks: write once (fail if the path exists) or replace earlier output."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from there.

    ``mode`` is ``errorifexists`` (the default: refuse an existing path) or
    ``overwrite`` (replace earlier output).  Reading back returns a plan over
    the written files, which also cuts the lineage of ``df``.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to a new location; return False, writing nothing, if it exists."""
    try:
        df.write.mode("errorifexists").parquet(path)
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" in str(err) or "already exists" in str(err):
            return False
        raise
    return True
