"""LIBSVM text files: ``label index:value ...`` lines with 1-based indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features",
                 mode: str = "errorifexists") -> None:
    """Write ``label`` and a vector column as LIBSVM lines.

    Every stored element of the vector is written; pass dense vectors to write
    zeros too.  Values are written in their shortest exact decimal form, so
    they read back to the same doubles.
    """
    df.select(df[label].cast("double").alias("label"), df[features].alias("features")).write.mode(mode).format(
        "libsvm"
    ).save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM files as ``label double, features vector``.

    Passing ``num_features`` spares Spark a pass over the data to find it.
    """
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
