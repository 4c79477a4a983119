"""Streaming sources: text lines and Parquet rows from files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindling.sources.files import relative_path

# Files can land with any modification time (restored archives keep theirs), so
# none may count as too old: this is longer than the whole range of file times.
MAX_FILE_AGE = "1000000d"


def _file_options(max_files: int | None) -> dict[str, str]:
    options = {"recursiveFileLookup": "true", "maxFileAge": MAX_FILE_AGE}
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    return options


def line_files(
    spark: SparkSession, folder: str, max_files: int | None = None, line_sep: str = "\n"
) -> DataFrame:
    """Lines of text files landing anywhere below ``folder``: ``file string, value string``.

    Files already present when the stream starts are read too; files are taken
    in order of modification time, ``max_files`` per micro-batch.  Lines end
    at ``line_sep`` only, so a carriage return inside a line stays in its value.
    """
    reader = spark.readStream.options(**_file_options(max_files)).schema("value string")
    stream = reader.text(folder, lineSep=line_sep)
    return stream.select(relative_path(spark, folder).alias("file"), "value")


def table_files(spark: SparkSession, folder: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Rows of Parquet files landing below ``folder``, with a declared schema."""
    return spark.readStream.options(**_file_options(max_files)).schema(schema).parquet(folder)


def socket_lines(spark: SparkSession, host: str, port: int, include_timestamp: bool = False) -> DataFrame:
    """Lines from a TCP socket (``value``, optionally ``timestamp``).

    A socket cannot replay, so a restarted query misses what was sent while it
    was down; use it for demonstrations, and file or queue sources otherwise.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", str(include_timestamp).lower())
        .load()
    )
    columns = ["CAST(value AS STRING) AS value"] + (["timestamp"] if include_timestamp else [])
    return raw.selectExpr(*columns)
