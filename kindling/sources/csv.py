"""CSV files with a header row, read with an explicit schema.

Values may hold commas, quotes and line breaks, so records may span lines
(``multiLine``) and quotes inside quoted values are doubled (RFC 4180).
Leading and trailing spaces are data and are kept in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Read-side marker for null: never found in text, so only an unquoted empty
# field becomes null while a quoted empty field ("") stays an empty string.
NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files under ``path`` with a header row and the given schema.

    Every column of the file is read as declared; the header only names them.
    An empty unquoted field is null, a quoted empty field an empty string.
    Partition folders (``key=value``) below ``path`` add their key as a column.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("nullValue", NULL_MARKER)
    return reader.schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header; with ``partition_by`` one folder (and file) per value."""
    if partition_by:
        df = df.repartition(partition_by)
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
