"""Whole-file scans: one row per file, its full text in one value."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def relative_path(spark: SparkSession, root: str) -> Column:
    """Path below ``root`` of the file that a row came from, as the file system names it.

    ``root`` may be relative, or name a scheme or not; file names may hold
    spaces and any letters.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    base = system.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # a plus sign stands for itself in a file's address
    address = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inner = F.regexp_replace(address, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(inner.startswith(base), F.substring(inner, len(base) + 1, 1 << 30)).otherwise(inner)


def read_whole_files(spark: SparkSession, root: str, suffix: str = ".py") -> DataFrame:
    """Files below ``root`` whose names end with ``suffix``: ``folder, file_name, content``.

    ``folder`` is the file's directory relative to ``root`` (a catalog such
    as ``core/snippets``), so each folder's own files are grouped without
    descending into sub-folders' meaning.  Spark's file index skips names
    starting with ``_`` or ``.`` and empty files yield no row; use
    ``read_every_file`` where those matter.  Line endings are kept
    as stored.
    """
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    relative = relative_path(spark, root)
    name = F.regexp_extract(relative, "[^/]*$", 0)
    folder = F.regexp_replace(relative, "/?[^/]*$", "")
    return files.select(folder.alias("folder"), name.alias("file_name"), F.col("value").alias("content"))


def read_every_file(spark: SparkSession, root: str, suffix: str = ".py", task_bytes: int = 64 << 20) -> DataFrame:
    """Like ``read_whole_files``, but with empty files and names that start with ``_`` or ``.``.

    A data source with a listing of its own deals the files to tasks of about
    ``task_bytes`` each; only names and sizes are held in one place.  ``root``
    is a folder that all nodes can open: a shared path, or an address such as
    ``s3://`` or ``hdfs://``.  Bytes that aren't UTF-8 become U+FFFD.
    """

    class Files(InputPartition):
        def __init__(self, paths: list[str]) -> None:
            self.paths = paths

    class Reader(DataSourceReader):
        def __init__(self) -> None:
            address = root if "://" in root else root.removeprefix("file:")
            self.system, self.base = FileSystem.from_uri(address)

        def partitions(self) -> list[InputPartition]:
            listed = self.system.get_file_info(FileSelector(self.base, recursive=True))
            files = sorted((f.path, f.size) for f in listed if f.type == FileType.File and f.path.endswith(suffix))
            dealt, held = [[]], 0
            for path, size in files:
                # opening a file costs about as much as reading a little more
                held += size + (64 << 10)
                if held > task_bytes and dealt[-1]:
                    dealt.append([])
                    held = size
                dealt[-1].append(path)
            return [Files(paths) for paths in dealt]

        def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
            for path in partition.paths:
                with self.system.open_input_stream(path) as stream:
                    content = stream.read().decode("utf-8", "replace")
                folder, _, name = path[len(self.base.rstrip("/")) + 1 :].rpartition("/")
                yield pa.RecordBatch.from_pydict({"folder": [folder], "file_name": [name], "content": [content]})

    class EveryFile(DataSource):
        @classmethod
        def name(cls) -> str:
            return "every_file"

        def schema(self) -> str:
            return "folder string, file_name string, content string"

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    spark.dataSource.register(EveryFile)
    return spark.read.format("every_file").load()
