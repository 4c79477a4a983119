"""Snippet catalog jobs: split catalog files into tagged entries and report on them.

A catalog is a folder of Python files whose sections are opened by marker
lines ``# --- snippet: NAME, tags: T1, T2 ---``.  The selection prompt lists
every entry's name and tags; the generation prompt carries the bodies of the
entries the model picked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.operators.text import catalog_lines, ordered_concat, split_sections
from kindling.session import run_folder
from kindling.sources.files import read_every_file, read_whole_files
from kindling.sources.parquet import write_parquet
from kindling.sources.tables import read_table

CATALOG_COLUMNS = ["catalog", "file_name", "ordinal", "name", "tags", "body"]


def catalog_entries(files: DataFrame, suffix: str = ".py") -> DataFrame:
    """Catalog entries of whole files (``catalog``, ``file_name``, ``content``).

    Only files whose name ends with ``suffix`` (case-sensitive) are split.
    """
    py_files = files.where(F.col("file_name").endswith(suffix)).select("catalog", "file_name", "content")
    return split_sections(py_files).select(*CATALOG_COLUMNS)


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Entries of every catalog, from the whole-file table ``snippet_files``."""
    return catalog_entries(read_table(spark, root, "snippet_files"))


def scan_catalog_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog entries read straight from catalog folders below ``folder``.

    Each sub-folder holding ``.py`` files is a catalog.  The scan sees what
    Spark's file index sees (no ``_``- or ``.``-prefixed names, no empty
    files); ``catalog_build`` works from the whole-file table instead.
    """
    files = read_whole_files(spark, folder, ".py").withColumnRenamed("folder", "catalog")
    return catalog_entries(files)


def build_from_folders(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Split every catalog file below ``folder``, drafts such as ``_draft.py`` included, and write the entries to ``path``."""
    files = read_every_file(spark, folder, ".py").withColumnRenamed("folder", "catalog")
    return write_parquet(catalog_entries(files), path, mode="overwrite")


def missed_by_scan(files: DataFrame, scanned: DataFrame, suffix: str = ".py") -> DataFrame:
    """Files of the whole-file table that a folder scan did not return, or with another text.

    ``scanned`` is what ``read_whole_files`` returns.  Texts are compared by
    their SHA-256, so that only hashes are shuffled.
    """
    expected = files.where(F.col("file_name").endswith(suffix)).select(
        "file_path",
        "catalog",
        F.col("file_name").rlike("^[_.]").alias("hidden"),
        (F.length("content") == 0).alias("empty"),
        F.sha2("content", 256).alias("stored"),
    )
    seen = scanned.select(F.concat_ws("/", "folder", "file_name").alias("file_path"), F.sha2("content", 256).alias("seen"))
    missed = expected.join(seen, "file_path", "left").where(~F.col("stored").eqNullSafe(F.col("seen")))
    return missed.select("file_path", "catalog", "hidden", "empty")


def catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """Split the catalog files into entries and write them as the catalog table."""
    path = f"{run_folder(spark, 'catalog')}/entries"
    return write_parquet(load_catalog(spark, root), path, mode="overwrite")


def listings(entries: DataFrame) -> DataFrame:
    """Per catalog: the selection-prompt listing (one line per entry) and its entry count.

    Lines are in file-name order, then marker order, joined by LF.
    """
    lines = catalog_lines(entries)
    return ordered_concat(lines, ["catalog"], ["file_name", "ordinal"], "line", "\n", alias="listing").select(
        "catalog", "listing", F.col("n_parts").alias("n_entries")
    )


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """The listing of each catalog that has at least one entry."""
    return listings(load_catalog(spark, root))


def duplicate_snippet_names(spark: SparkSession, root: str) -> DataFrame:
    """Names that occur in two or more entries of one catalog (selection cannot tell them apart)."""
    return (
        load_catalog(spark, root)
        .groupBy("catalog", "name")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.sort_array(F.collect_set("file_name")).alias("files"))
        .where(F.col("n_entries") >= 2)
    )


def tag_usage(spark: SparkSession, root: str) -> DataFrame:
    """Entries and catalogs per tag; an entry listing a tag twice counts once."""
    entries = load_catalog(spark, root).select(
        "catalog", "file_name", "ordinal", F.explode(F.array_distinct("tags")).alias("tag")
    )
    return entries.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_entries"), F.countDistinct("catalog").alias("n_catalogs")
    )
