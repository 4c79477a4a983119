"""A table kept up to date by micro-batches, of which reading finds one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.streaming.sinks import write_batch

#: Batches after which their rows are merged.
MERGE_EVERY = 16


def finished(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers ``N`` of folders ``name=N`` below ``folder`` that were written to the end, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().rpartition("=")[2]) for f in found)


class UpsertedTable:
    """Rows by key below ``folder``; of those with equal ``keys``, the one with the greatest ``order`` holds.

    ``order`` is the number of the batch unless given, so that later batches
    replace earlier ones.  Each batch writes the rows it changed to a folder of
    its own.  Every ``merge_every`` batches, the current row of each key is
    written to a snapshot.  Reading takes the last finished snapshot and the
    batches after it, so its cost follows the number of keys and not how many
    batches there were.

    Merging changes no earlier folder, and a snapshot counts only once it is
    complete, so nothing is lost if a run breaks off.  Batches up to the last
    snapshot, and earlier snapshots, are not read again; they stay until whoever
    owns the folder removes them.
    """

    def __init__(
        self, folder: str, schema: str, keys: Sequence[str], order: Sequence[Column] = (), merge_every: int = MERGE_EVERY
    ) -> None:
        self.folder, self.schema, self.keys, self.merge_every = folder, schema, list(keys), merge_every
        self.order = [*order, F.col("batch_id")]
        self.columns = [field.split()[0] for field in schema.split(", ")]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write the changed rows of a micro-batch; running a batch again replaces what it wrote before."""
        write_batch(batch.select(*self.columns), f"{self.folder}/batches", batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self.merge(batch.sparkSession, batch_id)

    def merge(self, spark: SparkSession, up_to: int) -> None:
        """Write a snapshot of all batches up to ``up_to``, unless there is one."""
        if up_to not in finished(spark, self.folder, "snapshots/up_to"):
            rows = self._current(self._rows(spark, up_to))
            rows.write.mode("overwrite").parquet(f"{self.folder}/snapshots/up_to={up_to}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        return self._current(self._rows(spark)).select(*self.columns)

    def _rows(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """The newest snapshot and the batches after it, all up to ``up_to`` if given, with their ``batch_id``."""
        last = [n for n in finished(spark, self.folder, "snapshots/up_to") if up_to is None or n <= up_to][-1:]
        later = [n for n in finished(spark, self.folder, "batches/batch_id") if n > (last or [-1])[0] and (up_to is None or n <= up_to)]
        schema = f"{self.schema}, batch_id long"
        rows = spark.createDataFrame([], schema)
        if last:
            rows = spark.read.schema(schema).parquet(f"{self.folder}/snapshots/up_to={last[0]}")
        if later:
            base = f"{self.folder}/batches"
            changed = spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/batch_id={n}" for n in later])
            rows = rows.unionByName(changed) if last else changed
        return rows

    def _current(self, rows: DataFrame) -> DataFrame:
        values = [c for c in [*self.columns, "batch_id"] if c not in self.keys]
        newest = F.max_by(F.struct(*values), F.struct(*[o.alias(f"o{i}") for i, o in enumerate(self.order)])).alias("_newest")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "_newest.*")
