"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Each batch of changes is committed once, in two tables below a folder: a journal
with a signed row for every count that a document loses or gains, and the sums
of those rows.  Totals add up the sums of all committed batches, so no document
is counted again when others change.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.grouping import written
from kindling.llm.tokens import load_encoding, tokenizer_file
from kindling.session import run_folder, ship_package

KEYS = ["source", "lang", "tokenizer"]
ENTRY = "doc_id long, source string, lang string, tokenizer string, n_tokens long"


def token_counts(docs: DataFrame, version: str = "byte_bpe_50k", tokenizer: str | None = None) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` of every document; a null text has no tokens."""
    ship_package(docs.sparkSession)
    path = tokenizer or tokenizer_file(f"{version}.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            counts = [len(encoding.token_ids(text.as_py())) for text in texts]
            kept = [batch.column(c) for c in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(counts, pa.int64())], ["doc_id", "source", "lang", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
    counted = columns.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


class TokenTotals:
    """Totals below ``folder``, which all executors can reach and one writer at a time changes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _committed(self, before: int | None = None) -> list[int]:
        """Numbers of the batches whose sums were written to the end, in order."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/sums/batch=*/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        batches = sorted(int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found)
        return [b for b in batches if before is None or b < before]

    def _read(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        paths = [f"{self.folder}/{table}/batch={b}" for b in self._committed(before)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Apply changes once: a count for each new or revised document, a null count for each deleted one.

        ``changes`` has the columns of ``ENTRY``; a document has one count per
        tokenizer, and of repeated rows the largest holds.  Deleting an unknown
        document changes nothing.  A batch that was committed before is skipped;
        one that broke off is written anew.  Batch numbers must grow.
        """
        if batch in self._committed():
            return
        names = [field.split()[0] for field in ENTRY.split(", ")]
        new = changes.groupBy("doc_id", "tokenizer").agg(F.max(F.struct("n_tokens", "source", "lang")).alias("c"))
        new = written(new.select("doc_id", "c.source", "c.lang", "tokenizer", "c.n_tokens"))
        old = self._read("journal", f"{ENTRY}, sign int", before=batch)
        old = old.groupBy(*names).agg(F.sum("sign").alias("n")).where("n > 0").join(
            new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi"
        )
        signed = old.select(*names, F.lit(-1).alias("sign")).unionByName(
            new.where("n_tokens is not null").select(*names, F.lit(1).alias("sign"))
        )
        journal = f"{self.folder}/journal/batch={batch}"
        signed.write.mode("overwrite").parquet(journal)
        sums = self.spark.read.schema(f"{ENTRY}, sign int").parquet(journal).groupBy(*KEYS)
        sums = sums.agg(F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
        sums.write.mode("overwrite").parquet(f"{self.folder}/sums/batch={batch}")

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, n_docs, n_tokens`` over all documents that are there now."""
        sums = self._read("sums", "source string, lang string, tokenizer string, n_docs long, n_tokens long")
        return sums.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs > 0")


def corpus_token_totals(spark, root: str) -> DataFrame:
    """Token totals of all documents, committed as the first batch of a new set of totals."""
    totals = TokenTotals(spark, run_folder(spark, "token-totals"))
    totals.commit(0, token_counts(spark.read.parquet(f"{root}/documents.parquet")))
    return totals.totals()
