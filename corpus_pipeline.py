"""From raw documents to packed training sequences, one written table per stage.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` has the
columns of ``documents`` and ``sf_dir`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.decontamination import contaminated
from kindling.llm.grouping import sent_if_small, written
from kindling.llm.near_duplicates import near_duplicates
from kindling.llm.packing import pack_documents
from kindling.llm.repeated_passages import repeated_passages, without_passages
from kindling.llm.toxicity import toxicity_scores
from kindling.session import run_folder

#: Documents with a toxicity from here on are rejected.
MOST_TOXIC = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` except those whose ids are in ``rejected``; texts are shuffled only if very many are."""
    return docs.join(sent_if_small(written(rejected.select("doc_id").distinct())), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject toxic documents, as learned from all labels."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), held_out=None)
    return _without(docs, scores.where(F.col("score") >= MOST_TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates (word shingles at least 80 % alike)."""
    groups = near_duplicates(docs, percent=80)
    return _without(docs, groups.where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds out of the later ones."""
    passages = written(repeated_passages(docs))
    return without_passages(docs, passages).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark question."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2,048 tokens; the result holds their token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; returns the packed pieces."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
