"""Near-duplicate documents through a multi-index Hamming join of MinHash signatures.

A signature holds one 16-bit symbol per hash function: the least hash value of
the document's word shingles.  Two sets of Jaccard similarity ``s`` differ in a
share of about ``1 - s`` of their symbols.  The symbols are split into chunks.
By the pigeonhole principle, two signatures that differ in at most
``max_distance`` symbols agree in some chunk up to the errors allowed there.
Each document is filed under every such variant of each chunk, so all of these
pairs meet in a bucket.  Buckets compare full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.grouping import components, id_texts, map_groups, written
from kindling.llm.textblocks import (
    FOLDED_VALUES,
    distinct_per_text,
    mix,
    shingle_hashes,
    span_hashes,
    text_blocks,
    word_spans,
)
from kindling.session import ship_package

#: Shingles that a bucket's sets may hold together; larger buckets are compared in parts.
BUCKET_SHINGLES = 4_000_000
#: Cells of the matrices in which a bucket's sets are compared.
CELLS = 2_000_000


def chunk_variants(n_symbols: int, n_chunks: int, max_distance: int) -> list[np.ndarray]:
    """The symbol positions of every key under which a signature is filed.

    Chunk ``i`` allows ``e_i`` errors, where the sum of ``e_i + 1`` is
    ``max_distance + 1``: more errors than that can't exceed the allowance of
    every chunk at once.  Allowing errors means leaving those positions out.
    """
    allowed = [(max_distance + 1 + i) // n_chunks - 1 for i in range(n_chunks)]
    chunks = np.array_split(np.arange(n_symbols), n_chunks)[::-1]
    return [
        np.array(kept)
        for chunk, errors in zip(chunks, allowed)
        if errors >= 0
        for kept in combinations(chunk.tolist(), len(chunk) - errors)
    ]


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, end row, distinct shingle hashes, and where each text's begin."""
    for first, last, data, offsets in text_blocks(batch):
        starts, ends, firsts = word_spans(data, offsets)
        words = span_hashes(data, starts, ends, FOLDED_VALUES)
        yield first, last, *distinct_per_text(*shingle_hashes(words, firsts, size))


def signatures(docs: DataFrame, shingle: int, n_hashes: int, n_chunks: int, max_distance: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, keys``: set size, a 128-bit fingerprint of the set, and bucket keys."""
    factors = np.random.default_rng(7).integers(0, 2**32, n_hashes, dtype=np.uint32) | np.uint32(1)
    variants = chunk_variants(n_hashes, n_chunks, max_distance)
    weights, salts = (mix(np.arange(n, dtype=np.uint64) + np.uint64(n)) for n in (n_hashes, len(variants)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, shingles, begins in shingle_sets(batch, shingle):
                counts = np.diff(begins)
                full = np.flatnonzero(counts)
                sums = np.zeros((2, last - first), np.uint64)
                keys = np.zeros((last - first, len(variants)), np.uint64)
                if len(full):
                    at = begins[full]
                    sums[0, full] = np.add.reduceat(shingles, at)
                    sums[1, full] = np.add.reduceat(mix(shingles + np.uint64(1)), at)
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    # the high bits of long texts' least values are all 0
                    least = [np.minimum.reduceat(short * f, at) & np.uint32(0xFFFF) for f in factors]
                    symbols = np.stack(least, 1).astype(np.uint64)
                    for i, kept in enumerate(variants):
                        keys[full, i] = mix(mix(symbols[:, kept] + weights[kept]).sum(1, dtype=np.uint64) ^ salts[i])
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(np.where(counts > 0, len(variants), 0))]).astype(np.int32),
                    keys[full].ravel().view(np.int64),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(counts.astype(np.int64))]
                    + [pa.array(s.view(np.int64)) for s in sums]
                    + [lists],
                    ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def linked_in_bucket(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact links in a bucket, thinned to a forest: each id with the first id of its connected group.

    Rows are compared with all others, some at a time, until those left belong
    to the largest group.  Any link between two groups has an end outside the
    largest, so none is missed, and a large group of near copies needs few rows.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, min(4096, CELLS // n))
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))

    def linked(rows: np.ndarray) -> np.ndarray:
        common = np.zeros((len(rows), n), np.float32)
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            held = np.zeros((n, width), np.float32)
            held[owner[a:b], column[a:b] - k * width] = 1
            common += held[rows] @ held.T
        return 100.0 * common >= percent * (sizes[rows, None] + sizes[None] - common.astype(np.float64))

    group, compared = np.arange(n), np.zeros(n, bool)
    while True:
        largest = np.bincount(group).argmax()
        rows = np.flatnonzero(~compared & (group != largest))[: max(1, CELLS // n)]
        if not len(rows):
            break
        compared[rows] = True
        for row, links in zip(rows, linked(rows)):
            joined = np.append(group[links], group[row])
            if (joined != joined[0]).any():
                merged = np.arange(n)
                merged[joined] = joined.min()
                group = merged[group]
    moved = group != np.arange(n)
    return ids[moved], ids[group[moved]]


def near_duplicates(
    docs: DataFrame,
    percent: int = 85,
    shingle: int = 5,
    n_hashes: int = 64,
    n_chunks: int = 12,
    max_distance: int = 15,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``doc_id, n_shingles, component_id``: the number of distinct
    shingles, and the smallest id reachable over links.  Words are runs of
    non-space characters with A-Z in lower case.  A text with fewer words than
    a shingle has its whole sequence as its only one.  A text that is null or
    without words has none, and links with nothing.  Ids must be unique; rows
    with a null id and other columns are ignored.

    Documents with equal sets form one class, for which its smallest id stands.
    """
    ship_package(docs.sparkSession)
    docs = id_texts(docs, id_column, text_column)
    signed = written(signatures(docs, shingle, n_hashes, n_chunks, max_distance))
    content = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*content).agg(F.min_by(F.struct("doc_id", "keys"), "doc_id").alias("first"))
    classes = written(classes.select(*content, "first.*"))

    filed = classes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    members = F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members")
    sized = filed.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("held"), members).where("n > 1")
    # buckets with the same members need only one comparison
    buckets = sized.groupBy("n", "held", "members").agg(F.min("key").alias("key"))
    filed = written(filed.join(buckets, "key").select("key", "doc_id", "held"))
    # every two parts of a large bucket meet, so all of its pairs do
    parts = F.ceil(2 * F.col("held") / BUCKET_SHINGLES).cast("int")
    dealt = filed.where(F.col("held") > BUCKET_SHINGLES).select(
        "key", "doc_id", F.pmod(F.xxhash64("doc_id"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    )
    split = dealt.where("part <> other").select(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key"), "doc_id"
    )
    filed = filed.where(F.col("held") <= BUCKET_SHINGLES).select("key", "doc_id").unionByName(split)

    def compare(group: pa.Table) -> pa.Table | None:
        if group.num_rows < 2:
            return None
        ids, sets = group.column("doc_id").to_numpy(), []
        for batch in group.to_batches():
            for _, _, shingles, begins in shingle_sets(batch, shingle):
                sets += [shingles[a:b] for a, b in zip(begins[:-1], begins[1:])]
        a, b = linked_in_bucket(ids, sets, percent)
        return pa.table({"a": a, "b": b})

    links = map_groups(filed.join(docs, "doc_id"), ["key"], ["doc_id"], compare, "a long, b long")
    groups = components(links)
    roots = classes.join(groups, classes.doc_id == groups.id, "left").select(
        *content, F.coalesce("component", "doc_id").alias("component_id")
    )
    return signed.join(roots, content, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark, root: str) -> DataFrame:
    """Every document with its group of near duplicates, and whether it is the one that is kept."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
