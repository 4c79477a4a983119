"""Grouped Arrow work and connected components, shared by the de-duplication operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.session import ensure_checkpoint_dir

#: Rows up to which a table of a few short columns may be sent to every executor (some tens of MB).
SMALL = 500_000


def id_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns that the operators work on, under fixed names; other columns can't clash.

    Ids aren't null.  Saying so lets outer and inner joins share one shuffle of the texts.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.where("doc_id is not null")


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, for repartitions that adaptive execution must not merge."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(docs: DataFrame, least: int = 1024, bytes_each: int = 32 << 20) -> int:
    """How many buckets to deal what is found in ``docs`` to, so that each stands for a bounded share of the texts."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(least, -(-total // bytes_each))


def map_groups(
    df: DataFrame, keys: list[str], order: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str
) -> DataFrame:
    """Apply ``work`` to the rows of each key, sorted by ``order``, as one Arrow table.

    One Python call handles a whole partition's batches, so that millions of
    small groups stay cheap.  Only one group is held at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            rows = list(zip(*(table.column(k).to_pylist() for k in keys)))
            first = 0
            for at in range(len(rows) + 1):
                if at < len(rows) and rows[at] == last:
                    continue
                if at > first:
                    held.append(table.slice(first, at - first))
                if at < len(rows):
                    if held:
                        yield from _batches(work(pa.concat_tables(held)))
                    held, last, first = [], rows[at], at
        if held:
            yield from _batches(work(pa.concat_tables(held)))

    dealt = df.repartition(shuffle_partitions(df), *keys).sortWithinPartitions(*keys, *order)
    return dealt.mapInArrow(run, schema)


def _batches(table: pa.Table | None) -> Iterator[pa.RecordBatch]:
    if table is not None and table.num_rows:
        yield from table.combine_chunks().to_batches()


def written(df: DataFrame) -> DataFrame:
    """The same rows from the shared checkpoint folder: computed once, and safe when executors are lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it was counted to be small; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= SMALL else df


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b`` long): the smallest id reachable.

    Alternates two star steps, each of which hooks all neighbours of an id to
    the smallest of them, until nothing changes.  Every step is one
    aggregation with partial minima and one join, so an id with very many
    links is never gathered in one task.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hooked(both, F.col("b") > F.col("a"))
        edges = written(_hooked(edges, F.lit(True)))
        state = edges.agg(F.count("*"), F.sum("b"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots).distinct()


def _hooked(edges: DataFrame, moved: Column) -> DataFrame:
    """Link each id, and those of its neighbours that ``moved`` picks, to its smallest neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hooked = edges.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hooked.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
