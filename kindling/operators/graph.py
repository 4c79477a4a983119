"""Property graphs as a pair of DataFrames, with PageRank and motif finding.

A graph is a vertex table with a unique ``id`` and an edge table with
``src`` and ``dst``; every other column is an attribute.  All algorithms are
joins and aggregations, so they partition like any other Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Graph:
    """Vertices (unique ``id``) and edges (``src``, ``dst``) whose endpoints are all vertices."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def build(cls, vertices: DataFrame, edges: DataFrame) -> tuple[Graph, DataFrame, DataFrame]:
        """Check the ids and endpoints of raw tables.

        Returns the graph, the ids that occur in several vertex rows (with
        their row count) and the quarantined edges with an unknown endpoint.
        An id with several rows takes the attributes of the row with the
        smallest name, then the smallest age (nulls last).  Each edge is
        looked up once per endpoint (outer joins on the unique ids) and the
        resulting flags split it into valid or quarantined, so both outputs
        come from the same two shuffles of the edges.
        """
        attrs = [c for c in vertices.columns if c != "id"]
        order = []
        for c in attrs:
            order += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]
        best = F.min(F.struct(*order))
        grouped = vertices.groupBy("id").agg(best.alias("_best"), F.count(F.lit(1)).alias("_rows"))
        clean = grouped.select("id", *[F.col(f"_best.{c}").alias(c) for c in attrs])
        repeated = grouped.where(F.col("_rows") > 1).select("id", F.col("_rows").alias("n_rows"))
        ids = clean.select("id")
        flagged = edges.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("_src_known")), "src", "left").join(
            ids.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_known")), "dst", "left"
        )
        known = F.col("_src_known").isNotNull() & F.col("_dst_known").isNotNull()
        valid = flagged.where(known).select(*edges.columns)
        quarantined = flagged.where(~known).select(*edges.columns)
        return cls(clean, valid), repeated, quarantined

    def degrees(self) -> DataFrame:
        """``id, in_degree, out_degree`` for every vertex; parallel edges count each time."""
        out_deg = self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
        in_deg = self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
        return (
            self.vertices.select("id")
            .join(in_deg, "id", "left")
            .join(out_deg, "id", "left")
            .select(
                "id",
                F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
            )
        )

    def weighted_edges(self) -> DataFrame:
        """Edges with ``weight = 1 / out_degree(src)``; the weights of each source sum to 1."""
        out_deg = self.edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
        return self.edges.join(out_deg, "src").select(
            *self.edges.columns, (F.lit(1.0) / F.col("_out")).alias("weight")
        )

    def page_rank(self, reset: float = 0.15, iterations: int = 10, partitions: int | None = None) -> DataFrame:
        """Static PageRank: ``id, pagerank``, rescaled so that the ranks sum to the vertex count.

        Every vertex starts at 1.0; each step sets ``rank(v) = reset + (1 -
        reset) * sum(rank(u) / out_degree(u))`` over all edges ``u -> v``, for
        all vertices at once.  Rank held by vertices without out-edges is not
        passed on.

        The edges are hash-partitioned by source once and cached with that
        partitioning kept (AQE may not re-plan the cached query into another
        layout), so no step moves an edge.  A source with more edges than a
        partition's share is split: its edges are dealt to several parts, and
        only its rank is copied to each of them.  A step shuffles the ranks to
        the edges, and the partial sums of each destination (combined map-side
        first, which also absorbs hub vertices) back to the vertices.  Each
        step's ranks are checkpointed to the shared folder, cutting the lineage
        so a lost executor recomputes one step, not all of them; the cached
        inputs have a short lineage of their own.
        """
        spark = self.vertices.sparkSession
        ensure_checkpoint_dir(spark)
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_out")).checkpoint()
        share = max(1, -(-(out.agg(F.sum("n_out")).first()[0] or 0) // n))
        parts = F.greatest(F.ceil(F.coalesce("n_out", F.lit(0)) / share), F.lit(1)).cast("int").alias("parts")
        key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
        previous = spark.conf.get(key, None)
        spark.conf.set(key, "false")
        try:
            edges = split_edges(self.edges, out.where(F.col("n_out") > share).select("id", parts), n)
            edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
            ids = self.vertices.select("id").join(out, "id", "left").select("id", "n_out", parts)
            ids = ids.repartition(n, "id").persist(StorageLevel.MEMORY_AND_DISK)
            edges.count()
            ids.count()
        finally:
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)
        ranks = ids.withColumn("rank", F.lit(1.0))
        for _ in range(iterations):
            passed = (F.col("rank") / F.col("n_out")).alias("passed")
            copies = ranks.where("n_out > 0").select(
                F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), passed
            )
            sent = edges.join(copies, ["src", "part"]).groupBy(F.col("dst").alias("id")).agg(F.sum("passed").alias("_in"))
            new = (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("_in", F.lit(0.0))).alias("rank")
            ranks = ids.join(sent, "id", "left").select("id", "n_out", "parts", new).checkpoint()
        edges.unpersist()
        ids.unpersist()
        total, count = ranks.agg(F.sum("rank"), F.count(F.lit(1))).first()
        return ranks.select("id", (F.col("rank") * F.lit(count) / F.lit(total)).alias("pagerank"))

    def triangles(self) -> DataFrame:
        """``a, b, c`` for every three vertices that are all joined by edges, in any direction.

        Each connection counts once and starts at its less connected end.  So a
        vertex starts few connections however many it has: at most the square
        root of twice their total.  Only pairs of those are looked up, and the
        neighbours of a hub are never paired with one another.
        """
        ends = [F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
        pairs = self.edges.where("src <> dst").select(*ends).distinct()
        degrees = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        for end in ("a", "b"):
            pairs = pairs.join(degrees.select(F.col("id").alias(end), F.struct("n", F.col("id")).alias(f"_{end}")), end)
        low, high = F.least("_a", "_b"), F.greatest("_a", "_b")
        started = pairs.select(low["id"].alias("start"), high.alias("end")).checkpoint()
        first, second = (started.select("start", F.col("end").alias(name)) for name in ("x", "y"))
        wedges = first.join(second, "start").where("x < y").select("start", F.col("x.id").alias("x"), F.col("y.id").alias("y"))
        closing = started.select(F.col("start").alias("x"), F.col("end.id").alias("y"))
        found = wedges.join(closing, ["x", "y"])
        corners = F.array_sort(F.array("start", "x", "y"))
        return found.select(*[corners[i].alias(name) for i, name in enumerate("abc")])

    def find(self, terms: Sequence[tuple[str, str, str]]) -> DataFrame:
        """Rows binding every name of a motif given as ``(from, edge, to)`` terms.

        Each vertex name becomes a struct column of vertex attributes and each
        edge name a struct of edge attributes.  Names may bind the same
        element more than once (a self-loop matches a two-way pattern) and
        parallel edges give one row each.  Each term is an equi-join with the
        edges on the vertex names it shares with earlier terms; vertex
        attributes are attached last.
        """
        bound: DataFrame | None = None
        edge_attrs = F.struct(*[F.col(c) for c in self.edges.columns])
        for src_name, edge_name, dst_name in terms:
            edge = self.edges.select(
                F.col("src").alias(f"_v_{src_name}"), F.col("dst").alias("_dst"), edge_attrs.alias(edge_name)
            )
            if dst_name == src_name:
                edge = edge.where(F.col(f"_v_{src_name}") == F.col("_dst")).drop("_dst")
            else:
                edge = edge.withColumnRenamed("_dst", f"_v_{dst_name}")
            if bound is None:
                bound = edge
                continue
            shared = [c for c in edge.columns if c.startswith("_v_") and c in bound.columns]
            if not shared:
                raise ValueError(f"term ({src_name})-[{edge_name}]->({dst_name}) shares no vertex with earlier terms")
            bound = bound.join(edge, shared)
        if bound is None:
            raise ValueError("a motif needs at least one term")
        vertex_attrs = F.struct(*[F.col(c) for c in self.vertices.columns])
        for column in [c for c in bound.columns if c.startswith("_v_")]:
            name = column[len("_v_"):]
            bound = bound.join(self.vertices.select(F.col("id").alias(column), vertex_attrs.alias(name)), column)
        return bound.drop(*[c for c in bound.columns if c.startswith("_v_")])


def split_edges(edges: DataFrame, busy: DataFrame, partitions: int) -> DataFrame:
    """``src, part, dst``, partitioned by the first two; the edges of ``busy`` sources (``id, parts``) are dealt to several parts.

    There are fewer busy sources than partitions, since each has more edges than
    a partition's share, so they can be sent to all executors.
    """
    parts = F.broadcast(busy.select(F.col("id").alias("src"), "parts"))
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    return edges.select("src", "dst").join(parts, "src", "left").select("src", part, "dst").repartition(partitions, "src", "part")
