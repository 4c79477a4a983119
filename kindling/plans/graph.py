"""Social-graph jobs over ``graph_vertices`` and ``graph_edges``: checks,
degrees, edge weights, PageRank, top accounts and two-way motifs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.operators.graph import Graph
from kindling.operators.relational import top_k
from kindling.session import run_folder
from kindling.sources.literal import from_values
from kindling.sources.parquet import write_parquet
from kindling.sources.tables import read_table

# Lookup of relationship labels: (relationship value, label).
RELATIONSHIP_LABELS = [("follow", "one-way"), ("friend", "mutual")]

# The two-way motif: an edge from a to b and an edge back from b to a.
MUTUAL_PATTERN = [("a", "e", "b"), ("b", "e2", "a")]

# Relative difference up to which two ranks count as equal.
TIED = 1e-9


def load_graph(spark: SparkSession, root: str) -> Graph:
    graph, _, _ = Graph.build(read_table(spark, root, "graph_vertices"), read_table(spark, root, "graph_edges"))
    return graph


def relationship_labels(spark: SparkSession, root: str) -> DataFrame:
    """Edges per label of a literal lookup table; unmatched relationships are not counted."""
    lookup = from_values(spark, RELATIONSHIP_LABELS, "relationship string, label string")
    edges = read_table(spark, root, "graph_edges").select("relationship")
    counts = edges.groupBy("relationship").agg(F.count(F.lit(1)).alias("n_edges"))
    return counts.join(F.broadcast(lookup), "relationship").select("label", "n_edges")


def graph_build(spark: SparkSession, root: str) -> DataFrame:
    """Valid edges with both endpoints' names and ages.

    Ids with several vertex rows are written to a report and edges with an
    unknown endpoint to a quarantine, both next to the result.
    """
    graph, repeated, quarantined = Graph.build(
        read_table(spark, root, "graph_vertices"), read_table(spark, root, "graph_edges")
    )
    folder = run_folder(spark, "graph_build")
    write_parquet(repeated, f"{folder}/repeated_ids", mode="overwrite")
    write_parquet(quarantined, f"{folder}/quarantined_edges", mode="overwrite")
    v = graph.vertices
    return (
        graph.edges.join(
            v.select(F.col("id").alias("src"), F.col("name").alias("src_name"), F.col("age").alias("src_age")), "src"
        )
        .join(v.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"), F.col("age").alias("dst_age")), "dst")
        .select("src", "dst", "relationship", "src_name", "src_age", "dst_name", "dst_age")
    )


def vertex_degrees(spark: SparkSession, root: str) -> DataFrame:
    """In- and out-degree of every vertex, vertices without edges included."""
    return load_graph(spark, root).degrees()


def edge_weights(spark: SparkSession, root: str) -> DataFrame:
    """Valid edges weighted by one over their source's out-degree."""
    return load_graph(spark, root).weighted_edges().select("src", "dst", "relationship", "weight")


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every vertex: reset 0.15, ten iterations, ranks summing to the vertex count."""
    return load_graph(spark, root).page_rank(reset=0.15, iterations=10)


def top_ranked_accounts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked vertices with their names; ties go to the smaller id.

    Neighbouring ranks within ``TIED`` of each other, such as those of vertices in
    symmetric positions whose sums were added in another order, count as tied.
    """
    graph = load_graph(spark, root)
    ranks = graph.page_rank(reset=0.15, iterations=10)
    rank = F.col("pagerank")
    last = F.lit(ranks.orderBy(rank.desc()).limit(k).agg(F.min(rank)).first()[0])
    # fewer than k vertices rank clearly above the last place; of those tied for it, k are enough
    above = ranks.where(rank > last * (1 + TIED))
    tied = ranks.where(rank.between(last * (1 - TIED), last * (1 + TIED))).orderBy("id").limit(k)
    by_rank = Window.orderBy(rank.desc())
    lower = (F.lag(rank).over(by_rank) > rank * (1 + TIED)).cast("int")
    few = above.unionByName(tied).withColumn("_lower", F.coalesce(lower, F.lit(0)))
    few = few.withColumn("_level", F.sum("_lower").over(by_rank))
    best = top_k(few, k, [F.col("_level"), F.col("id")])
    return best.join(graph.vertices.select("id", "name"), "id").select("position", "id", "name", "pagerank")


def mutual_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair of edges a->b, b->a, with the names of a and b."""
    found = load_graph(spark, root).find(MUTUAL_PATTERN)
    return found.select(
        F.col("a.id").alias("a_id"),
        F.col("b.id").alias("b_id"),
        F.col("e.relationship").alias("e_relationship"),
        F.col("e2.relationship").alias("e2_relationship"),
        F.col("a.name").alias("a_name"),
        F.col("b.name").alias("b_name"),
    )


def mutual_friends(spark: SparkSession, root: str) -> DataFrame:
    """Per vertex: the number of other vertices joined to it by ``friend`` edges both ways.

    Parallel edges are collapsed to distinct ``(src, dst)`` pairs before the
    self-join, so the join never multiplies repeated edges.
    """
    friends = (
        load_graph(spark, root).edges.where((F.col("relationship") == "friend") & (F.col("src") != F.col("dst")))
        .select("src", "dst")
        .distinct()
    )
    back = friends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return friends.join(back, ["src", "dst"]).groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("n_mutual_friends")
    )


def follow_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that someone's followed accounts follow, with the number of those; known accounts are left out."""
    edges = load_graph(spark, root).edges.where("src <> dst")
    follows = edges.where("relationship = 'follow'").select("src", "dst").distinct()
    first = follows.select(F.col("src").alias("id"), F.col("dst").alias("via"))
    second = follows.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id"))
    counts = first.join(second, "via").where("id <> suggested_id").groupBy("id", "suggested_id")
    known = edges.select(F.col("src").alias("id"), F.col("dst").alias("suggested_id"))
    return counts.agg(F.count(F.lit(1)).alias("n_via")).join(known, ["id", "suggested_id"], "left_anti")


def contact_triangles(spark: SparkSession, root: str) -> DataFrame:
    """How closely each account's contacts know one another: contacts, triangles around it, and their density.

    Contacts are joined by an edge of any kind and direction.  The density is
    the share of all pairs of contacts that are contacts too, null below two.
    """
    graph = load_graph(spark, root)
    linked = graph.edges.where("src <> dst").select("src", "dst")
    both = linked.unionByName(linked.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    contacts = both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_contacts"))
    corners = graph.triangles().select(F.explode(F.array("a", "b", "c")).alias("id"))
    around = corners.groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_contacts", "n_triangles")]
    counted = graph.vertices.select("id").join(contacts, "id", "left").join(around, "id", "left").select("id", *counts)
    pairs = F.col("n_contacts") * (F.col("n_contacts") - 1) / 2
    return counted.withColumn("density", F.when(F.col("n_contacts") > 1, F.col("n_triangles") / pairs))
