"""Graph jobs: PageRank and motifs on a small graph made up for the tests, and
PageRank against a direct numpy computation on the test graph."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindling.operators.graph import Graph, split_edges
from kindling.plans.graph import MUTUAL_PATTERN, load_graph
from kindling.sources.tables import read_table

# made up for the tests: a mutual pair, a triangle and an account on its own
VERTICES = [("k1", "Ines", 41), ("k2", "Omar", 27), ("k3", "Priya", 35), ("k4", "Tomas", 52), ("k5", "Yuki", 19)]
EDGES = [
    ("k1", "k2", "friend"), ("k2", "k1", "follow"), ("k2", "k3", "friend"), ("k3", "k4", "follow"), ("k4", "k2", "friend"),
]


def _graph(spark, edges=EDGES, vertices=VERTICES):
    v = spark.createDataFrame(vertices, "id string, name string, age long")
    e = spark.createDataFrame(edges, "src string, dst string, relationship string")
    graph, repeated, quarantined = Graph.build(v, e)
    return graph, repeated, quarantined


def test_page_rank_of_the_sample_graph(spark):
    graph, _, _ = _graph(spark)
    ranks = {r.id: r.pagerank for r in graph.page_rank(0.15, 10).collect()}
    expected = _numpy_page_rank([v[0] for v in VERTICES], [e[:2] for e in EDGES])
    assert ranks == pytest.approx(expected, rel=1e-9)
    assert sum(ranks.values()) == pytest.approx(len(VERTICES))


def _motif_pairs(graph):
    return sorted((r.a.id, r.b.id, r.e.relationship, r.e2.relationship) for r in graph.find(MUTUAL_PATTERN).collect())


def test_mutual_motif_rules(spark):
    graph, _, _ = _graph(spark)
    assert _motif_pairs(graph) == [("k1", "k2", "friend", "follow"), ("k2", "k1", "follow", "friend")]
    looped, _, _ = _graph(spark, EDGES + [("k5", "k5", "friend")])
    assert ("k5", "k5", "friend", "friend") in _motif_pairs(looped) and len(_motif_pairs(looped)) == 3
    doubled, _, _ = _graph(spark, EDGES + [("k1", "k2", "friend")])
    assert len(_motif_pairs(doubled)) == 4


def test_build_reports_repeated_ids_and_quarantines_edges(spark):
    vertices = VERTICES + [("k1", "Aaron", None), ("k1", "Aaron", 20)]
    edges = EDGES + [("k1", "zz", "follow"), ("zz", "k1", "follow"), ("yy", "zz", None)]
    graph, repeated, quarantined = _graph(spark, edges, vertices)
    assert [(r.id, r.n_rows) for r in repeated.collect()] == [("k1", 3)]
    assert sorted((r.src, r.dst) for r in quarantined.collect()) == [("k1", "zz"), ("yy", "zz"), ("zz", "k1")]
    attrs = {r.id: (r.name, r.age) for r in graph.vertices.collect()}
    assert attrs["k1"] == ("Aaron", 20)
    assert graph.edges.count() == len(EDGES)


def test_degrees_and_weights(spark):
    graph, _, _ = _graph(spark, EDGES + [("k5", "k5", "x"), ("k1", "k2", "friend")])
    deg = {r.id: (r.in_degree, r.out_degree) for r in graph.degrees().collect()}
    assert deg["k5"] == (1, 1) and deg["k1"] == (1, 2) and deg["k2"] == (3, 2)
    sums = {}
    for r in graph.weighted_edges().collect():
        sums[r.src] = sums.get(r.src, 0.0) + r.weight
    assert all(abs(s - 1.0) < 1e-12 for s in sums.values())


def _numpy_page_rank(ids, edges, reset=0.15, iterations=10):
    index = {v: i for i, v in enumerate(ids)}
    out = np.zeros(len(ids))
    for s, _ in edges:
        out[index[s]] += 1
    ranks = np.ones(len(ids))
    for _ in range(iterations):
        incoming = np.zeros(len(ids))
        for s, d in edges:
            incoming[index[d]] += ranks[index[s]] / out[index[s]]
        ranks = reset + (1 - reset) * incoming
    return dict(zip(ids, ranks * len(ids) / ranks.sum()))


def test_page_rank_matches_numpy_on_test_graph(spark, sf001):
    graph = load_graph(spark, sf001)
    ids = [r.id for r in graph.vertices.select("id").collect()]
    edges = [(r.src, r.dst) for r in graph.edges.select("src", "dst").collect()]
    expected = _numpy_page_rank(ids, edges)
    got = {r.id: r.pagerank for r in graph.page_rank().collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_degrees_cover_every_vertex(spark, odd):
    graph = load_graph(spark, odd)
    deg = graph.degrees().collect()
    n_edges = graph.edges.count()
    assert len(deg) == read_table(spark, odd, "graph_vertices").select("id").distinct().count()
    assert sum(r.in_degree for r in deg) == n_edges == sum(r.out_degree for r in deg)


def test_top_ranked_accounts_against_numpy(spark, sf001):
    from kindling.plans.graph import top_ranked_accounts

    graph = load_graph(spark, sf001)
    ids = [r.id for r in graph.vertices.select("id").collect()]
    edges = [(r.src, r.dst) for r in graph.edges.select("src", "dst").collect()]
    ranks = _numpy_page_rank(ids, edges)
    expected = sorted(ranks, key=lambda v: (-round(float(np.log(ranks[v])), 9), v.encode("utf-8")))[:10]
    got = top_ranked_accounts(spark, sf001).orderBy("position").collect()
    assert [r.id for r in got] == expected
    assert [r.position for r in got] == list(range(1, 11))


def test_motif_chains_and_triangles(spark):
    graph, _, _ = _graph(spark)
    chain = graph.find([("x", "e1", "y"), ("y", "e2", "z")])
    expected_chains = {(s, d, d2) for s, d, _ in EDGES for s2, d2, _ in EDGES if s2 == d}
    assert {(r.x.id, r.y.id, r.z.id) for r in chain.collect()} == expected_chains
    triangles = graph.find([("x", "e1", "y"), ("y", "e2", "z"), ("z", "e3", "x")])
    assert sorted((r.x.id, r.y.id, r.z.id) for r in triangles.collect()) == [
        ("k2", "k3", "k4"), ("k3", "k4", "k2"), ("k4", "k2", "k3"),
    ]
    assert set(triangles.columns) == {"e1", "e2", "e3", "x", "y", "z"}


def _dominated(n: int = 60) -> tuple[list[tuple], list[tuple]]:
    """A graph made up for the tests in which one account has half of all edges, some of them twice."""
    rnd = random.Random(4)
    ids = [f"v{i}" for i in range(n)]
    edges = [("v0", rnd.choice(ids)) for _ in range(4 * n)] + [(rnd.choice(ids[1:]), rnd.choice(ids)) for _ in range(4 * n)]
    return [(i, "n", 1) for i in ids], [(*e, "follow") for e in edges]


def test_page_rank_with_a_source_of_half_of_all_edges(spark):
    vertices, edges = _dominated()
    graph, _, _ = _graph(spark, edges, vertices)
    expected = _numpy_page_rank([v[0] for v in vertices], [e[:2] for e in edges])
    for partitions in (1, 7):
        assert {r.id: r.pagerank for r in graph.page_rank(partitions=partitions).collect()} == pytest.approx(expected, rel=1e-9)


def test_edges_of_a_busy_source_are_spread_over_partitions(spark):
    vertices, edges = _dominated(400)
    graph, _, _ = _graph(spark, edges, vertices)
    dealt = split_edges(graph.edges, spark.createDataFrame([("v0", 8)], "id string, parts int"), 16)
    sizes = Counter(r.p for r in dealt.select(F.spark_partition_id().alias("p")).collect())
    assert dealt.count() == len(edges) and max(sizes.values()) < len(edges) / 4
    assert {r.part for r in dealt.where("src <> 'v0'").collect()} == {0}


def test_triangles_equal_brute_force_and_pair_no_neighbours_of_a_hub(spark):
    vertices, edges = _dominated()
    edges += [("v0", v[0], None) for v in vertices]
    graph, _, _ = _graph(spark, edges, vertices)
    linked = {frozenset(e[:2]) for e in edges if e[0] != e[1]}
    expected = [t for t in combinations(sorted(v[0] for v in vertices), 3) if all(frozenset(p) in linked for p in combinations(t, 2))]
    assert sorted(tuple(r) for r in graph.triangles().collect()) == expected

    star = [("hub", f"s{i}", "friend") for i in range(3000)] + [("s1", "s2", "friend")]
    around, _, _ = _graph(spark, star, [(i, "n", 1) for i in {e for s in star for e in s[:2]}])
    found = around.triangles()
    assert [tuple(r) for r in found.collect()] == [("hub", "s1", "s2")]
