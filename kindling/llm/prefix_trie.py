"""The trie of conversation prefixes, with totals over every subtree.

A node stands for all conversations that begin with the same turns.  Totals over
subtrees are rolled up in bands of a fixed number of levels.  First every node
adds its own values to itself and to its ancestors within its band, for all
bands at once.  Then the roots of the bands take over the completed totals of
the band below, from the deepest on, and hand them to their own ancestors.  So a
node makes at most as many rows as a band has levels, and there are as many
rounds as bands, each over the roots of one band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.llm.grouping import shuffle_partitions, written
from kindling.session import ship_package

#: Bytes of a node's key, a digest of all turns up to it.
KEY = 16
#: Conversations whose ids are put in order together, as a power of two.
_ID_BITS = 12


def gathered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from a row per turn (``conv_id, turn, role, text``): an array of ``role, text`` by turn.

    A null turn comes first, a null role or text counts as empty, and rows of the
    same turn are ordered by role and text.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ordered = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long"), role, text)))
    said = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(said.alias("turns"))


def _key(path: Column, depth: Column, count: Column | int = 1) -> Column:
    """The keys of ``count`` neighbouring nodes on a path, from ``depth`` on."""
    return F.substring(path, (depth * KEY + 1).cast("int"), (F.lit(KEY) * count).cast("int"))


def conversation_paths(chats: DataFrame) -> DataFrame:
    """``conv_id, path, words``: the keys of all nodes on a conversation's way, root first, and words in each turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, words = [], []
            for turns in batch.column("turns"):
                keys, counts = [bytes(KEY)], [0]
                for turn in turns.as_py() or []:
                    role, text = ((turn[c] if turn and turn[c] else "").encode() for c in ("role", "text"))
                    keys.append(hashlib.blake2b(b"%s%d %s%s" % (keys[-1], len(role), role, text), digest_size=KEY).digest())
                    counts.append(len(text.split()))
                paths.append(b"".join(keys))
                words.append(counts)
            columns = [batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(words, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "words"])

    return chats.select(F.col("conv_id").cast("long"), "turns").mapInArrow(run, "conv_id long, path binary, words array<long>")


def trie_nodes(paths: DataFrame, band: int) -> DataFrame:
    """A row per node: ``node, depth, up``, its ``words``, smallest ``conv_id``, ``n_convs`` and ``n_ends``.

    ``up`` joins the keys of its ancestors in its band, the band's root first.
    """
    steps = paths.select("conv_id", "path", F.posexplode("words").alias("depth", "words"), F.size("words").alias("n"))
    depth = F.col("depth")
    root = F.greatest(F.floor((depth - 1) / band) * band, F.lit(0)).cast("int")
    keys = [_key(F.col("path"), depth).alias("node"), _key(F.col("path"), root, depth - root).alias("up")]
    steps = steps.select("conv_id", "depth", "words", *keys, (depth + 1 == F.col("n")).cast("long").alias("ends"))
    return steps.groupBy("node", "depth", "up", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends")
    )


def _to_ancestors(nodes: DataFrame, values: list[Column], nearest_only: Column | None = None) -> DataFrame:
    """A row with ``values`` for every ancestor in a node's band, under the ancestor's key."""
    places = F.sequence(F.lit(0), (F.length("up") / KEY).cast("int") - 1)
    above = nodes.where(F.length("up") > 0).withColumn("place", F.explode(places))
    parent = (F.col("place") + 1) * KEY == F.length("up")
    children = F.lit(0).cast("long") if nearest_only is None else F.when(parent, nearest_only).otherwise(0)
    return above.select(_key(F.col("up"), F.col("place")).alias("node"), *values, children.cast("long").alias("n_children"))


def subtree_totals(nodes: DataFrame, band: int) -> DataFrame:
    """``node, n_leaves, saved_tokens, n_children`` over the subtree of every node, itself included.

    Each conversation beyond a node's first saves the words of its last turn.
    """
    leaves = (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves")
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children")]
    own = nodes.select("node", leaves, saved, F.lit(0).cast("long").alias("n_children"))
    within = written(own.unionByName(_to_ancestors(nodes, [leaves, saved], F.lit(1))).groupBy("node").agg(*sums))

    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    roots = nodes.where((F.col("depth") > 0) & (F.col("depth") % band == 0)).select("node", "depth", "up", leaves, saved)
    below = within.select("node", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
    # what lies below a band's root, itself left out
    roots = roots.join(below, "node").select(
        "node", "depth", "up", (F.col("leaves") - F.col("n_leaves")).alias("n_leaves"), (F.col("saved") - F.col("saved_tokens")).alias("saved_tokens")
    )
    totals = within
    if deepest > band:
        roots, lower = written(roots), None
        for depth in range((deepest - 1) // band * band, 0, -band):
            level = roots.where(F.col("depth") == depth)
            if lower is not None:
                handed = lower.groupBy(_key(F.col("up"), F.lit(0)).alias("node"))
                handed = handed.agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
                more = [(F.col(a) + F.coalesce(b, F.lit(0))).alias(a) for a, b in (("n_leaves", "leaves"), ("saved_tokens", "saved"))]
                level = level.join(handed, "node", "left").select("node", "depth", "up", *more)
            lower = written(level)
            totals = totals.unionByName(_to_ancestors(lower, [F.col("n_leaves"), F.col("saved_tokens")]))
        totals = totals.groupBy("node").agg(*sums)
    return totals


def prefix_trie(chats: DataFrame, band: int = 8) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``chats`` (``conv_id, turns``, an array of ``role, text``), and where each one ends.

    The first table has a row per distinct sequence of first turns, from the
    root without turns on: its key ``node``; ``conv_id``, the smallest that
    begins so; ``depth``; ``parent_conv_id`` (null for the root); ``n_convs``;
    ``n_children``; ``n_leaves`` and ``saved_tokens``, summed over its subtree.
    The second has ``conv_id, node`` for every conversation.

    Null or missing turns, roles and texts count as empty.  A conversation
    without turns ends at the root.  Ids are expected once; of repeated rows
    each counts.  An empty table has no nodes.  Other columns are ignored.
    """
    ship_package(chats.sparkSession)
    paths = written(conversation_paths(chats))
    nodes = written(trie_nodes(paths, band))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, F.substring("up", -KEY, KEY)).alias("parent")
    named = nodes.select("node", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs", parent)
    trie = named.join(parents, "parent", "left").join(subtree_totals(nodes, band), "node")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return trie.select(*columns), paths.select("conv_id", F.substring("path", -KEY, KEY).alias("node"))


def id_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of all ids at each node, ascending and joined by commas.

    Ids are joined in parts first.  A node's parts are then read one after the
    other, so that no task holds all of its ids.
    """
    part = F.shiftright("conv_id", _ID_BITS).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = ends.groupBy("node", part).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    digest.update(f",{text}".encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text.encode())
            yield rows(done)
        if node is not None:
            yield rows([(node, digest.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        nodes, digests = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])

    dealt = parts.repartition(shuffle_partitions(ends), "node").sortWithinPartitions("node", "part").select("node", "ids")
    return dealt.mapInArrow(run, "node binary, ends_sha256 string")


def trie_report(chats: DataFrame, band: int = 8) -> DataFrame:
    """The nodes of ``prefix_trie`` without their keys, and with a digest of the conversations that end at each."""
    trie, ends = prefix_trie(chats, band)
    digest = F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest()))
    return trie.join(id_digests(ends), "node", "left").withColumn("ends_sha256", digest).drop("node")
